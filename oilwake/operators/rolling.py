"""Rolling means and covariances whose cost grows slowly with the window size.

Spark recomputes a sliding frame for every row, so a 200-bar mean costs 200 additions. Here a frame
is built from shorter frames (tiles): five bars make a 5-bar sum, four of those a 20-bar sum, and so
on. Unlike differencing cumulative sums, this loses no precision on long histories, and a bad value
stops affecting the result once it leaves the frame.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFERRED_TILE_COUNTS = (5, 4, 3, 2)


class _Tiling(NamedTuple):
    """The merge step at ``level``, which combines ``tiles`` frames of ``span`` rows each."""

    level: int
    span: int
    tiles: int


class Rolling:
    """Builder for rolling statistics, partitioned by ticker or by the given columns.

    Define the statistics first, then pass the resulting columns to ``add``, so that all of them
    share the same few window steps::

        rolling = Rolling()
        rolling.add(bars, {"trend": rolling.mean("close", 50) - rolling.mean("close", 200)})

    Each input is a column name or SQL expression. A statistic is null unless its frame is complete.
    """

    def __init__(self, *partition_by: str):
        self._window = (
            f"(PARTITION BY {', '.join(partition_by or ['ticker'])} ORDER BY date)"
        )
        self._steps: dict[int, dict[str, str]] = defaultdict(dict)

    def mean(self, expr: str, period: int) -> Column:
        return F.expr(f"{self._sum(expr, period)} / {period}")

    def variance(self, expr: str, period: int) -> Column:
        """Return the population variance, which is exactly 0 if the values are all equal."""
        return self.covariance(expr, expr, period)

    def covariance(self, x: str, y: str, period: int) -> Column:
        """Return the population covariance, merging tiles as in Chan, Golub and LeVeque (1983)."""
        co_moment = f"0 * double({x}) * double({y})"
        for tiling in _tilings(period):
            dx, dy = self._tile_offsets(x, tiling), self._tile_offsets(y, tiling)
            product_sum = _sum_sql(f"{a} * {b}" for a, b in zip(dx, dy, strict=True))
            between_tiles = f"({product_sum} - {_sum_sql(dx)} * {_sum_sql(dy)} / {tiling.tiles}) / {tiling.span}"
            within_tiles = self._tiles(co_moment, tiling) if tiling.span > 1 else []
            co_moment = self._merged([*within_tiles, between_tiles], tiling)
        return F.expr(f"{co_moment} / {period}")

    def add(self, rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add ``columns`` to ``rows``. They may reference any statistic defined so far."""
        helper_columns = []
        for _, step in sorted(self._steps.items()):
            rows = rows.selectExpr(
                "*", *(f"{sql} AS {name}" for sql, name in step.items())
            )
            helper_columns += step.values()
        return rows.withColumns(dict(columns)).drop(*helper_columns)

    def _sum(self, expr: str, period: int) -> str:
        total = f"double({expr})"
        for tiling in _tilings(period):
            total = self._merged(self._tiles(total, tiling), tiling)
        return total

    def _tile_offsets(self, expr: str, tiling: _Tiling) -> list[str]:
        """Return older tile sums relative to the newest, to avoid catastrophic cancellation."""
        newest, *older = self._tiles(self._sum(expr, tiling.span), tiling)
        return [f"({tile} - {newest})" for tile in older]

    def _tiles(self, tile_expr: str, tiling: _Tiling) -> list[str]:
        """Return ``tile_expr`` for the adjacent tiles ending at the current row, newest first."""
        offsets = range(tiling.span, tiling.span * tiling.tiles, tiling.span)
        lags = (f"lag({tile_expr}, {offset}) OVER {self._window}" for offset in offsets)
        return [tile_expr, *(self._helper(2 * tiling.level, lag) for lag in lags)]

    def _merged(self, terms: Iterable[str], tiling: _Tiling) -> str:
        return self._helper(2 * tiling.level + 1, _sum_sql(terms))

    def _helper(self, step: int, sql: str) -> str:
        """Register or reuse a helper column so ``sql`` is computed once, and return its name."""
        return self._steps[step].setdefault(
            sql, f"_rolling{step}_{len(self._steps[step])}"
        )


def _tilings(period: int) -> Iterator[_Tiling]:
    """Yield the merge steps that build frames of ``period`` rows from single rows."""
    if period < 1:
        raise ValueError(f"A period must be at least 1, not {period}")
    level, span = 0, 1
    while (remaining_tiles := period // span) > 1:
        tile_count = next(
            (n for n in _PREFERRED_TILE_COUNTS if remaining_tiles % n == 0),
            remaining_tiles,
        )
        yield _Tiling(level, span, tile_count)
        level, span = level + 1, span * tile_count


def _sum_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"
