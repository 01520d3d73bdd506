"""Infer splits and dividends from historical closes restated by later downloads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oilwake.functions.numeric import is_above, is_below
from oilwake.operators.ranking import descending, first_per_key
from oilwake.sources.price_bars import VERSION_COLUMNS

# Closes are rounded, so factors are compared with a relative tolerance: this fraction of the
# reference factor's distance from 1, capped at _MAX_TOLERANCE.
_STEP_TOLERANCE = 0.25
_MAX_TOLERANCE = 0.02
_DOWNLOAD_KEY = ["ticker", "fetched_at", "fetch_id"]


def price_adjustments(
    versions: DataFrame,
    min_change: float = 0.003,
    min_share: float = 0.9,
    min_split_ratio: float = 1.25,
) -> DataFrame:
    """Return one row per split or dividend, with its ``factor`` and the first download to show it.

    An event rescales all earlier closes by the same factor. It is detected only if at least
    ``min_share`` of the refetched bars, up to the last rescaled one, match that factor, with a
    minimum of two bars. A change of at least ``min_split_ratio`` times in either direction is a
    ``split``, and a smaller decrease is a ``dividend``. Changes below ``min_change`` are ignored
    as provider noise.
    """
    candidates = _detect_adjustments(versions, min_change, min_share)
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct(*candidates.drop("ticker").columns))
    )

    def append_if_new(events: Column, candidate: Column) -> Column:
        # Closes last fetched before a known event include that event's factor when restated.
        missed_events = F.filter(
            events, lambda event: event["fetched_at"] > candidate["stale_since"]
        )
        known_factor = F.aggregate(
            missed_events, F.lit(1.0), lambda acc, event: acc * event["factor"]
        )
        factor = candidate["factor"]
        residual = candidate["factor"] / known_factor
        new_factor = F.when(
            F.abs(F.log(residual)) < F.abs(F.log(factor)), residual
        ).otherwise(factor)
        appended = F.array_append(events, candidate.withField("factor", new_factor))
        return F.when(
            _is_significant_change(new_factor, min_change)
            & ~_is_within_tolerance(factor, known_factor),
            appended,
        ).otherwise(events)

    factor = F.col("factor")
    is_split = ~is_below(F.greatest(factor, 1 / factor), min_split_ratio)
    empty_events = F.slice("sightings", 1, 0)
    return (
        candidates.groupBy("ticker")
        .agg(sorted_candidates.alias("sightings"))
        .select(
            "ticker", F.inline(F.aggregate("sightings", empty_events, append_if_new))
        )
        .filter(is_split | (factor < 1))
        .select(
            "ticker",
            "fetch_id",
            "fetched_at",
            "restated_bars",
            "first_date",
            "last_date",
            factor,
            F.when(is_split, "split").otherwise("dividend").alias("kind"),
        )
    )


def _detect_adjustments(
    versions: DataFrame, min_change: float, min_share: float
) -> DataFrame:
    """Find downloads that restate closes by a consistent factor, with the earliest prior fetch time."""
    version_window = Window.partitionBy("ticker", "date").orderBy(*VERSION_COLUMNS)
    download_window = Window.partitionBy(*_DOWNLOAD_KEY)
    ratio = F.col("ratio")
    matches_factor = F.col("agrees")
    closes = versions.filter(F.col("close") > 0)
    return (
        first_per_key(closes, [*_DOWNLOAD_KEY, "date"], descending("bar_time"))
        .select(
            *_DOWNLOAD_KEY,
            "date",
            (F.col("close") / F.lag("close").over(version_window)).alias("ratio"),
            F.lag("fetched_at").over(version_window).alias("fetched_before"),
        )
        .dropna(subset="ratio")
        .withColumn(
            "factor",
            F.median(F.when(_is_significant_change(ratio, min_change), ratio)).over(
                download_window
            ),
        )
        .withColumn("agrees", _is_within_tolerance(ratio, F.col("factor")))
        .withColumn(
            "last_date",
            F.max(F.when(matches_factor, F.col("date"))).over(download_window),
        )
        .filter(F.col("date") <= F.col("last_date"))
        .groupBy(*_DOWNLOAD_KEY, "last_date", "factor")
        .agg(
            F.count("*").alias("fetched_again"),
            F.count_if(matches_factor).cast("int").alias("restated_bars"),
            F.min(F.when(matches_factor, F.col("date"))).alias("first_date"),
            F.min(F.when(matches_factor, F.col("fetched_before"))).alias("stale_since"),
        )
        .filter(
            F.col("restated_bars")
            >= F.greatest(min_share * F.col("fetched_again"), F.lit(2))
        )
    )


def _is_significant_change(factor: Column, min_change: float) -> Column:
    return ~is_below(F.abs(factor - 1), min_change)


def _is_within_tolerance(factor: Column, reference: Column) -> Column:
    tolerance = F.least(_STEP_TOLERANCE * F.abs(reference - 1), F.lit(_MAX_TOLERANCE))
    return ~is_above(F.abs(factor / reference - 1), tolerance)
