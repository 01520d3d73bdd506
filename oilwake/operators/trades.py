"""Simulate trades from BUY and SELL signals, with a stop loss and a maximum holding period."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TRADE_SCHEMA = (
    "ticker string, entry_date date, entry_close double, exit_date date, exit_close double, "
    "exit_reason string, bars_held int"
)


def trades_from_signals(
    scores: DataFrame, stop_loss: float = 0.1, max_bars: int = 20
) -> DataFrame:
    """Return one row per position, with its exit reason and ``trade_return`` before costs.

    Each ticker has at most one open position, and orders execute at the next bar's close. The exit
    reason is ``sell`` for a SELL signal, ``stop`` for the stop loss, or ``time`` after
    ``max_bars``. A position still held at the end of the data is marked ``open`` and valued at the
    last close. Bars without a positive close are ignored.

    Each trade depends on the previous one, so a ticker's bars are processed sequentially in a
    single task. Expects at most one bar per ticker and date.
    """

    def simulate_trades(bars: pa.Table) -> pa.Table:
        bars = bars.sort_by("date")
        closes = bars["close"].to_pylist()
        signals = bars["signal"].to_pylist()
        positions = list(
            _simulate_positions(closes, signals, round(1 - stop_loss, 9), max_bars)
        )
        indices = (
            pa.array([position[i] for position in positions], pa.int32())
            for i in (0, 1)
        )
        entries, exits = map(bars.take, indices)
        return pa.table(
            {
                "ticker": entries["ticker"],
                "entry_date": entries["date"],
                "entry_close": entries["close"],
                "exit_date": exits["date"],
                "exit_close": exits["close"],
                "exit_reason": pa.array(
                    [reason for *_, reason in positions], pa.string()
                ),
                "bars_held": pa.array(
                    [end - start for start, end, _ in positions], pa.int32()
                ),
            }
        )

    return (
        scores.select("ticker", "date", "close", "signal")
        .filter(F.col("close") > 0)
        .groupBy("ticker")
        .applyInArrow(simulate_trades, _TRADE_SCHEMA)
        .withColumn("trade_return", F.col("exit_close") / F.col("entry_close") - 1)
    )


def _simulate_positions(
    closes: Sequence[float], signals: Sequence[str], stop_ratio: float, max_bars: int
) -> Iterator[tuple[int, int, str]]:
    """Yield the entry index, exit index and exit reason of each position."""
    entry_idx, last_idx = None, len(closes) - 1
    for i in range(last_idx):
        if entry_idx is None:
            entry_idx = i + 1 if signals[i] == "BUY" else None
            continue
        exit_conditions = {
            "sell": signals[i] == "SELL",
            "stop": round(closes[i] / closes[entry_idx], 9) <= stop_ratio,
            "time": i + 1 - entry_idx >= max_bars,
        }
        if reason := next((name for name, met in exit_conditions.items() if met), None):
            yield entry_idx, i + 1, reason
            entry_idx = None
    if entry_idx is not None:
        yield entry_idx, last_idx, "open"
