"""RSI and MACD, the two indicators that feed on their own previous value.

Both come down to decayed sums, ``total = decay * previous total + value``. Weighting the n-th value
by ``decay ** -n`` turns that into a plain running sum, which a window computes in one pass. So no
history is gathered into an array or sent to Python, and the bars stay partitioned by ticker.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oilwake.operators.partitions import partition_bars
from oilwake.operators.series import bar_number, lag_bars


def with_smoothed_indicators(
    bars: DataFrame,
    rsi_period: int = 14,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    tasks: int = 1,
) -> DataFrame:
    """Add ``rsi<period>``, ``macd`` and ``macd_signal``; those not selected later cost nothing.

    RSI follows Wilder: gains and losses start as plain means over the first ``rsi_period`` changes,
    before which it is null, and are then smoothed by 1/period. Without any change it is 50. MACD is
    the ``fast`` minus the ``slow`` exponential average of the close, both starting at the first
    close, and its signal line is the ``signal``-bar exponential average of that.
    """
    if min(rsi_period, fast, slow, signal) < 2:
        raise ValueError("Smoothing periods must be at least 2")
    wilder = 1 - 1 / rsi_period
    fast_decay, slow_decay, signal_decay = (
        1 - 2 / (n + 1) for n in (fast, slow, signal)
    )
    decays = {
        "_gains": wilder,
        "_moves": wilder,
        "_fast_gap": fast_decay,
        "_slow_gap": slow_decay,
    }
    lengths = {_block_length(decay) for decay in (*decays.values(), signal_decay)}

    step, change = F.col("_step"), F.col("_change")
    # The changes that seed Wilder's means are scaled up to arrive at the last of them undecayed.
    seeded = F.when(
        step < rsi_period, change / F.pow(wilder, rsi_period - step)
    ).otherwise(change)
    inflows = {
        "_gains": F.greatest(seeded, F.lit(0.0)),
        "_moves": F.abs(seeded),
        # Each average is tracked as its gap below the close, so that large prices never cancel.
        "_fast_gap": fast_decay * change,
        "_slow_gap": slow_decay * change,
    }
    rsi = F.when(step >= rsi_period, 100 * _gain_ratio(wilder))
    return (
        partition_bars(bars, tasks)
        .withColumns(
            {"_step": bar_number() - 1, "_change": F.col("close") - lag_bars("close")}
        )
        .withColumns(
            {f"_block{n}": F.expr(f"_step div {n}") for n in lengths} | inflows
        )
        .transform(_with_decayed_sums, decays)
        .withColumns(
            {f"rsi{rsi_period}": rsi, "macd": F.col("_slow_gap") - F.col("_fast_gap")}
        )
        .withColumn("macd_signal", (1 - signal_decay) * F.col("macd"))
        .transform(_with_decayed_sums, {"macd_signal": signal_decay})
        .select(*bars.columns, f"rsi{rsi_period}", "macd", "macd_signal")
    )


def _gain_ratio(decay: float) -> Column:
    """Gains over all moves, or one half before the first move.

    An unchanged close shrinks both alike, so the share is held through a halt of any length.
    """
    history = Window.partitionBy("ticker").orderBy(
        f"_block{_block_length(decay)}", "date"
    )
    share = F.when(F.col("_change") != 0, F.try_divide("_gains", "_moves"))
    held = F.last(share, ignorenulls=True).over(
        history.rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.coalesce(held, F.lit(0.5))


def _with_decayed_sums(bars: DataFrame, decays: Mapping[str, float]) -> DataFrame:
    """Replace each named column with its decayed sum; null counts as 0.

    The weights would overflow on a long history, so they start again in each block of bars, and the
    total at the end of the block before is carried in.
    """
    weights, within_block, whole = {}, {}, {}
    for name, decay in decays.items():
        length = _block_length(decay)
        block = f"_block{length}"
        place = f"(_step % {length})"
        weight = weights.setdefault(
            f"pow({decay}D, {length // 2} - {place})", f"_weight{name}"
        )
        within_block[name] = F.expr(f"""
            sum(coalesce({name}, 0) * {weight})
                OVER (PARTITION BY ticker, {block} ORDER BY date ROWS UNBOUNDED PRECEDING)
            / {weight}
        """)
        whole[name] = F.expr(f"""
            {name} + coalesce(
                last(if({place} = {length - 1}, {name}, NULL)) IGNORE NULLS OVER (
                    PARTITION BY ticker ORDER BY {block}, date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                ) * pow({decay}D, {place} + 1),
                0
            )
        """)
    weighted = bars.withColumns({name: F.expr(sql) for sql, name in weights.items()})
    return weighted.withColumns(within_block).withColumns(whole)


def _block_length(decay: float) -> int:
    """A number of bars over which a value decays by 30 to 300 powers of ten.

    Then the weights fit into doubles, and blocks before the previous one are below their precision.
    The length is a round number so that similar decays, such as all the usual ones, share a sort.
    """
    return 3 * 10 ** math.floor(math.log10(100 / -math.log10(decay)))
