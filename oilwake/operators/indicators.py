"""Technical indicators over clean bars: one row per ticker and date, each with a finite close.

Periods are measured in bars, not days, and rolling values are null until the window is full. All
indicators share one shuffle by ticker, and none uses look-ahead data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.operators.rolling import Rolling
from oilwake.operators.series import latest_bars
from oilwake.operators.smoothing import with_smoothed_indicators

AVERAGE_PERIODS = (5, 20, 50, 200)
BAND_PERIOD, BAND_WIDTH = 20, 2.0
VOLUME_PERIOD = 20
_MAX_WINDOW_SIZE = max(*AVERAGE_PERIODS, BAND_PERIOD, VOLUME_PERIOD)

# Traded value per bar, in local currency.
TURNOVER = "close * volume"


def with_moving_averages(
    bars: DataFrame, periods: Sequence[int] = AVERAGE_PERIODS
) -> DataFrame:
    """Add ``ma<period>``, the simple moving average of the close, for each period."""
    rolling = Rolling()
    return rolling.add(bars, _moving_average_columns(rolling, periods))


def with_bollinger_bands(
    bars: DataFrame, period: int = BAND_PERIOD, width: float = BAND_WIDTH
) -> DataFrame:
    """Add ``bb_upper`` and ``bb_lower``: mean close +/- ``width`` population standard deviations."""
    rolling = Rolling()
    return rolling.add(bars, _bollinger_band_columns(rolling, period, width))


def with_volume_measures(bars: DataFrame, period: int = VOLUME_PERIOD) -> DataFrame:
    """Add ``volume_ratio`` and ``mean_turnover`` over rolling windows that include the current bar.

    ``volume_ratio`` is volume divided by its rolling mean, or null if the mean is not positive.
    ``mean_turnover`` is the mean traded value.
    """
    rolling = Rolling()
    return rolling.add(bars, _volume_measure_columns(rolling, period))


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add every column of the indicators table, and ``mean_turnover``."""
    return _with_rolling_indicators(with_smoothed_indicators(bars))


def latest_indicators(
    bars: DataFrame, num_bars: int = 1, min_tasks: int = 1
) -> DataFrame:
    """Return the ``with_indicators`` output for each ticker's last ``num_bars`` bars.

    Only the smoothed indicators need the full history, so it is trimmed to the longest lookback
    before computing the rest. Ticker histories are distributed across at least ``min_tasks`` tasks.
    """
    lookback_bars = latest_bars(
        with_smoothed_indicators(bars, tasks=min_tasks), num_bars + _MAX_WINDOW_SIZE - 1
    )
    return latest_bars(_with_rolling_indicators(lookback_bars), num_bars)


def _with_rolling_indicators(bars: DataFrame) -> DataFrame:
    rolling = Rolling()
    columns = (
        _moving_average_columns(rolling, AVERAGE_PERIODS)
        | _bollinger_band_columns(rolling, BAND_PERIOD, BAND_WIDTH)
        | _volume_measure_columns(rolling, VOLUME_PERIOD)
    )
    return rolling.add(bars, columns)


def _moving_average_columns(
    rolling: Rolling, periods: Sequence[int]
) -> dict[str, Column]:
    return {f"ma{period}": rolling.mean("close", period) for period in periods}


def _bollinger_band_columns(
    rolling: Rolling, period: int, width: float
) -> dict[str, Column]:
    mean = rolling.mean("close", period)
    offset = width * F.sqrt(rolling.variance("close", period))
    return {"bb_upper": mean + offset, "bb_lower": mean - offset}


def _volume_measure_columns(rolling: Rolling, period: int) -> dict[str, Column]:
    mean_volume = rolling.mean("volume", period)
    return {
        "volume_ratio": F.when(mean_volume > 0, F.col("volume") / mean_volume),
        "mean_turnover": rolling.mean(TURNOVER, period),
    }
