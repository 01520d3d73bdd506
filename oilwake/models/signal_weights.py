"""Learn technical signal weights from subsequent price moves."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.operators.series import lead_bars
from oilwake.operators.signals import SIGNALS, VOTES, with_technical_score

_MAX_STEPS = 200


def learn_signal_weights(
    bars: DataFrame, cutoff: date, horizon: int = 5, l2_penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression on the five signal votes, using bars before ``cutoff``.

    The label is whether the close is higher ``horizon`` bars later. Returns ``term``, ``weight``
    and the number of ``examples``, or no rows if either class is missing.

    Minimises mean log loss plus ``l2_penalty`` times the squared vote weights. Five votes have at
    most 3**5 combinations, so one aggregation reduces any history to sufficient statistics.
    """
    close = F.col("close")
    future_close = F.col("later_close")
    counts = (
        with_technical_score(bars.filter(F.col("date") < cutoff))
        .withColumn("later_close", lead_bars("close", horizon))
        .filter((close > 0) & (future_close > 0))
        .groupBy(*VOTES)
        .agg(F.count_if(future_close > close), F.count("*"))
        .collect()
    )
    count_matrix = np.array(sorted(counts), dtype=np.int64).reshape(-1, len(VOTES) + 2)
    votes = count_matrix[:, :-2]
    positives = count_matrix[:, -2]
    totals = count_matrix[:, -1]
    rows = []
    if 0 < positives.sum() < totals.sum():
        weights = _fit_logistic(votes, positives, totals, l2_penalty).tolist()
        rows = [
            (*term, int(totals.sum())) for term in zip(("intercept", *SIGNALS), weights)
        ]
    return bars.sparkSession.createDataFrame(
        rows, "term string, weight double, examples bigint"
    )


def _fit_logistic(
    votes: np.ndarray, positives: np.ndarray, totals: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights (intercept first) by Newton's method, capping steps at 1 to avoid overshooting."""
    design = np.column_stack([np.ones(len(votes)), votes])
    ridge = 2 * l2_penalty * totals.sum() * np.diag([0.0] + [1.0] * votes.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probability = 1 / (1 + np.exp(-design @ weights))
        gradient = (totals * probability - positives) @ design + ridge @ weights
        hessian = (design.T * totals * probability * (1 - probability)) @ design + ridge
        step = np.linalg.lstsq(hessian, gradient)[0]
        weights -= step / max(1.0, np.abs(step).sum())
        if np.abs(step).max() < 1e-12:
            return weights
    raise ArithmeticError(f"The signal weights did not settle in {_MAX_STEPS} steps")
