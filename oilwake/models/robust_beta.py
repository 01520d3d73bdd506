"""Oil betas that are robust to outliers such as bad prints or extreme days (Huber, 1964)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oilwake.operators.oil_alignment import SECTOR_KEY
from oilwake.operators.oil_sensitivity import MIN_REGRESSION_PAIRS

_MAX_STEPS = 10_000
_CONVERGENCE_TOLERANCE = 1e-12


def robust_oil_beta(
    pairs: DataFrame, threshold: float = 0.01, min_pairs: int = MIN_REGRESSION_PAIRS
) -> DataFrame:
    """Estimate each sector's ``alpha`` and ``beta`` against oil using Huber regression.

    The loss is linear rather than quadratic beyond ``threshold``. Sectors with too few pairs or
    constant oil returns are excluded. A sector has at most one pair per date, so each is fitted
    within a single task and iterations need no extra table scans.
    """

    def fit_sector(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        oil = table["oil_return"].to_numpy()
        sector = table["sector_return"].to_numpy()
        can_fit = len(oil) >= min_pairs and oil.min() < oil.max()
        alpha, beta = (
            fit_huber_regression(oil, sector, threshold) if can_fit else (None, None)
        )
        return (
            table.select(SECTOR_KEY)
            .slice(0, 1)
            .append_column("pairs", pa.array([len(oil)], pa.int32()))
            .append_column("alpha", pa.array([alpha], pa.float64()))
            .append_column("beta", pa.array([beta], pa.float64()))
        )

    return (
        pairs.select(*SECTOR_KEY, "date", "oil_return", "sector_return")
        .groupBy(*SECTOR_KEY)
        .applyInArrow(
            fit_sector,
            "market string, sector string, pairs int, alpha double, beta double",
        )
        .filter("beta IS NOT NULL")
    )


def fit_huber_regression(
    x: np.ndarray, y: np.ndarray, threshold: float
) -> tuple[float, float]:
    """Return the intercept and slope that minimise the total Huber loss.

    Each iteration takes the better of two steps. The reweighted least squares (IRLS) step always
    reduces the loss. The Newton step reaches the exact minimum once the inlier set is correct.
    """
    centre, scale = x.mean(), x.std()
    design = np.column_stack([np.ones_like(x), (x - centre) / scale])

    def huber_loss(coefs: np.ndarray) -> float:
        abs_residuals = np.abs(y - design @ coefs)
        clipped = np.minimum(abs_residuals, threshold)
        return clipped @ (abs_residuals - clipped / 2)

    coefs = np.array([np.median(y), 0.0])
    for _ in range(_MAX_STEPS):
        residuals = y - design @ coefs
        weights = threshold / np.maximum(np.abs(residuals), threshold)
        neg_gradient = (weights * residuals) @ design
        if not np.abs(neg_gradient).max() > _CONVERGENCE_TOLERANCE * threshold * len(x):
            return coefs[0] - coefs[1] * centre / scale, coefs[1] / scale
        # Give outliers a tiny weight so the Newton step is defined even with no inliers.
        newton_weights = np.where(weights == 1, 1.0, weights * 1e-9)
        steps = (
            np.linalg.lstsq((design.T * w) @ design, neg_gradient)[0]
            for w in (newton_weights, weights)
        )
        coefs = min((coefs + step for step in steps), key=huber_loss)
    raise ArithmeticError(f"The robust line did not settle in {_MAX_STEPS} steps")
