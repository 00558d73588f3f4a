"""Minimum covariance determinant (MCD) estimation for many groups in parallel, using all points.

The MCD estimate is the mean and covariance of the subset of a group with the smallest covariance
determinant, which makes it robust to outliers. It is fitted with concentration steps, or C-steps
(Rousseeuw and Van Driessen, "A fast algorithm for the minimum covariance determinant estimator",
1999): each step refits to the points closest to the previous fit. Two initializations run in
parallel, from the mean and from the median, and the fit with the smaller determinant is selected.

A step does not sort or sample the points. Their moments are summed into narrow distance bins
("shells") with map-side aggregation, so a group of any size reduces to a few hundred rows. Bins
are included in order of increasing distance, with a fractional weight for the last one. Estimates
are never collected to the driver, so the number of groups is unbounded.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.llm.storage import materialize, store_and_count
from daychain.operators.groups import best_per_group
from daychain.operators.skew import HotKeys, find_hot_keys, join_per_key
from daychain.workers import add_package_to_worker_path

_ESTIMATE_SCHEMA = (
    "stratum string, start string, center array<double>, whitening array<double>, "
    "log_det double, is_settled boolean"
)
# Sums of multiples of 1/1024 are exact, so estimates are independent of row order.
_GRID = 1024
_SHELLS_PER_DOUBLING = 32
_REWEIGHTING_QUANTILE = 0.975
# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class EstimatorConfig:
    """MCD settings for points with feature columns ``x0``, ``x1`` and so on.

    ``floors`` holds a standard deviation per feature, used to regularize the covariance diagonal.
    Without it, any deviation in a near-constant feature would have infinite distance. ``support``
    is the fraction of points to fit. Each initialization stops when a step reduces its
    log-determinant by less than ``tolerance``, or after ``max_steps``.
    """

    floors: tuple[float, ...]
    support: float = 0.75
    tolerance: float = 0.02
    max_steps: int = 12

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1 or min(self.floors) <= 0:
            raise ValueError(
                "the support must be from a half to below 1, and every floor positive"
            )

    @property
    def columns(self) -> list[str]:
        return [f"x{axis}" for axis in range(len(self.floors))]

    @property
    def squared_distance(self) -> str:
        """SQL expression for a point's squared Mahalanobis distance from its joined estimate."""
        return " + ".join(f"pow({coordinate}, 2)" for coordinate in self._whitened)

    @property
    def parts(self) -> str:
        """SQL expression for the array of per-feature contributions to the squared distance.

        Contributions are the elementwise product of the deviation vector ``d`` and
        ``inv(covariance) @ d``. They sum to the squared distance regardless of feature order.
        """
        num_features = len(self.floors)
        whitened = f"array({', '.join(self._whitened)})"
        terms = (
            f"transform({whitened}, (z, i) -> z * whitening[i * {num_features} + j])"
        )
        contribution = (
            f"(x - center[j]) * aggregate({terms}, 0D, (total, term) -> total + term)"
        )
        return f"transform(array({', '.join(self.columns)}), (x, j) -> {contribution})"

    @property
    def _whitened(self) -> list[str]:
        num_features = len(self.floors)
        return [
            " + ".join(
                f"whitening[{i * num_features + j}] * (x{j} - center[{j}])"
                for j in range(i + 1)
            )
            for i in range(num_features)
        ]


def fit_robust_estimates(
    points: DataFrame, concentration: EstimatorConfig
) -> DataFrame:
    """Fit a reweighted MCD estimate per ``stratum`` of ``points``, which must also have an ``id``.

    Returns ``stratum``, ``center``, the covariance ``log_det``, and ``whitening``: the inverse
    Cholesky factor of the covariance in row-major order. ``points`` is scanned once per step.
    """
    add_package_to_worker_path(points.sparkSession)
    quantized_columns = (
        f"rint({name} * {_GRID}) / {_GRID} AS {name}" for name in concentration.columns
    )
    points = points.selectExpr("id", "stratum", *quantized_columns)
    refit = partial(_refit, points, find_hot_keys(points, ["stratum"]), concentration)

    estimates, num_unconverged = store_and_count(_starts(points, concentration))
    for _ in range(concentration.max_steps):
        if not num_unconverged:
            break
        updated_estimates = refit(estimates.filter("NOT is_settled"), _support_weights)
        estimates, num_unconverged = store_and_count(
            updated_estimates.union(estimates.filter("is_settled")), "NOT is_settled"
        )
    best_estimates = best_per_group(estimates, ["stratum"], ["log_det", "start"])
    return materialize(
        refit(best_estimates, _inlier_weights).drop("start", "is_settled")
    )


def chi_squared_cdf(value: float, degrees: int) -> float:
    """Return the probability that a chi-squared variable is at most ``value``."""
    shape, half_value = degrees / 2, value / 2
    terms = np.cumprod(
        half_value / (shape + np.arange(1, 60 + 4 * math.ceil(half_value)))
    )
    return math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    ) * (1 + terms.sum())


@cache
def chi_squared_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-squared quantile (inverse CDF) at ``probability`` by bisection."""
    low, high = 0.0, 100.0 + 4 * degrees
    for _ in range(60):
        middle = (low + high) / 2
        is_below = chi_squared_cdf(middle, degrees) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _starts(points: DataFrame, concentration: EstimatorConfig) -> DataFrame:
    """Build two initial estimates per stratum: mean with standard deviation, and median with IQR."""
    columns = concentration.columns
    axes = range(len(concentration.floors))
    summary_stats = points.groupBy("stratum").agg(
        *(
            F.expr(f"percentile({x}, array(0.25, 0.5, 0.75)) AS quartiles_{x}")
            for x in columns
        ),
        *(F.expr(f"avg({x}) AS mean_{x}") for x in columns),
        *(
            F.expr(f"sqrt(abs(avg({x} * {x}) - pow(avg({x}), 2))) AS spread_{x}")
            for x in columns
        ),
    )

    def build_initial_estimate(
        name: str, center_template: str, stddev_template: str
    ) -> str:
        inverse_scales = [
            f"1 / hypot({stddev_template.format(x=x)}, {floor}D)"
            for x, floor in zip(columns, concentration.floors)
        ]
        whitening = ", ".join(
            inverse_scales[i] if i == j else "0D" for i in axes for j in axes
        )
        centers = ", ".join(center_template.format(x=x) for x in columns)
        return f"'{name}', array({centers}), array({whitening})"

    mean_init = build_initial_estimate("mean", "mean_{x}", "spread_{x}")
    median_init = build_initial_estimate(
        "median",
        "quartiles_{x}[1]",
        f"(quartiles_{{x}}[2] - quartiles_{{x}}[0]) / {_NORMAL_IQR}D",
    )
    return summary_stats.selectExpr(
        "stratum",
        f"stack(2, {mean_init}, {median_init}) AS (start, center, whitening)",
        "double('inf') AS log_det",
        "false AS is_settled",
    )


def _refit(
    points: DataFrame,
    hot: HotKeys,
    concentration: EstimatorConfig,
    estimates: DataFrame,
    choose: Callable[
        [EstimatorConfig, np.ndarray, np.ndarray], tuple[np.ndarray, float]
    ],
) -> DataFrame:
    """Refit each estimate to its distance bins, using the weights returned by ``choose``."""
    columns = concentration.columns
    products = [
        f"{columns[i]} * {columns[j]}" for i, j in zip(*np.tril_indices(len(columns)))
    ]
    moment_exprs = ", ".join(f"sum({term})" for term in ["1D", *columns, *products])
    shell_expr = f"int(log2(1 + {concentration.squared_distance}) * {_SHELLS_PER_DOUBLING}) AS shell"
    shells = (
        join_per_key(points, estimates, hot)
        .groupBy("stratum", "start", "log_det", F.expr(shell_expr))
        .agg(F.expr(f"array({moment_exprs}) AS moments"))
    )

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("shell")
        moment_sums = (
            group["moments"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), -1)
        )
        weights, support_fraction = choose(
            concentration, group["shell"].to_numpy(), moment_sums[:, 0]
        )
        center, cholesky_factor = _mean_and_cholesky(
            weights @ moment_sums, support_fraction, concentration.floors
        )
        log_det = 2 * np.log(cholesky_factor.diagonal()).sum()
        estimate = {
            "stratum": group["stratum"][:1],
            "start": group["start"][:1],
            "center": [center],
            "whitening": [np.tril(np.linalg.inv(cholesky_factor)).ravel()],
            "log_det": [log_det],
            "is_settled": [
                log_det > group["log_det"][0].as_py() - concentration.tolerance
            ],
        }
        return pa.table(estimate)

    return shells.groupBy("stratum", "start").applyInArrow(fit_group, _ESTIMATE_SCHEMA)


def _support_weights(
    concentration: EstimatorConfig, shells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Weight the distance bins to select the closest ``support`` fraction of points."""
    support_size = math.ceil(concentration.support * counts.sum())
    return (
        np.clip((support_size - counts.cumsum()) / counts + 1, 0, 1),
        concentration.support,
    )


def _inlier_weights(
    concentration: EstimatorConfig, shells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Select the distance bins within the chi-squared inlier cutoff, always keeping the closest."""
    threshold = chi_squared_quantile(_REWEIGHTING_QUANTILE, len(concentration.floors))
    max_shell = max(math.log2(1 + threshold) * _SHELLS_PER_DOUBLING, shells[0])
    return (shells <= max_shell).astype(float), _REWEIGHTING_QUANTILE


def _mean_and_cholesky(
    moment_sums: np.ndarray, support_fraction: float, floors: tuple[float, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and the Cholesky factor of the covariance, corrected for tail truncation."""
    num_features = len(floors)
    center, products = np.split(moment_sums[1:] / moment_sums[0], [num_features])
    second_moments = np.zeros((num_features, num_features))
    second_moments[np.tril_indices(num_features)] = products
    covariance = (
        second_moments + np.tril(second_moments, -1).T - np.outer(center, center)
    )
    consistency_factor = support_fraction / chi_squared_cdf(
        chi_squared_quantile(support_fraction, num_features), num_features + 2
    )
    return center, np.linalg.cholesky(
        consistency_factor * covariance + np.diag(np.square(floors))
    )
