"""Minimum covariance determinant (MCD) estimation for many groups of any size, without sampling.

A concentration step, or C-step (Rousseeuw and Van Driessen, 1999), refits each group to its nearest
rows under the current estimate. Here it is a single aggregation: moments are summed in narrow
distance buckets ("rings"), and each group accumulates its buckets in order of increasing distance.
A task therefore sees at most a few hundred rows per group, regardless of group size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.operators.joins import join_lookup
from tremora.sources.scratch import materialize

_ALL_GROUPS = ""
_RINGS_PER_E_FOLD = 32
_ESTIMATE_SCHEMA = """
    group string, center array<double>, whitening array<double>, log_determinant double,
    moments array<double>, change double
"""


@dataclass(frozen=True)
class RobustEstimates:
    """Per-group and global estimates of ``center`` and the lower triangle of ``whitening``."""

    by_group: DataFrame
    center: list[float]
    whitening: list[float]

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add the Mahalanobis ``distance`` of each ``vector`` from the center of its ``group``.

        Groups not seen during fitting fall back to the global estimate.
        """
        estimates = self.by_group.select("group", "center", "whitening")
        return (
            join_lookup(df, estimates, ["group"], "left")
            .withColumn("center", F.coalesce("center", F.lit(self.center)))
            .withColumn("whitening", F.coalesce("whitening", F.lit(self.whitening)))
            .select(
                *df.columns,
                F.sqrt(_squared_distance(len(self.center))).alias("distance"),
            )
        )


@dataclass(frozen=True)
class MinimumCovarianceDeterminant:
    """Regularized MCD estimator for rows with a non-empty string ``group`` and a ``vector``.

    ``resolution`` is the minimum standard deviation of each coordinate; without it, a coordinate
    that is zero in most rows would make the covariance singular. A group of n rows is fitted to its
    nearest ``support * n - sqrt(n)`` rows, since small groups may contain more outliers by chance.
    Each estimate is shrunk toward the global fit using ``prior_rows`` pseudo-observations.
    """

    resolution: Sequence[float]
    support: float = 0.75
    prior_rows: float = 20
    max_steps: int = 20
    tolerance: float = 0.05

    def fit(self, df: DataFrame) -> RobustEstimates:
        """Fit the estimates by running up to ``max_steps`` C-steps, starting from the medians.

        Fitting converges when every group's log determinant changes by less than ``tolerance``.
        Vectors are deduplicated within each group so that duplicates cannot dominate the fit.
        """
        deduped = materialize(df.select("group", "vector").distinct())
        points = deduped.selectExpr(
            f"explode(array(group, '{_ALL_GROUPS}')) AS group", "vector"
        )
        medians = np.append(1, self._medians(deduped))
        initial_moments = np.outer(medians, medians)[np.tril_indices(len(medians))]
        global_fit = _estimate_from_moments(
            initial_moments, self.resolution, self.support
        )
        estimate_cols = ["center", "whitening", "log_determinant"]
        points_with_fit = points.withColumns(
            {name: F.lit(global_fit[name]) for name in estimate_cols}
        )
        for step in range(1, self.max_steps + 1):
            estimates = materialize(
                self._concentrate(points_with_fit, global_fit["moments"])
            )
            max_change, moments = estimates.selectExpr(
                "max(change)", f"max(moments) FILTER (WHERE group = '{_ALL_GROUPS}')"
            ).first()
            if moments:
                global_fit = _estimate_from_moments(
                    np.array(moments), self.resolution, self.support
                )
            if not moments or max_change < self.tolerance or step == self.max_steps:
                break
            points_with_fit = join_lookup(
                points, estimates.select("group", *estimate_cols), ["group"]
            )
        return RobustEstimates(estimates, global_fit["center"], global_fit["whitening"])

    def _medians(self, points: DataFrame) -> np.ndarray:
        """Compute per-coordinate medians, quantizing to ``resolution`` to bound cardinality."""
        median_exprs = (
            f"nvl(median(floor(vector[{axis}] / {bin_width}D + 0.5)), 0) * {bin_width}D"
            for axis, bin_width in enumerate(self.resolution)
        )
        return np.array(points.selectExpr(*median_exprs).first())

    def _concentrate(
        self, points_with_fit: DataFrame, global_moments: list[float]
    ) -> DataFrame:
        terms = ["1D", *(f"vector[{axis}]" for axis in range(len(self.resolution)))]
        sums = (
            f"sum({terms[i]} * {terms[j]})"
            for i, j in zip(*np.tril_indices(len(terms)))
        )
        ring = F.floor(
            F.log1p(_squared_distance(len(self.resolution))) * _RINGS_PER_E_FOLD
        )
        rings = points_with_fit.groupBy("group", ring.alias("ring")).agg(
            F.expr(f"array({', '.join(sums)}) AS moments"),
            F.max("log_determinant").alias("before"),
        )
        prior = self.prior_rows * np.array(global_moments)
        refit = partial(_refit, self.resolution, self.support, prior)
        return rings.groupBy("group").applyInArrow(
            lambda group: refit(group), _ESTIMATE_SCHEMA
        )


def _refit(
    resolution: Sequence[float], support: float, prior: np.ndarray, rings: pa.Table
) -> pa.Table:
    """Refit a group to its nearest distance buckets, giving the last one a fractional weight."""
    moments = np.stack(rings.sort_by("ring")["moments"].to_numpy())
    counts = moments[:, 0]
    support_size = support * counts.sum() - math.sqrt(counts.sum())
    weights = np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)
    estimate = _estimate_from_moments(weights @ moments + prior, resolution, support)
    change = abs(estimate["log_determinant"] - rings["before"][0].as_py())
    return pa.Table.from_pylist(
        [{"group": rings["group"][0], **estimate, "change": change}]
    )


def _estimate_from_moments(
    moments: np.ndarray, resolution: Sequence[float], support: float
) -> dict:
    """Estimate the center, whitening matrix and log determinant from raw moments.

    ``moments`` is the lower triangle of the summed outer products of ``(1, *vector)``.
    """
    dim = len(resolution)
    means = np.zeros((dim + 1, dim + 1))
    means[np.tril_indices(dim + 1)] = means.T[np.tril_indices(dim + 1)] = (
        moments / moments[0]
    )
    center = means[0, 1:]
    covariance = (means[1:, 1:] - np.outer(center, center)) * _consistency_factor(
        dim, support
    )
    cholesky_factor = np.linalg.cholesky(covariance + np.diag(np.square(resolution)))
    return {
        "center": center.tolist(),
        "whitening": np.linalg.inv(cholesky_factor)[np.tril_indices(dim)].tolist(),
        "log_determinant": 2 * float(np.log(cholesky_factor.diagonal()).sum()),
        "moments": (moments / moments[0]).tolist(),
    }


def _consistency_factor(dim: int, support: float) -> float:
    """Return the ratio of a Gaussian's covariance to that of its central ``support`` fraction."""
    radius = np.linspace(0, math.sqrt(dim) + 8, 2000)
    density = radius ** (dim - 1) * np.exp(-(radius**2) / 2)
    in_support = np.cumsum(density) <= support * density.sum()
    return dim / np.average(radius[in_support] ** 2, weights=density[in_support])


def _squared_distance(dim: int) -> Column:
    terms_by_row = (
        [
            f"whitening[{i * (i + 1) // 2 + j}] * (vector[{j}] - center[{j}])"
            for j in range(i + 1)
        ]
        for i in range(dim)
    )
    return F.expr(" + ".join(f"pow({' + '.join(terms)}, 2)" for terms in terms_by_row))
