"""Conversion of the catalog's mixed magnitude scales to moment magnitude.

When two networks measure the same earthquake, one on a moment scale, the pair of magnitudes relates
the other scale to it. Both have measurement error, so each scale's conversion is fitted to its
pairs by orthogonal regression (Castellaro et al., 2006).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import geo
from tremora.operators import history
from tremora.operators.boxes import cross_label_partial_sums
from tremora.operators.joins import join_lookup
from tremora.operators.spacetime import AXES, SearchRange
from tremora.plans.quality.duplicates import DUPLICATE_RANGE
from tremora.sources.scratch import materialize
from tremora.sources.store import TableStore
from tremora.sources.tables import read_history

CONVERSIONS_TABLE = "scale_conversions"
MOMENT_MAGNITUDES_TABLE = "moment_magnitudes"
MIN_PAIRS = 10

_IS_MOMENT_SCALE = "startswith(scale, 'MW')"
_MIN_COVARIANCE = 1e-9


def fit_scale_conversions(
    records: DataFrame, reach: SearchRange = DUPLICATE_RANGE
) -> DataFrame:
    """Return the ``pair_count`` and fitted ``slope`` and ``intercept`` of each paired ``scale``.

    The coefficients are null for a scale with too few pairs or without positive covariance. The
    fit needs only sums over the pairs, so the pairs are never enumerated.
    """
    with_source = records.filter("source IS NOT NULL")

    def aggregate_by_site(df: DataFrame, prefix: str, *keys: str) -> DataFrame:
        power_sums = (
            F.expr(f"sum(pow(magnitude, {n})) AS {prefix}_{n}") for n in (1, 2)
        )
        row_count = F.count("*").alias(f"{prefix}_0")
        return materialize(
            df.groupBy(*keys, "source", *AXES).agg(row_count, *power_sums)
        )

    own_sites = aggregate_by_site(
        with_source.filter(f"NOT {_IS_MOMENT_SCALE}"), "own", "scale"
    )
    moment_sites = aggregate_by_site(with_source.filter(_IS_MOMENT_SCALE), "moment")

    def mean_sql(own_power: int, moment_power: int) -> str:
        return f"(sum(own_{own_power} * moment_{moment_power}) / sum(own_0 * moment_0))"

    own_mean = mean_sql(1, 0)
    moment_mean = mean_sql(0, 1)
    covariance = f"({mean_sql(1, 1)} - {own_mean} * {moment_mean})"
    var_diff = f"({mean_sql(0, 2)} - pow({moment_mean}, 2) - {mean_sql(2, 0)} + pow({own_mean}, 2))"
    slope = f"try_divide({var_diff} + hypot({var_diff}, 2 * {covariance}), 2 * {covariance})"
    can_fit = (
        f"sum(own_0 * moment_0) >= {MIN_PAIRS} AND {covariance} > {_MIN_COVARIANCE}"
    )
    return (
        cross_label_partial_sums(
            own_sites,
            moment_sites,
            reach,
            "source",
            ["moment_0", "moment_1", "moment_2"],
        )
        .groupBy("scale")
        .agg(
            F.expr("sum(own_0 * moment_0) AS pair_count"),
            F.expr(f"if({can_fit}, {slope}, NULL) AS slope"),
            F.expr(
                f"if({can_fit}, {moment_mean} - {slope} * {own_mean}, NULL) AS intercept"
            ),
        )
    )


def convert_magnitudes(timed: DataFrame, store: TableStore) -> DataFrame:
    """Write the fitted conversions and the converted catalog, and return the stored catalog.

    Each record keeps its measured ``magnitude``. ``moment_magnitude`` is null for non-moment scales
    that have no fitted conversion.
    """
    records = materialize(
        timed.withColumns(geo.sphere_point()).selectExpr(
            "record_no",
            "upper(trim(magnitude_type)) AS scale",
            "lower(nullif(source, '')) AS source",
            "magnitude",
            *AXES,
        )
    )
    conversions = store.overwrite(CONVERSIONS_TABLE, fit_scale_conversions(records))
    converted = join_lookup(records, conversions, ["scale"], "left").selectExpr(
        "record_no",
        "scale",
        "magnitude",
        "nvl(pair_count, 0) AS pair_count",
        f"if({_IS_MOMENT_SCALE}, magnitude, intercept + slope * magnitude) AS moment_magnitude",
    )
    return store.overwrite(MOMENT_MAGNITUDES_TABLE, converted)


def magnitude_scale_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert records to moment magnitude using regressions on events measured on two scales."""
    timed = history.timed_quakes(read_history(spark, data_dir))
    return convert_magnitudes(timed, TableStore.temporary(spark))
