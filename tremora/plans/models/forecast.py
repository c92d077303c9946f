"""Annual event count forecasts per five-degree block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import geo
from tremora.operators import history
from tremora.sources.scratch import materialize
from tremora.sources.tables import read_history


def forecast_blocks(
    located_quakes: DataFrame, year: int = 2023, half_life: float = 10.0
) -> DataFrame:
    """Return each block's forecast and actual count for ``year``, fitting on earlier years only.

    The forecast is the block's share of past events times the projected global total. The total is
    extrapolated from its trend because the catalog grows as networks improve. Both terms use
    exponential decay weights that halve every ``half_life`` years. ``past_count`` covers the
    previous ten years.
    """
    block_cols = geo.five_degree_block()
    counts = materialize(
        located_quakes.withColumns(block_cols).groupBy(*block_cols, "year").count()
    )
    yearly_totals = dict(
        counts.filter(f"year < {year}").groupBy("year").sum("count").collect()
    )
    latest_year = max(yearly_totals, default=year)
    weight = f"pow(0.5D, ({latest_year} - year) / {half_life}D)"
    weighted_total = sum(
        0.5 ** ((latest_year - y) / half_life) * n for y, n in yearly_totals.items()
    )
    scale = (
        _extrapolate(yearly_totals, year, half_life) / weighted_total
        if yearly_totals
        else 0.0
    )
    return (
        counts.groupBy(*block_cols)
        .agg(
            F.expr(
                f"sum(if(year >= {year - 10} AND year < {year}, count, 0)) AS past_count"
            ),
            F.expr(f"sum(if(year = {year}, count, 0)) AS actual_count"),
            F.expr(
                f"{scale}D * sum(if(year < {year}, {weight} * count, NULL)) AS forecast_count"
            ),
        )
        .filter("forecast_count IS NOT NULL")
    )


def block_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual 2023 event counts for every block with earlier events."""
    return forecast_blocks(history.located_quakes(read_history(spark, data_dir)))


def _extrapolate(yearly_totals: dict[int, int], year: int, half_life: float) -> float:
    """Extrapolate the yearly totals to ``year`` with a weighted least-squares linear fit."""
    lags = np.arange(1, year - min(yearly_totals) + 1)
    counts = [yearly_totals.get(year - lag, 0) for lag in lags]
    coefficients = np.polyfit(
        lags, counts, deg=min(1, len(lags) - 1), w=0.5 ** (lags / half_life / 2)
    )
    return max(float(coefficients[-1]), 0.0)
