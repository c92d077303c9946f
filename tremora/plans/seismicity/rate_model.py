"""A self-exciting (Hawkes) model of the catalog, fitted by expectation-maximization.

The event rate in a half-degree cell is its background rate times the year's coverage factor, which
accounts for network growth, plus a contribution from every earlier event in the region::

    spatial[distance ring, magnitude class] * temporal[lag class, magnitude class]

The factors are step functions learned from the data, with no assumed Omori law, as in the
stochastic declustering of Marsan and Lengliné (2008). The last lag class is unbounded, and the
outermost ring extends ten to twenty degrees, the rupture length of the largest earthquakes. Time is
binned by minute; records in the same minute are mostly duplicates and do not trigger each other.

The model depends on an event's history only through the number of earlier events in each
combination of the three classes. Those counts are computed once from running totals, so event pairs
are never enumerated, and each iteration is one aggregation whose output is bounded by the grid.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.errors import ConvergenceError, EmptyInputError
from tremora.kernels import lags
from tremora.operators import history
from tremora.operators.joins import join_lookup
from tremora.sources.scratch import materialize
from tremora.sources.store import TableStore
from tremora.sources.tables import read_history, create_small_dataframe

log = logging.getLogger(__name__)

KERNEL_TABLE = "triggering_kernel"
PROBABILITIES_TABLE = "triggering_probabilities"

# Lower bounds of the magnitude classes (except the first) and of the lag classes (in minutes).
MAGNITUDE_STEPS = (4, 5, 6, 7, 8)
LAG_LIMITS = (0, 60, 6 * 60, 36 * 60, 7 * 1440, 30 * 1440, 180 * 1440)
# Ring 0 is an event's own cell. Each further ring extends to a box of 3 x 3 squares with these
# side lengths, in cells.
SQUARE_SIDES = (1, 4, 20)

_BOX_SIDES = (1, *(3 * side for side in SQUARE_SIDES))
_KERNEL_SHAPE = (len(_BOX_SIDES), len(MAGNITUDE_STEPS) + 1, len(LAG_LIMITS))
_ROWS, _COLUMNS = 360, 720
_AXES = ("north", "east")
_MINUTES_PER_YEAR = 525_960
_KERNEL_SCHEMA = """
    box_degrees double, min_magnitude double, min_lag_minutes int, max_lag_minutes int,
    rate_per_cell_year double
"""

# Counting is partitioned into 180-day periods and blocks of 40 x 40 cells. To limit skew, a region
# that has too many entries for one task (including its surroundings) uses 4 x 4 blocks instead.
# Those need the runs of 54 squares, bounded by the minutes in two periods at any event count.
ENTRIES_PER_BLOCK = 2_000_000
_PERIOD_MINUTES = LAG_LIMITS[-1]
_REGION_CELLS, _SMALL_BLOCK_CELLS = 40, 4


@dataclass(frozen=True)
class RateModel:
    """Fitted rates, in events per cell per minute.

    ``background`` is indexed by cell, ``coverage`` by year since the first event, and ``kernel``
    by ring, magnitude class and lag class.
    """

    background: np.ndarray
    coverage: np.ndarray
    kernel: np.ndarray

    def rates(self, bins: DataFrame) -> DataFrame:
        """Return ``background``, ``coverage`` and ``triggered`` per cell and minute of ``bins``."""
        rates = bins.select("cell", "minute", "year", "counts").mapInArrow(
            partial(lags.triggered_rates, kernel=self.kernel),
            "cell int, minute bigint, year bigint, triggered double",
        )
        for join_key, field in (("cell", "background"), ("year", "coverage")):
            # Safe to broadcast: these tables are bounded by the number of cells and years.
            values = getattr(self, field)
            nonzero = np.flatnonzero(values)
            lookup = bins.sparkSession.createDataFrame(
                pa.table({join_key: nonzero, field: values[nonzero]})
            )
            rates = rates.join(F.broadcast(lookup), join_key, "left").fillna(
                0.0, [field]
            )
        return rates.drop("year")

    def kernel_table(self, spark: SparkSession) -> DataFrame:
        """Return one event's contribution to a cell's yearly rate, by ring, magnitude and lag."""
        min_magnitudes = (None, *MAGNITUDE_STEPS)
        max_lags = (*LAG_LIMITS[1:], None)
        rows = (
            (
                _BOX_SIDES[ring] / 2,
                min_magnitudes[magnitude_class],
                LAG_LIMITS[lag],
                max_lags[lag],
                rate,
            )
            for (ring, magnitude_class, lag), rate in np.ndenumerate(
                self.kernel * _MINUTES_PER_YEAR
            )
        )
        return create_small_dataframe(spark, rows, _KERNEL_SCHEMA).coalesce(1)


def bin_events(timed: DataFrame) -> DataFrame:
    """Assign each record to a ``cell``, ``minute`` and magnitude ``class``."""
    grid_row = f"least(floor(2 * (latitude + 90)), {_ROWS - 1})"
    grid_col = f"floor(2 * (longitude + 180)) % {_COLUMNS}"
    return timed.selectExpr(
        "record_no",
        f"int({grid_row} * {_COLUMNS} + {grid_col}) AS cell",
        "floor(t / 60) AS minute",
        " + ".join(f"int(magnitude >= {threshold})" for threshold in MAGNITUDE_STEPS)
        + " AS class",
    )


def count_predecessors(events: DataFrame) -> DataFrame:
    """Return the number of ``events`` and the predecessor ``counts`` per occupied cell and minute.

    The counts are packed floats, indexed by box, magnitude class and lag class.
    """
    runs = materialize(
        reduce(
            DataFrame.union, (_build_count_runs(events, side) for side in SQUARE_SIDES)
        )
    )
    recent = _replicate_to_regions(
        runs.withColumns({"until": F.col("period") + 1, "is_past": F.lit(False)})
    )
    region_runs = recent.drop("length").unionByName(
        _replicate_to_regions(_cumulative_history(runs))
    )
    near_block = (
        f"{a} - side < block_{a} + width AND {a} + 2 * side > block_{a}" for a in _AXES
    )
    inside_block = " AND ".join(
        f"{a} >= block_{a} AND {a} < block_{a} + width" for a in _AXES
    )
    block_runs = (
        join_lookup(region_runs, materialize(_occupied_blocks(recent)), ["region"])
        .filter(f"block_period BETWEEN period AND until AND {' AND '.join(near_block)}")
        .selectExpr(
            "block",
            "side",
            "square",
            "tinyint(if(is_past, 2, block_period - period)) AS age",
            f"side = 1 AND NOT is_past AND block_period = period AND {inside_block} AS is_own",
            "entries",
        )
    )
    count_partition = partial(
        lags.count_by_lag,
        grid=(_ROWS, _COLUMNS),
        sides=SQUARE_SIDES,
        classes=_KERNEL_SHAPE[1],
        lag_limits=LAG_LIMITS,
    )
    # Packed runs are small but expensive to process, so AQE would coalesce them into too few tasks.
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = block_runs.repartition(num_partitions, "block").sortWithinPartitions(
        "block"
    )
    return blocks.mapInArrow(
        count_partition, "cell int, minute bigint, events bigint, counts binary"
    )


def fit_rate_model(
    events: DataFrame, max_iterations: int = 200, tolerance: float = 1e-3
) -> tuple[RateModel, DataFrame]:
    """Fit the model to :func:`bin_events` output and return it with its rates per occupied bin.

    The fit converges once an iteration improves the per-event log-likelihood by less than
    ``tolerance``. Raises :class:`ConvergenceError` if that takes more than ``max_iterations``.
    """
    first_minute, last_minute = events.agg(F.min("minute"), F.max("minute")).collect()[
        0
    ]
    if first_minute is None:
        raise EmptyInputError("nothing to fit: no record has a valid time and position")
    duration = last_minute - first_minute + 1
    num_years = max(1, round(duration / _MINUTES_PER_YEAR))
    year_index = F.expr(f"(minute - {first_minute}) * {num_years} div {duration}")
    bins = materialize(
        count_predecessors(events).withColumn("year", year_index), compression="zstd"
    )
    exposure = _compute_exposure(events, last_minute)
    cell_counts = _to_dense_vector(events.groupBy("cell").count(), _ROWS * _COLUMNS)

    # Initialize with half of the events as background and the rest spread over the kernel terms.
    initial_triggered = (exposure > 0) * cell_counts.sum() / 2 / exposure.size
    model = RateModel(
        cell_counts / 2 / duration,
        np.ones(num_years),
        _fit_separable_kernel(initial_triggered, exposure),
    )
    prev_log_likelihood = -np.inf
    for iteration in range(max_iterations):
        by_cell, by_year, triggered, log_rates = _expected_origins(model, bins)
        expected = model.background.sum() * duration + (model.kernel * exposure).sum()
        log_likelihood = (log_rates[0] - expected) / cell_counts.sum()
        log.info(
            "Iteration %d: log-likelihood %.5f per event", iteration, log_likelihood
        )
        kernel = _fit_separable_kernel(triggered.reshape(_KERNEL_SHAPE), exposure)
        model = RateModel(by_cell / duration, by_year / by_year.mean(), kernel)
        if log_likelihood - prev_log_likelihood < tolerance:
            return model, model.rates(bins)
        prev_log_likelihood = log_likelihood
    raise ConvergenceError(
        f"the rate model has not converged in {max_iterations} iterations"
    )


def store_triggering(timed: DataFrame, store: TableStore) -> DataFrame:
    """Fit the model, then write its kernel and each record's rates and triggering probability.

    Returns the per-record table, read back from the store.
    """
    events = materialize(bin_events(timed))
    model, rates = fit_rate_model(events)
    probabilities = join_lookup(
        events, materialize(rates), ["cell", "minute"]
    ).selectExpr(
        "record_no",
        f"int(cell div {_COLUMNS}) - {_ROWS // 2} AS grid_row",
        f"cell % {_COLUMNS} - {_COLUMNS // 2} AS grid_col",
        f"background * {_MINUTES_PER_YEAR} AS background_per_year",
        "coverage",
        f"triggered * {_MINUTES_PER_YEAR} AS triggered_per_year",
        "triggered / (background * coverage + triggered) AS triggered_probability",
    )
    tables = {
        KERNEL_TABLE: model.kernel_table(store.spark),
        PROBABILITIES_TABLE: probabilities,
    }
    return store.overwrite_all(tables)[PROBABILITIES_TABLE]


def aftershock_rate_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate background rates and the probability that each event was triggered by another."""
    timed = history.timed_quakes(read_history(spark, data_dir))
    return store_triggering(timed, TableStore.temporary(spark))


def _square_id_sql(side: int) -> str:
    """Return SQL for the ID of the ``side``-wide square containing ``cell``, numbered like cells."""
    return (
        f"int(cell div {_COLUMNS * side} * {_COLUMNS} + cell % {_COLUMNS} div {side})"
    )


def _build_count_runs(events: DataFrame, side: int) -> DataFrame:
    """Build ``entries`` per ``square`` and ``period``: one packed count per minute and class."""
    packed_sql = (
        f"shiftleft(count, {lags.COUNT_SHIFT}) + shiftleft(class, {lags.CLASS_SHIFT})"
    )
    return (
        events.groupBy(F.expr(_square_id_sql(side)).alias("square"), "minute", "class")
        .count()
        .groupBy("square", F.expr(f"floor(minute / {_PERIOD_MINUTES}) AS period"))
        .agg(
            F.expr(
                f"sort_array(collect_list({packed_sql} + pmod(minute, {_PERIOD_MINUTES}))) AS entries"
            )
        )
        .withColumns({"side": F.lit(side), "length": F.size("entries")})
    )


def _cumulative_history(runs: DataFrame) -> DataFrame:
    """Return each square's running totals as ``entries``, valid from ``period`` to ``until``.

    A block needs per-minute counts for its own and the previous period, but only totals before that.
    """
    square_window = Window.partitionBy("side", "square").orderBy("period")
    entry_class = f"shiftright(entry % {2**lags.COUNT_SHIFT}, {lags.CLASS_SHIFT})"
    class_sums, entries = {}, []
    for n in range(_KERNEL_SHAPE[1]):
        count_sql = f"if({entry_class} = {n}, shiftright(entry, {lags.COUNT_SHIFT}), 0)"
        class_sums[f"class_{n}"] = F.expr(
            f"aggregate(entries, 0L, (total, entry) -> total + {count_sql})"
        )
        running_total = F.sum(f"class_{n}").over(square_window)
        entries.append(
            F.shiftleft(running_total, lags.COUNT_SHIFT) + (n << lags.CLASS_SHIFT)
        )
    return runs.withColumns(class_sums).select(
        "side",
        "square",
        F.filter(F.array(*entries), lambda entry: entry >= 2**lags.COUNT_SHIFT).alias(
            "entries"
        ),
        F.coalesce(F.lead("period").over(square_window) + 1, F.lit(2**62)).alias(
            "until"
        ),
        (F.col("period") + 2).alias("period"),
        F.lit(True).alias("is_past"),
    )


def _replicate_to_regions(runs: DataFrame) -> DataFrame:
    """Replicate each run to every ``region`` that contains or is adjacent to its square.

    ``north`` and ``east`` are the offsets, in cells, from the region's corner to the square's.
    """
    corners = (f"square div {_COLUMNS} * side", f"square % {_COLUMNS} * side")
    for axis, corner in zip(_AXES, corners):
        bounds = (
            f"floor(({corner} {offset}) / {_REGION_CELLS})"
            for offset in ("- side", "+ side")
        )
        runs = runs.selectExpr(
            "*", f"explode(sequence({', '.join(bounds)})) AS region_{axis}"
        )
        runs = runs.selectExpr(
            "*", f"{corner} - region_{axis} * {_REGION_CELLS} AS {axis}"
        )
    region = F.expr(
        f"region_north * {_COLUMNS} + pmod(region_east, {_COLUMNS // _REGION_CELLS})"
    )
    return runs.withColumn("region", region).drop("region_north", "region_east")


def _occupied_blocks(recent: DataFrame) -> DataFrame:
    """Return the blocks that contain events. A ``block`` ID encodes its period and first cell."""
    region_loads = (
        recent.selectExpr("region", "explode(array(period, until)) AS period", "length")
        .groupBy("region", "period")
        .agg(F.expr(f"sum(length) > {ENTRIES_PER_BLOCK} AS is_crowded"))
    )
    corners = (f"{a} - {a} % {_SMALL_BLOCK_CELLS} AS {a}" for a in _AXES)
    first_cell = f"region * {_REGION_CELLS} + block_north * {_COLUMNS} + block_east"
    return (
        recent.filter(
            " AND ".join(f"{a} >= 0 AND {a} < {_REGION_CELLS}" for a in _AXES)
        )
        .filter("side = 1")
        .selectExpr("region", "period", *corners)
        .join(region_loads, ["region", "period"])
        .selectExpr(
            "region",
            "period AS block_period",
            f"if(is_crowded, {_SMALL_BLOCK_CELLS}, {_REGION_CELLS}) AS width",
            *(f"if(is_crowded, {a}, 0) AS block_{a}" for a in _AXES),
        )
        .distinct()
        .withColumn(
            "block", F.expr(f"block_period * {_ROWS * _COLUMNS} + {first_cell}")
        )
    )


def _compute_exposure(events: DataFrame, last_minute: int) -> np.ndarray:
    """Return each kernel term's exposure, in cell-minutes, up to the end of the catalog."""
    tail_sums = (
        f"sum(double(greatest({last_minute} - minute - {lag}, 0)))"
        for lag in LAG_LIMITS
    )
    minutes = np.zeros(_KERNEL_SHAPE[1:])
    for magnitude_class, *by_lag in (
        events.groupBy("class").agg(*map(F.expr, tail_sums)).collect()
    ):
        minutes[magnitude_class] = -np.diff(by_lag, append=0)
    return np.diff(np.square(_BOX_SIDES), prepend=0)[:, None, None] * minutes


def _expected_origins(model: RateModel, bins: DataFrame) -> list[np.ndarray]:
    """Run the E-step, :func:`tremora.kernels.lags.expected_origins`, and return its four parts."""
    e_step = partial(lags.expected_origins, **vars(model))
    partial_sums = bins.mapInArrow(e_step, "slot bigint, value double")
    offsets = np.cumsum([model.background.size, model.coverage.size, model.kernel.size])
    return np.split(
        _to_dense_vector(partial_sums.groupBy("slot").sum("value"), offsets[-1] + 1),
        offsets,
    )


def _to_dense_vector(entries: DataFrame, size: int) -> np.ndarray:
    indices, values = entries.toArrow().columns
    return np.bincount(indices.to_numpy(), values.to_numpy(), size)


def _fit_separable_kernel(triggered: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Fit the maximum-likelihood space-time separable kernel by iterative proportional fitting."""
    kernel = np.ones(_KERNEL_SHAPE)
    for axis in (2, 0) * 10:
        expected = (kernel * exposure).sum(axis, keepdims=True)
        kernel = kernel * _safe_divide(triggered.sum(axis, keepdims=True), expected)
    return kernel


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
