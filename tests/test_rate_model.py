"""Test the self-exciting rate model against brute-force counts and labeled synthetic events."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from tests import catalogs
from tremora.errors import ConvergenceError, EmptyInputError
from tremora.plans.seismicity import rate_model
from tremora.plans.seismicity.rate_model import LAG_LIMITS, SQUARE_SIDES
from tremora.sources.tables import create_small_dataframe

TIMED_EVENTS_SCHEMA = (
    "record_no bigint, latitude double, longitude double, t bigint, magnitude double"
)


def test_counts_predecessors_across_blocks_and_antimeridian(spark):
    rng = Random(0)
    start_minutes = [rng.randrange(-900_000, 900_000) for _ in range(8)]
    rows = [
        (
            n,
            rng.choice([-90, -89.4, -0.6, -0.1, 0, 0.7, 3, 12, 89.4, 90]),
            rng.choice([-180, -179.4, -0.1, 0, 179.4, 179.9, 180]),
            60
            * (
                rng.choice([0, *start_minutes])
                + rng.choice(LAG_LIMITS)
                + rng.randint(-1, 1)
            ),
            rng.uniform(3, 9),
        )
        for n in range(900)
    ]
    binned_df = rate_model.bin_events(
        create_small_dataframe(spark, rows + rows[:1] * 450, TIMED_EVENTS_SCHEMA)
    )
    events = binned_df.toPandas()
    actual = rate_model.count_predecessors(binned_df).collect()

    assert sum(row.events for row in actual) == len(events)
    for row in actual:
        lag_class = np.searchsorted(LAG_LIMITS, row.minute - events.minute) - 1
        expected = np.zeros((4, 6, len(LAG_LIMITS)))
        for box, (side, radius) in enumerate(
            [(1, 0), *((side, 1) for side in SQUARE_SIDES)]
        ):
            row_offset = events.cell // 720 // side - row.cell // 720 // side
            col_offset = (events.cell % 720 // side - row.cell % 720 // side + 1) % (
                720 // side
            ) - 1
            in_range = (np.maximum(row_offset.abs(), col_offset.abs()) <= radius) & (
                lag_class >= 0
            )
            np.add.at(
                expected[box], (events["class"][in_range], lag_class[in_range]), 1
            )
        assert np.array_equal(np.frombuffer(row.counts, "f4"), expected.ravel())


def test_counts_are_not_shuffled_and_match_when_dense_regions_are_split(
    spark, monkeypatch, capsys
):
    events_df = spark.range(3000, numPartitions=2).selectExpr(
        "id AS record_no",
        "if(id % 3 = 0, 40, 6) * (rand(1) - 0.5) + 10 AS latitude",
        "pmod(if(id % 3 = 0, 60, 6) * (rand(20) - 0.5), 360) - 180 AS longitude",
        "bigint(8e7 * (rand(300) - 0.5)) AS t",
        "3 + 6 * rand(4000) AS magnitude",
    )
    unsplit_df = rate_model.count_predecessors(rate_model.bin_events(events_df))
    unsplit_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and plan.index("MapInArrow") < plan.index(
        "Exchange"
    )
    monkeypatch.setattr(rate_model, "ENTRIES_PER_BLOCK", 900)
    split_df = rate_model.count_predecessors(rate_model.bin_events(events_df))
    assert sorted(split_df.collect()) == sorted(unsplit_df.collect())


def test_fit_distinguishes_aftershocks_from_background_events(spark, tmp_path):
    rng, events = Random(1), []
    for latitude, annual_rate in [(10.2, 10), (-30.2, 40)]:
        for _ in range(10 * annual_rate):
            origin_time = datetime(2000, 1, 1) + timedelta(days=rng.uniform(0, 3652))
            is_strong = rng.random() < 0.1
            events.append((origin_time, latitude, 6.5 if is_strong else 3.0, False))
            for _ in range(10 * is_strong):
                delay = timedelta(minutes=10 ** rng.uniform(0.5, 3.3))
                events.append((origin_time + delay, latitude, 3.0, True))
    records = [
        catalogs.record(
            n, date=f"{ts:%d/%m/%Y}", time=f"{ts:%X}", latitude=lat, magnitude=mag
        )
        for n, (ts, lat, mag, _) in enumerate(events)
    ]
    invalid_records = [catalogs.record(-1, time=None), catalogs.record(-2, latitude=95)]
    data_dir = catalogs.write_tables(tmp_path, quake_history=records + invalid_records)

    actual = (
        rate_model.aftershock_rate_model_fit(spark, data_dir)
        .orderBy("record_no")
        .toPandas()
    )
    is_aftershock = np.array([event[-1] for event in events])
    assert list(actual.record_no) == list(range(len(events)))
    assert ((actual.triggered_probability > 0.5) == is_aftershock).mean() > 0.95
    background_rates = actual.groupby("grid_row").background_per_year.first().to_dict()
    assert background_rates == pytest.approx({20: 10, -61: 40}, rel=0.25)


def test_fit_recovers_late_and_distant_aftershocks_of_great_earthquakes(spark, store):
    rng, day_secs = Random(2), 86_400
    background_events = [
        (-40.2, 100.2, rng.randrange(3652 * day_secs), 3.0) for _ in range(300)
    ]
    mainshocks = [
        (1.0, -159.0 + 40 * n, (200 + 600 * n) * day_secs, 8.5) for n in range(5)
    ]
    aftershocks = [
        (lat + rng.uniform(1.5, 2.9), lon + rng.uniform(-2.9, 2.9), t + delay, 3.0)
        for lat, lon, t, _ in mainshocks
        for delay in rng.sample(range(35 * day_secs, 170 * day_secs), 60)
    ]
    rows = [
        (n, *event)
        for n, event in enumerate([*background_events, *mainshocks, *aftershocks])
    ]
    events_df = create_small_dataframe(spark, rows, TIMED_EVENTS_SCHEMA)
    probabilities = (
        rate_model.store_triggering(events_df, store).orderBy("record_no").toPandas()
    )
    assert (probabilities.triggered_probability[:305] < 0.5).all()
    assert probabilities.triggered_probability[305:].mean() > 0.9
    m8_kernel_df = store.read(rate_model.KERNEL_TABLE).where(
        "min_magnitude = 8 AND rate_per_cell_year > 0.01"
    )
    ((*kernel_term, rate),) = m8_kernel_df.collect()
    assert kernel_term == [6, 8, 30 * 1440, 180 * 1440]
    # In a cluster this dense, the fit may attribute part of the rate to secondary triggering.
    assert 0.4 < rate / (60 / 135 * 365 / 150) < 1.1
    with pytest.raises(ConvergenceError):
        rate_model.fit_rate_model(rate_model.bin_events(events_df), max_iterations=1)


def test_fit_raises_on_empty_catalog(spark, empty_dir):
    with pytest.raises(EmptyInputError):
        rate_model.aftershock_rate_model_fit(spark, empty_dir)
