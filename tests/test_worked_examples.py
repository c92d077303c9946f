"""Test reports on small synthetic datasets against hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from tests import catalogs
from tests.catalogs import record, report
from tremora.reports import reports


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a report and collects sorted rows with UTC timestamp strings."""

    def run_report(name, history=(), feed=()):
        data_dir = catalogs.write_tables(
            tmp_path, quake_history=history, quake_feed=feed
        )
        df = reports()[name](spark, data_dir)
        casts = {
            c: df[c].cast("string") for c, dtype in df.dtypes if dtype == "timestamp"
        }
        return [
            tuple(row) for row in df.withColumns(casts).orderBy(*df.columns).collect()
        ]

    return run_report


def make_numbered_records(*overrides):
    return [record(n, **fields) for n, fields in enumerate(overrides, start=1)]


def test_origin_time_recovery(run):
    history = make_numbered_records(
        {"date": " 2/1/1965 ", "time": " 07:05:00"},
        {"date": "03/03/1965", "time": "7:05:00"},
        {"date": "12/25/1999"},
        {"date": "1975-04-19T07:12:30.250Z", "time": None},
        {"date": "02/01/65"},
        {"date": "29/02/1900"},
    )
    assert run("origin_time_recovery", history) == [
        (1, "day_first", date(1965, 1, 2), "1965-01-02 07:05:00", True),
        (2, "day_first", date(1965, 3, 3), None, False),
        (3, "month_first", date(1999, 12, 25), "1999-12-25 12:00:00", False),
        (4, "iso", date(1975, 4, 19), "1975-04-19 07:12:30.25", False),
        (5, "none", None, None, False),
        (6, "none", None, None, False),
    ]


def test_column_profile(run):
    depths = [" 1e1", "10", "10", "-3", "NaN", "0x1p3", "東京東京東京", "", None]
    profile = run(
        "column_quality_profile",
        make_numbered_records(*({"depth": depth} for depth in depths)),
    )
    assert len(profile) == 19 + 15
    assert ("quake_history", "depth", 9, 2, 6, 6, 4, -3, 10) in profile
    assert ("quake_history", "depth_error", 9, 9, 0, None, 0, None, None) in profile
    assert ("quake_feed", "mag", 0, 0, 0, None, 0, None, None) in profile


def test_catalog_changes(run):
    same_day = datetime(1965, 1, 2, 23, 59)
    history = make_numbered_records(
        {"id": "A", "magnitude": 4}, *({"id": event_id} for event_id in "ABCD")
    )
    feed = [
        report(1, id="a", time=same_day),
        report(2, id="b", time=same_day + timedelta(minutes=1)),
        report(3, id="c", status=" Deleted ", mag=None),
        report(4, id="c", updated="soon"),
        report(5, id="d", depth="Infinity", mag=6),
        report(6, id="a ", mag=3),
        report(7, id=""),
    ]
    assert run("catalog_change_report", history, feed) == [
        ("a", "unchanged", 2, 1, 5, 5),
        ("a ", "new", None, 6, None, 3),
        ("b", "revised", 3, 2, 5, 5),
        ("c", "withdrawn", 4, 3, 5, None),
        ("d", "unusable", 5, 5, 5, 6),
    ]


def test_monthly_point_in_time_totals(run):
    january = datetime(2024, 1, 31, 23, 59)
    march = datetime(2024, 3, 1)
    feed = [
        report(1, january, id="a", mag=7),
        report(2, january, id="b", mag=3),
        report(3, march, id="A", status="deleted"),
        report(4, march, id="b", mag=9, updated=datetime(2024, 1, 1)),
        report(5, march, id="c", mag="NaN"),
        report(6, datetime(2024, 4, 2), id=None),
    ]
    assert run("catalog_as_known_monthly", feed=feed) == [
        (date(2024, 1, 1), 2, 0, 5, 7),
        (date(2024, 2, 1), 2, 0, 5, 7),
        (date(2024, 3, 1), 2, 1, 3, 3),
        (date(2024, 4, 1), 2, 1, 3, 3),
    ]


def test_revisions_by_network(run):
    origin = datetime(2024, 1, 1)

    def make_report(delay_seconds, report_no, **overrides):
        return report(
            report_no,
            time=origin,
            updated=origin + timedelta(0, delay_seconds),
            **overrides,
        )

    feed = [
        make_report(10.5, 1, id="a", mag=4),
        make_report(99, 2, id="A", mag=5, net="bb"),
        *[make_report(-2, 3, id="b", net="AA")] * 3,
        make_report(7, 4, id="c", net=""),
        make_report(8, 5, id="c", mag=None),
    ]
    assert run("network_revision_summary", feed=feed) == [
        ("aa", 2, 1, 0.5, 4.25),
        ("unknown", 1, 0, 0, 7),
    ]


def test_frequency_by_period_and_type(run):
    history = make_numbered_records(
        {"date": "31/12/0999", "magnitude": 4},
        {"date": "01/01/1000", "magnitude": 6, "type": " EARTHQUAKE "},
        {"date": "02/01/1000", "magnitude": 2, "type": "All"},
    )
    earlier = [("ALL", 1, 4, 4), ("earthquake", 1, 4, 4)]
    later = [("ALL", 2, 4, 6), ("all", 1, 2, 2), ("earthquake", 1, 6, 6)]
    expected = {
        ("all", "all"): [("ALL", 3, 4, 6), ("all", 1, 2, 2), ("earthquake", 2, 5, 6)],
        ("decade", "0990"): earlier,
        ("decade", "1000"): later,
        ("month", "0999-12"): earlier,
        ("month", "1000-01"): later,
        ("year", "0999"): earlier,
        ("year", "1000"): later,
    }
    expected_rows = [
        (*period, *row) for period, by_type in expected.items() for row in by_type
    ]
    assert run("frequency_rollup", history) == expected_rows


def test_smoothed_trend(run):
    events = [(2000, 7), (2000, 5), (2001, 3), (2007, 4)]
    history = make_numbered_records(
        *({"date": f"01/01/{year}", "magnitude": mag} for year, mag in events)
    )
    assert run("yearly_trend_smoothed", history) == [
        (2000, 2, None, 6, 6, 7),
        (2001, 1, -1, 3, 5, 7),
        (2002, 0, -1, None, 5, 7),
        (2003, 0, 0, None, 5, 7),
        (2004, 0, 0, None, 5, 7),
        (2005, 0, 0, None, 3, 7),
        (2006, 0, 0, None, None, 7),
        (2007, 1, 1, 4, 4, 7),
    ]


def test_anomalous_months(run):
    counts = {"01/2000": 20, "01/2001": 5, "02/2001": 5, "06/2003": 4}
    months = [month for month, count in counts.items() for _ in range(count)]
    history = make_numbered_records(
        *({"date": f"15/{month}", "latitude": -0.5} for month in months)
    )
    assert run("monthly_rate_anomalies", history) == [
        (-1, 20, date(2000, 1, 1), 20, 0, 5),
        (-1, 20, date(2001, 2, 1), 5, 5, 5),
    ]


def test_completeness_and_b_value(run):
    history = make_numbered_records(
        *({"magnitude": m} for m in (3, 3.96, 4.04, 5, 5)), {"source": ""}
    )
    assert run("magnitude_completeness_b_value", history) == [
        ("AA", 1960, 5, 4, 4, approx(math.log10(math.e) / 0.55)),
        ("UNKNOWN", 1960, 1, 5, 1, approx(math.log10(math.e) / 0.05)),
    ]


def test_hotspots(run):
    dense_points = [(0.05, 179.95), (0.15, 180), (0.35, -179.95)] * 4
    points = [*dense_points, *((latitude, 0.05) for latitude in range(6))]
    history = make_numbered_records(
        *({"latitude": lat, "longitude": lon} for lat, lon in points)
    )
    assert run("hotspot_regions", history) == [
        (0, 1799, 4, 0, 1799, 2, 8),
        (1, -1800, 4, 0, 1799, 2, 8),
        (3, -1800, 4, 3, -1800, 1, 4),
    ]


def test_feature_drift(run):
    history = make_numbered_records(*({"depth": depth} for depth in (10, 10, 10, 50)))
    feed = [
        report(1, depth=10, latitude=11),
        report(2, depth=70, latitude=13),
        report(3, time=""),
    ]
    assert run("feature_drift", history, feed) == [
        ("depth", 4, 2, 20, 40, 0.5),
        ("latitude", 4, 2, 10, 12, 1),
        ("longitude", 4, 2, 20, 20, 0),
        ("magnitude", 4, 2, 5, 5, 0),
    ]


SEQUENCE = make_numbered_records(
    {"id": "MAIN", "magnitude": 7.2},
    {"id": "main", "magnitude": 7},
    {"date": "08/01/1965", "magnitude": 6},
    {"date": "14/01/1965", "magnitude": 4},
    {"id": "LONE", "date": "01/01/1970", "magnitude": 5.2},
    {"id": "LONE", "date": "01/01/1970", "magnitude": 5.1},
    {"source": "BB", "date": "01/01/1970", "time": "12:00:16", "latitude": 10.1},
)


def test_aftershocks_exclude_revisions_and_duplicate_reports(run):
    assert run("aftershock_sequence_summary", SEQUENCE) == [
        (2, "1965-01-02 12:00:00", 7, 2, 2, 12, 1)
    ]


def test_declustered_yearly_frequency(run):
    assert run("declustered_yearly_frequency", SEQUENCE) == [
        (1965, 3, 1, 7, 7),
        (1970, 2, 1, 5.1, 5.1),
    ]


def test_exceedance_rates_include_years_without_events(run):
    events = [(1996, 5), (1996, 6), (2003, 5), (2011, 5)]
    history = make_numbered_records(
        *({"date": f"01/01/{year}", "magnitude": mag} for year, mag in events)
    )
    assert run("magnitude_exceedance_rates", history) == [
        (1990, 5, 1, 2, 0.5),
        (1990, 6, 1, 1, 0.25),
        (2000, 5, 1, 1, 0.1),
        (2010, 5, 1, 1, 0.5),
    ]


def test_default_depth_share(run):
    history = make_numbered_records(
        *({"depth": depth} for depth in ("10.0", 33, 7, 50))
    )
    assert run("default_depth_share", history) == [("AA", 1960, 4, 0.5, 25, 28.5)]


def test_network_gaps_include_ongoing_gap(run):
    arrivals = [
        ("aa", 0),
        ("aa", 1),
        ("aa", 4),
        ("aa", 10),
        ("bb", 0),
        ("bb", 2),
        ("cc", 7),
    ]
    feed = [
        report(n, datetime(2024, 3, 1, hour), net=net)
        for n, (net, hour) in enumerate(arrivals)
    ]
    assert run("network_silence_gaps", feed=feed) == [
        ("aa", 4, 3, 6, "2024-03-01 10:00:00", "2024-03-01 10:00:00", 0),
        ("bb", 2, 2, 8, None, "2024-03-01 02:00:00", 8),
        ("cc", 1, None, 3, None, "2024-03-01 07:00:00", 3),
    ]


def test_place_names(run):
    feed = [
        report(1, place="12 km NNE of Añasco, Puerto Rico; felt, widely", mag=4),
        report(2, place=" 007 km S of AÑASCO , puerto rico ", mag=6),
        report(3, place="3 km NNEE of A, B, Puerto Rico", mag="NaN"),
        report(4, place="5 km W of КАМЧАТКА"),
        report(5, place=None),
        report(6, place="Nowhere", id="gone"),
        report(7, place="Nowhere", id="GONE", status="deleted"),
    ]
    assert run("place_name_activity", feed=feed) == [
        ("puerto rico", "3 km nnee of a, b", 1, None, None, None),
        ("puerto rico", "ALL", 3, 5, 6, 7),
        ("puerto rico", "añasco", 2, 5, 6, 7),
        ("unknown", "ALL", 1, 5, 5, None),
        ("unknown", "unknown", 1, 5, 5, None),
        ("камчатка", "ALL", 1, 5, 5, 5),
        ("камчатка", "unknown", 1, 5, 5, 5),
    ]


def test_scale_conversion(run):
    def make_measurement(day, mag, scale, overrides):
        return {
            "date": f"0{day}/01/2000",
            "magnitude": mag,
            "magnitude_type": scale,
        } | overrides

    # Twelve pairs at the corners of a rectangle along the line MW = MB + 1.
    corners = list(enumerate([(3, 5), (4, 4), (6, 8), (7, 7)], start=1))
    history = make_numbered_records(
        make_measurement(9, 2, "MB", {}),
        make_measurement(1, 2, "ML", {}),
        make_measurement(1, 2, "MS", {"source": "bb"}),
        *(
            make_measurement(day, mw, "Mww", {"source": "BB"})
            for day, (_, mw) in corners
        ),
        *(make_measurement(day, mb, "mb ", {}) for day, (mb, _) in corners * 3),
    )
    assert run("magnitude_scale_conversion", history)[:4] == [
        (1, "MB", 2, 12, approx(3)),
        (2, "ML", 2, 1, None),
        (3, "MS", 2, 0, None),
        (4, "MWW", 5, 0, 5),
    ]
