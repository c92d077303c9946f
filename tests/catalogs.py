"""Small test catalogs. All events, networks and malformed values are synthetic."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremora.sources import tables

SCHEMAS = {
    "quake_history": tables.HISTORY_SCHEMA,
    "quake_feed": tables.FEED_SCHEMA,
    "download_lines": tables.DOWNLOAD_LINES_SCHEMA,
    "seismic_zones": tables.ZONES_SCHEMA,
    "map_views": tables.MAP_VIEWS_SCHEMA,
}
NOISE = 0.2

_DIRTY_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "6,0",
    "12 km",
    "NaN",
    "Infinity",
    "-inf",
    " 5.5 ",
    "1e0",
    "7d",
]
_DIRTY_COORDINATES = [
    *_DIRTY_NUMBERS,
    "0",
    "-0.0",
    "90",
    "-90",
    "95.5",
    "180",
    "-180",
    "200",
]
_DIRTY_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-02-30T00:00:00.000Z",
    "2024-03-09T17:05:33Z",
]
_DIRTY_NAMES = [None, "", " ", "aa", "AA ", "Ñu"]
_DIRTY_DATES = [
    "2/1/1965",
    "31/02/1965",
    "12/25/1999",
    "02/01/65",
    " 02/01/1965",
    "29/02/1900",
]
_DIRTY_POSITION_VALUES = {
    "latitude": _DIRTY_COORDINATES,
    "longitude": _DIRTY_COORDINATES,
    "depth": _DIRTY_NUMBERS,
}
_DIRTY_HISTORY_VALUES = {
    **_DIRTY_POSITION_VALUES,
    "date": [None, "", "1975-02-23T02:58:41.250Z", *_DIRTY_DATES],
    "time": [None, "", "24:00:00", "7:05:00", " 07:05:00", "23:59:60"],
    "magnitude": [None, "", "M4.2", " 5.5 ", "45e-1"],
    "status": [None, "Automatic", " REVIEWED "],
    **dict.fromkeys(["id", "type", "magnitude_type", "source"], _DIRTY_NAMES),
}
_DIRTY_FEED_VALUES = {
    **_DIRTY_POSITION_VALUES,
    "mag": _DIRTY_NUMBERS,
    "time": _DIRTY_TIMESTAMPS,
    "updated": _DIRTY_TIMESTAMPS,
    "id": _DIRTY_NAMES,
    "net": _DIRTY_NAMES,
}
# Near the poles, on the antimeridian, on the equator, and at a typical location.
_CLUSTER_CENTERS = [
    (89.8, 10.0),
    (-89.9, -120.0),
    (-17.0, 180.0),
    (0.0, 0.0),
    (27.5, 12.5),
]


def record(record_no: int, **changes: object) -> dict:
    """Build a historical record from valid defaults, overridden by ``changes``."""
    defaults = {
        "date": "02/01/1965",
        "time": "12:00:00",
        "latitude": 10,
        "longitude": 20,
        "type": "Earthquake",
        "depth": 33,
        "magnitude": 5.0,
        "magnitude_type": "MW",
        "id": f"EV{record_no}",
        "source": "AA",
        "status": "Reviewed",
    }
    return {"record_no": record_no, **_stringify_values(defaults | changes)}


def report(
    report_no: int, fetched_at: datetime = datetime(2024, 3, 1), **changes: object
) -> dict:
    """Build a feed report from valid defaults, overridden by ``changes``."""
    defaults = {
        "time": fetched_at - timedelta(minutes=10),
        "updated": fetched_at,
        "latitude": 10,
        "longitude": 20,
        "depth": 33,
        "mag": 5.0,
        "net": "aa",
        "id": f"new{report_no}",
        "place": '3 km N of "Añasco", 東京',
        "status": "reviewed",
    }
    return {
        "report_no": report_no,
        "fetched_at": fetched_at,
        **_stringify_values(defaults | changes),
    }


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_history_df(spark: SparkSession, *records: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table("quake_history", records), tables.HISTORY_SCHEMA
    )


def make_feed_df(spark: SparkSession, *reports: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table("quake_feed", reports), tables.FEED_SCHEMA
    )


def write_tables(data_dir: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def make_edge_case_history() -> list[dict]:
    """Build event bursts around three year boundaries. A third of the rows duplicate one record."""
    rng, records = Random(1), []
    for n in range(500):
        origin_time = datetime(
            rng.choice([1970, 2000, 2023]), 1, 1
        ) + _random_time_offset(rng)
        valid_record = record(
            3 * n,
            date=f"{origin_time:%d/%m/%Y}",
            time=f"{origin_time:%H:%M:%S}",
            **_random_position(rng),
            magnitude=rng.randrange(30, 76) / 10,
            id=rng.choice(["EV", "ev"]) + str(rng.randrange(1500)),
            source=rng.choice(["AA", "aa", "BB", "CC"]),
            type=rng.choice(["Earthquake", "earthquake ", "Explosion"]),
        )
        records.append(
            _inject_dirty_value(valid_record, _DIRTY_HISTORY_VALUES, rng, 0.3)
        )
    records += [
        record(2001, date="01/06/1982", magnitude="NaN"),
        record(2002, date="02/06/1982"),
        record(2003, date="01/06/1961", magnitude=None),
        record(2004, date="29/02/1904", magnitude="Infinity"),
        record(2005, date="01/11/1755", source="DD"),
        record(2006, latitude=90, longitude=180),
        record(2007, latitude=90, longitude=-33, source="BB"),
    ]
    duplicate_fields = {
        "date": "31/12/1999",
        "time": "23:59:58",
        "latitude": 27.5,
        "longitude": 12.5,
    }
    return records + [
        record(3 * n + 1, id="HOT", **duplicate_fields) for n in range(250)
    ]


def make_edge_case_feed() -> list[dict]:
    """Build updated, deleted, late and duplicate reports, a third of which share one hot key."""
    rng, reports = Random(2), []
    for n in range(360):
        origin_time = datetime(2024, rng.choice([1, 4]), 1) + _random_time_offset(rng)
        arrival_delay = timedelta(days=rng.choice([0, 0, 7, 7.001, 200]))
        valid_report = report(
            2 * n,
            fetched_at=origin_time + arrival_delay,
            time=origin_time,
            updated=datetime(2024, 5, rng.randint(1, 4)),
            **_random_position(rng),
            mag=rng.randrange(40, 66) / 10,
            net=rng.choice(["aa", "AA", "bb"]),
            id=(
                "hot"
                if n % 3 == 0
                else rng.choice(["ev", "Ev"]) + str(rng.randrange(150))
            ),
            status=rng.choice([None, "automatic", "reviewed", "reviewed", " Deleted "]),
        )
        reports.append(_inject_dirty_value(valid_report, _DIRTY_FEED_VALUES, rng, 0.3))
    reports += [
        report(1001, id="ev2002", time=datetime(1982, 6, 2, 23, 59, 59)),
        report(1003, id="ev2005", time=datetime(1969, 12, 31, 23, 59, 59, 500_000)),
    ]
    reports += rng.choices(reports, k=40)
    return rng.sample(reports, len(reports))


def make_edge_case_downloads() -> list[dict]:
    header = "time,latitude,longitude,depth,mag,place"
    body = [
        't1,1,2,3,4,"5 km S of ""Añasco"", 東京"',
        '"t2"," 1 ",2e0,-3,Infinity,""',
        "t3,1,2,3,4",
        "t4,1,2,3,4,here,surplus",
        "t5,1,2",
        ",1,2,3,4,no time",
        "t6,1,2,NaN,n/a,no numbers",
        't7,1,2,3,4,stray " quote',
        't8,1,2,3,4,"cut short',
        't9,1,2,3,4,"closed" early',
        f't10,1,2,3,4,"{'long, ""text"" ' * 2000}"',
        "",
        None,
        header,
    ]
    files = [
        [header, *body],
        ["\N{BYTE ORDER MARK}" + header, *body],
        ['"MAG",depth,Longitude,LATITUDE,time,mag', "4,3,2,1,t,9"],
        ["time, latitude,longitude,depth", *body],
        ['time,"latitude', *body, 'time,"latitude'],
        ["", *body],
        [None, *body],
        [header],
        ["<html>Service unavailable</html>"],
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in enumerate(files)
        for line_no, text in enumerate(file_lines, 1)
    ]
    return [*lines, {"file_id": 99, "line_no": 2, "line_text": body[0]}]


def make_edge_case_zones() -> list[dict]:
    square = [(12, 27), (13, 27), (13, 28), (12, 28)]
    star = [
        (
            (0.1 + i % 2) * math.cos(i * math.tau / 40),
            (0.1 + i % 2) * math.sin(i * math.tau / 40),
        )
        for i in range(40)
    ]
    outlines = [
        square,
        [*reversed(square), square[-1]],
        star,
        [(12.5, 27.5), (14, 27.5), (14, 29)],
        [(12, 27), (13, 28), (13, 27), (12, 28)],
        [(-180, -90), (180, -90), (180, 90), (-180, 90)],
        [(0, 10), (20, 10), (40, 10)],
        square[:2],
        [],
        [*square, (None, 27.5)],
        [*square, (math.nan, 27.5)],
        [*square, None],
        None,
    ]
    return [
        {"zone_id": i, "zone_name": [None, "Rift "][i % 2], "outline": outline}
        for i, outline in enumerate(outlines)
    ]


def make_edge_case_views() -> list[dict]:
    bounding_boxes = [
        (-2e6, 6e6, -1e6, 7e6),
        (-2e6, 6e6, -1e6, 7e6),
        (-math.inf, math.inf, -math.inf, math.inf),
        (-3e7, 3e7, 0, 0),
        (2e7, 9e7, -9e7, 9e7),
        (6e6, -2e6, -1e6, 7e6),
        (None, 6e6, -1e6, 7e6),
        (-2e6, math.nan, -1e6, 7e6),
        (1, 2, 1, 2),
    ]
    return [
        {"view_id": i, **dict(zip(["x_min", "x_max", "y_min", "y_max"], bounds))}
        for i, bounds in enumerate(bounding_boxes)
    ]


def true_magnitude(latitude: float, depth: float) -> float:
    """Return the learnable catalog's ground truth. Latitude dominates; longitude has no effect."""
    return 4.0 + 1.6 * (latitude > 0) + depth / 1000


def make_learnable_history() -> list[dict]:
    rng, records = Random(3), []
    for n in range(3000):
        hypocenter, magnitude = _make_learnable_event(rng)
        date = f"15/06/{rng.randint(1995, 2023)}"
        valid_record = record(n, date=date, magnitude=magnitude, **hypocenter)
        records.append(
            _inject_dirty_value(valid_record, _DIRTY_HISTORY_VALUES, rng, 0.1)
        )
    return records + [
        {**row, "record_no": 5000 + n} for n, row in enumerate(records[:50])
    ]


def make_learnable_feed() -> list[dict]:
    rng, reports = Random(4), []
    for n in range(600):
        hypocenter, magnitude = _make_learnable_event(rng)
        fetched_at = datetime(2024, 3, 1 + n % 5)
        net = rng.choice(["aa", "BB"])
        valid_report = report(n, fetched_at, mag=magnitude, net=net, **hypocenter)
        reports.append(_inject_dirty_value(valid_report, _DIRTY_FEED_VALUES, rng, 0.1))
    return reports + reports[:30]


def _make_learnable_event(rng: Random) -> tuple[dict, float]:
    latitude = round(rng.uniform(-40, 40), 3)
    depth = rng.choice([10, rng.randrange(700)])
    longitude = round(rng.uniform(-30, 30), 3)
    magnitude = round(rng.gauss(true_magnitude(latitude, depth), NOISE), 1)
    return {"latitude": latitude, "longitude": longitude, "depth": depth}, magnitude


def _random_time_offset(rng: Random) -> timedelta:
    max_seconds = rng.choice([20, 40_000, 900_000])
    return timedelta(seconds=rng.randint(-max_seconds, max_seconds))


def _random_position(rng: Random) -> dict:
    latitude, longitude = rng.choice(_CLUSTER_CENTERS)
    spread = rng.choice([0, 0.1, 0.6])
    lon_offset = rng.uniform(-spread, spread) / math.cos(math.radians(latitude))
    return {
        "latitude": round(
            max(-90, min(latitude + rng.uniform(-spread, spread), 90)), 3
        ),
        "longitude": round(180 - (180 - longitude - lon_offset) % 360, 3),
        "depth": rng.choice([0, 10, 35, 700, rng.randrange(7000) / 10]),
    }


def _inject_dirty_value(
    row: dict, dirty_values: dict[str, list], rng: Random, probability: float
) -> dict:
    column = rng.choice(list(dirty_values))
    return (
        {**row, column: rng.choice(dirty_values[column])}
        if rng.random() < probability
        else row
    )


def _stringify_values(values: dict) -> dict:
    def stringify(value: object) -> str | None:
        if isinstance(value, datetime):
            return value.isoformat(timespec="milliseconds") + "Z"
        return None if value is None else str(value)

    return {name: stringify(value) for name, value in values.items()}
