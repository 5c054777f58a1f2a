"""Builders for small test tables. All rows, including the corrupted ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cabshare.columns import SOURCE_TYPES

_ARROW_TYPES = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64()}
_SOURCE_FIELDS = [(name, _ARROW_TYPES[dtype]) for name, dtype in SOURCE_TYPES.items()]
_POINT_TYPE = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])

SCHEMAS = {
    "taxi_trips": pa.schema(
        [("trip_id", pa.int64()), ("file_name", pa.string()), *_SOURCE_FIELDS]
    ),
    "trip_deliveries": pa.schema(
        [("delivery_no", pa.int64()), ("file_name", pa.string()), *_SOURCE_FIELDS]
    ),
    "trip_arrivals": pa.schema(
        [("trip_id", pa.int64()), ("arrived_at", pa.timestamp("us"))]
    ),
    "location_trips": pa.schema(
        [
            ("trip_id", pa.int64()),
            ("file_name", pa.string()),
            ("tpep_pickup_datetime", pa.timestamp("us")),
            ("tpep_dropoff_datetime", pa.timestamp("us")),
            ("passenger_count", pa.float64()),
            ("trip_distance", pa.float64()),
            ("pulocationid", pa.int64()),
            ("total_amount", pa.float64()),
        ]
    ),
    "taxi_zones": pa.schema(
        [
            ("location_id", pa.int64()),
            ("zone_name", pa.string()),
            ("borough", pa.string()),
            ("rings", pa.list_(pa.list_(_POINT_TYPE))),
        ]
    ),
}

INVALID_TIMESTAMPS = [
    "",
    "N/A",
    "0000-00-00 00:00:00",
    "2010-02-30 10:00:00",
    "2010-01-05 25:00:00",
    "2010-01-05 24:00:00",
    "01/05/2010 08:00",
    "#ERR;2010-01-05 08:00:00;" * 100,
]
INVALID_COORDINATES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -739.9,
    1e12,
    21474836.48,
]


def make_trip(
    trip_id: int, time: str | None, lon=-73.985, lat=40.755, **overrides
) -> dict:
    """Build a trip record with valid defaults. An 'HH:MM:SS' ``time`` is dated 2010-01-05."""
    return {
        "trip_id": trip_id,
        "file_name": "trips_2010-01.parquet",
        "pickup_datetime": f"2010-01-05 {time}" if time and len(time) == 8 else time,
        "dropoff_datetime": "2010-12-31 23:59:59",
        "pickup_longitude": lon,
        "pickup_latitude": lat,
        "passenger_count": 1,
        "trip_distance": 1.0,
    } | overrides


def make_trips_df(spark: SparkSession, trips: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(trips, SCHEMAS["taxi_trips"]))


def write_trips(path: Path, trips: list[dict], without=(), **options) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(trips, SCHEMAS["taxi_trips"])
    pq.write_table(table.drop_columns(list(without)), path, **options)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_trips(seed: int = 0) -> list[dict]:
    """Generate trips that cover edge cases.

    Includes skewed hours, duplicate records, identical pickup locations, distance ties on a grid,
    sparse chains of trips and invalid values.
    """
    rng = random.Random(seed)
    trips = []

    def add_trip(hour: str, lon: float, lat: float, mm_ss: str | None = None) -> dict:
        mm_ss = (
            mm_ss
            or f"{rng.randrange(60):02d}:{rng.choice([0, 0, rng.randrange(60)]):02d}"
        )
        row = make_trip(
            0,
            f"{hour}:{mm_ss}",
            lon,
            lat,
            file_name=f"trips_{rng.choice([hour[:7]] * 4 + ['2010-02', '2010-12'])}.parquet",
            passenger_count=rng.choice([1, 1, 1, 1, 2, 2, 3, 3, 4, 5]),
            trip_distance=rng.choice(
                [2.0, 8.0, rng.randrange(120) / 10, rng.randrange(30) / 10]
            ),
            dropoff_longitude=rng.gauss(-73.95, 0.02),
            dropoff_latitude=rng.gauss(40.7, 0.02),
            total_amount=rng.randrange(5000) / 100,
        )
        trips.append(row)
        return row

    hours = [
        "2010-01-05 08",
        "2010-01-05 09",
        "2010-03-14 02",
        "2010-09-30 23",
        "2010-10-01 00",
    ]
    for hour in hours:
        for _ in range(60):
            add_trip(hour, rng.gauss(-73.98, 0.02), rng.gauss(40.75, 0.02))
    for _ in range(70):
        add_trip(hours[0], 0.0, 0.0)
        add_trip(hours[1], rng.gauss(-73.985, 0.002), rng.gauss(40.755, 0.002))
        grid_point = -74 + rng.randrange(8) / 64, 40.5 + rng.randrange(4) / 64
        add_trip(hours[2], *grid_point, f"0{rng.randrange(3)}:00")
    for _ in range(25):
        add_trip(hours[3], rng.uniform(-0.012, 0.012), rng.uniform(-0.012, 0.012))
        add_trip(
            hours[4],
            rng.choice([-179.999, 179.999, 180.0]),
            rng.choice([10.0, 89.999, 90.0]),
        )
        noon = f"2010-11-{rng.randrange(1, 9):02d} 12"
        add_trip(noon, rng.gauss(-73.98, 0.01), rng.choice([40.7, 40.72]))
    add_trip("2036-02-07 06", -73.98, 40.75)
    for n_copies in (45, 8, 8):
        trips += [
            dict(row)
            for row in [add_trip(hours[0], rng.gauss(-73.98, 0.002), 40.75)] * n_copies
        ]

    invalid_values = {
        "pickup_datetime": [None, *INVALID_TIMESTAMPS],
        "dropoff_datetime": [None, "N/A", "2001-01-01 00:00:00"],
        "pickup_longitude": INVALID_COORDINATES,
        "pickup_latitude": INVALID_COORDINATES,
        "dropoff_latitude": [None, math.nan],
        "passenger_count": [None, 0, -1, 49],
        "trip_distance": [None, math.nan, math.inf, -1.0, 0.0],
        "file_name": ["notes.txt", "trips_2010-13.parquet", "trips_2010-01.parquet\n"],
    }
    for column, values in invalid_values.items():
        for value in values:
            rng.choice(trips)[column] = value
    for row in rng.sample([row for row in trips if row["pickup_datetime"]], 24):
        text = row["pickup_datetime"]
        row["pickup_datetime"] = rng.choice(
            [text.replace(" ", "T"), f" {text} ", f"{text}.250"]
        )
    for row, trip_id in zip(
        trips, rng.sample(range(-5000, 5000), len(trips)), strict=True
    ):
        row["trip_id"] = trip_id
    rng.shuffle(trips)
    return trips


def make_edge_case_arrivals(trips: list[dict]) -> list[dict]:
    """Generate arrival records that cover edge cases.

    Includes delays on bucket and deadline boundaries, null timestamps, trips with no arrival
    record and an orphan record with no matching trip.
    """
    rng = random.Random(0)
    arrivals = [{"trip_id": 10**6, "arrived_at": datetime(2010, 1, 1)}]
    for row in trips[10:]:
        try:
            pickup = datetime.fromisoformat((row["pickup_datetime"] or "").strip())
        except ValueError:
            pickup = datetime(2010, 1, 5, 9)
        deadline = pickup.replace(minute=0, second=0, microsecond=0) + timedelta(
            hours=3
        )
        delay = rng.choice([-1, 0, 60, 60, 900, 901, 3600, 7200, 86_400, 91 * 86_400])
        arrival_times = [pickup + timedelta(seconds=delay)] * 8 + [deadline, None]
        arrivals.append(
            {"trip_id": row["trip_id"], "arrived_at": rng.choice(arrival_times)}
        )
    return arrivals


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    trips = make_edge_case_trips(seed)
    january_trips = [
        row for row in trips if row["file_name"] == "trips_2010-01.parquet"
    ]
    new_trips = [
        row | {"file_name": "trips_2011-01.parquet"}
        for row in make_edge_case_trips(seed + 1)[:90]
    ]
    corrected_trips = [row | {"pickup_latitude": 40.76} for row in january_trips[:10]]
    deliveries = {
        2: january_trips[20:] + corrected_trips + new_trips[:40],
        5: [make_trip(0, "2010-11-20 10:00:00", file_name="trips_2010-11.parquet")],
        7: new_trips
        + new_trips[:5]
        + [make_trip(0, "08:30:00", file_name="other.parquet")],
    }
    start = datetime(2024, 3, 10, 1, 30)
    location_trips = [
        {
            "trip_id": trip_id,
            "file_name": "trips_2024-03.parquet",
            "tpep_pickup_datetime": (
                start + timedelta(minutes=rng.randrange(70)) if trip_id % 40 else None
            ),
            "tpep_dropoff_datetime": start if trip_id % 31 else None,
            "passenger_count": rng.choice([1.0, 2.0, None]),
            "trip_distance": rng.random(),
            "pulocationid": rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 99, None]),
        }
        for trip_id in range(200)
    ]
    return write_tables(
        data_dir,
        taxi_trips=trips,
        trip_deliveries=[
            row | {"delivery_no": delivery_no}
            for delivery_no, rows in deliveries.items()
            for row in rows
        ],
        trip_arrivals=make_edge_case_arrivals(trips),
        location_trips=location_trips,
        taxi_zones=_make_edge_case_zones(),
    )


def _make_edge_case_zones() -> list[dict]:
    def make_ring(*vertices):
        return [{"lon": lon, "lat": lat} for lon, lat in (*vertices, vertices[0])]

    def make_box(west, south, east, north):
        return make_ring((west, south), (east, south), (east, north), (west, north))

    hole = make_box(-73.9901, 40.7501, -73.9851, 40.7551)
    zones = [
        (1, "West", [make_box(-74.0201, 40.7101, -73.9801, 40.7901), hole]),
        (2, "East", [make_box(-73.9801, 40.7101, -73.9401, 40.7901)]),
        (2, "East", [make_box(-73.9801, 40.7101, -73.9401, 40.7901)]),
        (2, " Bay", [make_box(-0.0051, -0.0051, 0.0051, 0.0051)]),
        (3, None, [hole]),
        (
            4,
            "Ridge",
            [make_ring((-74.0013, 40.7307), (-73.9511, 40.7413), (-73.9707, 40.8109))],
        ),
        (5, "Nowhere", None),
        (6, "Nowhere", []),
        (
            7,
            "Torn",
            [
                make_ring(
                    (-74.0201, 40.7101), (-73.9, None), (-73.9, 40.9), (math.inf, 40.8)
                )
            ],
        ),
    ]
    return [
        {"location_id": zone_id, "borough": borough, "rings": rings}
        for zone_id, borough, rings in zones
    ]
