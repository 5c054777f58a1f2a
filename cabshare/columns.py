"""Column lists and constants shared by all jobs."""

# Columns required by the training jobs, with their source data types.
REQUIRED_TYPES = {
    "pickup_datetime": "string",
    "dropoff_datetime": "string",
    "pickup_latitude": "double",
    "pickup_longitude": "double",
    "trip_distance": "double",
    "passenger_count": "bigint",
}
INPUT_COLUMNS = tuple(REQUIRED_TYPES)

# Full schema of the monthly files that have coordinates, in file column order.
SOURCE_TYPES = {
    "vendor_id": "string",
    "pickup_datetime": "string",
    "dropoff_datetime": "string",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "rate_code": "string",
    "store_and_fwd_flag": "string",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "string",
    "fare_amount": "double",
    "surcharge": "double",
    "tax_amount": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)

# Schema of a loaded trip: the id and file name added on load, followed by the source columns.
TRIP_SCHEMA = "trip_id bigint, file_name string, " + ", ".join(
    f"{name} {dtype}" for name, dtype in SOURCE_TYPES.items()
)

HOUR_KEYS = ("pickup_date", "pickup_hour")
ZONE_HOUR_KEYS = (*HOUR_KEYS, "pickup_zone")
POSITION_COLUMNS = ("pickup_longitude", "pickup_latitude")
PAIR_ID_COLUMNS = ("trip_id_a", "trip_id_b")
FILE_MONTH_COLUMNS = ("file_year", "file_month")

# Two pickups less than this many degrees apart can share a ride.
SHARING_RADIUS = 0.02

# Grid cells per degree; a zone is one cell of this grid.
ZONE_SCALE = 100

CAB_SEATS = 4
