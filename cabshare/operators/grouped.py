"""Partition trips into groups of bounded size and apply a kernel to each group."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabshare.columns import HOUR_KEYS, POSITION_COLUMNS
from cabshare.kernels.points import Points
from cabshare.operators.skew import (
    estimate_count,
    materialize_lookup_or_none,
    salt_from_id,
    num_partitions_for_count,
)
from cabshare.settings import TASK_ROWS, TILE_ROWS, PositiveIntSetting

POINT_COLUMNS = ("trip_id", *POSITION_COLUMNS, "pickup_datetime")
TILE = ("probe_lane", "member_lane")

_BUCKETS_PER_TASK = 16

Kernel = Callable[..., tuple[np.ndarray, ...]]


def solve_small_hour_groups(
    trips: DataFrame,
    solve: Kernel,
    adds: str,
    passes: Sequence[str] = ("trip_id",),
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Run ``solve_groups`` per clock hour, hashing the hours into buckets.

    The bucket count scales with the input, so more trips produce more buckets, not larger ones.
    """
    n_trips = estimate_count(trips)
    n_partitions = num_partitions_for_count(trips.sparkSession, n_trips)
    n_buckets = max(_BUCKETS_PER_TASK * n_partitions, n_trips // TILE_ROWS.of(trips))
    bucketed = trips.withColumn("_bundle", F.pmod(F.xxhash64(*HOUR_KEYS), n_buckets))
    partitioned = bucketed.repartition(n_partitions, "_bundle")
    return solve_groups(
        partitioned, ["_bundle", *HOUR_KEYS], solve, adds, passes, inputs, ["_bundle"]
    )


def solve_groups(
    trips: DataFrame,
    keys: Sequence[str],
    solve: Kernel,
    adds: str,
    passes: Sequence[str] = ("trip_id",),
    inputs: Sequence[str] = (),
    bundle: Sequence[str] | None = None,
) -> DataFrame:
    """Call ``solve(points, *inputs)`` for each group, with its trips sorted by id.

    ``solve`` returns the indexes of the trips that get an output row, followed by one array for
    each column of the DDL schema ``adds``. The ``passes`` columns of those trips are passed through
    to the output. Groups with equal values of ``bundle``, a subset of ``keys``, are sent to Python
    in one call, which avoids a JVM-to-Python round trip for each of many tiny groups.
    """
    projected = trips.select(*dict.fromkeys([*keys, *POINT_COLUMNS, *passes, *inputs]))
    schema = StructType(
        [*projected.select(*passes).schema, *StructType.fromDDL(adds)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    bundle = list(keys if bundle is None else bundle)
    inner_keys = [key for key in keys if key not in bundle]

    def solve_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in (*inner_keys, "trip_id")]
        )
        is_boundary = np.zeros(table.num_rows - 1, bool)
        for key in inner_keys:
            values = table[key].to_numpy()
            is_boundary |= values[1:] != values[:-1]
        starts = [0, *(np.nonzero(is_boundary)[0] + 1)]
        points = Points.of(table)
        input_arrays = [table[name].to_numpy() for name in inputs]

        results = []
        with np.errstate(over="ignore", invalid="ignore"):
            for group in map(slice, starts, [*starts[1:], table.num_rows]):
                index, *columns = solve(
                    points.take(group), *(array[group] for array in input_arrays)
                )
                results.append([np.add(index, group.start), *columns])
        index, *columns = (
            np.concatenate(parts) for parts in zip(*results, strict=True)
        )
        return pa.table(
            [*table.select(list(passes)).take(index).columns, *columns],
            schema=arrow_schema,
        )

    return projected.groupBy(*bundle).applyInArrow(solve_bucket, schema)


def assign_tiles(
    probes: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    rows_per_bucket: PositiveIntSetting = TASK_ROWS,
    salt_column: str = "trip_id",
) -> DataFrame:
    """Union both tables, adding ``is_probe`` and the ``TILE`` columns.

    A key with more than ``rows_per_bucket`` rows on either side is salted into buckets, and its
    rows are replicated so that each pair of probe and member buckets forms exactly one tile. Rows
    with the same ``salt_column`` value share a bucket.
    """
    limit = rows_per_bucket.of(probes)
    combined = probes.selectExpr("*", "true AS is_probe")
    combined = combined.unionByName(
        members.selectExpr("*", "false AS is_probe"), allowMissingColumns=True
    )
    bucket_counts = combined.groupBy(*keys).agg(
        F.expr(f"ceil(count_if(is_probe) / {limit}) AS probe_lanes"),
        F.expr(f"ceil(count_if(NOT is_probe) / {limit}) AS member_lanes"),
    )
    skewed_keys = materialize_lookup_or_none(
        bucket_counts.where("probe_lanes > 1 OR member_lanes > 1")
    )
    if skewed_keys is None:
        return combined.selectExpr("*", "0L AS probe_lane", "0L AS member_lane")
    salted = combined.join(skewed_keys, list(keys), "left")
    for role, has_role in (("probe", "is_probe"), ("member", "NOT is_probe")):
        n_buckets = F.expr(f"greatest({role}_lanes, 1)")
        own_salt = F.array(salt_from_id(n_buckets, salt_column))
        all_salts = F.sequence(F.lit(0), n_buckets - 1)
        salts = F.when(F.expr(has_role), own_salt).otherwise(all_salts)
        salted = salted.withColumn(f"{role}_lane", F.explode(salts))
    return salted.drop("probe_lanes", "member_lanes")
