"""Utilities for skewed data, where one key may hold a large share of all rows."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabshare.settings import BROADCAST_BYTES, BROADCAST_ROWS, TASK_ROWS
from cabshare.sources.storage import materialize, stored_bytes

_MAX_SLICES = 20_000
_MAX_PARTITIONS = 200_000
_ROWS_PER_PARTITION = 250_000
_SAMPLES_PER_LIMIT = 64


def materialize_lookup_or_none(facts: DataFrame) -> DataFrame | None:
    """Materialize a narrow lookup table for use in joins, or return None if it is empty.

    The table gets a broadcast hint if its row count and stored size are within the broadcast
    limits. Otherwise Spark shuffles it.
    """
    materialized = materialize(facts, "facts")
    n_rows = materialized.count()
    if n_rows == 0:
        return None
    is_small = n_rows <= BROADCAST_ROWS.of(facts) and stored_bytes(
        materialized
    ) <= BROADCAST_BYTES.of(facts)
    return F.broadcast(materialized) if is_small else materialized


def materialize_lookup(facts: DataFrame) -> DataFrame:
    """Like ``materialize_lookup_or_none``, but return an empty DataFrame instead of None."""
    materialized = materialize_lookup_or_none(facts)
    return facts.limit(0) if materialized is None else materialized


def lookup(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-key ``facts`` to ``rows`` with a null-safe join that lets Spark split hot keys.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle, which
    an aggregate on the same keys does not. Packing the join keys into one struct forces a separate
    shuffle of ``facts``.
    """
    join_key = F.struct(*keys)
    return (
        rows.withColumn("_key", join_key)
        .join(facts.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with over ``max_rows`` rows and their ``key_rows`` count, or None if none."""
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("key_rows"))
    return materialize_lookup_or_none(key_counts.where(f"key_rows > {max_rows}"))


def split_by_size(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of at most ``max_rows`` rows and the rest (None if empty)."""
    skewed_keys = find_skewed_keys(rows, keys, max_rows)
    if skewed_keys is None:
        return rows, None
    return rows.join(skewed_keys, list(keys), "left_anti"), rows.join(
        skewed_keys, list(keys), "left_semi"
    )


def sample_by_stride(rows: DataFrame, stride: int) -> DataFrame:
    """Sample about one in ``stride`` trips. Used only for size estimates, never for results."""
    return rows.where(f"pmod(hash(trip_id), {stride}) = 0")


def sampling_stride(max_rows: int) -> int:
    """Return a ``sample_by_stride`` stride fine enough to detect groups above ``max_rows`` rows."""
    return max(1, max_rows // _SAMPLES_PER_LIMIT)


def estimate_count(rows: DataFrame) -> int:
    """Estimate the number of trips from a sample, for planning."""
    stride = sampling_stride(_ROWS_PER_PARTITION)
    return sample_by_stride(rows, stride).count() * stride


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for compute-heavy work: one per core, more for large inputs.

    Adaptive execution sizes partitions by bytes, not by work, and does not resize a cached table.
    """
    return num_partitions_for_count(rows.sparkSession, estimate_count(rows))


def num_partitions_for_count(spark: SparkSession, n_trips: int) -> int:
    """Like ``estimate_num_partitions``, but for a known number of trips."""
    cores = spark.sparkContext.defaultParallelism
    return min(max(cores, n_trips // _ROWS_PER_PARTITION), _MAX_PARTITIONS)


def salt_from_id(n_salts: Column | str, id_column: str = "trip_id") -> Column:
    """Return a salt in ``[0, n_salts)``, hashed from the id so that task retries reproduce it."""
    return F.pmod(F.xxhash64(id_column), n_salts)


def with_salt(rows: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Add the salt column ``lane``, splitting large groups into buckets of about ``max_rows``."""
    stride = sampling_stride(max_rows)
    skewed_keys = find_skewed_keys(
        sample_by_stride(rows, stride), keys, max_rows // stride
    )
    if skewed_keys is None:
        return rows.withColumn("lane", F.lit(0).cast("bigint"))
    n_salts = F.expr(f"coalesce(ceil(key_rows * {stride} / {max_rows}), 1)")
    return (
        lookup(rows, skewed_keys, keys)
        .withColumn("lane", salt_from_id(n_salts))
        .drop("key_rows")
    )


def with_prefix_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over the group's rows with a lower ``order_col``.

    ``order_col`` must be numeric and unique within a group. If any group is large, the rows are
    split into slices at quantiles of ``order_col``; each slice is summed separately and then offset
    by the total of the preceding slices.
    """
    max_rows = TASK_ROWS.of(rows)
    max_group_size, total_rows = (
        rows.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    if (max_group_size or 0) <= max_rows:
        return rows.withColumn(
            output_col, _exclusive_prefix_sum(weight, keys, order_col)
        )

    n_slices = min(-(-total_rows // max_rows), _MAX_SLICES)
    probabilities = [index / n_slices for index in range(1, n_slices)]
    splits = {
        float("-inf"),
        *rows.approxQuantile(order_col, probabilities, 0.25 / n_slices),
        float("inf"),
    }
    sliced = Bucketizer(
        splits=sorted(splits), inputCol=order_col, outputCol="_slice"
    ).transform(rows)
    slice_keys = [*keys, "_slice"]
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum(weight).alias("_total"))
        .select(
            *slice_keys,
            _exclusive_prefix_sum(F.col("_total"), keys, "_slice").alias("_shift"),
        )
    )
    return (
        sliced.join(offsets, slice_keys)
        .withColumn(
            output_col,
            F.col("_shift") + _exclusive_prefix_sum(weight, slice_keys, order_col),
        )
        .drop("_slice", "_shift")
    )


def with_row_index(
    rows: DataFrame, keys: Sequence[str], order_col: str = "trip_id"
) -> DataFrame:
    """Add ``position``, the zero-based row index by ``order_col`` within groups of any size."""
    return with_prefix_sum(rows, keys, order_col, F.lit(1), "position")


def _exclusive_prefix_sum(
    weight: Column, keys: Sequence[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(weight).over(window))
