"""A bucketed table of pair input features, written once and reused across pairing runs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS, SHARING_RADIUS, ZONE_HOUR_KEYS
from cabshare.operators.joins import merge_join
from cabshare.operators.pairs import (
    distance_between,
    pairs_same_zone,
    pairs_within_radius,
)
from cabshare.operators.skew import estimate_num_partitions, split_by_size
from cabshare.operators.trips import (
    clean_trips,
    repartition_by_keys,
    project_pair_inputs,
    trip_features,
)
from cabshare.settings import TILE_ROWS
from cabshare.sources.storage import get_hadoop_filesystem, find_files
from cabshare.sources.versions import published_folder, read_published

# Spark's default maximum bucket count.
_MAX_BUCKETS = 100_000


class PairInputTable:
    """Parquet files under ``path``, bucketed and sorted by date, hour and zone.

    The bucket count is stored in the files' schema metadata, so later sessions need only the path.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folder = published_folder(path)

    def store(self, trips: DataFrame) -> None:
        """Clean the raw trips and overwrite the table with their features."""
        n_buckets = min(estimate_num_partitions(trips), _MAX_BUCKETS)
        features = project_pair_inputs(trip_features(clean_trips(trips)))
        bucketed = repartition_by_keys(features, ZONE_HOUR_KEYS, n_buckets)
        bucketed = bucketed.withMetadata("pickup_zone", {"buckets": n_buckets})
        writer = (
            bucketed.write.format("parquet")
            .bucketBy(n_buckets, *ZONE_HOUR_KEYS)
            .sortBy(*ZONE_HOUR_KEYS)
        )
        with self._catalog_entry() as table_name:
            writer.mode("overwrite").option("path", self._location()).saveAsTable(
                table_name
            )
        if not find_files(self._spark, self._folder, "*.parquet"):
            bucketed.limit(0).write.mode("append").parquet(self._folder)

    def read(self) -> DataFrame:
        """Read all rows, declaring their bucketing and sort order to Spark."""
        df = read_published(self._spark, self._path)
        if df.isEmpty():
            return df
        keys = ", ".join(ZONE_HOUR_KEYS)
        n_buckets = df.schema["pickup_zone"].metadata["buckets"]
        with self._catalog_entry() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet CLUSTERED BY ({keys})"
                f" SORTED BY ({keys}) INTO {n_buckets} BUCKETS LOCATION {{location}}",
                location=self._location(),
            )
            return self._spark.table(table_name)

    def zone_pairs(self) -> DataFrame:
        """Return same-zone pairs. Only trips in large zone-hour groups are shuffled again."""
        zoned = self.read().dropna(subset=list(ZONE_HOUR_KEYS))
        small_groups, large_groups = split_by_size(
            zoned, ZONE_HOUR_KEYS, TILE_ROWS.of(zoned)
        )
        pairs = merge_join(small_groups, small_groups, ZONE_HOUR_KEYS)
        pairs = pairs.withColumn("pickup_distance", distance_between())
        return (
            pairs
            if large_groups is None
            else pairs.unionByName(pairs_same_zone(large_groups))
        )

    def shareable_pairs(self, radius: float = SHARING_RADIUS) -> DataFrame:
        """Return all shareable pairs, regardless of zone."""
        return pairs_within_radius(self.read().dropna(subset=list(HOUR_KEYS)), radius)

    def counts_by_hour(self) -> DataFrame:
        """Return ``n_trips``, ``zone_pairs`` and ``shareable_pairs`` for each hour with trips."""
        datasets = {
            "n_trips": self.read().dropna(subset=list(HOUR_KEYS)),
            "zone_pairs": self.zone_pairs(),
            "shareable_pairs": self.shareable_pairs(),
        }
        tagged = (
            df.select(*HOUR_KEYS, F.lit(name).alias("run"))
            for name, df in datasets.items()
        )
        counts = (F.count_if(F.col("run") == name).alias(name) for name in datasets)
        return reduce(DataFrame.union, tagged).groupBy(*HOUR_KEYS).agg(*counts)

    def _location(self) -> str:
        """Return the fully qualified path; the catalog resolves relative paths in its warehouse."""
        fs, hadoop_path = get_hadoop_filesystem(self._spark, self._folder)
        return fs.makeQualified(hadoop_path).toString()

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name, then drop the table on exit, leaving its files in place.

        Spark supports bucketing only for catalog tables.
        """
        table_name = f"pair_inputs_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
