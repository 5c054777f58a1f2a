"""Streaming job that builds the feature table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cabshare.columns import TRIP_SCHEMA
from cabshare.operators.trips import clean_trips, project_trips, trip_features
from cabshare.sources.storage import literal_table
from cabshare.streaming.base import TripStream


class FeatureStream(TripStream):
    """Appends cleaned trips with their features. The file sink log ensures exactly-once writes."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        stream_writer = _compute_features(stream_df).writeStream.format("parquet")
        return stream_writer.option("path", f"{self.folder}/features")

    def result(self) -> DataFrame:
        schema = _compute_features(literal_table(self.spark, [], TRIP_SCHEMA)).schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/features")


def _compute_features(trips_df: DataFrame) -> DataFrame:
    return trip_features(clean_trips(project_trips(trips_df)))
