"""Outputs partitioned by input file: copies, samples and text reports.

Each input file is written to the partition ``source_file=<name>``. Writing it again overwrites
only that partition.
"""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F

from cabshare.sources.folder import SOURCE_FILE, SOURCE_ROW, DatasetFolder
from cabshare.sources.storage import find_files, escape_glob, literal_table

log = logging.getLogger(__name__)


def write_copies(folder: DatasetFolder, files: Sequence[Row], output_path: str) -> None:
    """Copy all rows and columns of ``files``. Large files are split across tasks."""
    for schema, group in folder.by_layout(files):
        df = folder.read(schema, group).sortWithinPartitions(SOURCE_FILE, SOURCE_ROW)
        _write_parquet(df, output_path, [file for file in group if not file.n_rows])


def write_samples(folder: DatasetFolder, output_path: str, rows: int = 100) -> None:
    """Write the first ``rows`` rows of each valid file, preserving its schema and row order."""
    if rows < 0:
        raise ValueError(f"rows must not be negative, not {rows}")
    for schema, files in folder.by_layout():
        sample_df = folder.heads(schema, files, rows).sortWithinPartitions(
            SOURCE_FILE, SOURCE_ROW
        )
        _write_parquet(
            sample_df,
            output_path,
            [file for file in files if not min(file.n_rows, rows)],
        )
        for file in files:
            log.info("sampled %d rows of %s", min(file.n_rows, rows), file.file_name)


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read copies or samples with ``schema``, adding the source file name and stored row index."""
    read_schema = f"{schema}, {SOURCE_FILE} string"
    if not find_files(spark, path, f"{SOURCE_FILE}=*/*.parquet"):
        return literal_table(spark, [], f"{read_schema}, {SOURCE_ROW} bigint")
    df = spark.read.schema(read_schema).parquet(escape_glob(path))
    return df.selectExpr("*", f"_metadata.row_index AS {SOURCE_ROW}")


def write_reports(folder: DatasetFolder, output_path: str) -> None:
    """Write each valid file's name, row count and schema as text."""
    footers_df = literal_table(
        folder.spark,
        [(file.file_name, file.n_rows, file.columns) for file in folder.valid_files],
        f"{SOURCE_FILE} string, n_rows bigint, columns array<struct<name: string, type: string>>",
    )
    report = F.concat_ws(
        "\n",
        F.format_string("File: %s\nNumber of rows: %d\nSchema:", SOURCE_FILE, "n_rows"),
        F.expr("transform(columns, c -> concat(c.name, ': ', c.type))"),
    )
    per_file_writer(footers_df.select(SOURCE_FILE, report.alias("value"))).text(
        output_path
    )


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored reports as ``file_name``, one-based ``line_no`` and ``line``."""
    schema = f"value string, {SOURCE_FILE} string"
    if find_files(spark, path, f"{SOURCE_FILE}=*/*.txt"):
        reports_df = spark.read.schema(schema).text(escape_glob(path), wholetext=True)
    else:
        reports_df = literal_table(spark, [], schema)
    lines = F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n"))
    return reports_df.select(SOURCE_FILE, lines).selectExpr(
        f"{SOURCE_FILE} AS file_name", "pos + 1 AS line_no", "col AS line"
    )


def per_file_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites only the source file partitions present in ``rows``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(SOURCE_FILE)


def _write_parquet(df: DataFrame, output_path: str, empty_files: Sequence[Row]) -> None:
    per_file_writer(df.drop(SOURCE_ROW)).parquet(output_path)
    # Dynamic partition overwrite skips empty inputs, which would leave stale part files.
    empty_writer = df.drop(SOURCE_FILE, SOURCE_ROW).limit(0).write.mode("overwrite")
    for file in empty_files:
        empty_writer.parquet(
            f"{output_path}/{SOURCE_FILE}={_escape_partition_value(file.file_name)}"
        )


def _escape_partition_value(value: str) -> str:
    """Percent-encode ``value`` as Spark does in partition directory names."""
    return re.sub(
        r"""[\x00-\x1f\x7f"#%'*/:=?\\\[\]^{]""", lambda m: f"%{ord(m[0]):02X}", value
    )
