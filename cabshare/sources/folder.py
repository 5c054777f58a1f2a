"""Read a dataset folder of monthly Parquet files, skipping other files and failed downloads.

Only top-level files whose names end in '.parquet' are read. Their schemas may differ, and a plain
Spark scan would apply one file's schema to all of them. Executors therefore read every footer
first, and each group of files is then read with its own schema.

Copies and samples written by ``sources.per_file`` are also dataset folders. There, each
``source_file=<name>`` partition represents the file of that name, with part files in name order.
"""

import json
import logging
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, reduce
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from cabshare.columns import REQUIRED_TYPES, SOURCE_TYPES
from cabshare.functions.times import FILE_PREFIX, file_month_columns, monthly_file_name
from cabshare.sources.storage import (
    find_files,
    list_files_recursive,
    escape_glob,
    literal_table,
)
from cabshare.sources.tables import stored_row_id

log = logging.getLogger(__name__)

# Source metadata columns added by scans: the file name and the zero-based row index in that file.
SOURCE_FILE = "source_file"
SOURCE_ROW = "source_row"

_FOOTER_SCHEMA = (
    "file_name string, problem string, n_rows bigint, edition string, layout string, "
    "columns array<struct<name: string, type: string>>, "
    "parts array<struct<location: string, first_row: bigint, n_groups: int>>"
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Spark widens unsigned columns to these signed types on read.
_UNSIGNED_TO_SIGNED_TYPES = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20),
}


class DatasetFolder:
    """Reader for the Parquet files in a folder, optionally restricted to the given ``names``."""

    def __init__(
        self, spark: SparkSession, path: str, names: Iterable[str] | None = None
    ):
        self.spark = spark
        datasets = _find_datasets(spark, path)
        requested = list(datasets if names is None else dict.fromkeys(names))
        for name in requested:
            if name not in datasets:
                log.warning("%s is left out: it is not in %s", name, path)
        self._locations = [
            (name, datasets[name]) for name in requested if name in datasets
        ]
        log.info("found %d Parquet files in %s", len(self._locations), path)

    @classmethod
    def of_months(
        cls,
        spark: SparkSession,
        path: str,
        year: int,
        months: Sequence[int],
        prefix: str = FILE_PREFIX,
    ) -> "DatasetFolder":
        """Create a reader for the given months, selected by file name. No other file is opened."""
        return cls(spark, path, monthly_file_names(year, months, prefix))

    def footers(self) -> DataFrame:
        """Return one row per file with ``n_rows`` and ``columns``, or an error in ``problem``."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(_FOOTER_SCHEMA))

        def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                files = [
                    file | _merge_footers(file["locations"])
                    for file in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(files, arrow_schema)

        input_schema = "file_name string, locations array<string>"
        return literal_table(self.spark, self._locations, input_schema).mapInArrow(
            read_footers, _FOOTER_SCHEMA
        )

    @cached_property
    def files(self) -> list[Row]:
        """The collected ``footers`` rows, used to plan scans. Logs a warning per invalid file."""
        files = self.footers().collect()
        for file in files:
            if file.problem:
                log.warning(
                    "%s is left out: not valid Parquet (%s)",
                    file.file_name,
                    file.problem,
                )
        return files

    @property
    def valid_files(self) -> list[Row]:
        return [file for file in self.files if not file.problem]

    @cached_property
    def rejected(self) -> dict[str, str]:
        """The rejection reason for each file the trip jobs cannot use. Each one is logged."""
        reasons = {
            file.file_name: "not valid Parquet" for file in self.files if file.problem
        }
        for file in self.valid_files:
            file_columns = {column.name.lower() for column in file.columns}
            if missing := [name for name in REQUIRED_TYPES if name not in file_columns]:
                reasons[file.file_name] = f"lacks {', '.join(missing)}"
                log.warning(
                    "%s is left out: %s", file.file_name, reasons[file.file_name]
                )
        return reasons

    def trips(self) -> DataFrame:
        """Read all files that are not ``rejected``, including ``trip_id`` and ``file_name``.

        A missing ``trip_id`` is filled with a surrogate key based on file name and row index.
        """
        accepted_files = [
            file for file in self.files if file.file_name not in self.rejected
        ]
        return self.scan({"trip_id": "bigint", **SOURCE_TYPES}, accepted_files).select(
            F.coalesce("trip_id", stored_row_id(SOURCE_FILE, SOURCE_ROW)).alias(
                "trip_id"
            ),
            F.col(SOURCE_FILE).alias("file_name"),
            *SOURCE_TYPES,
        )

    def row_counts(self) -> DataFrame:
        """Return the ``readable`` flag and ``n_rows`` for each file."""
        return self.footers().selectExpr(
            "file_name", "problem IS NULL AS readable", "n_rows"
        )

    def schemas(self) -> DataFrame:
        """Return one row per column of each valid file."""
        columns_df = self.footers().select("file_name", F.posexplode("columns"))
        return columns_df.selectExpr(
            "file_name",
            "pos AS position",
            "col.name AS column_name",
            "col.type AS column_type",
        )

    def check_columns(
        self, required_types: dict[str, str] = REQUIRED_TYPES
    ) -> DataFrame:
        """Validate each file's required columns: 'ok', 'other_type', 'missing' or 'unreadable'."""
        type_map = F.create_map(
            *(F.lit(text) for item in required_types.items() for text in item)
        )
        type_expr = (
            "get(filter(columns, c -> lower(c.name) = lower(column_name)), 0).type"
        )
        status_expr = (
            "CASE WHEN problem IS NOT NULL THEN 'unreadable' WHEN found_type IS NULL THEN 'missing'"
            " WHEN found_type != wanted_type THEN 'other_type' ELSE 'ok' END"
        )
        return (
            self.footers()
            .select("*", F.explode(type_map).alias("column_name", "wanted_type"))
            .withColumn("found_type", F.expr(type_expr))
            .selectExpr(
                "file_name", "column_name", f"{status_expr} AS status", "found_type"
            )
        )

    def scan(
        self, column_types: dict[str, str], files: Sequence[Row] | None = None
    ) -> DataFrame:
        """Union ``files`` (default: all valid files) into one DataFrame with source metadata.

        ``column_types`` maps column names to types. Columns missing from a file are null-filled.
        """
        column_defs = [f"`{name}` {dtype}" for name, dtype in column_types.items()]
        schema = ", ".join(
            [f"{SOURCE_FILE} string", f"{SOURCE_ROW} bigint", *column_defs]
        )
        dfs = [literal_table(self.spark, [], schema)]
        for file_schema, group in self.by_layout(files):
            file_columns = {name.lower() for name in file_schema.names}
            casts = [
                f"try_cast({f'`{name}`' if name.lower() in file_columns else 'NULL'} AS {dtype})"
                for name, dtype in column_types.items()
            ]
            dfs.append(
                self.read(file_schema, group).selectExpr(
                    SOURCE_FILE, SOURCE_ROW, *casts
                )
            )
        return reduce(DataFrame.union, dfs)

    def scan_with_month(
        self, column_types: dict[str, str], prefix: str = FILE_PREFIX
    ) -> DataFrame:
        """Run ``scan`` and add ``file_year`` and ``file_month``, parsed from the file name only."""
        return self.scan(column_types).withColumns(
            file_month_columns(SOURCE_FILE, prefix)
        )

    def by_layout(
        self, files: Sequence[Row] | None = None
    ) -> list[tuple[StructType, list[Row]]]:
        """Group ``files`` (default: all valid files) by schema."""
        groups = {}
        for file in self.valid_files if files is None else files:
            groups.setdefault(file.layout, []).append(file)
        return [
            (StructType.fromJson(json.loads(text)), group)
            for text, group in groups.items()
        ]

    def read(self, schema: StructType, files: Sequence[Row]) -> DataFrame:
        """Read all rows and columns of files that share ``schema``, adding source metadata."""
        visible, hidden = [], []
        for file in files:
            for location, first_row, n_groups in file.parts:
                # Spark's reader treats names starting with '_' or '.' as hidden and skips them.
                if location.rsplit("/", 1)[1].startswith(("_", ".")):
                    hidden += [
                        (file.file_name, location, first_row, g)
                        for g in range(n_groups)
                    ]
                else:
                    visible.append((file.file_name, location, first_row))
        dfs = [self._read_with_spark(schema, visible)] if visible else []
        if hidden or not visible:
            dfs.append(
                self._read_with_arrow(schema, hidden, max(f.n_rows for f in files))
            )
        return reduce(DataFrame.union, dfs)

    def heads(self, schema: StructType, files: Sequence[Row], rows: int) -> DataFrame:
        """Read the first ``rows`` rows of each file with ``schema``, in order, with source metadata.

        Each task stops reading a file once it reaches the limit. Filtering on Spark's row index
        would decode every row of every file.
        """
        splits = [
            (file.file_name, part.location, part.first_row, None)
            for file in files
            for part in file.parts
            if part.first_row < rows
        ]
        return self._read_with_arrow(schema, splits, rows)

    def _read_with_spark(self, schema: StructType, parts: list[tuple]) -> DataFrame:
        """Read part files with Spark and join them to a lookup table to add source metadata.

        The join key is the last two path segments. The lookup table holds them URI-encoded, as
        Spark does, to avoid decoding the path of every row.
        """
        reader = self.spark.read.schema(schema)
        df = reader.parquet(*(escape_glob(location) for _, location, _ in parts))
        encoded_keys = {
            unquote(key): key for key in map(_last_two_path_segments, df.inputFiles())
        }
        lookup_df = literal_table(
            self.spark,
            [
                (name, encoded_keys[_last_two_path_segments(path)], offset)
                for name, path, offset in parts
            ],
            f"{SOURCE_FILE} string, _part string, _first_row bigint",
        )
        join_key_expr = "substring_index(_metadata.file_path, '/', -2)"
        return (
            df.selectExpr(
                "*", f"{join_key_expr} AS _part", "_metadata.row_index AS _row"
            )
            .join(lookup_df, "_part")
            .withColumn(SOURCE_ROW, F.expr("_first_row + _row"))
            .drop("_part", "_first_row", "_row")
        )

    def _read_with_arrow(
        self, schema: StructType, splits: list[tuple], rows: int
    ) -> DataFrame:
        """Read splits up to row index ``rows``. A split is one row group or a whole part file."""
        output_schema = (
            StructType(list(schema)).add(SOURCE_FILE, "string").add(SOURCE_ROW, "long")
        )
        arrow_schema = to_arrow_schema(output_schema)

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for split in (split for batch in batches for split in batch.to_pylist()):
                name = split.pop("file_name")
                for start, batch in _read_first_batches(rows=rows, **split):
                    metadata = [
                        pa.repeat(name, len(batch)),
                        np.arange(start, start + len(batch)),
                    ]
                    yield pa.record_batch(
                        [*batch.columns, *metadata], schema=arrow_schema
                    )

        input_schema = "file_name string, location string, start bigint, row_group int"
        return literal_table(self.spark, splits, input_schema).mapInArrow(
            read_splits, output_schema
        )


def list_dataset_paths(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the relative paths of all files in a dataset folder, Parquet or not."""
    regular_files = (
        file
        for file in list_files_recursive(spark, path)
        if not file.startswith(f"{SOURCE_FILE}=")
    )
    return sorted({*regular_files, *_find_datasets(spark, path)})


def monthly_file_names(
    year: int, months: Sequence[int], prefix: str = FILE_PREFIX
) -> list[str]:
    """Return the file names for the requested year and months."""
    if not year or not months:
        raise ValueError("a request needs a year and at least one month")
    if not all(1 <= int(month) <= 12 for month in months):
        raise ValueError(f"months must lie between 1 and 12, not {list(months)}")
    return [monthly_file_name(int(year), int(month), prefix) for month in months]


def _find_datasets(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Map each file name to its location, or to the locations of its part files."""
    datasets: dict[str, list[str]] = {}
    for part in find_files(spark, path, f"{SOURCE_FILE}=*.parquet/part-*.parquet"):
        name = part.rsplit("/", 2)[1].removeprefix(f"{SOURCE_FILE}=")
        datasets.setdefault(unquote(name), []).append(part)
    datasets |= {
        file.rsplit("/", 1)[1]: [file] for file in find_files(spark, path, "*.parquet")
    }
    return dict(sorted(datasets.items()))


def _last_two_path_segments(location: str) -> str:
    return "/".join(location.split("/")[-2:])


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    scheme, rest = location.split(":", 1)
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _merge_footers(locations: list[str]) -> dict:
    """Merge the footer metadata of a file's parts into one record."""
    parts, fingerprints, n_rows = [], [], 0
    for location in locations:
        footer = _read_footer(location)
        if "problem" in footer:
            return footer
        parts.append((location, n_rows, footer["n_groups"]))
        fingerprints.append(footer["edition"])
        n_rows += footer["n_rows"]
    return footer | {
        "parts": parts,
        "n_rows": n_rows,
        "edition": " ".join(fingerprints),
    }


def _read_footer(location: str) -> dict:
    """Read a Parquet footer. Invalid content sets ``problem``; storage errors fail the task."""
    fs, path = _resolve_filesystem(location)
    with fs.open_input_file(path) as stream:
        try:
            file = pq.ParquetFile(stream)
        except (pa.ArrowInvalid, OSError) as error:
            if isinstance(error, OSError) and "thrift" not in str(error).lower():
                raise
            return {"problem": str(error).strip()}
    fields = [
        field.with_type(_UNSIGNED_TO_SIGNED_TYPES.get(field.type, field.type))
        for field in file.schema_arrow
    ]
    try:
        schema = from_arrow_schema(
            pa.schema(fields), prefer_timestamp_ntz=True
        ).toNullable()
    except TypeError as error:
        return {"problem": str(error)}
    file_info = fs.get_file_info(path)
    return {
        "n_rows": file.metadata.num_rows,
        "n_groups": file.metadata.num_row_groups,
        "edition": f"{file_info.size}@{file_info.mtime_ns}",
        "columns": [(field.name, field.dataType.simpleString()) for field in schema],
        "layout": schema.json(),
    }


def _read_first_batches(
    location: str, start: int, row_group: int | None, rows: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    fs, path = _resolve_filesystem(location)
    with pq.ParquetFile(path, filesystem=fs) as file:
        start += sum(
            file.metadata.row_group(group).num_rows for group in range(row_group or 0)
        )
        row_groups = None if row_group is None else [row_group]
        batches = file.iter_batches(row_groups=row_groups, use_threads=False)
        while start < rows and (batch := next(batches, None)) is not None:
            yield start, batch[: rows - start]
            start += len(batch)
