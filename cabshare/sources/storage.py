"""Utilities for accessing the cluster's shared storage."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from inspect import signature
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabshare.settings import overridden

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths materialized so far in the innermost ``intermediate_tables`` context.
_intermediate_paths: ContextVar[list[str] | None] = ContextVar(
    "intermediates", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cabshare-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/cabshare/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result survives executor loss, has truncated lineage and gives the optimizer accurate size
    statistics, which keeps query plans small and efficient in iterative jobs.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    tracked_paths = _intermediate_paths.get()
    with overridden(
        spark, {} if tracked_paths is None else {_SHUFFLE_CLEANUP_SETTING: "true"}
    ):
        df.write.parquet(path)
    if tracked_paths is not None:
        tracked_paths.append(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Limit the disk usage of a multi-step job by cleaning up its intermediate data.

    Each step's shuffle files are deleted as soon as its table is written. On exit, the tables
    materialized in this context are deleted, unless a DataFrame in the yielded list reads them.
    """
    tracked_paths: list[str] = []
    results: list[DataFrame] = []
    token = _intermediate_paths.set(tracked_paths)
    try:
        yield results
    finally:
        _intermediate_paths.reset(token)
        referenced_dirs = {
            file.rsplit("/", 2)[-2] for df in results for file in df.inputFiles()
        }
        for path in tracked_paths:
            if path.rsplit("/", 1)[-1] not in referenced_dirs:
                fs, hadoop_path = get_hadoop_filesystem(spark, path)
                fs.delete(hadoop_path, True)
            elif (outer_paths := _intermediate_paths.get()) is not None:
                outer_paths.append(path)


def releases_intermediates(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in ``intermediate_tables``. Its first argument must be a DataFrame or session."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        first_arg = next(iter(signature(job).bind(*args, **kwargs).arguments.values()))
        spark = (
            first_arg if isinstance(first_arg, SparkSession) else first_arg.sparkSession
        )
        with intermediate_tables(spark) as results:
            results.append(job(*args, **kwargs))
        return results[0]

    return wrapper


def stored_bytes(df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by ``materialize``."""
    files = df.inputFiles()
    if not files:
        return 0
    fs, hadoop_path = get_hadoop_filesystem(df.sparkSession, unquote(files[0]))
    return fs.getContentSummary(hadoop_path.getParent()).getLength()


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_hadoop_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted full paths of the files under ``folder`` matching a glob ``pattern``."""
    fs, glob_path = get_hadoop_filesystem(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = fs.globStatus(glob_path) or []
    return sorted(status.getPath().toString() for status in statuses if status.isFile())


def list_files_recursive(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list all files under ``folder`` as sorted relative paths."""
    fs, root = get_hadoop_filesystem(spark, folder)
    if not fs.exists(root):
        return []
    prefix_length = len(fs.makeQualified(root).toString()) + 1
    files, paths = fs.listFiles(root, True), []
    while files.hasNext():
        paths.append(files.next().getPath().toString()[prefix_length:])
    return sorted(paths)
