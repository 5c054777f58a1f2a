"""Ingest a dataset folder into the trip table and report the status of every file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabshare.columns import FILE_MONTH_COLUMNS
from cabshare.functions.times import FILE_PREFIX, parse_file_month
from cabshare.plans.staging import list_monthly_files
from cabshare.sources.folder import DatasetFolder
from cabshare.sources.month_table import MonthTable
from cabshare.sources.storage import literal_table


def ingest_folder(
    spark: SparkSession,
    source: str,
    target: str,
    prefix: str = FILE_PREFIX,
    replace: bool = False,
) -> DataFrame:
    """Load the monthly files missing from the table at ``target``, or all of them if ``replace``.

    Returns one row per file in the folder and its subfolders. ``status`` is 'ignored' if the file
    is not named ``prefix`` + 'YYYY-MM.parquet', and otherwise 'unreadable', 'other_layout' or
    'loaded'. For a loaded file, ``n_rows`` and the id range are read back from the table.
    """
    monthly_paths, ignored_paths = list_monthly_files(spark, source, prefix)
    folder = DatasetFolder(spark, source, monthly_paths)
    table = MonthTable(spark, target, prefix)
    accepted_files = [
        file for file in folder.files if file.file_name not in folder.rejected
    ]
    load = table.replace_months if replace else table.add_new_months
    load(folder.trips(), [file.file_name for file in accepted_files if not file.n_rows])

    def get_status(file) -> str:
        if file.file_name in folder.rejected:
            return "unreadable" if file.problem else "other_layout"
        return "loaded"

    status_rows = [
        (f.file_name, get_status(f), *parse_file_month(f.file_name, prefix))
        for f in folder.files
    ]
    file_statuses = literal_table(
        spark,
        status_rows + [(path, "ignored", None, None) for path in ignored_paths],
        "file_path string, status string, file_year int, file_month int",
    )
    monthly_stats = (
        table.read()
        .groupBy(F.lit("loaded").alias("status"), *FILE_MONTH_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            F.min("trip_id").alias("min_trip_id"),
            F.max("trip_id").alias("max_trip_id"),
        )
    )
    return file_statuses.join(
        monthly_stats, ["status", *FILE_MONTH_COLUMNS], "left"
    ).selectExpr(
        *file_statuses.columns,
        "if(status = 'loaded', zeroifnull(n), NULL) AS n_rows",
        "min_trip_id",
        "max_trip_id",
    )
