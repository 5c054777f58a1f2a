"""Tests for listing, scanning, sampling, reporting on and staging dataset folders."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabshare.plans import ingest, staging, training
from cabshare.sources import per_file
from cabshare.sources.folder import DatasetFolder
from tests.made_up import make_trip, write_trips

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (
    f"trips_2010-0{month}.parquet" for month in range(1, 6)
)
NEWER_FILE_NAME = "trips_2024-01.parquet"
ID_COLUMN_TYPES = {"trip_id": "bigint"}


def write_month(path: Path, trip_ids, **options) -> None:
    trips = [make_trip(n, f"08:{n % 60:02d}:00") for n in trip_ids]
    write_trips(path, trips, without=["file_name"], **options)


@pytest.fixture
def folder(tmp_path) -> Path:
    """Create a folder with two schemas, an empty month, unrelated files and simulated failed downloads."""
    root = tmp_path / "data set [1]"
    write_month(root / JANUARY, range(50, 0, -1), row_group_size=7)
    write_month(root / FEBRUARY, [101, 102])
    write_month(root / MARCH, [])
    write_month(root / "backup" / JANUARY, [999])
    write_month(root / "nested.parquet" / "part.parquet", [998])
    write_month(root / "LOUD.PARQUET", [997])
    newer_columns = {
        "trip_id": [201],
        "Passenger_Count": [2.0],
        "vendorid": pa.array([1], pa.int32()),
    }
    pq.write_table(pa.table(newer_columns), root / NEWER_FILE_NAME)
    (root / APRIL).write_text("<html>No such month</html>")
    (root / MAY).write_bytes(b"")
    (root / "trips_2010-01_info.txt").write_text("a note")
    return root


@pytest.fixture
def dataset(spark, folder) -> DatasetFolder:
    return DatasetFolder(spark, str(folder))


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_row_counts_include_empty_and_corrupt_files(dataset):
    assert rows(dataset.row_counts()) == [
        (JANUARY, True, 50),
        (FEBRUARY, True, 2),
        (MARCH, True, 0),
        (APRIL, False, None),
        (MAY, False, None),
        (NEWER_FILE_NAME, True, 1),
    ]


def test_file_with_corrupt_footer_is_unreadable(spark, tmp_path):
    # Synthetic file: valid Parquet magic bytes around a corrupt footer.
    (tmp_path / MAY).write_bytes(
        b"PAR1" + b"\xff" * 40 + (40).to_bytes(4, "little") + b"PAR1"
    )
    assert rows(DatasetFolder(spark, str(tmp_path)).row_counts()) == [
        (MAY, False, None)
    ]


def test_schemas_are_reported_per_file(dataset):
    schemas = rows(dataset.schemas())
    assert len(schemas) == 3 * 19 + 3
    assert [row[1:] for row in schemas if row[0] == NEWER_FILE_NAME] == [
        (0, "trip_id", "bigint"),
        (1, "Passenger_Count", "double"),
        (2, "vendorid", "int"),
    ]


def test_required_columns_are_checked_per_file(dataset):
    status = {row[:2]: row[2:] for row in rows(dataset.check_columns())}
    assert len(status) == 6 * 6
    assert status[MARCH, "pickup_datetime"] == ("ok", "string")
    assert status[NEWER_FILE_NAME, "passenger_count"] == ("other_type", "double")
    assert status[NEWER_FILE_NAME, "pickup_latitude"] == ("missing", None)
    assert status[APRIL, "trip_distance"] == ("unreadable", None)


def test_scan_handles_mixed_schemas_and_indexes_rows_across_splits(dataset, settings):
    settings({"spark.sql.files.maxPartitionBytes": 2000})
    scanned = rows(
        dataset.scan(
            ID_COLUMN_TYPES | {"passenger_count": "double", "pickup_latitude": "double"}
        )
    )
    assert scanned[:50] == [(JANUARY, n, 50 - n, 1.0, 40.755) for n in range(50)]
    assert scanned[52:] == [(NEWER_FILE_NAME, 0, 201, 2.0, None)]


@pytest.mark.parametrize(
    "name", ["a b+c%20.parquet", "[x]{y}*.parquet", "_old.parquet"]
)
def test_file_names_with_special_characters_are_scanned_and_sampled(
    spark, tmp_path, name
):
    write_month(tmp_path / "in" / name, [1, 2], row_group_size=1)
    dataset = DatasetFolder(spark, str(tmp_path / "in"))
    target = str(tmp_path / "out")
    assert rows(dataset.scan(ID_COLUMN_TYPES)) == [(name, 0, 1), (name, 1, 2)]
    for sample_size, expected in ((1, [(1, name, 0)]), (0, [])):
        per_file.write_samples(dataset, target, sample_size)
        assert rows(per_file.read_parts(spark, target, "trip_id bigint")) == expected


def test_files_from_other_writers_are_copied_and_sampled(spark, tmp_path):
    timestamp = datetime(2010, 3, 14, 2, 30)
    columns = {
        "small": pa.array([200], pa.uint8()),
        "large": pa.array([2**63], pa.uint64()),
        "coded": pa.array(["cash"]).dictionary_encode(),
        "long_text": pa.array(["card"], pa.large_string()),
        "time": pa.array([timestamp], pa.timestamp("ms")),
        "nothing": pa.nulls(1),
    }
    (tmp_path / "in").mkdir()
    pq.write_table(pa.table(columns), tmp_path / "in" / MAY)
    dataset = DatasetFolder(spark, str(tmp_path / "in"))
    per_file.write_copies(dataset, dataset.valid_files, str(tmp_path / "copy"))
    per_file.write_samples(dataset, str(tmp_path / "sample"))
    for output in ("copy", "sample"):
        output_df = spark.read.parquet(str(tmp_path / output))
        assert rows(output_df) == [(200, 2**63, "cash", "card", timestamp, None, MAY)]


def test_missing_folder_returns_empty_results(spark, tmp_path):
    dataset = DatasetFolder(spark, str(tmp_path / "nothing"))
    per_file.write_samples(dataset, str(tmp_path / "sample"))
    per_file.write_reports(dataset, str(tmp_path / "reports"))
    assert rows(dataset.scan(ID_COLUMN_TYPES)) == rows(dataset.row_counts()) == []
    assert (
        rows(per_file.read_parts(spark, str(tmp_path / "sample"), "trip_id bigint"))
        == []
    )
    assert rows(per_file.read_reports(spark, str(tmp_path / "reports"))) == []


def test_month_selection_prunes_files_and_logs_failures(spark, folder, caplog):
    selected_df = DatasetFolder.of_months(
        spark, str(folder), 2010, [2, 4, 6]
    ).scan_with_month(ID_COLUMN_TYPES)
    assert rows(selected_df) == [
        (FEBRUARY, 0, 101, 2010, 2),
        (FEBRUARY, 1, 102, 2010, 2),
    ]
    assert [Path(file).name for file in selected_df.inputFiles()] == [FEBRUARY]
    assert APRIL in caplog.text and "trips_2010-06.parquet" in caplog.text


@pytest.mark.parametrize(("year", "months"), [(None, [1]), (2010, []), (2010, [13])])
def test_invalid_month_selection_raises(spark, folder, year, months):
    with pytest.raises(ValueError, match="month"):
        DatasetFolder.of_months(spark, str(folder), year, months)


def test_sample_preserves_source_schema_and_row_order(dataset, folder, tmp_path):
    per_file.write_samples(dataset, str(tmp_path / "sample"), rows=10)
    for name in (JANUARY, FEBRUARY, MARCH, NEWER_FILE_NAME):
        (part_file,) = (tmp_path / "sample" / f"source_file={name}").glob("*.parquet")
        assert (
            pq.ParquetFile(part_file)
            .read()
            .equals(pq.ParquetFile(folder / name).read()[:10])
        )


def test_write_reports_overwrites_existing_reports(spark, folder, tmp_path):
    target = str(tmp_path / "reports")
    per_file.write_reports(DatasetFolder(spark, str(folder)), target)
    pq.write_table(pa.table({"trip_id": [1, 2]}), folder / NEWER_FILE_NAME)
    per_file.write_reports(DatasetFolder(spark, str(folder)), target)
    lines = [
        line
        for name, _, line in rows(per_file.read_reports(spark, target))
        if name == NEWER_FILE_NAME
    ]
    assert lines == [
        f"File: {NEWER_FILE_NAME}",
        "Number of rows: 2",
        "Schema:",
        "trip_id: bigint",
    ]


def test_staging_skips_already_staged_months_and_overwrites_changed_ones(
    spark, folder, tmp_path
):
    target = str(tmp_path / "published")

    def run_staging() -> list[str]:
        zones_df = spark.range(3)
        return staging.prepare_dataset(
            spark, str(folder), target, 2010, [1, 3, 4], zones_df, 10
        )

    expected = [
        ("full", JANUARY, 50, 1, 50),
        ("full", MARCH, 0, None, None),
        ("map", "taxi_zones", 3, None, None),
        ("sample", JANUARY, 10, 41, 50),
        ("sample", MARCH, 0, None, None),
    ]
    for expected_copied in ([JANUARY, MARCH], []):
        assert run_staging() == expected_copied
        assert rows(staging.summarise_published_dataset(spark, target)) == expected
    write_month(folder / JANUARY, [7])
    assert run_staging() == [JANUARY]
    assert rows(staging.summarise_published_dataset(spark, target))[0] == (
        "full",
        JANUARY,
        1,
        7,
        7,
    )


def test_train_on_folder_reports_rejection_reasons(spark, folder):
    run, used, rejected = training.train_on_folder(spark, str(folder))
    assert used == [JANUARY, FEBRUARY, MARCH] and run.clean_trips == 52
    assert rejected[APRIL] == rejected[MAY] == "not valid Parquet"
    assert rejected[NEWER_FILE_NAME].startswith(
        "lacks pickup_datetime, dropoff_datetime"
    )


def test_staged_copy_is_readable_as_dataset_folder(
    spark, folder, dataset, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 4000})
    target = str(tmp_path / "published")
    for _ in range(2):
        staging.prepare_dataset(
            spark, str(folder), target, 2010, [1, 2, 3], spark.range(3)
        )
    settings({"spark.sql.files.maxPartitionBytes": "128m"})
    assert spark.read.parquet(f"{target}/taxi_zones").count() == 3
    staged = DatasetFolder(spark, f"{target}/full")
    assert len(staged.files[0].parts) > 1
    assert (
        rows(staged.scan(ID_COLUMN_TYPES)) == rows(dataset.scan(ID_COLUMN_TYPES))[:52]
    )
    assert rows(staged.row_counts()) == rows(dataset.row_counts())[:3]
    per_file.write_samples(staged, str(tmp_path / "sample"), rows=20)
    sample = DatasetFolder(spark, str(tmp_path / "sample"))
    assert (
        rows(sample.scan(ID_COLUMN_TYPES))[:20]
        == rows(dataset.scan(ID_COLUMN_TYPES))[:20]
    )
    assert training.train_on_folder(spark, f"{target}/full").run.clean_trips == 52
    report_df = ingest.ingest_folder(spark, f"{target}/full", str(tmp_path / "table"))
    assert [(row[1], row[4]) for row in rows(report_df)] == [
        ("loaded", n) for n in (50, 2, 0)
    ]


def test_stage_and_train_logs_skipped_files(spark, folder, tmp_path, caplog):
    run, used, rejected = training.stage_and_train(
        spark, str(folder), str(tmp_path / "published")
    )
    assert (used, list(rejected), run.input_rows) == (
        [JANUARY, FEBRUARY, MARCH],
        [NEWER_FILE_NAME],
        52,
    )
    assert len(run.feature_rows) == 5
    assert all(
        f"{name} is left out" in caplog.text
        for name in (APRIL, NEWER_FILE_NAME, "LOUD.PARQUET")
    )


def test_ingest_reports_status_of_every_file_with_custom_prefix(spark, tmp_path):
    source = tmp_path / "in"
    table = tmp_path / "table"
    prefix = "yellow (v1.2)+"
    write_month(source / f"{prefix}2010-01.parquet", [4, 9])
    write_month(source / f"{prefix}2010-02.parquet", [])
    write_month(source / "old" / f"{prefix}2010-01.parquet", [1])
    write_month(source / JANUARY, [2])
    pq.write_table(pa.table({"trip_id": [3]}), source / f"{prefix}2010-03.parquet")
    (source / f"{prefix}2010-04.parquet").write_text("made-up error page")

    def run_ingest(replace: bool = False) -> list[tuple]:
        report_df = ingest.ingest_folder(
            spark, str(source), str(table), prefix, replace
        )
        return [row[1:] for row in rows(report_df)]

    expected = [
        *[("ignored", None, None, None, None, None)] * 2,
        ("loaded", 2010, 1, 2, 4, 9),
        ("loaded", 2010, 2, 0, None, None),
        ("other_layout", 2010, 3, None, None, None),
        ("unreadable", 2010, 4, None, None, None),
    ]
    assert run_ingest() == expected
    written_paths = set(table.rglob("*"))
    write_month(source / f"{prefix}2010-01.parquet", [])
    assert run_ingest() == expected and set(table.rglob("*")) == written_paths
    assert run_ingest(replace=True)[2] == ("loaded", 2010, 1, 0, None, None)
