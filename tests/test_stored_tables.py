"""Tests for job-maintained tables: idempotent reruns, failure recovery and incremental writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cabshare.operators.trips import cached
from cabshare.plans.pair_inputs import PairInputTable
from cabshare.plans.pair_store import PairStore
from cabshare.plans.zone_demand import ZoneDemandTable
from cabshare.sources.month_table import MonthTable
from cabshare.sources.storage import (
    materialize,
    releases_intermediates,
    get_shared_folder,
)
from cabshare.sources.versions import ChangeLog, publish, read_published
from tests.made_up import make_trip, make_trips_df


def month(month_num: int, trip_ids) -> list[dict]:
    file_name = f"trips_2010-{month_num:02d}.parquet"
    return [
        make_trip(i, f"2010-{month_num:02d}-05 08:{i:02d}:00", file_name=file_name)
        for i in trip_ids
    ]


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def read_trip_and_run_ids(table: MonthTable) -> list[tuple[int, int]]:
    return sorted((row.trip_id, row.loaded_by_run) for row in table.read().collect())


@pytest.fixture
def fail_next_write(monkeypatch):
    """Return a function that makes only the n-th subsequent ``ChangeLog.write`` call fail."""
    original_write = ChangeLog.write

    def inject_failure(writes_until_failure: int) -> None:
        def failing_write(log, rows, version):
            nonlocal writes_until_failure
            writes_until_failure -= 1
            if writes_until_failure == 0:
                raise OSError("made-up outage")
            original_write(log, rows, version)

        monkeypatch.setattr(ChangeLog, "write", failing_write)

    return inject_failure


def test_materialize_writes_to_configured_checkpoint_dir(spark, settings, tmp_path):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": tmp_path})
    assert materialize(spark.range(3), "numbers").count() == 3
    assert get_parquet_mtimes(tmp_path)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_publish_replaces_data_only_on_success(spark, tmp_path):
    publish(spark.range(5), str(tmp_path))
    with pytest.raises(Exception, match="made-up outage"):
        publish(
            spark.range(9).where(F.raise_error("made-up outage").isNull()),
            str(tmp_path),
        )
    assert read_published(spark, str(tmp_path)).count() == 5
    publish(spark.range(2), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 2


def test_direct_read_of_published_table_returns_only_latest_version(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("not ours")
    for n_rows in (0, 6, 2, 0):
        df = spark.range(n_rows).selectExpr("id", "id % 3 AS third")
        for path, partition_cols in ((tmp_path, []), (tmp_path / "_parts", ["third"])):
            assert publish(df, str(path), partition_cols).count() == n_rows
            assert spark.read.schema("id bigint").parquet(str(path)).count() == n_rows
    assert (tmp_path / "_notes.txt").exists()


def test_pair_inputs_are_overwritten_and_joined_without_shuffle(
    spark, tmp_path, capsys
):
    for trip_ids in (range(9), range(4)):
        PairInputTable(spark, str(tmp_path)).store(
            make_trips_df(spark, month(1, trip_ids))
        )
    assert spark.read.parquet(str(tmp_path)).count() == 4
    pairs_df = PairInputTable(spark.newSession(), str(tmp_path)).zone_pairs()
    pairs_df.explain()
    assert pairs_df.count() == 6 and "Exchange" not in capsys.readouterr().out
    assert not spark.catalog.listTables(pattern="pair_inputs*")


def test_job_deletes_intermediate_tables_not_read_by_its_result(
    spark, settings, tmp_path
):
    @releases_intermediates
    def run_job(df):
        for _ in range(3):
            df = materialize(df.selectExpr("id + 1 AS id"), "step")
        return df

    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": tmp_path})
    input_df = materialize(spark.range(1), "given")
    assert run_job(input_df).first().id == 3
    assert sorted(path.name.split("-")[0] for path in tmp_path.glob("*/*")) == [
        "given",
        "step",
    ]


def test_cached_unpersists_on_exception(spark):
    df = spark.range(7)
    with pytest.raises(OSError, match="outage"), cached(df):
        assert df.count() == 7 and df.storageLevel.useMemory
        raise OSError("made-up outage")
    assert not df.storageLevel.useMemory


def test_compaction_preserves_data_and_reduces_files_read(spark, tmp_path):
    change_log = ChangeLog(
        spark, str(tmp_path / "log"), "id bigint, value int", keys=["id"]
    )
    for version in range(4):
        change_log.write(
            spark.range(4 - version).withColumn("value", F.lit(version)), version
        )
        if version == 2:
            change_log.compact()
    assert sorted(change_log.read().collect()) == [(0, 3), (1, 2), (2, 1), (3, 0)]
    assert sorted(change_log.read(before=2).collect()) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 0),
    ]
    scanned_dirs = {
        Path(file).parent.parts[-2:] for file in change_log.read().inputFiles()
    }
    assert scanned_dirs == {("log-snapshots", "version=2"), ("log", "version=3")}


def test_add_new_months_is_idempotent(spark, tmp_path):
    table = MonthTable(spark, str(tmp_path))
    source_df = make_trips_df(spark, month(1, [1]) + month(2, [2]))
    assert table.add_new_months(source_df) == ([(2010, 1), (2010, 2)], [], [])
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert table.add_new_months(source_df) == ([], [(2010, 1), (2010, 2)], [])
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_replace_months_leaves_other_partitions_unchanged(spark, tmp_path):
    table = MonthTable(spark, str(tmp_path))
    table.add_new_months(make_trips_df(spark, month(1, [1]) + month(2, [2, 3])))
    january_dir = tmp_path / "trips" / "file_year=2010" / "file_month=1"
    mtimes_before = get_parquet_mtimes(january_dir)
    table.replace_months(make_trips_df(spark, month(2, [4])))
    assert read_trip_and_run_ids(table) == [(1, 1), (4, 2)]
    assert mtimes_before and get_parquet_mtimes(january_dir) == mtimes_before


def test_uncommitted_load_is_ignored_and_completed_on_retry(
    spark, tmp_path, fail_next_write
):
    MonthTable(spark, str(tmp_path)).add_new_months(make_trips_df(spark, month(1, [1])))
    fail_next_write(1)
    with pytest.raises(OSError, match="outage"):
        MonthTable(spark, str(tmp_path)).add_new_months(
            make_trips_df(spark, month(2, [2]))
        )
    reopened_table = MonthTable(spark, str(tmp_path))
    assert read_trip_and_run_ids(reopened_table) == [(1, 1)]
    reopened_table.add_new_months(
        make_trips_df(spark, month(1, [1]) + month(2, [2, 3]))
    )
    assert read_trip_and_run_ids(reopened_table) == [(1, 1), (2, 2), (3, 2)]


def test_pair_store_recomputes_only_changed_hours(spark, tmp_path):
    store = PairStore(spark, str(tmp_path))
    late_trips = [row | {"file_name": "trips_2010-02.parquet"} for row in month(1, [9])]
    store.update(
        make_trips_df(
            spark, month(1, [1, 2]) + late_trips + month(2, [3, 4]) + month(3, [5, 6])
        )
    )
    store.update(
        make_trips_df(spark, late_trips + month(2, [3, 4, 4]) + month(3, [5])),
        delivery_no=1,
    )
    rewritten_rows = spark.read.parquet(str(tmp_path / "pairs" / "version=1")).collect()
    assert [(row.pickup_date.month, row.copies) for row in rewritten_rows] == [(2, 2)]
    assert sorted(row.pickup_date.month for row in store.pairs().collect()) == [
        1,
        1,
        1,
        2,
    ]


def test_duplicate_and_stale_deliveries_are_ignored(spark, tmp_path):
    store = PairStore(spark, str(tmp_path))
    store.update(make_trips_df(spark, month(1, [1, 2])), delivery_no=5)
    mtimes_before = get_parquet_mtimes(tmp_path)
    for delivery_no in (5, 4, None):
        store.update(make_trips_df(spark, month(1, [1, 2, 3])), delivery_no)
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_pair_store_update_is_atomic(spark, tmp_path, fail_next_write):
    store = PairStore(spark, str(tmp_path))
    store.update(make_trips_df(spark, month(1, [1, 2])))
    fail_next_write(3)
    with pytest.raises(OSError, match="outage"):
        store.update(make_trips_df(spark, month(1, range(10))), delivery_no=1)
    assert (store.trips().count(), store.pairs().count()) == (2, 1)
    store.update(make_trips_df(spark, month(1, [1, 2, 3])), delivery_no=2)
    assert (store.trips().count(), store.pairs().count()) == (3, 3)


def test_demand_merge_counts_each_file_exactly_once_after_failure(
    spark, tmp_path, fail_next_write
):
    late_trips = [row | {"file_name": "trips_2010-02.parquet"} for row in month(1, [3])]
    trips_df = make_trips_df(spark, month(1, [1, 2]) + late_trips)
    fail_next_write(2)
    with pytest.raises(OSError, match="outage"):
        ZoneDemandTable(spark, str(tmp_path)).merge(trips_df)
    table = ZoneDemandTable(spark, str(tmp_path))
    assert table.merge(trips_df) == ["trips_2010-02.parquet"]
    assert table.merge(trips_df) == []
    assert [row[2:] for row in table.read().collect()] == [
        (3, 3, 2, "trips_2010-02.parquet")
    ]
