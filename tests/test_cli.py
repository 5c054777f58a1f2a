"""Test the CLI on raw source files, which have no ``trip_id`` or ``file_name`` column."""

import pytest

from cabshare.cli import main
from cabshare.models.pair_model import PairModel
from cabshare.plans.pair_store import PairStore
from cabshare.plans.zone_demand import ZoneDemandTable
from cabshare.sources.month_table import MonthTable
from tests.made_up import make_trip, write_trips


@pytest.fixture
def source(spark, tmp_path) -> str:
    trips = [make_trip(n, f"08:{n:02d}:00", lat=40.7 + n % 2) for n in range(10)]
    write_trips(
        tmp_path / "in" / "trips_2010-01.parquet",
        trips,
        without=["trip_id", "file_name"],
    )
    return str(tmp_path / "in")


def run(command: str) -> None:
    main(command.split())


def test_prepare_then_train_on_sample(source, odd_dir, tmp_path, caplog):
    zones_path = f"{odd_dir}/taxi_zones.parquet"
    sample_args = "--year 2010 --months 1 --rows 6"
    run(
        f"prepare --folder {source} --zones {zones_path} --target {tmp_path} {sample_args}"
    )
    run(f"train --trips {tmp_path}/sample --save-model {tmp_path}/model")
    assert "clean trips: 6" in caplog.text
    assert PairModel.load(f"{tmp_path}/model").terms["pickup_distance"] < 0


def test_stage_full_dataset_then_pair_from_stored_inputs(spark, source, tmp_path):
    run(f"stage-and-train --folder {source} --target {tmp_path} --prefix trips_")
    run(f"store-inputs --trips {tmp_path}/full --table {tmp_path}/inputs")
    run(
        f"pair-stored --table {tmp_path}/inputs --within zone --output {tmp_path}/pairs"
    )
    assert spark.read.parquet(f"{tmp_path}/pairs").count() == 20


def test_ingest_and_update_commands_populate_tables(spark, source, tmp_path):
    run(f"ingest --folder {source} --table {tmp_path}/trips")
    run(f"update-demand --folder {source} --table {tmp_path}/demand")
    run(f"update-pairs --folder {source} --table {tmp_path}/pairs --delivery 1")
    assert (
        MonthTable(spark, f"{tmp_path}/trips")
        .read()
        .select("trip_id")
        .distinct()
        .count()
        == 10
    )
    assert ZoneDemandTable(spark, f"{tmp_path}/demand").read().count() == 2
    assert PairStore(spark, f"{tmp_path}/pairs").pairs().count() == 20


def test_runs_named_query(spark, odd_dir, tmp_path):
    run(f"query radius_sweep --data-dir {odd_dir} --output {tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


def test_help_lists_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert "nearest_partners: Each trip's three closest" in capsys.readouterr().out
