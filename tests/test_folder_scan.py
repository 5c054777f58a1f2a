"""Tests for tagging dataset folder rows with their source file. File names and trips are synthetic."""

from cabshare.sources.folder import DatasetFolder
from tests.busy_hours import get_physical_plan
from tests.made_up import make_trip, write_trips


def test_scan_tags_rows_with_source_file_without_url_decoding(spark, tmp_path, capsys):
    root = tmp_path / "a folder+100%"
    stems = ["a b", "a+b", "a%20b", "a%2Bb", "50%", "why?#1", "x=y&z;", "[x]{y}^|"]
    names = [f"{stem}.parquet" for stem in stems]
    for trip_id, name in enumerate(names):
        write_trips(
            root / name, [make_trip(trip_id, "08:00:00")], without=["file_name"]
        )
    scanned_df = DatasetFolder(spark, str(root)).scan({"trip_id": "bigint"})
    assert "UrlCodec" not in get_physical_plan(scanned_df, capsys)
    assert sorted(scanned_df.collect()) == sorted(
        (name, 0, n) for n, name in enumerate(names)
    )
