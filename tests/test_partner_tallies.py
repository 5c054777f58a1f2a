"""Tests for partner counts in high-volume hours."""

from pyspark.sql import functions as F

from cabshare.analytics.shareability import compare_pairing_variants
from cabshare.columns import HOUR_KEYS, ZONE_HOUR_KEYS
from cabshare.operators.pairs import candidate_pairs, label_pairs, pairs_within_radius
from cabshare.operators.partners import partial_partner_counts
from tests.busy_hours import make_busy_trips_df, get_physical_plan


def test_partner_counts_have_one_row_per_trip_and_pair_side(spark):
    trips_df = make_busy_trips_df(spark)
    counts_df = partial_partner_counts(trips_df).select(
        "trip_id", "is_later", "partners"
    )
    sides_df = pairs_within_radius(trips_df).selectExpr(
        "stack(2, trip_id_a, true, trip_id_b, false)"
    )
    assert sorted(counts_df.collect()) == sorted(
        sides_df.groupBy(*sides_df.columns).count().collect()
    )


def test_busy_hours_are_counted_without_replicating_rows_per_grid_cell(
    spark, settings, capsys
):
    settings({"spark.cabshare.quietTrips": 25, "spark.cabshare.tileRows": 70})
    trips_df = make_busy_trips_df(spark)
    counts_df = (
        partial_partner_counts(trips_df).groupBy("trip_id", "is_later").sum("partners")
    )
    assert "cell_0" not in get_physical_plan(counts_df, capsys)
    sides_df = pairs_within_radius(trips_df).selectExpr(
        "stack(2, trip_id_a, true, trip_id_b, false)"
    )
    assert sorted(counts_df.collect()) == sorted(
        sides_df.groupBy(*sides_df.columns).count().collect()
    )


def test_pairing_variants_share_a_single_shuffle(spark, settings, capsys):
    settings({"spark.cabshare.tileRows": 70})
    trips_df = make_busy_trips_df(spark)
    report_df = compare_pairing_variants(trips_df)
    assert (
        get_physical_plan(report_df, capsys).count(
            "Exchange hashpartitioning(pickup_date"
        )
        == 1
    )
    counts_by_variant = {row.variant: row[1:3] for row in report_df.collect()}
    for variant, join_keys in (("hour", HOUR_KEYS), ("zone_floor", ZONE_HOUR_KEYS)):
        pairs_df = label_pairs(candidate_pairs(trips_df, join_keys))
        assert counts_by_variant[variant] == tuple(
            pairs_df.agg(F.count("*"), F.sum("label")).first()
        )
