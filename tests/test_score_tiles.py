"""Tests for counting pairs by score across multiple hours."""

import pytest
from pyspark.sql import functions as F
from cabshare.models.score_tiles import count_by_score
from cabshare.operators.pairs import label_pairs, pairs_same_hour
from tests.busy_hours import make_busy_trips_df


@pytest.mark.parametrize(("lane_scores", "table_side"), [(500, 3_500), (2_600, 600)])
def test_score_counts_match_pair_join_when_partitioned_or_tables_overflow(
    spark, monkeypatch, lane_scores, table_side
):
    monkeypatch.setattr("cabshare.models.score_tiles._LANE_SCORES", lane_scores)
    trips_df = make_busy_trips_df(spark, n_trips=1_400, n_hours=2).selectExpr(
        "*",
        "nullif(string(pickup_hour), '0') AS part",
        "double(trip_id % 899) AS first",
        "double(trip_id % 701) AS second",
    )
    counts_df = (
        count_by_score(trips_df, table_side)
        .groupBy("part", "margin")
        .sum("pairs", "shareable")
    )
    grouped_pairs = label_pairs(pairs_same_hour(trips_df)).groupBy(
        "part_a", F.expr("first_a + second_b")
    )
    assert set(counts_df.collect()) == set(
        grouped_pairs.agg(F.count("*"), F.sum("label")).collect()
    )
