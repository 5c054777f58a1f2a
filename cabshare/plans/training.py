"""Training pipeline for the ride-sharing classifier, from raw trips, in four variants."""

import logging
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cabshare.columns import HOUR_KEYS, ZONE_HOUR_KEYS
from cabshare.functions.geo import Rounding
from cabshare.functions.times import FILE_PREFIX
from cabshare.models.fitting import fit_pair_model
from cabshare.models.pair_model import PairModel
from cabshare.models.pair_totals import Pairs, UnlistedPairs, reusable_training_pairs
from cabshare.models.training_data import OnInvalid
from cabshare.operators.trips import (
    clean_trips,
    is_clean,
    preview,
    project_trips,
    trip_features,
)
from cabshare.plans.staging import publish_monthly_files
from cabshare.settings import overridden
from cabshare.sources.folder import SOURCE_FILE, DatasetFolder, monthly_file_names
from cabshare.sources.per_file import per_file_writer, read_parts
from cabshare.sources.storage import literal_table
from cabshare.sources.tables import scan_trips

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Variant:
    """Training configuration: join keys, grid rounding mode, and whether to score the pairs."""

    keys: tuple[str, ...]
    rounding: Rounding
    scores: bool


# The zoned variants are faster because they only join trips within a zone: they miss shareable
# pairs that cross a grid cell boundary, and exclude nearly all non-shareable pairs.
VARIANTS = {
    "hourly_train_and_score": Variant(HOUR_KEYS, "trunc", scores=True),
    "hourly_train": Variant(HOUR_KEYS, "floor", scores=False),
    "zoned_train_and_score": Variant(ZONE_HOUR_KEYS, "trunc", scores=True),
    "zoned_train": Variant(ZONE_HOUR_KEYS, "floor", scores=False),
}

# Spark config overrides benchmarked by ``time_variants``.
TUNED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.leafNodeDefaultParallelism": "24",
}


class LabelScore(NamedTuple):
    """Prediction counts for the training pairs with a given label."""

    label: int
    scored_pairs: int
    predicted_shareable: int


@dataclass(frozen=True)
class TrainingRun:
    """Training result, with five arbitrary ``feature_rows``. ``model.summary`` has pair counts."""

    model: PairModel
    input_rows: int
    clean_trips: int
    scores: list[LabelScore]
    feature_rows: list[Row]


class FolderRun(NamedTuple):
    """Training result for a dataset folder, with the files used and per-file rejection reasons."""

    run: TrainingRun
    used: list[str]
    rejected: dict[str, str]


def train(
    trips: DataFrame,
    variant: Variant,
    on_invalid: OnInvalid = "skip",
    allow_empty: bool = False,
) -> TrainingRun:
    """Clean and pair ``trips``, fit the five-feature classifier, and optionally score the pairs.

    Pairs with a null or non-finite feature are skipped, or fail the job if ``on_invalid`` is
    'error'. An empty training set is also an error, or only a warning if ``allow_empty`` is set.
    """
    trips = project_trips(trips)
    input_rows, n_clean = trips.agg(F.count("*"), F.count_if(is_clean())).first()
    log.info("clean trips: %d of %d", n_clean, input_rows)

    features = trip_features(clean_trips(trips), variant.rounding)
    # Cast to string because Spark supports years outside the range of Python's datetime.
    time_casts = {
        name: F.col(name).cast("string") for name in ("pickup_ts", "pickup_date")
    }
    feature_rows = (
        preview(features.withColumns(time_casts)).collect() if variant.scores else []
    )
    for row in feature_rows:
        log.info("feature row: %s", row.asDict())

    with reusable_training_pairs(features, variant.keys) as pairs:
        model = fit_pair_model(pairs, on_invalid=on_invalid, allow_empty=allow_empty)
        summary = model.summary
        log.info("candidate pairs, one training row each: %d", summary.training_rows)
        log.info(
            "fitted pairs: %d, shareable: %d",
            summary.fitted_pairs,
            summary.shareable_pairs,
        )
        scores = _score_by_label(model, pairs) if variant.scores else []
    return TrainingRun(model, input_rows, n_clean, scores, feature_rows)


def train_on_path(
    spark: SparkSession,
    path: str,
    variant: Variant,
    on_invalid: OnInvalid = "skip",
    allow_empty: bool = False,
) -> TrainingRun:
    """Run ``train`` on a Parquet file or directory."""
    return train(scan_trips(spark, path), variant, on_invalid, allow_empty)


def train_on_sampled_months(
    trips: DataFrame,
    sample_folder: str,
    year: int,
    months: Sequence[int],
    rows: int = 20_000,
    variant: Variant = VARIANTS["hourly_train_and_score"],
    on_invalid: OnInvalid = "skip",
    prefix: str = FILE_PREFIX,
) -> TrainingRun:
    """Write the first ``rows`` raw trips of each monthly file and train on them as a trial run."""
    names = list(dict.fromkeys(monthly_file_names(year, months, prefix)))
    tagged = trips.withColumnRenamed("file_name", SOURCE_FILE)
    heads = (
        tagged.where(F.col(SOURCE_FILE) == n).orderBy("trip_id").limit(rows)
        for n in names
    )
    sample = reduce(DataFrame.union, heads)
    per_file_writer(sample).parquet(sample_folder)
    written = read_parts(
        trips.sparkSession, sample_folder, sample.drop(SOURCE_FILE).schema.toDDL()
    )
    requested = written.where(F.col(SOURCE_FILE).isin(names))
    return train(requested, variant, on_invalid, allow_empty=True)


def train_on_folder(
    spark: SparkSession,
    path: str,
    variant: Variant = VARIANTS["zoned_train"],
    on_invalid: OnInvalid = "skip",
) -> FolderRun:
    """Run ``train`` on the valid files in a dataset folder that have the required columns."""
    return _train_on_files(DatasetFolder(spark, path), variant, on_invalid)


def stage_and_train(
    spark: SparkSession,
    source: str,
    target: str,
    prefix: str = FILE_PREFIX,
    variant: Variant = VARIANTS["hourly_train_and_score"],
    on_invalid: OnInvalid = "skip",
) -> FolderRun:
    """Publish all monthly files from ``source`` to ``target`` and train on the staged copy only."""
    published = publish_monthly_files(spark, source, target, prefix)
    return _train_on_files(published, variant, on_invalid)


def time_variants(spark: SparkSession, path: str, repeats: int = 2) -> DataFrame:
    """Benchmark each variant on the trips at ``path``, plus the first with ``TUNED_SETTINGS``.

    One untimed run per set of join keys warms up the cluster. The jobs then run sequentially,
    ``repeats`` times in alternating order, and each reports its fastest time. Only jobs with the
    same join keys are comparable, so ``speedup`` is relative to the first job with those keys,
    named in ``compared_with``. The session config is restored afterwards.
    """
    baselines = {}
    for name, variant in VARIANTS.items():
        if baselines.setdefault(variant.keys, name) == name:
            train_on_path(spark, path, variant)

    runs = [(name, "session") for name in VARIANTS]
    runs.append((runs[0][0], "tuned"))
    best_seconds = dict.fromkeys(runs, math.inf)
    summaries = {}
    for repeat in range(repeats):
        for run in runs[:: -1 if repeat % 2 else 1]:
            name, settings = run
            start_time = time.perf_counter()
            with overridden(spark, TUNED_SETTINGS if settings == "tuned" else {}):
                summaries[run] = train_on_path(
                    spark, path, VARIANTS[name]
                ).model.summary
            best_seconds[run] = min(best_seconds[run], time.perf_counter() - start_time)

    rows = []
    for run, summary in summaries.items():
        baseline = baselines[VARIANTS[run[0]].keys]
        counts = summary.training_rows, summary.shareable_pairs
        speedup = best_seconds[baseline, "session"] / best_seconds[run]
        rows.append((*run, *counts, best_seconds[run], baseline, speedup))
    return literal_table(
        spark,
        rows,
        "job string, settings string, training_rows bigint, shareable_pairs bigint, "
        "seconds double, compared_with string, speedup double",
    )


def _train_on_files(
    folder: DatasetFolder, variant: Variant, on_invalid: OnInvalid
) -> FolderRun:
    used_files = [
        file.file_name for file in folder.files if file.file_name not in folder.rejected
    ]
    run = train(folder.trips(), variant, on_invalid, allow_empty=True)
    return FolderRun(run, used_files, folder.rejected)


def _score_by_label(model: PairModel, rows: Pairs) -> list[LabelScore]:
    if isinstance(rows, UnlistedPairs):
        counts = rows.predictions(model)
    else:
        scored = model.transform(rows).where("margin IS NOT NULL")
        counts = scored.groupBy("label").agg(F.count("*"), F.sum("prediction"))
    scores = sorted(LabelScore(*row) for row in counts.collect())
    for score in scores:
        log.info("label %d: %d pairs scored, %d predicted shareable", *score)
    return scores
