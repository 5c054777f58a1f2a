"""Prepare taxi trips, find those that could share a ride, and train classifiers on them."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cabshare import queries
from cabshare.functions.times import FILE_PREFIX
from cabshare.models.pair_model import PairModel
from cabshare.plans import ingest, staging, training
from cabshare.plans.pair_inputs import PairInputTable
from cabshare.plans.pair_store import PairStore
from cabshare.plans.zone_demand import ZoneDemandTable
from cabshare.sources import per_file
from cabshare.sources.folder import DatasetFolder
from cabshare.sources.tables import scan_trips
from cabshare.streaming.closing import ClosingHoursStream
from cabshare.streaming.features import FeatureStream
from cabshare.streaming.pairs import (
    NearestPartnerStream,
    ScoredPairStream,
    ShareablePairStream,
)
from cabshare.streaming.zones import BurstStream, FirstComeStream, ZoneHourDemandStream

STREAMS = {
    "features": FeatureStream,
    "demand": ZoneHourDemandStream,
    "bursts": BurstStream,
    "first-come": FirstComeStream,
    "pairs": ShareablePairStream,
    "nearest": NearestPartnerStream,
    "scores": ScoredPairStream,
    "close-hours": ClosingHoursStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Cluster configuration comes from ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(
        SparkSession.builder.appName(f"cabshare {args.command}").getOrCreate(), args
    )


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``cabshare.queries`` that take ``data_dir``, keyed by name."""
    registry = {}
    for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            takes_data_dir = "data_dir" in inspect.signature(function).parameters
            if (
                takes_data_dir
                and function.__module__ == info.name
                and not name.startswith("_")
            ):
                registry[name] = function
    return dict(sorted(registry.items()))


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the sharing classifier on a Parquet file or directory of trips."""
    variant = training.VARIANTS[args.variant]
    _output_model(
        training.train_on_path(spark, args.trips, variant, args.on_invalid).model, args
    )


def _train_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the files in a dataset folder and fit the classifier on the valid ones."""
    variant = training.VARIANTS[args.variant]
    result = training.train_on_folder(spark, args.folder, variant, args.on_invalid)
    _output_model(result.run.model, args)


def _train_sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the first trips of the selected months to a folder and fit the classifier on them."""
    trips = scan_trips(spark, args.trips)
    variant = training.VARIANTS[args.variant]
    sample_args = args.year, args.months, args.rows
    run = training.train_on_sampled_months(
        trips, args.sample_folder, *sample_args, variant, args.on_invalid, args.prefix
    )
    _output_model(run.model, args)


def _stage_and_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage every monthly file in a dataset folder and fit the classifier on the staged copy."""
    variant = training.VARIANTS[args.variant]
    result = training.stage_and_train(
        spark, args.folder, args.target, args.prefix, variant, args.on_invalid
    )
    _output_model(result.run.model, args)


def _store_inputs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a feature table laid out for pair joins from a Parquet file or directory of trips."""
    PairInputTable(spark, args.table).store(scan_trips(spark, args.trips))


def _pair_stored(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate pairs from a stored feature table and write them to a new folder."""
    feature_table = PairInputTable(spark, args.table)
    pairs = (
        feature_table.zone_pairs()
        if args.within == "zone"
        else feature_table.shareable_pairs()
    )
    pairs.write.parquet(args.output)


def _time_variants(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all training variants on the same trips and compare their run times."""
    training.time_variants(spark, args.trips).show(truncate=False)


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the selected months of a dataset folder with reports, samples and the zone lookup."""
    zones = spark.read.parquet(args.zones)
    staging.prepare_dataset(
        spark,
        args.folder,
        args.target,
        args.year,
        args.months,
        zones,
        args.rows,
        args.prefix,
    )
    staging.summarise_published_dataset(spark, args.target).show(100, truncate=False)


def _sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the first rows of every file in a dataset folder."""
    per_file.write_samples(DatasetFolder(spark, args.folder), args.target, args.rows)


def _describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a report with the row count and schema of every file in a dataset folder."""
    per_file.write_reports(DatasetFolder(spark, args.folder), args.target)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the monthly files of a dataset folder into a trip table."""
    files = ingest.ingest_folder(
        spark, args.folder, args.table, args.prefix, args.replace
    )
    files.orderBy("file_path").show(1000, truncate=False)


def _update_pairs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the shareable pairs table from a delivery folder."""
    PairStore(spark, args.table).update(
        DatasetFolder(spark, args.folder).trips(), args.delivery
    )


def _update_demand(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the new files of a dataset folder into the daily table of pickups per zone."""
    ZoneDemandTable(spark, args.table).merge(DatasetFolder(spark, args.folder).trips())


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the trip files that arrive in an inbox folder."""
    if (args.job == "scores") != bool(args.model):
        raise SystemExit("the job 'scores', and no other, needs --model")
    if args.finish and args.job != "close-hours":
        raise SystemExit("only the job 'close-hours' can be finished")
    job = STREAMS[args.job](spark, args.target, *filter(None, [args.model]))
    job.start(args.inbox, args.interval, args.files_per_batch).awaitTermination()
    if args.finish:
        job.finish()
    if args.compact:
        job.compact()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data directory."""
    result = named_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _output_model(model: PairModel, args: argparse.Namespace) -> None:
    for term, coefficient in model.terms.items():
        print(f"{term:16} {coefficient:.6g}")
    if args.save_model:
        model.save(args.save_model)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabshare", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    _add_training_options(
        add_command("train", _train, "trips"), "hourly_train_and_score"
    )
    _add_training_options(
        add_command("train-folder", _train_folder, "folder"), "zoned_train"
    )
    train_sample_cmd = add_command(
        "train-sample", _train_sample, "trips", "sample-folder"
    )
    _add_training_options(train_sample_cmd, "hourly_train_and_score")
    _add_month_options(train_sample_cmd)
    stage_cmd = add_command("stage-and-train", _stage_and_train, "folder", "target")
    _add_training_options(stage_cmd, "hourly_train_and_score")
    _add_prefix_option(stage_cmd)
    add_command("time-variants", _time_variants, "trips")
    add_command("store-inputs", _store_inputs, "trips", "table")
    pair_stored_cmd = add_command("pair-stored", _pair_stored, "table", "output")
    pair_stored_cmd.add_argument(
        "--within", choices=["radius", "zone"], default="radius"
    )

    _add_month_options(add_command("prepare", _prepare, "folder", "zones", "target"))
    sample_cmd = add_command("sample", _sample, "folder", "target")
    sample_cmd.add_argument(
        "--rows", type=int, default=100, help="rows to keep of each file"
    )
    add_command("describe", _describe, "folder", "target")
    ingest_cmd = add_command("ingest", _ingest, "folder", "table")
    _add_prefix_option(ingest_cmd)
    ingest_cmd.add_argument(
        "--replace", action="store_true", help="overwrite months already stored"
    )
    update_pairs_cmd = add_command("update-pairs", _update_pairs, "folder", "table")
    update_pairs_cmd.add_argument(
        "--delivery", type=int, required=True, help="higher for later deliveries"
    )
    add_command("update-demand", _update_demand, "folder", "table")

    stream_cmd = add_command("stream", _stream, "inbox", "target")
    stream_cmd.add_argument("job", choices=STREAMS)
    stream_cmd.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    stream_cmd.add_argument(
        "--model", metavar="PATH", help="a saved model, for the job 'scores'"
    )
    stream_cmd.add_argument(
        "--finish", action="store_true", help="when caught up, close all hours"
    )
    stream_cmd.add_argument(
        "--compact", action="store_true", help="when caught up, compact the tables"
    )

    query_cmd = add_command("query", _query, "data-dir")
    summaries = {
        name: inspect.getdoc(func).splitlines()[0]
        for name, func in named_queries().items()
    }
    query_cmd.add_argument("name", choices=summaries, metavar="name")
    query_cmd.add_argument(
        "--output", metavar="PATH", help="a new folder; without it, show some rows"
    )
    query_cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    query_cmd.epilog = "\n".join(
        f"{name}: {summary}" for name, summary in summaries.items()
    )
    return parser


def _add_training_options(
    parser: argparse.ArgumentParser, default_variant: str
) -> None:
    parser.add_argument("--variant", choices=training.VARIANTS, default=default_variant)
    parser.add_argument("--on-invalid", choices=["skip", "error"], default="skip")
    parser.add_argument(
        "--save-model", metavar="PATH", help="a new folder for the fitted model"
    )


def _add_month_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--year", type=int, required=True)
    parser.add_argument("--months", type=int, nargs="+", required=True)
    parser.add_argument(
        "--rows", type=int, default=20_000, help="rows to sample of each file"
    )
    _add_prefix_option(parser)


def _add_prefix_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--prefix", default=FILE_PREFIX, help="files are PREFIXyyyy-mm.parquet"
    )
