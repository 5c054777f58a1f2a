"""Run one corpus operator on the tables in a data directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cabshare.llm import queries

OPERATORS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected operator and write Parquet. ``spark-submit`` supplies the cluster config."""
    parser = argparse.ArgumentParser(prog="python -m cabshare.llm", description=__doc__)
    parser.add_argument("operator", choices=OPERATORS)
    parser.add_argument("--data-dir", required=True, metavar="PATH")
    parser.add_argument("--output", required=True, metavar="PATH", help="a new folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cabshare {args.operator}").getOrCreate()
    OPERATORS[args.operator](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
