"""Training corpus pipeline: language ID, deduplication, decontamination and source mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``benchmark`` and ``labels`` tables. All stages but the last preserve the columns of ``docs``,
including extra columns of any name. Every stage processes the full text of each document, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabshare.llm.decontamination import drop_contaminated
from cabshare.llm.language_id import fit_language_model, filter_by_language_confidence
from cabshare.llm.line_dedup import remove_duplicate_lines
from cabshare.llm.mixing import resample
from cabshare.llm.near_dedup import drop_near_duplicates
from cabshare.llm.queries import balanced_rates
from cabshare.sources.storage import materialize, releases_intermediates
from cabshare.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is identified with confidence, and set ``lang`` to it.

    The model is trained on rows with a non-null ``lang``; if there are none, the result is empty.
    Null texts and texts without letters are dropped. Duplicate rows and null ids get no special
    handling.
    """
    return filter_by_language_confidence(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and recompute ``n_chars``.

    Documents whose remaining text is null, empty or whitespace-only are dropped. Rows with the same
    id and text are deduplicated, and null ids sort last.
    """
    deduped_df = remove_duplicate_lines(docs).where(F.col("text").rlike(r"\S"))
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return deduped_df.select(
        *(
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates.

    Identical rows count as duplicates, null and empty texts form one cluster, and null ids sort
    last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a match for a benchmark item.

    Null and empty texts are kept. Duplicate rows and null ids get no special handling.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows so that each domain reaches its target weight.

    Adds ``domain`` and ``copy_no``, overwriting existing columns with those names. Null and empty
    texts are dropped. Duplicate rows each get the same number of copies, and null ids get no
    special handling.
    """
    return resample(docs, balanced_rates(docs, read_table(spark, sf_dir, "labels")))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


@releases_intermediates
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
