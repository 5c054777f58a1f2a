"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabshare.sources.storage import literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma".split(),
    "bb": "sch ber ung ö ä lich ver keit pf ge".split(),
    "cc": "ло ре ми до ва ст пр же ну ок".split(),
}

# Column names that operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "row_key id key root score words lines others row guess rate domain copy_no n_copies kept "
    "names kinds votes queries posting_id host path rule verdict n count"
).split()


def generate_words(rng: random.Random, n_words: int, lang: str = "aa") -> list[str]:
    """Generate words in a synthetic language where short words are frequent and long ones rare."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (len(words) > 1, 0)])
        words[index : index + n_deleted] = generate_words(rng, n_inserted)
    return words


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, langs=None
) -> DataFrame:
    """Build a documents DataFrame coalesced to three partitions. Ids default to 0, 1, 2, ..."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, lang, "web" if text else None, len(text) if text else None)
        for doc_id, text, lang in zip(
            ids, texts, langs or ["aa"] * len(texts), strict=True
        )
    ]
    return literal_table(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in CLASHING_COLUMNS})


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
