"""Row keys for joining intermediate results back to their documents, and shared column helpers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIGN_BIT = -(2**63)


def row_key() -> Column:
    """Build a binary key from ``doc_id`` and ``text`` that preserves ``doc_id`` sort order.

    Different texts with the same id get different keys, and null ids sort last. Rows that are
    equal in both columns share a key; null text is treated as empty.
    """
    text = F.coalesce("text", F.lit(""))
    sortable_id = F.lpad(
        F.hex(F.col("doc_id").cast("bigint").bitwiseXOR(_SIGN_BIT)), 16, "0"
    )
    id_key = F.concat(sortable_id, F.lpad(F.hex(F.crc32(text)), 8, "0"))
    return F.unhex(F.coalesce(id_key, F.concat(F.lit("F" * 24), F.md5(text))))


def get_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``row_key``, ``doc_id`` and ``text`` for every row."""
    return docs.select(
        row_key().alias("row_key"),
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string"),
    )


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty tokens on ASCII whitespace. Null text gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
