"""Scan texts for credentials, using a trigram index to prefilter candidates for each regex."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cabshare.llm.trigram_index import (
    build_trigram_index,
    posting_id,
    search_index,
    compile_trigram_query,
)
from cabshare.llm.words import rebatch_by_text_size
from cabshare.operators.skew import materialize_lookup

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
)
_FINDINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class SecretRule:
    """A detection regex, compiled with ``re.ASCII``. ``value_group`` captures the secret value.

    Matches are leftmost and non-overlapping. Values shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f][0-9a-f]{23,}"),
)

# Publicly documented key and token formats.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
    ),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: bearer ([\w.~+/=-]{16,})", value_group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]{3,})(?=@)", value_group=1),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of all detected secrets for every row.

    Each span has the rule's ``kind``, the match's ``start`` and exclusive ``end`` in code points,
    and the ``value_start`` of the secret value. Spans are sorted by start, then by rule order.
    Spans from different rules may overlap.

    ``index`` is a precomputed ``build_trigram_index`` result for these documents. If omitted, only
    the postings the rules need are built. A rule with no required trigram runs on every text.

    Texts are never truncated; null and empty texts have no spans. Rows with duplicate or null ids
    share postings, but each row gets only the spans from its own text.
    """
    queries = {
        rule_id: compile_trigram_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    indexed = {
        rule_id: query for rule_id, query in queries.items() if query is not None
    }
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    if indexed:
        if index is None:
            query_trigrams = set().union(
                *(query.trigrams() for query in indexed.values())
            )
            index = build_trigram_index(texts, query_trigrams)
        candidates = materialize_lookup(search_index(index, indexed))
        texts = texts.join(candidates, posting_id() == F.col("posting_id"), "left")
    else:
        texts = texts.withColumn("queries", F.lit(None).cast("array<int>"))
    scan_fn = partial(
        _scan_candidates,
        tuple(rules),
        [rule_id for rule_id in queries if rule_id not in indexed],
    )
    return texts.mapInArrow(scan_fn, from_arrow_schema(_FINDINGS_SCHEMA))


def _scan_candidates(
    rules: Sequence[SecretRule], unindexed: list[int], batches: Iterator[pa.RecordBatch]
):
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def find_spans(
        text: str | None, candidate_rule_ids: list[int] | None
    ) -> list[tuple]:
        spans = []
        for rule_id in sorted(unindexed + (candidate_rule_ids or [])):
            rule = rules[rule_id]
            spans += [
                (rule.kind, *match.span(), match.start(rule.value_group))
                for match in patterns[rule_id].finditer(text or "")
                if len(match[rule.value_group] or "") >= rule.min_length
            ]
        return sorted(spans, key=lambda span: span[1])

    for batch in rebatch_by_text_size(batches):
        spans = list(
            map(find_spans, batch["text"].to_pylist(), batch["queries"].to_pylist())
        )
        yield pa.record_batch(
            [batch["doc_id"], pa.array(spans, pa.list_(_SPAN_TYPE))],
            schema=_FINDINGS_SCHEMA,
        )
