"""An inverted index of byte trigrams, and Boolean trigram queries compiled from regexes.

The index folds ASCII case, so one index serves both case-sensitive and case-insensitive patterns.
A query may return false positives, but never false negatives (Cox, 2012).
"""

import operator
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.llm.words import rebatch_by_text_size, utf8_bytes

# A subpattern is expanded to its exact set of matches only if it has at most this many.
_MAX_EXACT_STRINGS = 16

_REPEAT_OPS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR over ``terms``, which are trigrams or nested queries."""

    needs_all: bool
    terms: tuple["bytes | TrigramQuery", ...]

    def trigrams(self) -> set[bytes]:
        parts = (
            {term} if isinstance(term, bytes) else term.trigrams()
            for term in self.terms
        )
        return set().union(*parts)

    def members(self, postings: Column) -> Column:
        """Return the bitmask of matching documents, given a map from trigram to bitmask."""
        masks = (
            (
                F.coalesce(postings[int.from_bytes(term)], F.lit(0))
                if isinstance(term, bytes)
                else term.members(postings)
            )
            for term in self.terms
        )
        return reduce(Column.bitwiseAND if self.needs_all else Column.bitwiseOR, masks)


def compile_trigram_query(pattern: str) -> TrigramQuery | None:
    """Compile a query that every match of ``pattern`` satisfies; None if no trigram is required.

    The pattern is parsed by ``re`` with the ``re.ASCII`` flag.
    """
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Build postings for every ``trigram`` in ``text``, or only for the given ``trigrams``.

    Bit ``i`` of ``members`` represents ``doc_id`` ``64 * block + i``; a null id is treated as 0.
    A full index can be persisted, ideally sorted by trigram, and reused for any pattern.
    """
    codes = (
        None if trigrams is None else [int.from_bytes(trigram) for trigram in trigrams]
    )
    return (
        docs.select(posting_id().alias("id"), "text")
        .mapInArrow(
            partial(_build_postings, codes), "trigram int, block bigint, members bigint"
        )
        .groupBy("trigram", "block")
        .agg(F.bit_or("members").alias("members"))
    )


def search_index(index: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return each candidate document's ``posting_id`` and the ids of the ``queries`` it matches."""
    query_trigrams = reduce(
        operator.or_, (query.trigrams() for query in queries.values())
    )
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "members")))
    query_matches = [
        F.struct(
            F.lit(query_id).alias("query"),
            query.members(F.col("postings")).alias("members"),
        )
        for query_id, query in queries.items()
    ]
    return (
        index.where(F.col("trigram").isin(sorted(map(int.from_bytes, query_trigrams))))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", F.inline(F.array(*query_matches)))
        .where("members != 0")
        .selectExpr(
            "*", "explode(filter(sequence(0, 63), i -> getbit(members, i) = 1)) AS bit"
        )
        .groupBy(F.expr("64 * block + bit AS posting_id"))
        .agg(F.collect_list("query").alias("queries"))
    )


def posting_id() -> Column:
    """Return a document's id in the index: ``doc_id`` as a bigint, or 0 if null."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0))


def _build_postings(codes: list[int] | None, batches: Iterator[pa.RecordBatch]):
    is_indexed = np.full(1 << 24, codes is None)
    is_indexed[codes or []] = True
    for batch in rebatch_by_text_size(batches):
        text = utf8_bytes(pc.ascii_lower(batch["text"]))
        data = text.values.astype(np.int32)
        trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        offsets = np.flatnonzero(is_indexed[trigrams])
        row_idx = np.searchsorted(text.bounds, offsets, "right") - 1
        in_bounds = offsets + 3 <= text.bounds[row_idx + 1]
        ids = batch["id"].to_numpy()[row_idx[in_bounds]]
        trigrams = trigrams[offsets[in_bounds]]
        postings = pa.table(
            {"trigram": trigrams, "block": ids >> 6, "bit": 1 << (ids & 63)}
        )
        distinct = postings.group_by(
            postings.column_names, use_threads=False
        ).aggregate([])
        grouped = distinct.group_by(["trigram", "block"], use_threads=False)
        masks = grouped.aggregate([("bit", "sum")])
        yield from masks.rename_columns({"bit_sum": "members"}).to_batches()


# The analysis of a subpattern: its exact set of matches, a query, or None if it is unconstrained.
_RegexInfo = set[bytes] | TrigramQuery | None


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    return _concatenate([_analyze_node(op, arg) for op, arg in nodes])


def _concatenate(parts: list[_RegexInfo]) -> _RegexInfo:
    conjuncts, exact_set = [], {b""}
    for part in parts:
        if not isinstance(part, set):
            conjuncts += [exact_set, part]
            exact_set = {b""}
            continue
        if len(exact_set) * len(part) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_set)
            exact_set = {b""}
        exact_set = {prefix + suffix for prefix in exact_set for suffix in part}
    return _all_of(map(_as_query, [*conjuncts, exact_set])) if conjuncts else exact_set


def _analyze_node(op, arg) -> _RegexInfo:
    if op is syntax.LITERAL:
        return {chr(arg).encode(errors="surrogatepass").lower()}
    if op is syntax.RANGE and arg[1] - arg[0] < _MAX_EXACT_STRINGS:
        codes = range(arg[0], arg[1] + 1)
        return _merge_alternatives(
            [_analyze_node(syntax.LITERAL, code) for code in codes]
        )
    if op is syntax.IN:
        return _merge_alternatives([_analyze_node(*member) for member in arg])
    if op is syntax.BRANCH:
        return _merge_alternatives([_analyze_sequence(branch) for branch in arg[1]])
    if op is syntax.SUBPATTERN:
        # Unicode case folding equates letters that the index treats as distinct.
        return None if arg[1] & re.UNICODE else _analyze_sequence(arg[3])
    if op in _REPEAT_OPS:
        min_count = arg[0]
        max_count = arg[1]
        body = _analyze_sequence(arg[2])
        if (min_count, max_count) == (0, 1):
            return _merge_alternatives([{b""}, body])
        required = [body] * min(min_count, 3)
        return _concatenate(
            required if len(required) == max_count else [*required, None]
        )
    return {b""} if op in _ZERO_WIDTH_OPS else None


def _merge_alternatives(parts: list[_RegexInfo]) -> _RegexInfo:
    if all(isinstance(part, set) for part in parts):
        exact_set = set().union(*parts)
        if len(exact_set) <= _MAX_EXACT_STRINGS:
            return exact_set
    return _any_of([_as_query(part) for part in parts])


def _as_query(reading: _RegexInfo) -> TrigramQuery | None:
    if not isinstance(reading, set):
        return reading
    return _any_of(
        [
            _all_of(text[i : i + 3] for i in range(len(text) - 2))
            for text in sorted(reading)
        ]
    )


def _all_of(terms: Iterable) -> TrigramQuery | None:
    unique_terms = tuple(dict.fromkeys(term for term in terms if term is not None))
    return TrigramQuery(True, unique_terms) if unique_terms else None


def _any_of(terms: list) -> TrigramQuery | None:
    return None if None in terms else TrigramQuery(False, tuple(dict.fromkeys(terms)))
