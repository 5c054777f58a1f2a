"""Identify the language of a text by selecting the PPM model that compresses it best."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.llm.ppm import MAX_ORDER, ContextTree, iter_ngram_blocks
from cabshare.llm.words import Ragged, rebatch_by_text_size
from cabshare.operators.skew import lookup
from cabshare.sources.storage import materialize

UNDETERMINED = "und"

_CHUNK_BYTES = 2_000_000
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """PPM model with one context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each text (rows) under each language (columns).

        The counts are static, so a byte's cost depends only on its n-gram and each distinct n-gram
        is scored once per block.
        """
        bits = np.zeros((len(texts), len(self.trees)))
        for block in iter_ngram_blocks(texts, self.order):
            encoded = pa.array(block.values).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for lang_index, tree in enumerate(self.trees.values()):
                costs = tree.code_lengths(unique_ngrams, self.order)
                bits[:, lang_index] += Ragged(costs[indices], block.bounds).sums()
        return bits

    def guess(self, texts: pa.Array) -> pa.StructArray:
        """Predict ``lang_pred``, ``score`` and ``bits_per_byte`` for each text."""
        texts = texts.fill_null("")
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        valid_rows = np.flatnonzero(has_letter & bool(self.trees))
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        if len(valid_rows):
            bits = self.code_lengths(texts)[valid_rows]
            min_bits = bits.min(axis=1)
            langs[valid_rows] = np.array(list(self.trees), object)[bits.argmin(axis=1)]
            scores[valid_rows] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[valid_rows] = (
                min_bits / pc.binary_length(texts).to_numpy()[valid_rows]
            )
        columns = [
            pa.array(langs, pa.string()),
            scores,
            pa.array(bits_per_byte, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )


def fit_language_model(
    labelled_docs: DataFrame, order: int = 3, max_contexts: int = 200_000
) -> LanguageModel:
    """Fit per-``lang`` next-byte counts for each context of up to ``order`` bytes in ``text``.

    Rows with a null in either column are ignored, and duplicate rows are counted each time. To
    bound the broadcast size, only the top ``max_contexts`` contexts by relative frequency within
    their language are kept, each with at most 256 counts. Pruned contexts back off to shorter ones.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}, not {order}")
    max_order_counts = (
        labelled_docs.select(F.col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(partial(_count_ngrams, order), "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    max_order_counts = materialize(max_order_counts, "grams")
    contexts = (
        max_order_counts.withColumn("depth", F.expr(f"explode(sequence(0, {order}))"))
        .groupBy(
            "lang", "depth", F.expr("gram & (shiftleft(256L, 8 * depth) - 1) AS gram")
        )
        .agg(F.sum("n").alias("n"))
        .groupBy("lang", "depth", F.expr("shiftright(gram, 8) AS context"))
        .agg(
            F.sum("n").alias("total"),
            F.collect_list(F.struct("gram", "n")).alias("followers"),
        )
    )
    bytes_per_lang = max_order_counts.groupBy("lang").agg(F.sum("n").alias("n_bytes"))
    counts = (
        lookup(contexts, bytes_per_lang, ["lang"])
        .orderBy(F.expr("-total / n_bytes"), "depth", "lang", "context")
        .limit(max_contexts)
        .select("lang", F.col("depth").cast("bigint"), F.inline("followers"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            *(lang_counts[name].to_numpy() for name in ("depth", "gram", "n"))
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each row's text.

    ``score`` is the language's posterior probability under a uniform prior; ties are broken by
    language name. Texts are never truncated. A text that is null or has no letters is labelled
    'und' with a score of 0, as is every text if the model has no languages. Duplicate rows and
    rows with null IDs are scored like any other row.
    """
    return docs.select("doc_id", _predict_language(docs, model).alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 6.0,
) -> DataFrame:
    """Keep rows with a confident language prediction and set ``lang`` to that prediction.

    A row is dropped if its text is 'und', scores below ``min_score`` (ambiguous), or exceeds
    ``max_bits_per_byte`` under every language (out of distribution). Other columns are unchanged.
    """
    return (
        docs.select(
            F.struct("*").alias("row"), _predict_language(docs, model).alias("guess")
        )
        .where(F.col("guess.score") >= min_score)
        .where(F.col("guess.bits_per_byte") <= max_bits_per_byte)
        .select(F.col("row").withField("lang", F.col("guess.lang_pred")).alias("row"))
        .select("row.*")
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    # Use cloudpickle to ship the model with its classes, so executors don't need them installed.
    model_broadcast = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def predict_batch(texts: pa.Array) -> pa.Array:
        local_model = cloudpickle.loads(model_broadcast.value)
        chunks = rebatch_by_text_size(
            [pa.record_batch({"text": texts})], size=_CHUNK_BYTES
        )
        return pa.concat_arrays([local_model.guess(chunk["text"]) for chunk in chunks])

    # Mark the UDF nondeterministic so Spark doesn't inline it into a filter and score texts twice.
    return F.arrow_udf(predict_batch, _PREDICTION_SCHEMA).asNondeterministic()(
        F.col("text").cast("string")
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, size=4 * _CHUNK_BYTES):
        for lang in batch["lang"].unique():
            for block in iter_ngram_blocks(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                ngrams, counts = np.unique(block.values, return_counts=True)
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "gram": ngrams, "n": counts})
