"""Naive Bayes domain classifier for text, using only built-in Spark functions."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabshare.llm.rows import get_keyed_texts, split_on_whitespace
from cabshare.sources.storage import materialize

_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model. ``vocabulary`` maps each ``word`` hash to per-domain ``log_likelihoods``."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    vocabulary: DataFrame

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return ``row_key``, ``doc_id``, ``n_rows``, ``n_tokens`` and an array of ``posteriors``.

        Rows with the same ID and text are deduplicated, with their count in ``n_rows``. Text is
        tokenized on whitespace. Words in a document are strongly correlated, so the log-likelihood
        is divided by the square root of the in-vocabulary token count. This avoids overconfident
        posteriors for mixed-domain documents.
        """
        domain_indices = range(len(self.domains))
        # Append a null sentinel token to count rows and keep explode from dropping empty texts.
        tokens = F.explode(
            F.array_append(
                split_on_whitespace(F.col("text")), F.lit(None).cast("string")
            )
        )
        doc_stats = (
            get_keyed_texts(docs)
            .select("row_key", "doc_id", tokens.alias("token"))
            .join(
                F.broadcast(self.vocabulary),
                F.xxhash64("token") == F.col("word"),
                "left",
            )
            .groupBy("row_key", "doc_id")
            .agg(
                F.count_if(F.isnull("token")).alias("n_rows"),
                F.count("token").alias("all_tokens"),
                F.count("word").alias("known"),
                *(
                    F.sum(F.col("log_likelihoods")[d]).alias(f"sum_{d}")
                    for d in domain_indices
                ),
            )
        )
        damping = F.sqrt(F.col("known").cast("double") * F.col("n_rows"))
        scores = [
            F.zeroifnull(F.try_divide(f"sum_{d}", damping)) + math.log(self.priors[d])
            for d in domain_indices
        ]
        return (
            doc_stats.withColumn("scores", F.array(*scores).cast("array<double>"))
            .withColumn(
                "odds", F.expr("transform(scores, s -> exp(s - array_max(scores)))")
            )
            .selectExpr(
                "row_key",
                "doc_id",
                "n_rows",
                "all_tokens DIV n_rows AS n_tokens",
                "transform(odds, o -> o / aggregate(odds, 0D, (a, b) -> a + b)) AS posteriors",
            )
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    max_vocab_size: int = 20_000,
) -> DomainClassifier:
    """Fit a classifier on the documents that have a label in ``labels`` (``doc_id``, ``domain``).

    At most ``max_labels`` labels are used, sampled by a hash of the ID. The vocabulary is the top
    ``max_vocab_size`` words by document frequency in that sample. These two limits bound the size
    of all broadcasts. Labels with a null field or no matching document are ignored, and duplicate
    labels count once. If no labels remain, the classifier has no domains.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("domain").cast("string"))
        .dropna()
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "domain")
        .limit(max_labels)
    )
    sampled_labels = materialize(sampled_labels, "domain-labels")
    domain_sizes = dict(sorted(sampled_labels.groupBy("domain").count().collect()))

    counts_by_domain = F.array(
        *(F.count_if(F.col("domain") == domain) for domain in domain_sizes)
    )
    word_counts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "domain",
            F.explode(F.array_distinct(split_on_whitespace(F.col("text")))).alias(
                "token"
            ),
        )
        .groupBy(F.xxhash64("token").alias("word"))
        .agg(
            F.count("*").alias("n"),
            counts_by_domain.cast("array<bigint>").alias("counts"),
        )
        .orderBy(F.desc("n"), "word")
        .limit(max_vocab_size)
    )
    word_counts = materialize(word_counts, "domain-words")
    smoothed = [F.col("counts")[d] + _SMOOTHING for d in range(len(domain_sizes))]
    totals = word_counts.agg(F.count("*"), *map(F.sum, smoothed)).first()[1:]
    log_likelihoods = F.array(
        *(F.log(count / total) for count, total in zip(smoothed, totals, strict=True))
    )
    return DomainClassifier(
        domains=tuple(domain_sizes),
        priors=tuple(
            size / sum(domain_sizes.values()) for size in domain_sizes.values()
        ),
        vocabulary=word_counts.select(
            "word", log_likelihoods.cast("array<double>").alias("log_likelihoods")
        ),
    )
