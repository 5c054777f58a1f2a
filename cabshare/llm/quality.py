"""Score text quality with weak supervision rules, using only built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from cabshare.llm.rows import let, split_on_whitespace
from cabshare.sources.storage import materialize

WINDOW_WORDS = 8

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that with der die und das ist den mit von "
    "le la les de et des un est el los que y en del se las"
).split()

# Matches the start of a malformed word. A well-formed word is a number or letters with at most a
# leading capital, optionally with quotes, brackets and one trailing punctuation mark.
_MALFORMED_WORD_PATTERN = (
    r"""\s(?=\S)(?![\p{Ps}\p{Pi}"'¿¡]?+[\p{L}\p{N}][\p{Ll}\p{Lo}\p{M}\p{N}'’-]*+"""
    r"""[\p{Pe}\p{Pf}"]?+[.,;:!?]?+[\p{Pe}\p{Pf}"]?+(?!\S))"""
)


@dataclass(frozen=True)
class QualityRule:
    """A labeling function defined by two SQL predicates on the ``compute_text_stats`` columns.

    The rule abstains if neither predicate holds.
    """

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


DEFAULT_RULES = (
    QualityRule("length", bad="n_words < 20"),
    QualityRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    QualityRule("symbols", bad="n_symbols > 0.1 * n_words"),
    QualityRule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    QualityRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_windows", bad="n_repeat_words > 0.2 * n_words"),
    QualityRule("vocabulary", bad="n_distinct_words < pow(n_words, 0.7)"),
    QualityRule(
        "plain_words",
        bad="n_odd_words > 0.3 * n_words",
        good="n_odd_words < 0.1 * n_words",
    ),
    QualityRule(
        "function_words",
        bad="n_function_words < 2 AND n_words >= 50",
        good="n_function_words >= least(2 + n_words / 50, 6)",
    ),
    QualityRule(
        "finished_lines",
        bad="n_finished_lines < 0.5 * n_lines",
        good="n_finished_lines > 0.9 * n_lines AND n_odd_words < 0.3 * n_words",
    ),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    min_probability: float = 0.5,
    function_words: Sequence[str] = FUNCTION_WORDS,
) -> DataFrame:
    """Return ``compute_text_stats`` plus ``votes``, ``p_good``, ``base_failed`` and ``kept``.

    Rule accuracies are estimated from the votes on all rows and used to weight the votes in
    ``p_good``, so failing one rule does not automatically reject a text. The only hard filter is
    ``base_failed``: fewer than 20 words, or more than 30% of words in repeated windows. Any other
    text is ``kept`` if ``p_good >= min_probability``.

    Texts are never truncated. Null and empty texts have no words and are not kept. Duplicate rows
    and rows with null ids are scored, and contribute votes, like any other row.
    """
    votes = F.array(*(rule.vote() for rule in rules))
    stats_df = materialize(compute_text_stats(docs, function_words), "measures")
    votes_df = stats_df.withColumn("votes", votes)
    model = fit_label_model(votes_df, len(rules))
    return votes_df.withColumns(
        {
            "p_good": model.probability_good(F.col("votes")),
            "base_failed": F.expr(
                "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
            ),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability))


def compute_text_stats(
    docs: DataFrame, function_words: Sequence[str] = FUNCTION_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the statistics used by the rules, in one pass without a shuffle.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by an eight-word window
    that occurs more than once in the text. ``n_function_words`` counts distinct function words.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_finished_lines": F.size(F.filter(lines, _ends_sentence)),
        "n_distinct_words": F.size("vocabulary"),
        "n_function_words": F.size(
            F.array_intersect("vocabulary", F.lit(list(function_words)))
        ),
        "n_odd_words": F.regexp_count(
            F.concat(F.lit(" "), text), F.lit(_MALFORMED_WORD_PATTERN)
        ),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
    }
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", split_on_whitespace(text))
        .withColumn(
            "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn("vocabulary", F.array_distinct(words))
        .select(
            "doc_id",
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )
    )


def _ends_sentence(line: Column) -> Column:
    return F.substring(line, -4, 4).rlike(r"""[.!?。][\p{Pe}\p{Pf}"']*\s*$""")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Texts whose window hashes are all distinct short-circuit to 0. Otherwise the windows are sorted
    as strings to find exact duplicates.
    """
    n_windows = F.size(words) - WINDOW_WORDS + 1
    starts = F.sequence(F.lit(1), n_windows)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, WINDOW_WORDS))
    )

    def build_window(start: Column) -> Column:
        content = F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
        return F.struct(content.alias("content"), start.alias("start"))

    repeat_starts = let(
        F.sort_array(F.transform(starts, build_window)), _find_repeat_starts
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(let(repeat_starts, _count_covered_words))
    )


def _find_repeat_starts(windows: Column) -> Column:
    def has_adjacent_duplicate(window: Column, index: Column) -> Column:
        neighbours = (F.get(windows, index + offset)["content"] for offset in (-1, 1))
        return window["content"].isin(*neighbours)

    return F.sort_array(F.filter(windows, has_adjacent_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda acc, n: acc + n
    )
