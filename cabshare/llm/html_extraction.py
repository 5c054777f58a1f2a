"""Extract a page's main text as its maximum-scoring token span (Pasternack and Roth, 2009)."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabshare.llm.html_tokens import (
    ARTICLE,
    FURNITURE,
    INLINE_TAGS,
    LINK_WORDS,
    UNMARKED,
    WORDS,
    Token,
    tokenize_html,
)

_ANY_ZONE = "anywhere"
_OTHER_TAG = "#other"

# Prior probability that each token type is main content, before fitting on labelled pages.
_PRIOR_SHARES = {
    **dict.fromkeys(
        [*INLINE_TAGS, *"p br h1 h2 h3 h4 h5 h6 blockquote pre".split()], 0.8
    ),
    **dict.fromkeys(
        "ul ol li dl dt dd table tbody tr td th figure figcaption".split(), 0.5
    ),
    **dict.fromkeys(["a", "div", "section", "article", "main", "hr", _OTHER_TAG], 0.1),
    WORDS: 0.7,
    LINK_WORDS: 0.1,
}
_PRIOR_PSEUDOCOUNT = 20

# Assumed probability that article markup is uninformative about the location of the content.
_MISLABEL_THRESHOLD = 0.02


class TokenWeights:
    """Per-token weights for scoring a span: positive for words and negative for tags.

    If ``p`` is the fraction of tokens of a given type that are content in labelled pages, a word
    scores ``-log(1 - p)`` and a tag ``log(p)``. Paragraph tags therefore get a small penalty, menu
    tags a large one, and link text the smallest reward. Pages with article markup use separate
    probabilities inside and outside that markup; all other pages use the overall probabilities.
    """

    def __init__(self, counts: Mapping[tuple[str, str], tuple[int, int]]):
        """Compute weights from a mapping of (zone, token name) to (content count, total count)."""
        self.weights = {}
        for name, prior in _PRIOR_SHARES.items():
            overall_prob = _share(counts.get((_ANY_ZONE, name)), prior)
            zone_probs = {
                _ANY_ZONE: overall_prob,
                ARTICLE: _share(
                    counts.get((ARTICLE, name)),
                    1 - _MISLABEL_THRESHOLD * (1 - overall_prob),
                ),
                UNMARKED: _share(
                    counts.get((UNMARKED, name)), _MISLABEL_THRESHOLD * overall_prob
                ),
            }
            for zone, prob in zone_probs.items():
                is_text = name in (WORDS, LINK_WORDS)
                self.weights[zone, name] = (
                    -math.log1p(-prob) if is_text else math.log(prob)
                )

    def scores(self, tokens: Sequence[Token]) -> list[float]:
        has_article = _has_article_text(tokens)
        return [
            token.count
            * self.weights[
                token.zone if has_article else _ANY_ZONE, _token_feature(token)
            ]
            for token in tokens
        ]


def fit_token_weights(pages: DataFrame, max_pages: int = 5_000) -> TokenWeights:
    """Fit token weights using the semantic markup in each page's ``html`` as labels.

    Labels are markup such as ``<article>``, ``<main>`` or ``class="post"``, added by the author or
    an annotator; pages without it are ignored. About ``max_pages`` pages are sampled by a hash of
    their HTML. If no page is labelled, the weights fall back to the priors.
    """
    stride = max(math.ceil(pages.count() / max_pages), 1)
    counts = (
        pages.select("html")
        .where(F.pmod(F.xxhash64("html"), stride) == 0)
        .distinct()
        .mapInArrow(
            _count_tokens, "zone string, name string, content boolean, n bigint"
        )
        .groupBy("zone", "name")
        .agg(F.expr("sum(if(content, n, 0))"), F.sum("n"))
        .collect()
    )
    return TokenWeights(
        {
            (zone, name): (n_content, n_total)
            for zone, name, n_content, n_total in counts
        }
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` (see ``main_text``) and ``n_chars`` for each row.

    HTML is never truncated and may be malformed. If it is null or has no visible content, the text
    is empty. Duplicate rows and nulls in the other columns are preserved.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        texts = map(
            partial(main_text, weights=weights), (html.as_py() for html in htmls)
        )
        return pa.array(texts, pa.string())

    text_col = F.arrow_udf(extract_batch, "string")(F.col("html").cast("string"))
    extracted = pages.select("page_id", "url", text_col.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(html: str | None, weights: TokenWeights) -> str:
    """Return the blocks overlapping the top-scoring span, one per line, with whitespace collapsed.

    Elements marked up as boilerplate (menus, ads, forms, comments, etc.) are removed before
    scoring, because a contiguous span could not skip them in the middle of an article.
    """
    tokens = [token for token in tokenize_html(html) if token.zone != FURNITURE]
    best_span = [
        token
        for token in tokens[max_sum_subarray(weights.scores(tokens))]
        if token.count
    ]
    if not best_span:
        return ""
    content_tokens = (
        token
        for token in tokens
        if best_span[0].block <= token.block <= best_span[-1].block
    )
    blocks = (
        " ".join("".join(token.text for token in block).split())
        for _, block in groupby(content_tokens, key=lambda token: token.block)
    )
    return "\n".join(filter(None, blocks))


def max_sum_subarray(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm); empty if no score is positive."""
    best_slice, best_total = slice(0, 0), 0.0
    start, total = 0, 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best_slice = slice(start, index + 1)
            best_total = total
    return best_slice


def _has_article_text(tokens: Sequence[Token]) -> bool:
    return any(
        token.zone == ARTICLE and token.name == WORDS and token.count
        for token in tokens
    )


def _token_feature(token: Token) -> str:
    return token.name if token.name in _PRIOR_SHARES else _OTHER_TAG


def _share(counts: tuple[int, int] | None, prior: float) -> float:
    n_content, n_total = counts or (0, 0)
    return (n_content + _PRIOR_PSEUDOCOUNT * prior) / (n_total + _PRIOR_PSEUDOCOUNT)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, str, bool]] = Counter()
    for batch in batches:
        for html in batch["html"]:
            tokens = tokenize_html(html.as_py())
            for token in tokens if _has_article_text(tokens) else ():
                for zone in (token.zone, _ANY_ZONE):
                    counts[
                        zone, _token_feature(token), token.zone == ARTICLE
                    ] += token.count
    if counts:
        columns = [*map(list, zip(*counts, strict=True)), list(counts.values())]
        yield pa.record_batch(columns, names=["zone", "name", "content", "n"])
