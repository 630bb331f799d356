"""Main text extraction by maximum subsequence segmentation (Pasternack and Roth, 2009).

Labelled pages give the probability p that each kind of token is content. A word scores -log(1 - p), which is
positive, and a tag scores log(p), which is negative. A single pass then finds the span with the maximum sum.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from echopost.llm.markup import (
    ARTICLE,
    FURNITURE,
    INSET,
    OUTSIDE,
    UNMARKED,
    Token,
    tokenize,
    assign_zones,
)
from echopost.llm.tasks import (
    Columns,
    with_computed_columns,
    map_batches,
    to_utf8_bytes,
)

WORD = "word"
LINKED_WORD = "linked word"
BLOCK_TAG = "block tag"
INLINE_TAG = "inline tag"

# (zone, token kind, element of the token or its enclosing block). There are fewer than 2,000 distinct features.
Feature = tuple[str, str, str]

# Prior content probability by zone and token kind, and the prior's strength as a token pseudocount.
_PRIORS = {
    ARTICLE: {WORD: 0.99, LINKED_WORD: 0.95, BLOCK_TAG: 0.95, INLINE_TAG: 0.99},
    INSET: {WORD: 0.001, LINKED_WORD: 0.001, BLOCK_TAG: 0.9, INLINE_TAG: 0.95},
    FURNITURE: {WORD: 0.001, LINKED_WORD: 0.001, BLOCK_TAG: 0.1, INLINE_TAG: 0.1},
    OUTSIDE: {WORD: 0.001, LINKED_WORD: 0.001, BLOCK_TAG: 0.01, INLINE_TAG: 0.01},
    UNMARKED: {WORD: 0.7, LINKED_WORD: 0.1, BLOCK_TAG: 0.2, INLINE_TAG: 0.6},
}
_PRIOR_TOKENS = 5


@dataclass(frozen=True)
class TokenWeights:
    """Feature weights learned from labelled pages. Unseen features fall back to their prior."""

    learned: Mapping[Feature, float] = field(default_factory=dict)

    def __getitem__(self, feature: Feature) -> float:
        return (
            self.learned[feature]
            if feature in self.learned
            else _feature_weight(feature, 0, 0)
        )


def fit_weights(
    pages: DataFrame,
    html_col: str = "html",
    main_text: str | None = None,
    sample_size: int = 2000,
    seed: int = 0,
) -> TokenWeights:
    """Fit token weights on a sample of labelled pages, falling back to the priors if there are none.

    Args:
        main_text: Column with each page's ground-truth text, null where unknown. If omitted, labels come from pages
            that mark their article with ``<article>``, ``<main>`` or similar. Each is also counted with that
            markup ignored, which trains the weights for pages that lack it.
        sample_size: Upper bound on the expected number of distinct pages sampled.
    """
    ground_truth = col(main_text) if main_text else lit(None)
    train_df = pages.select(
        col(html_col).cast("binary").alias("html"),
        ground_truth.cast("binary").alias("truth"),
    )
    train_df = train_df.dropna(subset=["html", "truth"] if main_text else "html")
    is_sampled = (
        pmod(xxhash64("html", lit(seed)), lit(max(train_df.count(), 1))) < sample_size
    )
    schema = "feature array<string>, content bigint, seen bigint"
    counts = map_batches(
        train_df.where(is_sampled).distinct(), _count_features, schema
    ).groupBy("feature")
    totals = counts.agg(F.sum("content"), F.sum("seen")).collect()
    return TokenWeights(
        {
            tuple(feature): _feature_weight(feature, content_count, total_count)
            for feature, content_count, total_count in totals
        }
    )


def extract_text(
    pages: DataFrame, weights: TokenWeights, html_col: str = "html"
) -> DataFrame:
    """Add or replace a ``text`` column with the main text of each full page, without a shuffle.

    The top-scoring span is expanded to block boundaries, and boilerplate inside it, such as adverts, is removed.
    HTML entities are decoded, whitespace is collapsed, and blocks are joined with a single space. Null, empty or
    boilerplate-only pages yield an empty string, and ties go to the first span. Time and memory are linear in
    page length, and each row is processed independently.
    """
    return with_computed_columns(
        pages, to_utf8_bytes(html_col), partial(_extract_batch, weights), "text string"
    )


def max_sum_span(scores: Sequence[float]) -> range:
    """Return the first maximum-sum span (Kadane's algorithm), or an empty range if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = i + 1, 0.0
        elif running_sum > best_sum:
            best_span = range(start, i + 1)
            best_sum = running_sum
    return best_span


def _feature_weight(feature: Feature, content_count: int, total_count: int) -> float:
    zone, kind, _ = feature
    content_prob = (content_count + _PRIOR_TOKENS * _PRIORS[zone][kind]) / (
        total_count + _PRIOR_TOKENS
    )
    return -log(1 - content_prob) if kind in (WORD, LINKED_WORD) else log(content_prob)


def _token_feature(token: Token, zone: str) -> Feature:
    if token.tag is None:
        return zone, LINKED_WORD if token.place.link else WORD, token.place.block
    return (
        (zone, BLOCK_TAG, token.tag)
        if token.breaks
        else (zone, INLINE_TAG, token.place.block)
    )


def _token_size(token: Token) -> int:
    return token.words if token.tag is None else 1


def _extract_batch(weights: TokenWeights, pages: pa.Array) -> Columns:
    return {
        "text": [
            _extract_main_text(weights, page.decode(errors="replace"))
            for page in pages.to_pylist()
        ]
    }


def _extract_main_text(weights: TokenWeights, page: str) -> str:
    tokens = tokenize(page)
    zoned_tokens = list(zip(tokens, assign_zones(tokens)))
    best_span = max_sum_span(
        [
            weights[_token_feature(token, zone)] * _token_size(token)
            for token, zone in zoned_tokens
        ]
    )
    start = next((i for i in reversed(range(best_span.start)) if tokens[i].breaks), 0)
    stop = next(
        (i for i in range(best_span.stop, len(tokens)) if tokens[i].breaks), len(tokens)
    )
    parts = (
        " " if token.breaks else "" if zone in (INSET, FURNITURE) else token.text
        for token, zone in zoned_tokens[start:stop]
    )
    return " ".join("".join(parts).split())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    content_counts, totals = Counter(), Counter()
    for batch in batches:
        for page, ground_truth in zip(batch["html"], batch["truth"]):
            for feature, size, is_content in _label_tokens(
                page.as_py(), ground_truth.as_py()
            ):
                totals[feature] += size
                content_counts[feature] += size * is_content
    yield {
        "feature": list(totals),
        "content": [content_counts[feature] for feature in totals],
        "seen": list(totals.values()),
    }


def _label_tokens(
    page: bytes, ground_truth: bytes | None
) -> Iterator[tuple[Feature, int, bool]]:
    """Yield each token's feature, size and label. A tag counts as content if it lies between content words."""
    tokens = tokenize(page.decode(errors="replace"))
    marked_zones = assign_zones(tokens)
    unmarked_zones = assign_zones(tokens, marked=False)
    if ground_truth is None:
        content_indices = [
            i
            for i, token in enumerate(tokens)
            if token.words and marked_zones[i] == ARTICLE
        ]
    else:
        content_indices = _align(
            tokens, marked_zones, ground_truth.decode(errors="replace")
        )
    if content_indices:
        content_set = set(content_indices)
        for zones in (
            [marked_zones]
            if marked_zones == unmarked_zones
            else [marked_zones, unmarked_zones]
        ):
            for i, (token, zone) in enumerate(zip(tokens, zones)):
                is_content = (
                    i in content_set
                    if token.tag is None
                    else content_indices[0] < i < content_indices[-1]
                )
                yield _token_feature(token, zone), _token_size(token), is_content


def _align(tokens: list[Token], zones: list[str], ground_truth: str) -> list[int]:
    """Return the indices of the tokens matching the ground truth in order, or an empty list if not fully matched."""
    target = "".join(ground_truth.split())
    offset = 0
    content_indices = []
    for i, token in enumerate(tokens):
        chars = "".join(token.text.split())
        if (
            chars
            and zones[i] not in (INSET, FURNITURE)
            and target.startswith(chars, offset)
        ):
            offset += len(chars)
            content_indices.append(i)
    return content_indices if offset == len(target) else []
