"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much content."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from echopost.llm.tasks import (
    Columns,
    with_computed_columns,
    ragged_indices,
    to_utf8_bytes,
)
from echopost.llm.words import WHITE_SPACE, hash_windows, hash_words, mix_hash64

NAVIGATION, BOILERPLATE, PUNCTUATION = RULES = (
    "navigation",
    "boilerplate",
    "punctuation",
)

# Phrases that identify a short line as site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
    "©",
)

# Navigation link labels, matched against the whole line.
NAVIGATION_LABELS = frozenset(
    {
        "about us",
        "back to top",
        "contact us",
        "home",
        "log in",
        "menu",
        "next page",
        "previous page",
        "read more",
    }
    | {"search", "share", "sign in", "sign up", "skip to content"}
)

_SEPARATORS = tuple(sep.encode() for sep in ("|", " > ", " / ", " · ", " • ", " › "))
_SYMBOL_CHARS = b"#*$%&|<>"
_NOISE_CHARS = _SYMBOL_CHARS + b"!?{}^~"
_SPACE_OR_CONTINUATION = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))
_SENTENCE_END = re.compile(r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]|[:;]$""")
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for lines and documents. A value equal to its threshold passes.

    Attributes:
        max_separators_per_word: Ratio above which a line with two or more separators, such as ``|``, is navigation.
        labels: Lowercase navigation labels, matched against the whole line.
        phrases: Lowercase phrases that flag a line of at most ``max_notice_words`` words as boilerplate.
        max_marks_per_word: Maximum symbols, exclamation and question marks per word, ignoring the first in a line.
        max_lost_percent: Maximum percentage of a document's word characters that line filtering may remove.
        min_words: Minimum word count of a document before cleaning.
        max_repeat_percent: Maximum percentage of those words covered by repeated 5-grams.
    """

    max_separators_per_word: float = 0.15
    labels: frozenset[str] = NAVIGATION_LABELS
    phrases: Sequence[str] = BOILERPLATE_PHRASES
    max_notice_words: int = 40
    max_marks_per_word: float = 0.5
    max_lost_percent: int = 40
    min_words: int = 10
    max_repeat_percent: int = 20

    def broken_by(self, line: bytes) -> str | None:
        """Return the first rule that a non-blank line violates, or None.

        A line without sentence-ending punctuation also violates the punctuation rule.
        """
        n_words = len(line.split())
        normalized = line.decode(errors="replace").strip().lower()
        n_separators = sum(map(line.count, _SEPARATORS))
        if (
            n_separators > max(1, self.max_separators_per_word * n_words)
            or normalized.strip(" .…«»<>") in self.labels
        ):
            return NAVIGATION
        if n_words <= self.max_notice_words and any(
            phrase in normalized for phrase in self.phrases
        ):
            return BOILERPLATE
        if _count_occurrences(
            _NOISE_CHARS, line
        ) - 1 > self.max_marks_per_word * n_words or not _SENTENCE_END.search(
            normalized
        ):
            return PUNCTUATION
        return None


DEFAULT_RULES = QualityRules()

_COUNT_COLUMNS = (
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "lost_chars",
    *(f"n_{rule}_lines" for rule in RULES),
)
_SCHEMA = ", ".join(
    [
        "clean_text string",
        *(f"{name} bigint" for name in ("n_words", "n_repeat_words", *_COUNT_COLUMNS)),
    ]
)


def clean_lines(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES, text_col: str = "text"
) -> DataFrame:
    """Apply the line-level and then the document-level quality rules to each full text, without a shuffle.

    Adds or replaces these columns:

    - ``clean_text``: the text with failing lines removed. Blank lines are preserved.
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: the number of lines each rule
      removed, and ``lost_chars``, the number of code points in their words.
    - ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank duplicates of
      an earlier line) and ``n_repeat_words``: metrics computed on the original text.
    - ``base_failed``: whether the original text is too short or too repetitive.
    - ``kept``: whether the document passes both checks and stays within ``max_lost_percent``.

    A null text is treated as empty, so it has zero counts and is not kept. Results depend only on the row's text.
    """
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_percent * col(
        "word_chars"
    )
    metrics_df = with_computed_columns(
        docs, to_utf8_bytes(text_col), partial(_compute_quality_metrics, rules), _SCHEMA
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def _compute_quality_metrics(rules: QualityRules, values: pa.Array) -> Columns:
    texts = values.to_pylist()
    rows = [_clean_document(rules, text) for text in texts]
    return {
        name: [row[name] for row in rows] for name in ("clean_text", *_COUNT_COLUMNS)
    } | _word_counts(texts)


def _clean_document(rules: QualityRules, text: bytes) -> dict:
    metrics = dict.fromkeys(_COUNT_COLUMNS, 0)
    valid_lines = []
    seen = set()
    for line in text.split(b"\n"):
        if n_chars := len(line.translate(None, _SPACE_OR_CONTINUATION)):
            metrics["word_chars"] += n_chars
            metrics["n_dup_lines"] += line in seen
            seen.add(line)
            if rule := rules.broken_by(line):
                metrics[f"n_{rule}_lines"] += 1
                metrics["lost_chars"] += n_chars
                continue
        valid_lines.append(line)
    return metrics | {
        "n_symbols": _count_occurrences(_SYMBOL_CHARS, text),
        "clean_text": b"\n".join(valid_lines).decode(errors="replace"),
    }


def _count_occurrences(chars: bytes, text: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def _word_counts(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    words = hash_words(texts)
    windows = hash_windows(words, _REPEAT_WINDOW)
    text_idx, _ = ragged_indices(windows.counts)
    _, inverse, occurrences = np.unique(
        windows.values ^ mix_hash64(text_idx), return_inverse=True, return_counts=True
    )
    repeated_idx = np.flatnonzero(occurrences[inverse] > 1)
    # Count words in overlapping repeated windows once. Offset each text by a window to prevent overlap across texts.
    starts = repeated_idx + _REPEAT_WINDOW * text_idx[repeated_idx]
    newly_covered = np.minimum(np.diff(starts, prepend=-_REPEAT_WINDOW), _REPEAT_WINDOW)
    return {
        "n_words": words.counts,
        "n_repeat_words": np.bincount(
            text_idx[repeated_idx], newly_covered, len(texts)
        ).astype(np.int64),
    }
