"""Score texts with a hierarchical Pitman-Yor bigram language model trained on the corpus.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that
follow it. All contexts share a root restaurant, with one customer per context table and a uniform base distribution.

The model is never pruned, broadcast or collected. Processing alternates between three kinds of bounded groups:

- text blocks, which count their distinct words and bigrams and later aggregate the scores per text;
- bigram shards, which resample table counts and compute bigram probabilities;
- word shards, which aggregate each word's counts across bigrams and resample the root table counts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from echopost.llm.parcels import (
    BLOCK_TOKENS,
    FAN_OUT,
    MESSAGE_SCHEMA,
    Inbox,
    Routes,
    filter_by_kind,
    shuffle_and_apply,
    map_messages,
    iter_text_blocks,
    collect_counters,
)
from echopost.llm.seating import Restaurant
from echopost.llm.tasks import Columns, map_batches, staged_job, to_utf8_bytes
from echopost.llm.words import hash_words, mix_hash64
from echopost.sources.scratch import materialize, release

# Hash of the end-of-text token, which is also the context of a text's first word.
_END_TOKEN = 0
_BASE_SMOOTHING = 0.1

# A word ID stores the shard in its high bits and the frequency rank within that shard in its low bits.
_RANK_BITS = 32
_RANK_MASK = 2**_RANK_BITS - 1
_COMMON_RANKS = 64

_SCORES_SCHEMA = "id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class PitmanYor:
    """Model priors and Gibbs sampler settings.

    Attributes:
        contexts: Hyperparameters of the context restaurants.
        root: Hyperparameters of the shared root restaurant.
        sweeps: Gibbs sweeps per cycle. Each shard sees the other shards' table counts from the previous cycle.
        burn_in: Cycles to run before the first sample. The sampler starts with one table per dish.
        samples: Number of cycles whose predictions are averaged.
    """

    contexts: Restaurant = Restaurant(discount=0.8, strength=20.0)
    root: Restaurant = Restaurant(discount=0.7, strength=100.0)
    sweeps: int = 2
    burn_in: int = 1
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.samples < 1 or self.sweeps < 1 or self.burn_in < 0:
            raise ValueError("the sampler needs at least one sweep and one sample")


DEFAULT_MODEL = PitmanYor()


@dataclass(frozen=True)
class _CycleTotals:
    """Root restaurant totals after a sampler cycle. Cycle 0 initializes the seating."""

    model: PitmanYor
    vocabulary: int
    number: int = -1
    root_customers: int = 0
    root_tables: int = 0

    def root_probability(
        self, dish_customers: np.ndarray, root_tables: np.ndarray
    ) -> np.ndarray:
        base_prob = 1 / (self.vocabulary + 1)
        return self.model.root.predict(
            dish_customers,
            root_tables,
            self.root_customers,
            self.root_tables,
            base_prob,
        )

    def random(self, *stream_keys: int) -> np.random.Generator:
        return np.random.default_rng([self.model.seed, self.number + 1, *stream_keys])


def score_texts(
    docs: DataFrame,
    training: Column,
    model: PitmanYor = DEFAULT_MODEL,
    text_col: str = "text",
    id_col: str = "doc_id",
    block_tokens: int = BLOCK_TOKENS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the rows where ``training`` is true, and score the full text of every row.

    Words are ASCII-lowercased and identified by a 64-bit hash, and an end token is appended to each text.
    Words unseen in training are treated as a single out-of-vocabulary word. Every input row, including
    duplicates and rows with a null ID, produces an output row with its ID and:

    - ``held_out``: whether ``training`` was false or null;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (corpus-wide total);
    - ``score``: the log10 probability of the text, with each token's probability averaged over the samples;
    - ``perplexity``: the per-token perplexity, 10^(-score / n_tokens);
    - ``base_score``: the log10 probability under a unigram baseline with additive smoothing of 0.1.

    A null or empty text contains only the end token. Without training rows, all scores are 0. Other columns
    are ignored. Scores are deterministic for the same rows and settings, regardless of input partitioning.

    Args:
        block_tokens: Block and shard size in tokens. Increase it when workers have more memory.
        fan_out: Rows each block or shard writes to a shuffle. More shards need more shuffles, for the same scores.
    """
    is_training = coalesce(training, lit(False)).alias("trains")
    input_df = docs.select(
        col(id_col).cast("bigint").alias("id"),
        is_training,
        to_utf8_bytes(text_col).alias("text"),
    )
    with staged_job(docs.sparkSession) as persist_result:
        blocks = materialize(
            map_batches(input_df, partial(_read_blocks, block_tokens), MESSAGE_SCHEMA)
        )
        counters = collect_counters(blocks)
        shards = counters["tokens"] // block_tokens + 1
        train_tokens = counters["train_tokens"]
        routes = Routes(shards, fan_out)

        words = map_messages(
            routes, filter_by_kind(blocks, "words"), partial(_partition_words, shards)
        )
        lexicon = materialize(shuffle_and_apply(routes, [words], _assign_word_ids))
        vocab_size = collect_counters(lexicon)["vocabulary"]
        partition_fn = partial(
            _partition_bigrams,
            shards,
            train_tokens + _BASE_SMOOTHING * (vocab_size + 1),
        )
        partitioned = materialize(
            shuffle_and_apply(
                routes, [filter_by_kind(blocks, "texts"), lexicon], partition_fn
            )
        )
        release(blocks, lexicon)

        bigrams = filter_by_kind(partitioned, "pairs")
        samples = _sample_seatings(
            routes, bigrams, _CycleTotals(model, vocab_size, root_tables=vocab_size)
        )
        predictions = materialize(
            shuffle_and_apply(
                routes, [bigrams, *samples.values()], partial(_predict, list(samples))
            )
        )
        scored = shuffle_and_apply(
            routes,
            [predictions, filter_by_kind(partitioned, "layout")],
            _aggregate_scores,
            _SCORES_SCHEMA,
        )
        return persist_result(
            scored.select(
                col("id").alias(id_col),
                "held_out",
                "n_tokens",
                "n_known",
                lit(train_tokens).cast("bigint").alias("train_tokens"),
                "base_score",
                "score",
                F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
            )
        )


def _sample_seatings(
    routes: Routes, bigrams: DataFrame, state: _CycleTotals
) -> dict[_CycleTotals, DataFrame]:
    """Run the Gibbs sampler. Only repeated bigrams are resampled, since a singleton always has one table."""
    restaurants = materialize(shuffle_and_apply(routes, [bigrams], _init_restaurants))
    model, seatings = state.model, {}
    for cycle in range(1 + model.burn_in + model.samples):
        partial_counts = shuffle_and_apply(
            routes,
            [restaurants, *list(seatings.values())[-1:]],
            partial(_reseat_contexts, state),
        )
        seating = materialize(
            shuffle_and_apply(routes, [partial_counts], partial(_reseat_root, state))
        )
        state = _CycleTotals(
            model, state.vocabulary, cycle, **collect_counters(seating)
        )
        seatings[state] = seating
        if len(seatings) > model.samples:
            release(seatings.pop(next(iter(seatings))))
    release(restaurants)
    return seatings


def _sum_by_index(
    indices: np.ndarray, weights: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.bincount(indices, weights, min_length).astype(np.int64)


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices. Dictionary-encoding first leaves fewer values to sort."""
    encoded = pa.array(values).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse[encoded.indices.to_numpy()]


def _read_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for outbox, words, rows in iter_text_blocks(
        batches, partial(hash_words, lower=True), block_tokens
    ):
        hashes, tokens = _unique_with_inverse(
            np.insert(words.values, np.cumsum(words.counts), _END_TOKEN)
        )
        lengths = words.counts + 1
        is_training = rows["trains"].to_numpy()
        ids = rows["id"].fill_null(0).to_numpy()
        is_null_id = rows["id"].is_null().to_numpy()
        outbox.keep(
            "words",
            hashes=hashes,
            counts=_sum_by_index(tokens, np.repeat(is_training, lengths)),
        )
        outbox.keep(
            "texts",
            lengths=lengths,
            trains=is_training,
            ids=ids,
            no_id=is_null_id,
            tokens=tokens,
        )
        outbox.count(tokens=len(tokens), train_tokens=lengths[is_training].sum())
        yield outbox.columns


def _partition_words(shards: int, block: Inbox) -> Columns:
    words = block.open("words")
    outbox = block.outbox()
    outbox.deal(
        (words.hashes >> 32) * shards >> 32,
        "words",
        hashes=words.hashes,
        counts=words.counts,
    )
    return outbox.columns


def _assign_word_ids(shard: Inbox) -> Columns:
    requests = shard.open("words")
    outbox = shard.outbox()
    _, word_idx = _unique_with_inverse(requests.hashes)
    counts = _sum_by_index(word_idx, requests.counts)
    word_ids = (shard.receiver << _RANK_BITS) + np.argsort(
        np.argsort(-counts, kind="stable")
    )
    outbox.deal(
        requests.senders, "lexicon", numbers=word_ids[word_idx], counts=counts[word_idx]
    )
    outbox.count(vocabulary=np.count_nonzero(counts))
    return outbox.columns


def _partition_bigrams(shards: int, smoothed_tokens: float, block: Inbox) -> Columns:
    """Send the block's distinct bigrams to their shards, and retain the bigram-to-text mapping."""
    texts = block.open("texts")
    lexicon = block.open("lexicon")
    outbox = block.outbox()
    text_idx = np.repeat(np.arange(len(texts.lengths), dtype=np.int32), texts.lengths)
    log_probs = np.log10((lexicon.counts + _BASE_SMOOTHING) / smoothed_tokens)
    base_scores = np.bincount(text_idx, log_probs[texts.tokens])
    n_known = _sum_by_index(text_idx, (lexicon.counts > 0)[texts.tokens])

    words, word_idx = _unique_with_inverse(lexicon.numbers)
    tokens = word_idx[texts.tokens]
    bigrams, bigram_idx = np.unique(
        np.roll(tokens, 1) * len(words) + tokens, return_inverse=True
    )
    contexts = words[bigrams // len(words)]
    targets = words[bigrams % len(words)]
    shard_ids = _assign_bigram_shards(contexts, targets, shards)
    order = np.argsort(shard_ids, kind="stable")
    counts = _sum_by_index(bigram_idx, texts.trains[text_idx])
    outbox.deal(
        shard_ids[order],
        "pairs",
        contexts=contexts[order],
        dishes=targets[order],
        counts=counts[order],
    )

    postings = np.sort(
        np.argsort(order)[bigram_idx] * len(texts.lengths) + text_idx
    ) % len(texts.lengths)
    metadata = {
        name: getattr(texts, name) for name in ("lengths", "trains", "ids", "no_id")
    }
    outbox.keep(
        "layout",
        **metadata,
        known=n_known,
        base=base_scores,
        uses=postings,
        n_uses=np.bincount(bigram_idx)[order],
    )
    return outbox.columns


def _assign_bigram_shards(
    contexts: np.ndarray, targets: np.ndarray, shards: int
) -> np.ndarray:
    """Partition bigrams by their rarer word, which avoids skew from common words and keeps rare ones in few shards."""
    rarer_ids = np.where(
        contexts & _RANK_MASK > targets & _RANK_MASK, contexts, targets
    )
    shard_ids = rarer_ids >> _RANK_BITS
    is_common = rarer_ids & _RANK_MASK < _COMMON_RANKS
    shard_ids[is_common] = (
        mix_hash64(
            mix_hash64(contexts[is_common]) ^ targets[is_common].astype(np.uint64)
        )
        % shards
    )
    return shard_ids


def _merge_bigrams(shard: Inbox) -> SimpleNamespace:
    """Deduplicate a shard's bigrams and sum their counts.

    ``contexts`` and ``dishes`` are indices into ``words``. For each request, ``asked`` holds the bigram index
    and ``askers`` holds the requesting block.
    """
    requests = shard.open("pairs")
    words, word_idx = _unique_with_inverse(
        np.append(requests.contexts, requests.dishes)
    )
    contexts, targets = np.split(word_idx, 2)
    bigrams, bigram_idx = np.unique(
        contexts * len(words) + targets, return_inverse=True
    )
    contexts, targets = np.divmod(bigrams, len(words))
    counts = _sum_by_index(bigram_idx, requests.counts)
    return SimpleNamespace(
        words=words,
        contexts=contexts,
        dishes=targets,
        counts=counts,
        asked=bigram_idx,
        askers=requests.senders,
    )


def _init_restaurants(shard: Inbox) -> Columns:
    bigrams = _merge_bigrams(shard)
    outbox = shard.outbox()
    n_words = len(bigrams.words)
    is_singleton = bigrams.counts == 1
    is_repeated = bigrams.counts > 1
    outbox.keep(
        "restaurants",
        words=bigrams.words,
        customers=_sum_by_index(bigrams.contexts, bigrams.counts, n_words),
        lone_tables=_sum_by_index(bigrams.contexts, is_singleton, n_words),
        lone_served=_sum_by_index(bigrams.dishes, is_singleton, n_words),
        contexts=bigrams.contexts[is_repeated],
        dishes=bigrams.dishes[is_repeated],
        counts=bigrams.counts[is_repeated],
    )
    return outbox.columns


def _reseat_contexts(last: _CycleTotals, shard: Inbox) -> Columns:
    """Resample a shard's seating, and emit each word's table counts as context (``tables``) and target (``served``)."""
    local = shard.open("restaurants")
    outbox = shard.outbox()
    prior = last.model.contexts
    n_words = len(local.words)
    seating = np.ones_like(local.counts)
    if f"seating {last.number}" in shard:
        seating = shard.open(f"seating {last.number}").tables
        totals = shard.open(f"totals {last.number}")
        other_tables = totals.tables - _sum_by_index(local.contexts, seating, n_words)
        other_target_tables = totals.served - _sum_by_index(
            local.dishes, seating, n_words
        )
        rng = last.random(1, shard.receiver)
        for _ in range(last.model.sweeps):
            new_table_weights = prior.draw_openness(
                other_tables + _sum_by_index(local.contexts, seating, n_words), rng
            )
            target_tables = other_target_tables + _sum_by_index(
                local.dishes, seating, n_words
            )
            parent_probs = last.root_probability(
                target_tables, np.minimum(totals.root_tables, target_tables)
            )
            seating = prior.draw_tables(
                local.counts,
                new_table_weights[local.contexts] * parent_probs[local.dishes],
                rng,
            )
    context_tables = local.lone_tables + _sum_by_index(local.contexts, seating, n_words)
    target_tables = local.lone_served + _sum_by_index(local.dishes, seating, n_words)
    ranks = local.words & _RANK_MASK
    outbox.deal(
        local.words >> _RANK_BITS,
        "report",
        ranks=ranks,
        customers=local.customers,
        tables=context_tables,
        served=target_tables,
    )
    outbox.keep("seating", tables=seating)
    return outbox.columns


def _reseat_root(last: _CycleTotals, shard: Inbox) -> Columns:
    """Aggregate the partial counts per word, resample the root table counts, and send the totals back."""
    outbox = shard.outbox()
    prior = last.model.root
    cycle = last.number + 1
    if "seating" in shard:
        outbox.keep(f"seating {cycle}", tables=shard.open("seating").tables)
    if "report" in shard:
        partials = shard.open("report")
        totals = {
            name: _sum_by_index(partials.ranks, getattr(partials, name))
            for name in ("customers", "tables", "served")
        }
        weight = prior.draw_openness(last.root_tables, last.random(0)) / (
            last.vocabulary + 1
        )
        weights = np.full(len(totals["served"]), weight)
        totals["root_tables"] = prior.draw_tables(
            totals["served"], weights, last.random(2, shard.receiver)
        )
        outbox.deal(
            partials.senders,
            f"totals {cycle}",
            **{name: totals[name][partials.ranks] for name in totals},
        )
        outbox.count(
            root_customers=totals["served"].sum(),
            root_tables=totals["root_tables"].sum(),
        )
    return outbox.columns


def _predict(samples: Sequence[_CycleTotals], shard: Inbox) -> Columns:
    bigrams = _merge_bigrams(shard)
    outbox = shard.outbox()
    probabilities = np.zeros(len(bigrams.counts))
    for sample in samples:
        totals = shard.open(f"totals {sample.number}")
        seating = np.minimum(bigrams.counts, 1)
        seating[bigrams.counts > 1] = shard.open(f"seating {sample.number}").tables
        parent_probs = sample.root_probability(totals.served, totals.root_tables)[
            bigrams.dishes
        ]
        context_totals = (
            totals.customers[bigrams.contexts],
            totals.tables[bigrams.contexts],
        )
        probabilities += sample.model.contexts.predict(
            bigrams.counts, seating, *context_totals, parent_probs
        )
    scores = np.log10(probabilities / len(samples)).astype(np.float32)
    outbox.deal(bigrams.askers, "predictions", scores=scores[bigrams.asked])
    return outbox.columns


def _aggregate_scores(block: Inbox) -> Columns:
    layout = block.open("layout")
    predictions = block.open("predictions")
    return {
        "id": pa.array(layout.ids, mask=layout.no_id),
        "held_out": ~layout.trains,
        "n_tokens": layout.lengths,
        "n_known": layout.known,
        "base_score": layout.base,
        "score": np.bincount(layout.uses, np.repeat(predictions.scores, layout.n_uses)),
    }
