"""Build word shingle sets and count the shingles that each document shares with the rest of the corpus."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from echopost.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    Routes,
    filter_by_kind,
    shuffle_and_apply,
    iter_text_blocks,
)
from echopost.llm.tasks import Columns, map_batches, ragged_indices
from echopost.llm.words import WindowHashes, hash_windows, hash_words
from echopost.sources.scratch import materialize, release

_BYTES_PER_WORD = 6

# Number of possible fingerprints per shingle in a shard, sized to keep hash collisions rare.
_FINGERPRINT_SPACE_FACTOR = 256


def shingle_sets(width: int, texts: Sequence[bytes]) -> WindowHashes:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text."""
    shingles, counts = hash_windows(hash_words(texts, lower=True), width)
    for text_shingles in np.split(shingles, np.cumsum(counts)):
        text_shingles.sort()
    text_idx, offsets = ragged_indices(counts)
    is_first = (offsets == 0) | (shingles != np.roll(shingles, 1))
    return WindowHashes(
        shingles[is_first], np.bincount(text_idx[is_first], minlength=len(texts))
    )


def count_shared_shingles(
    docs: DataFrame, width: int, block_tokens: int, fan_out: int
) -> DataFrame:
    """Return the shingle set ``size`` and ``shared`` shingle count for each row of ``id`` and binary ``text``.

    A shingle is shared if any other row contains it. Shingles are shuffled as short fingerprints, deduplicated
    within each block. Fingerprint collisions can cause a slight overcount, but never an undercount.
    """
    text_bytes = docs.agg(F.sum(length("text"))).first()[0] or 0
    routes = Routes(text_bytes // (block_tokens * _BYTES_PER_WORD) + 1, fan_out)
    blocks = materialize(
        map_batches(
            docs,
            partial(_partition_fingerprints, width, block_tokens, routes),
            MESSAGE_SCHEMA,
        )
    )
    matches = shuffle_and_apply(
        routes, [filter_by_kind(blocks, "fingerprints")], _find_shared
    )
    schema = "id bigint, size bigint, shared bigint"
    counts_df = materialize(
        shuffle_and_apply(
            routes,
            [matches, filter_by_kind(blocks, "sets")],
            _aggregate_shared_counts,
            schema,
        )
    )
    release(blocks)
    return counts_df


def _partition_fingerprints(
    width: int, block_tokens: int, routes: Routes, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    buckets_per_shard = block_tokens * _FINGERPRINT_SPACE_FACTOR
    for outbox, sets, rows in iter_text_blocks(
        batches, partial(shingle_sets, width), block_tokens, routes
    ):
        fingerprints = np.remainder(
            sets.values, routes.shards * buckets_per_shard, out=sets.values
        )
        row_idx = np.repeat(np.arange(len(rows), dtype=np.int32), sets.counts)[
            np.argsort(fingerprints)
        ]
        fingerprints.sort()
        is_first, is_repeated = _flag_duplicates(fingerprints)
        shared_counts = np.bincount(row_idx[is_repeated], minlength=len(rows))
        # Fingerprints shared within the block are already counted, so send each once with a sentinel row index.
        row_idx[is_repeated] = len(rows)
        shard_ids, values = np.divmod(fingerprints[is_first], buckets_per_shard)
        outbox.deal(shard_ids, "fingerprints", values=values, holders=row_idx[is_first])
        ids = rows["id"].fill_null(0).to_numpy()
        is_null_id = rows["id"].is_null().to_numpy()
        outbox.keep(
            "sets", ids=ids, no_id=is_null_id, sizes=sets.counts, shared=shared_counts
        )
        yield outbox.columns


def _flag_duplicates(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for first occurrences and for values that occur more than once."""
    boundaries = np.ones(len(sorted_values) + 1, bool)
    boundaries[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return boundaries[:-1], ~(boundaries[:-1] & boundaries[1:])


def _find_shared(shard: Inbox) -> Columns:
    fingerprints = shard.open("fingerprints")
    outbox = shard.outbox()
    order = np.argsort(fingerprints.values)
    is_shared = np.empty(len(fingerprints.values), bool)
    _, is_shared[order] = _flag_duplicates(fingerprints.values[order])
    outbox.deal(
        fingerprints.senders[is_shared],
        "shared",
        holders=fingerprints.holders[is_shared],
    )
    return outbox.columns


def _aggregate_shared_counts(block: Inbox) -> Columns:
    sets = block.open("sets")
    if "shared" in block:
        sets.shared += np.bincount(
            block.open("shared").holders, minlength=len(sets.ids) + 1
        )[:-1]
    return {
        "id": pa.array(sets.ids, mask=sets.no_id),
        "size": sets.sizes,
        "shared": sets.shared,
    }
