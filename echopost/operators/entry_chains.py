"""The sequential part of coalescing, vectorised over the blocks of an Arrow batch.

A block holds one payload's sorted arrival instants within a time range. An entry opened at a given
instant is released at the earliest due time from that instant onward, and the first arrival after the
release opens the next entry. Each instant therefore has one successor, and the entries form a chain.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INHERITED_SCHEMA = pa.schema(
    {
        "scope": pa.binary(),
        "block": pa.int64(),
        "opener": pa.int64(),
        "release_ms": pa.int64(),
    }
)


class _BlockBatch:
    """The instants of a batch of blocks as flat arrays. The index ``size`` is the sentinel for "not found"."""

    def __init__(self, blocks: pa.ListArray):
        self.arrival, self.due, self.first_id, self.records, self.last_record = (
            field.to_numpy() for field in blocks.flatten().flatten()
        )
        lengths = blocks.value_lengths().to_numpy()
        self.size = len(self.arrival)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.block = np.repeat(np.arange(len(blocks)), lengths)
        self.release = (
            pd.Series(self.due[::-1])
            .groupby(self.block[::-1])
            .cummin()
            .to_numpy()[::-1]
        )
        self.successor = self.first_after(self.block, self.release)

    def first_after(self, block: np.ndarray, timestamp_ms: np.ndarray) -> np.ndarray:
        """For each (block, timestamp) pair, return the index of the block's first instant after the timestamp."""
        block_start_ms = self.arrival[self.starts]
        elapsed_ms = self.arrival - block_start_ms[self.block]
        stride = elapsed_ms.max(initial=0) + 1
        search_keys = block * stride + np.clip(
            timestamp_ms - block_start_ms[block], -1, stride - 1
        )
        positions = np.searchsorted(
            self.block * stride + elapsed_ms, search_keys, side="right"
        )
        return np.where(positions < self.ends[block], positions, self.size)

    def per_block(self, indices: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
        """Group field values into one list per block, given the ascending ``indices`` of their instants."""
        offsets = np.searchsorted(indices, np.append(self.starts, self.size)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )


def outcomes(instants: pa.Array) -> pa.Array:
    """Return each block's possible final entries, each with the latest chain start time that leads to it."""
    blocks = _BlockBatch(instants)
    indices = np.arange(blocks.size)
    tail = np.where(blocks.successor < blocks.size, blocks.successor, indices)
    while not np.array_equal(tail, next_tail := tail[tail]):
        tail = next_tail
    candidates = indices[indices <= blocks.successor[blocks.starts][blocks.block]]
    latest_starts = candidates[np.diff(tail[candidates], append=-1) != 0]
    return blocks.per_block(
        latest_starts,
        up_to_ms=blocks.arrival[latest_starts],
        opener=blocks.first_id[tail[latest_starts]],
        release_ms=blocks.release[tail[latest_starts]],
    )


def inherited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the entry open at the start of each block, if any. Summaries must be sorted by scope and time."""
    scope, open_id, release_ms = None, None, -math.inf
    for batch in batches:
        inherited_entries = []
        summaries = batch.drop_columns("outcomes").to_pylist()
        for summary, block_outcomes in zip(summaries, batch["outcomes"]):
            if summary["scope"] != scope:
                scope, release_ms = summary["scope"], -math.inf
            if summary["first_ms"] <= release_ms:
                inherited_entries.append(
                    summary | {"opener": open_id, "release_ms": release_ms}
                )
            release_ms = min(release_ms, summary["earliest_due_ms"])
            outcome_index = np.searchsorted(
                block_outcomes.values.field("up_to_ms").to_numpy(),
                release_ms,
                side="right",
            )
            if outcome_index < len(block_outcomes):
                _, open_id, release_ms = block_outcomes[outcome_index].as_py().values()
        yield pa.RecordBatch.from_pylist(inherited_entries, _INHERITED_SCHEMA)


def pieces(instants: pa.Array, open_id: pa.Array, open_release: pa.Array) -> pa.Array:
    """Compute each block's partial aggregates per entry, given the entry open at the block's start, if any."""
    blocks = _BlockBatch(instants)
    inherited_release_ms = np.where(
        open_release.is_valid().to_numpy(zero_copy_only=False),
        np.minimum(open_release.fill_null(0).to_numpy(), blocks.release[blocks.starts]),
        blocks.arrival[blocks.starts] - 1,
    )
    is_entry_start = np.zeros(blocks.size + 1, dtype=bool)
    is_entry_start[
        blocks.first_after(np.arange(len(instants)), inherited_release_ms)
    ] = True
    jump_pointers = np.append(blocks.successor, blocks.size)
    while (jump_pointers < blocks.size).any():
        is_entry_start[jump_pointers[is_entry_start]] = True
        jump_pointers = jump_pointers[jump_pointers]
    boundaries = np.union1d(blocks.starts, np.flatnonzero(is_entry_start[:-1]))
    return blocks.per_block(
        boundaries,
        row_no=np.where(
            is_entry_start[boundaries],
            blocks.first_id[boundaries],
            open_id.fill_null(0).to_numpy()[blocks.block[boundaries]],
        ),
        release_ms=np.minimum.reduceat(blocks.due, boundaries),
        merged=np.add.reduceat(blocks.records, boundaries),
        last_record_ms=blocks.last_record[np.append(boundaries, blocks.size)[1:] - 1],
    )
