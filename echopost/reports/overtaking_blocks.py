"""Count overtakers within bounded-size blocks, vectorised across many blocks.

Once a block's arrivals are sorted, those within a hold interval form a contiguous range. Each range is
decomposed into aligned segments of 1, 2, 4, ... arrivals, and segments of equal length are searched together.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = (
    "record_id bigint, subscription_id bigint, release_ms bigint, "
    "overtakers bigint, newest_ms bigint, newest_record_id bigint"
)


def count_overtakers(rows: pd.DataFrame) -> pd.DataFrame:
    """Count each row's overtakers among the rows in its block that have ``arrives`` set."""
    # After this sort, a higher row index means a newer record.
    rows = rows.sort_values(["record_ms", "record_id"], ignore_index=True)
    payload_ids = pd.factorize(rows["payload"])[0]
    block_ids = rows.groupby(["subscription_id", "block"]).ngroup().to_numpy()
    block_payload_ids = pd.factorize(block_ids * len(rows) + payload_ids)[0]

    overtaker_counts = _count_newer(rows, block_ids) - _count_newer(
        rows, block_payload_ids
    )
    latest_idx = _find_latest_other_payload(rows, block_ids, payload_ids)
    return rows[["record_id", "subscription_id", "release_ms"]].assign(
        overtakers=overtaker_counts,
        newest_ms=rows["record_ms"].to_numpy()[latest_idx],
        newest_record_id=rows["record_id"].to_numpy()[latest_idx],
    )[overtaker_counts > 0]


def _decompose_ranges(
    rows: pd.DataFrame, group_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Decompose each row's hold interval into aligned segments of arrivals.

    For each segment length, yield all segments (as row indices), the indices of the rows whose
    intervals use a segment, and the index of the segment each one uses.
    """
    time_ranks = np.unique(
        rows[["arrival_ms", "release_ms"]].to_numpy().ravel(), return_inverse=True
    )[1]
    arrival_keys, release_keys = (
        group_ids * len(time_ranks) + time_ranks.reshape(-1, 2).T
    )
    arrival_idx = np.flatnonzero(rows["arrives"])
    arrival_idx = arrival_idx[np.argsort(arrival_keys[arrival_idx])]
    low, high = np.searchsorted(arrival_keys[arrival_idx], [arrival_keys, release_keys])
    length = 1
    while (active := low < high).any():
        left = np.flatnonzero(active & (low % 2 == 1))
        right = np.flatnonzero(active & (high % 2 == 1))
        segments = arrival_idx[: len(arrival_idx) // length * length].reshape(
            -1, length
        )
        yield segments, np.concatenate([left, right]), np.concatenate(
            [low[left], high[right] - 1]
        )
        low = (low + 1) // 2
        high = high // 2
        length = length * 2


def _count_newer(rows: pd.DataFrame, group_ids: np.ndarray) -> np.ndarray:
    """For each row, count the rows in its group with a later record timestamp that arrive while it is held."""
    first_newer_idx = np.searchsorted(
        rows["record_ms"], rows["record_ms"], side="right"
    )
    counts = np.zeros(len(rows), dtype=np.int64)
    for segments, row_idx, segment_idx in _decompose_ranges(rows, group_ids):
        sorted_keys = (
            np.sort(segments) + np.arange(len(segments))[:, None] * len(rows)
        ).ravel()
        newer_start = np.searchsorted(
            sorted_keys, segment_idx * len(rows) + first_newer_idx[row_idx]
        )
        np.add.at(counts, row_idx, (segment_idx + 1) * segments.shape[1] - newer_start)
    return counts


def _find_latest_other_payload(
    rows: pd.DataFrame, group_ids: np.ndarray, payload_ids: np.ndarray
) -> np.ndarray:
    """Return the index of the latest row with a different payload that arrives while each row is held, or -1."""
    latest_idx = np.full(len(rows), -1)
    for segments, row_idx, segment_idx in _decompose_ranges(rows, group_ids):
        max_idx = segments.max(axis=1)
        max_other_idx = np.where(
            payload_ids[segments] != payload_ids[max_idx][:, None], segments, -1
        ).max(axis=1)
        np.maximum.at(
            latest_idx,
            row_idx,
            np.where(
                payload_ids[max_idx[segment_idx]] != payload_ids[row_idx],
                max_idx[segment_idx],
                max_other_idx[segment_idx],
            ),
        )
    return latest_idx
