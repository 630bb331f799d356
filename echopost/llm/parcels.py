"""Shuffle per-token data as rows of packed arrays.

Shuffling one row per token would move several times the size of the corpus. Instead, as in block matrix
algorithms, each block of texts sends one message row (a parcel) to each key shard and receives one reply.

With millions of blocks and shards, direct messages would hold about one token each. At that scale they are
routed through relay nodes, which merge and repartition their input to keep messages large.
"""

import pickle
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from math import ceil
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from echopost.llm.tasks import Columns, cut, map_batches, map_groups, iter_key_runs
from echopost.llm.words import WindowHashes, mix_hash64

MESSAGE_SCHEMA = (
    "receiver bigint, sender bigint, kind string, body binary, amount bigint"
)

# Blocks and shards of this many tokens need about 200 MB in a Python worker.
BLOCK_TOKENS = 1_500_000

# At this fan-out, a block's messages still hold hundreds of tokens each. Two hops reach 16 million shards.
FAN_OUT = 4096

_MESSAGE_FIELDS = [field.split()[0] for field in MESSAGE_SCHEMA.split(",")]
_BLOCKS_PER_TASK = 2**24


@dataclass(frozen=True)
class Routes:
    """A butterfly network between ``shards`` and about as many blocks. Each node sends to about ``fan_out`` others."""

    shards: int = 1
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("parcels must be dealt at least two ways")

    @property
    def hops(self) -> int:
        """The number of shuffles between a sender and a receiver."""
        return next(hops for hops in count(1) if self.fan_out**hops >= self.shards)

    def stations(
        self, hop: int, senders: np.ndarray, receivers: np.ndarray
    ) -> np.ndarray:
        """Return each value's relay node ID for an intermediate hop. Relay IDs are negative.

        Each hop replaces one digit of the sender's hash with one of the receiver's, so relays match shards in
        number and load. Senders and receivers are hashed differently to avoid skew: otherwise all self-addressed
        messages would pass through a few relays.
        """
        base = ceil(self.shards ** (1 / self.hops))
        receiver_buckets = base**hop
        sender_buckets = base ** (self.hops - hop)
        return ~(
            mix_hash64(receivers) % receiver_buckets * sender_buckets
            + mix_hash64(~senders) % sender_buckets
        ).astype(np.int64)


DIRECT_ROUTES = Routes()


class Outbox:
    """Outgoing messages from one block, shard or relay node, buffered in ``columns``."""

    def __init__(self, sender: int, routes: Routes = DIRECT_ROUTES, hop: int = 1):
        self.sender = sender
        self._routes = routes
        self._hop = hop
        self.columns: dict[str, list] = {name: [] for name in _MESSAGE_FIELDS}
        self._compressor = zstandard.ZstdCompressor(level=1)

    def send(self, receiver: int, kind: str, **arrays: np.ndarray) -> None:
        compressed = {
            name: _compress_array(array, self._compressor)
            for name, array in arrays.items()
        }
        self._add(receiver, self.sender, kind, pickle.dumps(compressed), None)

    def keep(self, kind: str, **arrays: np.ndarray) -> None:
        """Send arrays to the sender itself for use in a later stage."""
        self.send(self.sender, kind, **arrays)

    def deal(self, receivers: np.ndarray, kind: str, **arrays: np.ndarray) -> None:
        """Partition the arrays by receiver and send each slice. Each receiver's values must be contiguous."""
        if self._hop < self._routes.hops:
            arrays["receivers"] = receivers
            receivers = self._routes.stations(
                self._hop, arrays.get("senders", np.array([self.sender])), receivers
            )
        if self._routes.hops > 1:
            receivers, arrays = np.sort(receivers), _sort_arrays_by(receivers, arrays)
        for run in iter_key_runs(receivers):
            self.send(
                int(receivers[run.start]),
                kind,
                **{name: array[run] for name, array in arrays.items()},
            )

    def count(self, **counts: int) -> None:
        """Emit counter increments to be summed by :func:`collect_counters`."""
        for kind, amount in counts.items():
            self._add(self.sender, self.sender, kind, None, int(amount))

    def _add(self, *row: object) -> None:
        for column, value in zip(self.columns.values(), row):
            column.append(value)


class Inbox:
    """Messages received by one block, shard or relay node."""

    def __init__(
        self, parcels: pa.Table | pa.RecordBatch, routes: Routes = DIRECT_ROUTES
    ):
        self.receiver: int = parcels["receiver"][0].as_py()
        self._routes = routes
        self._bodies = defaultdict(dict)
        for kind, sender, body in zip(
            parcels["kind"].to_pylist(), parcels["sender"].to_pylist(), parcels["body"]
        ):
            self._bodies[kind][sender] = body

    def __iter__(self) -> Iterator[str]:
        return iter(self._bodies)

    def outbox(self) -> Outbox:
        """Create an outbox with this receiver as the sender."""
        return Outbox(self.receiver, self._routes)

    def open(self, kind: str) -> SimpleNamespace:
        """Decompress the messages of the given kind and concatenate their arrays in sender order.

        The result includes ``senders``, which is aligned with the first array.
        """
        senders = sorted(self._bodies[kind])
        decompressor = zstandard.ZstdDecompressor()
        payloads = [
            pickle.loads(self._bodies[kind][sender].as_buffer()) for sender in senders
        ]
        arrays = {
            name: np.concatenate(
                [
                    _decompress_array(*payload[name], decompressor)
                    for payload in payloads
                ]
            )
            for name in payloads[0]
        }
        if "senders" in arrays:
            return SimpleNamespace(**_sort_arrays_by(arrays["senders"], arrays))
        lengths = [next(iter(payload.values()))[0] for payload in payloads]
        return SimpleNamespace(senders=np.repeat(senders, lengths), **arrays)


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch],
    hash_texts: Callable[[Sequence[bytes]], WindowHashes],
    block_size: int,
    routes: Routes = DIRECT_ROUTES,
) -> Iterator[tuple[Outbox, WindowHashes, pa.Table]]:
    """Split a partition into blocks of about ``block_size`` hashes.

    Yields an outbox, the hashes of ``text``, and the remaining columns for each block. Blocks depend on
    row order, so materialize their messages before using them downstream.
    """
    block_id, hashes, metadata_batches, buffered_size = (
        TaskContext.get().partitionId() * _BLOCKS_PER_TASK,
        [],
        [],
        0,
    )

    def flush_block() -> tuple[Outbox, WindowHashes, pa.Table]:
        block = (
            Outbox(block_id, routes),
            WindowHashes(*map(np.concatenate, zip(*hashes))),
            pa.Table.from_batches(metadata_batches),
        )
        hashes.clear()
        metadata_batches.clear()
        return block

    for batch in batches:
        for row_slice in cut(batch["text"], block_size):
            hashes.append(hash_texts(batch["text"][row_slice].to_pylist()))
            metadata_batches.append(batch[row_slice].drop_columns("text"))
            buffered_size += sum(map(len, hashes[-1]))
            if buffered_size >= block_size:
                yield flush_block()
                block_id, buffered_size = block_id + 1, 0
    if hashes:
        yield flush_block()


def shuffle_and_apply(
    routes: Routes,
    parcels: Sequence[DataFrame],
    handler: Callable[[Inbox], Columns],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle messages along the routes they were sent with and apply ``handler`` to each receiver's inbox."""
    messages_df = reduce(DataFrame.unionByName, parcels).where(col("amount").isNull())
    for hop in range(2, routes.hops + 1):
        messages_df = map_groups(
            messages_df,
            ["receiver"],
            partial(_forward_messages, routes, hop),
            MESSAGE_SCHEMA,
        )
    return map_groups(
        messages_df, ["receiver"], lambda group: handler(Inbox(group, routes)), schema
    )


def map_messages(
    routes: Routes, parcels: DataFrame, handler: Callable[[Inbox], Columns]
) -> DataFrame:
    """Apply ``handler`` to each message individually, without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            handler(Inbox(batch.slice(row, 1), routes))
            for batch in batches
            for row in range(len(batch))
        )

    return map_batches(parcels, process_batches, MESSAGE_SCHEMA)


def filter_by_kind(parcels: DataFrame, kind: str) -> DataFrame:
    return parcels.where(col("kind") == kind)


def collect_counters(parcels: DataFrame) -> Counter[str]:
    """Sum each counter across all senders and collect the totals to the driver."""
    return Counter(
        dict(parcels.dropna(subset="amount").groupBy("kind").sum("amount").collect())
    )


def _forward_messages(routes: Routes, hop: int, parcels: pa.Table) -> Columns:
    """Forward a relay node's messages, preserving each value's original sender.

    Messages already at their destination pass through unchanged.
    """
    inbox = Inbox(parcels)
    if inbox.receiver >= 0:
        return parcels.to_pydict()
    outbox = Outbox(inbox.receiver, routes, hop)
    for kind in inbox:
        outbox.deal(kind=kind, **vars(inbox.open(kind)))
    return outbox.columns


def _sort_arrays_by(
    keys: np.ndarray, arrays: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    return {name: array[order] for name, array in arrays.items()}


def _compress_array(array: np.ndarray, compressor: zstandard.ZstdCompressor) -> tuple:
    """Compress each byte plane separately, delta-encoding non-decreasing integer arrays first."""
    delta_encoded = array.dtype.kind in "iu" and bool((array[1:] >= array[:-1]).all())
    bits = array.astype(array.dtype.newbyteorder("<")).view(f"<u{array.itemsize}")
    if delta_encoded:
        bits[1:] = bits[1:] - bits[:-1]
    byte_width = (int(bits.max(initial=0)).bit_length() + 7) // 8
    planes = bits.view(np.uint8).reshape(-1, array.itemsize).T[:byte_width]
    return (
        len(array),
        array.dtype.str,
        delta_encoded,
        [compressor.compress(plane.tobytes()) for plane in planes],
    )


def _decompress_array(
    length: int,
    dtype: str,
    delta_encoded: bool,
    planes: list[bytes],
    decompressor: zstandard.ZstdDecompressor,
) -> np.ndarray:
    array = np.zeros(length, np.dtype(dtype).newbyteorder("<"))
    for target, plane in zip(
        array.view(np.uint8).reshape(-1, array.itemsize).T, planes
    ):
        target[:] = np.frombuffer(decompressor.decompress(plane), np.uint8)
    return np.cumsum(array, out=array) if delta_encoded else array
