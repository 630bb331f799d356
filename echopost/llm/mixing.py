"""Mix data sources according to target weights, using only DataFrame operations.

Each source's documents are shuffled and concatenated into a word stream, which repeats for each epoch and
is truncated at the target length (the ``tape`` column). The stream is split into fixed-size blocks, and a
splitting tree allocates exact block counts to the shards. Each shard samples its blocks from a permutation
of the stream and then shuffles them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from echopost.llm.splitting import split_quotas
from echopost.llm.tasks import (
    hint_shuffle_join,
    staged_job,
    temp_column_name,
    deduplicate_rows,
)
from echopost.llm.words import word_count
from echopost.operators.skew import skew_join, with_running_aggregates
from echopost.sources.scratch import materialize

_DRAW_BITS = 62


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def round_robin_weights(pattern: Sequence[float]) -> Column:
    """Assign weights by cycling through ``pattern``, with sources in code point order and nulls last."""
    return lit([float(weight) for weight in pattern])[col("source_no") % len(pattern)]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. The plan does not store document text.

    Attributes:
        ledger: One row per input row: ``row_no``, ``key``, ``source``, ``size``, ``source_size`` and ``target``.
        spans: The sampled word ranges. Each covers ``words`` words of row ``row_no``, starting at ``first_word``,
            in a given ``epoch``. Within a ``shard``, spans are read by block ``position``, then by ``offset``.
    """

    ledger: DataFrame
    spans: DataFrame
    _docs: DataFrame
    _key: Column
    _id: str

    def taken(self) -> DataFrame:
        """Return the number of words sampled from each input row, including repeats, as ``taken``.

        The result also includes the row's ID, ``size``, ``source_size``, ``target`` and ``source``.
        """
        word_counts_df = self.spans.groupBy("row_no").agg(F.sum("words").alias("taken"))
        joined_df = self.ledger.join(word_counts_df, "row_no", "left").fillna(
            {"taken": 0}
        )
        return joined_df.select(
            col("key.id").alias(self._id),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole input rows, in read order within each shard, adding or overwriting ``shard``.

        A row is emitted each time its middle word is sampled, so a source is within half a document of its target.
        """
        midpoint_offset = floor(col("size") / 2) - col("first_word")
        join_key_col = temp_column_name()
        sort_key_col = temp_column_name()
        positions_df = self.spans.where(midpoint_offset.between(0, col("words") - 1))
        positions_df = positions_df.select(
            col("key").alias(join_key_col),
            struct("shard", "position", "offset").alias(sort_key_col),
        )
        joined_df = (
            deduplicate_rows(self._docs, self._id, self._key)
            .withColumn(join_key_col, self._key)
            .join(hint_shuffle_join(positions_df), join_key_col)
        )
        shard = col(sort_key_col)["shard"]
        return (
            joined_df.repartition(shard)
            .sortWithinPartitions(sort_key_col)
            .withColumn("shard", shard)
            .drop(join_key_col, sort_key_col)
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    total_ratio: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
) -> MixPlan:
    """Plan a mix that meets each source's target word count exactly.

    The total budget is ``total_ratio`` times the corpus word count, allocated to sources by weight. Each target
    is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight until no source
    exceeds its cap.

    Null and empty texts are never sampled, and long texts can span multiple blocks. Rows with a null source are
    treated as one source. Every row counts, including duplicates and rows with a null ID; rows with the same
    ID, source and text are interchangeable. The result is deterministic for a given input and seed.

    Args:
        weight: Source weight expression over ``source``, ``source_no`` or ``source_size``. Only sources with
            a positive weight are sampled.
        shard_blocks: Maximum number of blocks per shard.
    """
    key = struct(
        col(id_col).alias("id"),
        xxhash64(lit(seed), id_col, source_col, lit(0), text_col).alias("hash"),
    )
    source_key = struct(col(source_col).alias("source")).alias("origin")
    doc_sizes_df = docs.select(
        key.alias("key"), source_key, word_count(col(text_col)).alias("size")
    )
    with staged_job(docs.sparkSession) as persist_result:
        doc_sizes_df = materialize(
            doc_sizes_df.withColumn("row_no", monotonically_increasing_id())
        )
        sources_df = _compute_source_targets(
            doc_sizes_df, weight, total_ratio, max_epochs
        )
        stream_length = least(
            F.round("target").cast("bigint"), floor(max_epochs * col("source_size"))
        )
        sources_df = materialize(
            sources_df.withColumns(
                {"tape": stream_length, "quota": F.ceil(stream_length / block_words)}
            )
        )
        n_rows, n_blocks = (
            total or 0
            for total in sources_df.agg(F.sum("rows"), F.sum("quota")).first()
        )

        doc_metadata_df = persist_result(
            skew_join(doc_sizes_df, sources_df, ["origin"], "row_no").drop(
                "origin", "rows", "quota"
            )
        )
        allocations_df = materialize(
            split_quotas(
                sources_df, n_blocks, max(ceil(n_blocks / shard_blocks), 1), seed
            )
        )
        spans_df = _split_into_blocks(doc_metadata_df, n_rows, block_words)
        return MixPlan(
            doc_metadata_df,
            persist_result(
                spans_df.join(
                    _sample_blocks(allocations_df, n_blocks, seed),
                    ["source_no", "block"],
                )
            ),
            docs,
            key,
            id_col,
        )


def _compute_source_targets(
    doc_sizes_df: DataFrame, weight: Column, total_ratio: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Sources saturate in order of cap-to-weight ratio. Treating each prefix of that order as saturated gives a
    candidate level (words per unit weight) for the remaining sources, and the true level is the maximum.
    The unpartitioned windows process only one row per source.
    """
    size = col("source_size")
    cap = col("cap")
    global_window = Window.partitionBy()
    sources_df = (
        doc_sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), count("*").alias("rows"))
        .withColumn("source", col("origin.source"))
        .withColumn(
            "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "cap", when(col("weight") > 0, size * float(max_epochs)).otherwise(0.0)
        )
    )
    saturation_window = Window.orderBy(try_divide(cap, col("weight")), "source_no")
    saturated_words = F.sum(cap).over(saturation_window) - cap
    remaining_weight = F.sum("weight").over(
        Window.orderBy(try_divide(cap, col("weight")).desc(), desc("source_no"))
    )
    levels_df = sources_df.withColumn(
        "level",
        try_divide(
            F.sum(size).over(global_window) * total_ratio - saturated_words,
            remaining_weight,
        ),
    )
    target = least(cap, col("weight") * F.max("level").over(global_window))
    return levels_df.select(
        "origin", "source", "source_no", "source_size", "rows", target.alias("target")
    )


def _with_shuffled_offsets(
    df: DataFrame,
    n_rows: int,
    shuffle_hash: Column,
    size: Column,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``size`` within each source, ordered by ``shuffle_hash``.

    Each window partition holds at most about sqrt(n_rows) rows.
    """
    position = shiftrightunsigned(shuffle_hash, 64 - _DRAW_BITS)
    bucket_width = 2**_DRAW_BITS // (isqrt(n_rows) + 1)
    cumulative_df = with_running_aggregates(
        df,
        ["source_no"],
        position,
        bucket_width,
        {"before": (F.sum, size)},
        tiebreakers,
    )
    return cumulative_df.withColumn("before", col("before") - size)


def _split_into_blocks(
    doc_metadata_df: DataFrame, n_rows: int, block_words: int
) -> DataFrame:
    size = col("size")
    start = col("start")
    stop = col("stop")
    block = col("block")
    non_empty_df = doc_metadata_df.where(size > 0).select(
        "source_no", "source_size", "tape", "row_no", "key", "size"
    )
    offsets_df = _with_shuffled_offsets(
        non_empty_df, n_rows, col("key.hash"), size, ["key", "row_no"]
    )
    last_epoch = floor((col("tape") - col("before") - 1) / col("source_size"))
    span_start = greatest(start, block * block_words)
    span_stop = least(stop, (block + 1) * block_words)
    return (
        offsets_df.where(col("before") < col("tape"))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("start", col("epoch") * col("source_size") + col("before"))
        .withColumn("stop", least(start + size, "tape"))
        .withColumn(
            "block",
            explode(
                sequence(floor(start / block_words), floor((stop - 1) / block_words))
            ),
        )
        .withColumns(
            {
                "first_word": span_start - start,
                "words": span_stop - span_start,
                "offset": span_start - block * block_words,
            }
        )
        .select(
            "source_no",
            "block",
            "offset",
            "row_no",
            "key",
            "size",
            "epoch",
            "first_word",
            "words",
        )
    )


def _sample_blocks(allocations_df: DataFrame, n_blocks: int, seed: int) -> DataFrame:
    """Assign each draw a ``block`` from a random permutation of its source, and a ``position`` within its shard."""
    draw_indices = sequence("start", col("start") + col("count") - 1)
    draws_df = allocations_df.select(
        "shard", "source_no", explode(draw_indices).alias("draw")
    )
    shuffle_hash = xxhash64(lit(seed), "source_no", "draw")
    permuted_df = _with_shuffled_offsets(
        draws_df, n_blocks, shuffle_hash, lit(1).cast("bigint"), ["draw"]
    )
    position = (
        row_number().over(
            Window.partitionBy("shard").orderBy(
                xxhash64(shuffle_hash), "source_no", "draw"
            )
        )
        - 1
    )
    return permuted_df.select(
        "source_no", col("before").alias("block"), "shard", position.alias("position")
    )
