"""Deduplicate identical payloads that are pending at the same time into a single second copy.

In arrival order, a record is merged into its payload's latest entry if it arrives at or before that
entry's release time, which is the earliest due time of its records. Otherwise it opens a new entry.
A duplicate never postpones a release, so this is not a session window: each entry's end depends on
the previous entry's end.

Payloads with few copies are processed sequentially. That does not scale to hot keys, so those are
split into time blocks. Each block is summarised by its few possible end states, the summaries are
chained per payload, and then all blocks are resolved in parallel.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from echopost.functions import timing
from echopost.operators import entry_chains
from echopost.operators.skew import skew_join
from echopost.sources.schemas import IDENTITY_COLUMNS
from echopost.sources.scratch import (
    ROW_NO,
    join_by_row_id,
    materialize,
    materialize_with_row_ids,
)

_MAX_SEQUENTIAL_COPIES = 1024

# A block holds at most one row per millisecond, regardless of how many records arrive.
_BLOCK_MS = 10 * timing.MINUTE_MS

# Columns aggregated per entry. All other columns come from the entry's first row.
_ENTRY_COLUMNS = ("release_ms", "merged", "last_record_ms")
_PARTIAL_ENTRY_SCHEMA = (
    f"struct<{ROW_NO}:bigint,release_ms:bigint,merged:bigint,last_record_ms:bigint>"
)


def coalesce_pending(
    pending: DataFrame,
    per_partition: bool = False,
    block_ms: int = _BLOCK_MS,
    walked_copies: int = _MAX_SEQUENTIAL_COPIES,
) -> DataFrame:
    """Return each entry's first pending row, with the entry's ``release_ms``, ``merged`` and ``last_record_ms``.

    The input may include entries from an earlier call, and IDs need not be unique. Payloads are never
    shuffled if the input comes from ``materialize_with_row_ids`` and the result is computed under
    ``COPARTITIONED_JOIN_CONF``.
    """
    rows = pending if ROW_NO in pending.columns else materialize_with_row_ids(pending)
    for name, default in {
        "merged": lit(1).cast("bigint"),
        "last_record_ms": col("record_ms"),
    }.items():
        rows = rows.withColumn(
            name, coalesce(name, default) if name in rows.columns else default
        )

    scoped = _assign_scopes(rows, per_partition)
    copy_count = col("count")
    observation = Observation()
    duplicate_keys = scoped.groupBy("scope").count().where(copy_count > 1)
    duplicate_keys = materialize(
        duplicate_keys.observe(
            observation, count_if(copy_count > walked_copies).alias("crowded")
        )
    )
    duplicates = skew_join(scoped, duplicate_keys, ["scope"], ROW_NO, "inner")
    if observation.get["crowded"]:
        duplicates = materialize(duplicates)
        hot_key_updates = _coalesce_by_block(
            duplicates.where(copy_count > walked_copies), block_ms
        )
        updates = _coalesce_sequentially(
            duplicates.where(copy_count <= walked_copies)
        ).unionByName(hot_key_updates)
    else:
        updates = _coalesce_sequentially(duplicates)

    joined = join_by_row_id(
        rows, updates.select(ROW_NO, struct(*_ENTRY_COLUMNS).alias("_entry"))
    )
    entries = joined.withColumns(
        {name: coalesce(f"_entry.{name}", name) for name in _ENTRY_COLUMNS}
    )
    return entries.where(col("merged") > 0).drop("_entry")


def _assign_scopes(rows: DataFrame, per_partition: bool) -> DataFrame:
    """Derive ``scope``, the deduplication key (payload, optionally partition), and ``turn``, the ordering tiebreaker."""
    scope = unhex("content_key")
    if per_partition:
        scope = concat(
            scope, coalesce(col("partition_no").cast("string"), lit("")).cast("binary")
        )
    tiebreaker = struct(
        timing.arrival_ms(),
        *(name for name in IDENTITY_COLUMNS if name in rows.columns),
    )
    return rows.select(
        scope.alias("scope"),
        "scheduled_ms",
        tiebreaker.alias("turn"),
        ROW_NO,
        *_ENTRY_COLUMNS,
    )


def _coalesce_sequentially(duplicates: DataFrame) -> DataFrame:
    """Return each entry's first row with the entry's aggregates, and its other rows with ``merged`` set to 0."""

    def build_entry(*fields: Column) -> Column:
        return struct(*fields).cast(_PARTIAL_ENTRY_SCHEMA)

    def merge_copy(acc: Column, copy: Column) -> Column:
        closed, latest = acc["closed"], acc["latest"]
        release_ms = least(latest["release_ms"], copy["release_ms"])
        merged_count = latest["merged"] + copy["merged"]
        merged_entry = build_entry(
            latest[ROW_NO], release_ms, merged_count, copy["last_record_ms"]
        )
        new_entry = build_entry(*(copy[name] for name in (ROW_NO, *_ENTRY_COLUMNS)))
        merged_state = when(
            copy["scheduled_ms"] <= latest["release_ms"],
            build_state(closed, merged_entry),
        )
        return merged_state.otherwise(
            build_state(array_append(closed, latest), new_entry)
        )

    def build_state(closed: Column, latest: Column) -> Column:
        return struct(closed.alias("closed"), latest.alias("latest"))

    copies = sort_array(
        collect_list(struct("scheduled_ms", "turn", ROW_NO, *_ENTRY_COLUMNS))
    ).alias("copies")
    initial_state = build_state(
        array().cast(f"array<{_PARTIAL_ENTRY_SCHEMA}>"),
        lit(None).cast(_PARTIAL_ENTRY_SCHEMA),
    )
    entries = aggregate(
        "copies",
        initial_state,
        merge_copy,
        lambda acc: array_append(acc["closed"], acc["latest"]),
    )
    merged_row_ids = array_except(f"copies.{ROW_NO}", f"entries.{ROW_NO}")
    delete_markers = transform(
        merged_row_ids, lambda row_no: build_entry(row_no, lit(None), lit(0), lit(None))
    )
    entries_by_scope = (
        duplicates.groupBy("scope")
        .agg(copies)
        .withColumn("entries", array_compact(entries))
    )
    return entries_by_scope.select(inline(concat("entries", delete_markers)))


def _coalesce_by_block(duplicates: DataFrame, block_ms: int) -> DataFrame:
    """Compute the same result as :func:`_coalesce_sequentially` in time blocks, for scopes of any size."""
    blocks = _group_into_blocks(duplicates, block_ms)
    partial_entries_udf = arrow_udf(
        entry_chains.pieces, f"array<{_PARTIAL_ENTRY_SCHEMA}>"
    )
    return (
        blocks.join(_find_inherited_entries(blocks), ["scope", "block"], "left")
        .select(
            "block", inline(partial_entries_udf("instants", "opener", "release_ms"))
        )
        .unionByName(
            duplicates.select(ROW_NO, lit(0).alias("merged")), allowMissingColumns=True
        )
        .groupBy(ROW_NO)
        .agg(
            F.min("release_ms").alias("release_ms"),
            F.sum("merged").alias("merged"),
            max_by("last_record_ms", "block").alias("last_record_ms"),
        )
    )


def _group_into_blocks(pending: DataFrame, block_ms: int) -> DataFrame:
    """Aggregate copies per millisecond and collect them into a sorted ``instants`` array per scope and block."""
    # Filter nulls up front. A later join would otherwise push this filter into only one branch,
    # preventing shuffle reuse between the two consumers of these blocks.
    instants = (
        pending.where(col("scope").isNotNull() & col("scheduled_ms").isNotNull())
        .groupBy("scope", "scheduled_ms")
        .agg(
            F.min("release_ms").alias("due_ms"),
            min_by(ROW_NO, "turn").alias("first_id"),
            F.sum("merged").alias("records"),
            max_by("last_record_ms", "turn").alias("last_record_ms"),
        )
    )
    return instants.groupBy(
        "scope", timing.floor_to(col("scheduled_ms"), block_ms).alias("block")
    ).agg(
        sort_array(collect_list(struct(*instants.drop("scope").columns))).alias(
            "instants"
        )
    )


def _find_inherited_entries(blocks: DataFrame) -> DataFrame:
    """Return the entry still open at the start of each block, for the few blocks that have one."""
    outcomes_udf = arrow_udf(
        entry_chains.outcomes,
        "array<struct<up_to_ms:bigint,opener:bigint,release_ms:bigint>>",
    )
    summaries = blocks.select(
        "scope",
        "block",
        array_min("instants.scheduled_ms").alias("first_ms"),
        array_min("instants.due_ms").alias("earliest_due_ms"),
        outcomes_udf("instants").alias("outcomes"),
    )
    return (
        summaries.repartition("scope")
        .withColumn("blocks", count("*").over(Window.partitionBy("scope")))
        .where(col("blocks") > 1)
        .sortWithinPartitions("scope", "block")
        .mapInArrow(
            entry_chains.inherited,
            "scope binary, block bigint, opener bigint, release_ms bigint",
        )
    )
