"""Exact Jaccard similarity self-join over word shingles, using a token-group matrix.

Similar sets are partitioned into groups, and the matrix has an entry for each token in a group's union. A
set's overlap with the union is an upper bound on its overlap with any member, so only groups for which
that bound meets the threshold are verified (Li, Yu and Koudas, "LES3", 2021). The grouping affects only
performance, never the result.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from echopost.llm.components import connected_components
from echopost.llm.parcels import BLOCK_TOKENS, FAN_OUT
from echopost.llm.shingles import count_shared_shingles, shingle_sets
from echopost.llm.tasks import (
    Columns,
    with_computed_columns,
    to_list_array,
    from_list_array,
    hint_shuffle_join,
    map_groups,
    ragged_indices,
    staged_job,
    to_utf8_bytes,
    deduplicate_rows,
)
from echopost.llm.words import mix_hash64
from echopost.operators.skew import skew_join
from echopost.sources.scratch import materialize, release

PAGE_TOKENS = 2**17

# Sets are bucketed by their first few MinHashes to find pivots. A set and its pivot must share half of all MinHashes.
_NUM_MINHASHES = 24
_NUM_BUCKET_KEYS = 4
_PERMUTATIONS = mix_hash64(np.arange(_NUM_MINHASHES)) | 1


def cluster_similar_documents(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    text_col: str = "text",
    id_col: str = "doc_id",
    block_tokens: int = BLOCK_TOKENS,
    page_tokens: int = PAGE_TOKENS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each text becomes a set of ``width``-word shingles, ASCII-lowercased and identified by a 64-bit hash.
    Two rows match if their Jaccard similarity is at least ``percent`` percent, with no false negatives.
    A text shorter than ``width`` words forms a single shingle. Texts that are null or have no words match
    nothing. Rows with a null id also match nothing and get a null component. Rows that share an id share a
    component. Other columns are ignored.

    Args:
        block_tokens: Number of shingles a task counts at once.
        page_tokens: Number of shingles a task compares at once from each side: a candidate group and its query sets.
        fan_out: Number of shuffle rows emitted per block of shingles. More blocks require more shuffle rounds.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs at least one word, and the similarity must be from 1 to 100 percent"
        )
    input_df = docs.select(
        col(id_col).cast("bigint").alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    with staged_job(docs.sparkSession) as persist_result:
        shingle_counts = count_shared_shingles(input_df, width, block_tokens, fan_out)
        sets, duplicate_edges = _deduplicate_sets(
            input_df.join(
                hint_shuffle_join(_filter_candidates(shingle_counts, percent)), "id"
            ),
            width,
        )
        members = materialize(_group_by_pivot(sets, percent))
        release(sets)
        pivot_edges = members.where("settled").select("id", "pivot_id")
        verified_edges = _verify_candidates(
            _find_qualifying_groups(members, percent), members, percent, page_tokens
        )
        labelled = shingle_counts.join(
            connected_components(
                duplicate_edges.union(pivot_edges).union(verified_edges)
            ),
            "id",
            "left",
        )
        component_id = coalesce("component_id", "id").alias("component_id")
        return persist_result(
            labelled.select(
                col("id").alias(id_col), col("size").alias("n_shingles"), component_id
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Keep the rows with the smallest id in each component and the rows with a null id, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    duplicates = cluster_similar_documents(
        docs, width, percent, text_col, id_col
    ).where(col(id_col) != col("component_id"))
    deduped = deduplicate_rows(docs, id_col, xxhash64(text_col))
    return deduped.join(
        hint_shuffle_join(duplicates),
        deduped[id_col] == duplicates[id_col],
        "left_anti",
    )


def _meets_jaccard_threshold(
    percent: int,
    overlap: Column | np.ndarray,
    size: Column | int,
    other_size: Column | np.ndarray,
):
    return 100 * overlap >= percent * (size + other_size - overlap)


def _filter_candidates(shingle_counts: DataFrame, percent: int) -> DataFrame:
    """Apply the coarsest overlap bound, treating all other rows as one group. This prunes most documents."""
    size, shared = col("size"), col("shared")
    candidates = shingle_counts.where(
        (size > 0) & _meets_jaccard_threshold(percent, shared, size, shared)
    )
    return candidates.groupBy("id").agg(F.min(1 - shared / size).alias("novelty"))


def _deduplicate_sets(docs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets, each with a ``set_no`` and its smallest ``id``, and edges from duplicates to that id."""
    schema = "tokens array<bigint>, sketch array<bigint>, digest binary"
    signatures = with_computed_columns(
        docs, col("text"), partial(_compute_set_signatures, width), schema
    )
    signatures = materialize(signatures.drop("text").where(F.size("tokens") > 0))
    sets = signatures.groupBy("digest").agg(
        F.min("id").alias("id"),
        struct(F.min("novelty").alias("novelty"), (-count("*")).alias("rarity")).alias(
            "oddness"
        ),
        first("tokens").alias("tokens"),
        first("sketch").alias("sketch"),
    )
    sets = materialize(sets.withColumn("set_no", monotonically_increasing_id()))
    canonical_ids = sets.where(col("oddness.rarity") < -1).select(
        "digest", col("id").alias("first_id")
    )
    edges = materialize(
        skew_join(
            signatures.select("digest", "id"), canonical_ids, ["digest"], "id", "inner"
        ).drop("digest")
    )
    release(signatures)
    return sets, edges


def _compute_set_signatures(width: int, texts: pa.Array) -> Columns:
    tokens, sizes = shingle_sets(width, texts.to_pylist())
    offsets = np.cumsum(sizes) - sizes
    sketches = np.zeros((len(sizes), _NUM_MINHASHES), np.uint64)
    for hash_idx, multiplier in enumerate(_PERMUTATIONS):
        sketches[sizes > 0, hash_idx] = np.minimum.reduceat(
            tokens * multiplier, offsets[sizes > 0]
        )
    return {
        "tokens": to_list_array(tokens.view(np.int64), sizes),
        "sketch": to_list_array(
            sketches.ravel().view(np.int64), np.full(len(sizes), _NUM_MINHASHES)
        ),
        "digest": [
            hashlib.blake2b(set_tokens, digest_size=16).digest()
            for set_tokens in np.split(tokens, offsets[1:])
        ],
    }


def _group_by_pivot(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set to a ``group`` by its pivot, the most representative set with a similar MinHash signature.

    Sets that match their pivot form a ``settled`` group. They are already connected, so they need no pairwise
    comparison, however large the group. The pivot's remaining sets form a second group.
    """
    pivot_struct = struct("oddness", "set_no", "sketch")
    postings = sets.select(
        "oddness",
        "set_no",
        "sketch",
        explode(F.slice("sketch", 1, _NUM_BUCKET_KEYS)).alias("point"),
    )
    bucket_pivots = postings.groupBy("point").agg(
        F.min(pivot_struct).alias("host"), count("*").alias("visitors")
    )
    candidates = skew_join(
        postings,
        materialize(bucket_pivots.where(col("visitors") > 1)),
        ["point"],
        "set_no",
        "inner",
    )
    similar_pairs = candidates.where(
        2 * F.size(array_intersect("sketch", "host.sketch")) >= _NUM_MINHASHES
    )
    assignments = similar_pairs.groupBy("set_no").agg(
        F.min("host")["set_no"].alias("pivot")
    )
    assignments = materialize(assignments.where(col("pivot") != col("set_no")))

    token_sets = sets.select(
        "set_no", "id", "tokens", F.size("tokens").cast("bigint").alias("size")
    )
    pivots = token_sets.toDF("pivot", "pivot_id", "pivot_tokens", "pivot_size")
    with_pivots = token_sets.join(
        skew_join(assignments, pivots, ["pivot"], "set_no", "inner"), "set_no", "left"
    )
    overlap = array_size(array_intersect("tokens", "pivot_tokens")).cast("bigint")
    matches_pivot = coalesce(
        _meets_jaccard_threshold(percent, overlap, col("size"), col("pivot_size")),
        lit(True),
    )
    group_id = 2 * coalesce("pivot", "set_no") + col("settled").cast("int")
    return with_pivots.withColumn("settled", matches_pivot).select(
        *token_sets.columns, "pivot_id", "settled", group_id.alias("group")
    )


def _find_qualifying_groups(members: DataFrame, percent: int) -> DataFrame:
    """Pair each ``set_no`` with every ``target`` group whose union it overlaps enough to possibly match a member."""
    tokens = members.select("set_no", "group", "size", explode("tokens").alias("token"))
    matrix = materialize(
        tokens.groupBy("token", col("group").alias("target")).agg(
            count("*").alias("holders")
        )
    )
    group_stats = materialize(
        members.groupBy("group").agg(
            count("*").alias("members"), F.min("size").alias("least")
        )
    )

    unmatched = skew_join(
        members.where(~col("settled")).select("set_no", "group"),
        group_stats,
        ["group"],
        "set_no",
    )
    intra_group = unmatched.where(col("members") > 1).select(
        "set_no", col("group").alias("target"), "least"
    )
    candidates = materialize(
        _find_candidate_groups(tokens, matrix, group_stats, percent).unionByName(
            intra_group
        )
    )

    # Within a set's own group, a token counts only if another member also contains it.
    query_tokens = members.join(hint_shuffle_join(candidates), "set_no").withColumn(
        "token", explode("tokens")
    )
    token_matches = query_tokens.join(
        matrix.join(candidates, "target", "left_semi"), ["token", "target"]
    )
    shared_tokens = token_matches.where(
        col("holders") > (col("group") == col("target")).cast("int")
    )
    bounds = shared_tokens.groupBy("set_no", "size", "target", "least").count()
    max_overlap = col("count")
    qualifying = materialize(
        bounds.where(
            _meets_jaccard_threshold(
                percent, max_overlap, col("size"), greatest(max_overlap, "least")
            )
        )
    )
    release(matrix)
    return qualifying.select("set_no", "size", "target")


def _find_candidate_groups(
    tokens: DataFrame, matrix: DataFrame, group_stats: DataFrame, percent: int
) -> DataFrame:
    """Find other candidate groups for each set by prefix filtering. ``least`` is the smallest possible match's size.

    Tokens are sorted by ascending group frequency. The first token that two matching sets share must leave
    enough tokens in both to reach the required overlap, so only prefixes are probed and frequent tokens are
    rarely looked up. For each pair of groups, only the smaller group's members act as queries.
    """
    group_freqs = materialize(matrix.groupBy("token").count().where(col("count") > 1))
    # Both sides of the token joins are plain shuffles, so Spark can split partitions skewed by a hot token.
    shared_by_set = tokens.join(hint_shuffle_join(group_freqs), "token").groupBy(
        "set_no", "group", "size"
    )
    sorted_tokens = shared_by_set.agg(
        sort_array(collect_list(struct("count", "token")))["token"].alias("ordered")
    )
    size = col("size")
    prefix_len = F.size("ordered") - ceil(size * percent / 100).cast("int") + 1
    probes = sorted_tokens.where(prefix_len > 0).select(
        "*", posexplode(F.slice("ordered", 1, prefix_len)).alias("place", "token")
    )
    suffix_len = (F.size("ordered") - col("place")).cast("bigint")
    max_match_size = floor(suffix_len * (100 + percent) / percent) - size
    probes = materialize(
        probes.select("set_no", "group", "size", "token", max_match_size.alias("reach"))
    )

    group_rank = struct("members", "group").alias("standing")
    probes = skew_join(
        probes, group_stats.select("group", group_rank), ["group"], "set_no"
    )
    prefix_index = probes.groupBy("token", col("standing").alias("other")).agg(
        F.min("size").alias("least"), F.max("reach").alias("other_reach")
    )
    size_filter = (size <= col("other_reach")) & (col("least") <= col("reach"))
    candidates = probes.join(materialize(prefix_index), "token").where(
        (col("standing") < col("other")) & size_filter
    )
    return candidates.groupBy("set_no", col("other.group").alias("target")).agg(
        F.min("least").alias("least")
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, percent: int, page_tokens: int
) -> DataFrame:
    """Compare query sets with their candidate groups, partitioning both sides into pages of bounded size."""
    num_pages = ceil(F.sum("size") / page_tokens)
    target_members = members.withColumnRenamed("group", "target")
    page_counts = candidates.groupBy("target").agg(num_pages.alias("rows"))
    page_counts = materialize(
        page_counts.join(
            target_members.groupBy("target").agg(num_pages.alias("columns")), "target"
        )
    )

    def assign_tiles(sets: DataFrame, is_query: bool) -> DataFrame:
        hash_axis, replica_axis = (
            ("rows", "columns") if is_query else ("columns", "rows")
        )
        return skew_join(
            sets.select("set_no", "target"), page_counts, ["target"], "set_no", "inner"
        ).select(
            "set_no",
            "target",
            lit(is_query).alias("asks"),
            pmod(xxhash64("set_no"), col(hash_axis)).alias(hash_axis),
            explode(sequence(lit(0), col(replica_axis) - 1)).alias(replica_axis),
        )

    tile_assignments = assign_tiles(candidates, is_query=True).unionByName(
        assign_tiles(target_members, is_query=False)
    )
    tiles = tile_assignments.join(members.select("set_no", "id", "tokens"), "set_no")
    return map_groups(
        tiles,
        ["target", "rows", "columns"],
        partial(_compare_tile, percent),
        "id bigint, other bigint",
    )


def _compare_tile(percent: int, tile: pa.Table) -> Columns:
    """Verify each query set against all members at once, returning only the edges needed to connect the matches."""
    is_query = tile["asks"].to_numpy()
    ids = tile["id"].to_numpy()
    tokens, sizes = from_list_array(tile["tokens"].filter(~is_query))
    order = np.argsort(tokens)
    tokens, member_indices, labels = (
        tokens[order],
        ragged_indices(sizes)[0][order],
        ids[~is_query],
    )
    edges = {"id": [], "other": []}
    for query_id, query_tokens in zip(
        ids[is_query].tolist(), tile["tokens"].filter(is_query)
    ):
        starts, stops = (
            np.searchsorted(tokens, query_tokens.values.to_numpy(), side)
            for side in ("left", "right")
        )
        token_indices, offsets = ragged_indices(stops - starts)
        overlaps = np.bincount(
            member_indices[starts[token_indices] + offsets], minlength=len(sizes)
        )
        matched_labels = np.unique(
            labels[_meets_jaccard_threshold(percent, overlaps, len(starts), sizes)]
        )
        labels[np.isin(labels, matched_labels)] = query_id
        edges["id"] += [query_id] * len(matched_labels)
        edges["other"] += matched_labels.tolist()
    return edges
