"""Near-duplicate detection for embeddings: compute cap filters, join on filter id, and verify the candidates.

Identical vectors are deduplicated first. Any filter bucket that is still oversized is split into tiles, and its
near duplicates are assigned to a hub within half the threshold angle. A hub's members form a clique, so their
pairs are counted without being enumerated.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from echopost.llm.caps import CapFilters
from echopost.llm.components import connected_components
from echopost.llm.tasks import (
    Columns,
    with_computed_columns,
    from_list_array,
    map_groups,
    ragged_indices,
    iter_key_runs,
    staged_job,
)
from echopost.operators.skew import skew_join
from echopost.sources.scratch import materialize, release

_TILE_KEYS = ["filter", "first_block", "second_block"]
_VECTOR_BATCH_SIZE = 2048

# Ensures that a hub's members meet the pairwise threshold despite floating-point rounding.
_HUB_MARGIN = 1e-9


def cluster_similar_vectors(
    df: DataFrame,
    cosine: float = 0.9,
    vector_col: str = "embedding",
    id_col: str = "vec_id",
    meetings: float = 12.0,
    bucket_size: int = 64,
    tile: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors whose double-precision cosine is at least ``cosine``, and flag one per connected component.

    Returns each row's integer id, ``n_links`` (the number of other rows it matches directly), ``component_id``
    (the smallest id in its component) and ``kept`` (whether that is its own id). There are no false positives.
    Vectors that are null, empty or zero, or have a null or non-finite element, match nothing, and vectors of
    different dimensions never match each other. Rows with a null id match nothing and are kept. Duplicate
    rows match each other. Other columns are ignored.

    Args:
        meetings: Expected number of filter collisions for a pair at the threshold. With 12, recall is about
            99% for such pairs and nearly 100% for more similar ones.
        bucket_size: Expected number of unrelated vectors per filter.
        tile: Block size within a filter. Two blocks of this many vectors are compared at a time.
    """
    if not 0 < cosine <= 1:
        raise ValueError("the cosine must be above 0 and at most 1")
    input_df = df.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    input_df = input_df.withColumn(
        "digest", when(col("id").isNotNull() & _is_finite_nonzero(), _vector_digest())
    )
    with staged_job(df.sparkSession) as persist_result:
        deduped = input_df.dropna(subset="digest").groupBy("digest")
        deduped = deduped.agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        deduped = materialize(
            deduped.withColumn("point", monotonically_increasing_id())
        )
        filters = CapFilters(deduped.count(), cosine, meetings, bucket_size, seed)
        schema = "filters array<bigint>, sketch binary"
        points = materialize(
            with_computed_columns(
                deduped,
                col("vector"),
                partial(_compute_filters_and_sketches, filters),
                schema,
                _slice_vectors,
            )
        )
        release(deduped)

        hubs, tile_assignments = _assign_tiles(points, cosine, tile)
        matches = materialize(_verify_candidates(tile_assignments, points, filters))
        labels = _assign_components(points, hubs, matches).withColumnRenamed(
            "id", "first_id"
        )
        labelled = skew_join(
            input_df.dropna(subset="digest").drop("vector"),
            materialize(labels),
            ["digest"],
            "id",
        )
        labelled = labelled.unionByName(
            input_df.where(col("digest").isNull()).select("id"),
            allowMissingColumns=True,
        )
        component_id = coalesce("component_id", "first_id", "id")
        return persist_result(
            labelled.select(
                col("id").alias(id_col),
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("id")).alias("kept"),
            )
        )


def _is_finite_nonzero() -> Column:
    """Check that the vector is finite and nonzero. Spark orders NaN above infinity, so the min and max suffice."""
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (size(array_compact("vector")) == size("vector"))
    )


def _vector_digest() -> Column:
    return struct(
        xxhash64("vector").alias("high"),
        xxhash64(size("vector"), "vector").alias("low"),
    )


def _slice_vectors(vectors: pa.Array) -> list[slice]:
    return list(iter_key_runs(np.arange(len(vectors)) // _VECTOR_BATCH_SIZE))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack same-dimension vectors as float64, each scaled exactly by a power of two to keep its squares in range."""
    matrix = from_list_array(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_filters_and_sketches(filters: CapFilters, vectors: pa.Array) -> Columns:
    _, dimensions = from_list_array(vectors)
    matched_filters = [None] * len(vectors)
    sketches = [None] * len(vectors)
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        matrix = _to_scaled_matrix(vectors.take(rows))
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        filter_ids, counts = filters.decode(unit_vectors)
        for row, row_filters, sketch in zip(
            rows, np.split(filter_ids, np.cumsum(counts)), filters.sketch(unit_vectors)
        ):
            matched_filters[row], sketches[row] = row_filters, sketch.tobytes()
    return {"filters": matched_filters, "sketch": sketches}


def _assign_tiles(
    points: DataFrame, cosine: float, tile: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``hub`` of each point that has one, and every point's tile assignments within its filters.

    A filter's points are hash-partitioned into blocks, and a tile is a pair of blocks. The last blocks are
    reserved for members of the filter's largest hub and are never paired with each other.
    """
    postings = points.select("point", "digest", explode("filters").alias("filter"))
    hot_filters = postings.groupBy("filter").agg(
        count("*").alias("size"), min_by("point", "digest.high").alias("hub")
    )
    hot_filters = materialize(hot_filters.where(col("size") > tile).drop("size"))
    hot_postings = skew_join(
        postings.drop("digest"), hot_filters, ["filter"], "point", "inner"
    )
    hubs = materialize(_choose_hubs(hot_postings, points, cosine))

    hub_counts = (
        hot_postings.drop("hub")
        .join(hubs, "point", "left")
        .groupBy("filter", "hub")
        .count()
    )
    main_hub = F.max(when(col("hub").isNotNull(), struct("count", "hub")))
    block_counts = hub_counts.groupBy("filter").agg(
        main_hub["hub"].alias("main_hub"),
        ceil((F.sum("count") - coalesce(main_hub["count"], lit(0))) / tile).alias(
            "loose_blocks"
        ),
        ceil(main_hub["count"] / tile).alias("hub_blocks"),
    )
    sketches = points.join(hubs, "point", "left").select(
        "point", "hub", "sketch", explode("filters").alias("filter")
    )
    regular_blocks = coalesce("loose_blocks", lit(1))
    hub_blocks = coalesce("hub_blocks", lit(0))
    point_hash = xxhash64("point")
    block = col("block")
    other_block = col("other")
    num_tiles = when(block < regular_blocks, regular_blocks + hub_blocks).otherwise(
        regular_blocks
    )
    assigned_block = when(
        col("hub") == col("main_hub"), regular_blocks + pmod(point_hash, hub_blocks)
    ).otherwise(pmod(point_hash, regular_blocks))
    tile_assignments = (
        skew_join(sketches, materialize(block_counts), ["filter"], "point")
        .where(regular_blocks > 0)
        .withColumn("block", assigned_block)
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {
                "first_block": least(block, other_block),
                "second_block": greatest(block, other_block),
            }
        )
    )
    return hubs, tile_assignments.select(
        *_TILE_KEYS,
        "block",
        "point",
        coalesce("hub", -1 - col("point")).alias("hub"),
        "sketch",
    )


def _choose_hubs(
    hot_postings: DataFrame, points: DataFrame, cosine: float
) -> DataFrame:
    """Assign each point the lowest-digest hub within half the threshold angle, from one candidate per hot filter."""

    def dot_product(left_col: str, right_col: str) -> Column:
        return aggregate(
            zip_with(left_col, right_col, lambda x, y: x.cast("double") * y),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    hub_vectors = points.select(
        col("point").alias("hub"), col("vector").alias("centre"), "digest"
    )
    candidates = materialize(hot_postings.select("point", "hub").distinct())
    candidates = skew_join(candidates, hub_vectors, ["hub"], "point").join(
        points.select("point", "vector"), "point"
    )
    norm_product = sqrt(dot_product("vector", "vector")) * sqrt(
        dot_product("centre", "centre")
    )
    is_near_hub = try_divide(dot_product("vector", "centre"), norm_product).between(
        math.sqrt((1 + cosine) / 2) + _HUB_MARGIN, 2
    )
    return (
        candidates.where(is_near_hub)
        .groupBy("point")
        .agg(min_by("hub", "digest.high").alias("hub"))
    )


def _verify_candidates(
    tile_assignments: DataFrame, points: DataFrame, filters: CapFilters
) -> DataFrame:
    """Prefilter each tile using only sketches, then join in full vectors to verify the remaining candidates."""
    schema = ", ".join(
        f"{name} bigint" for name in tile_assignments.drop("sketch").columns
    )
    candidates = map_groups(
        tile_assignments,
        _TILE_KEYS,
        partial(_filter_by_sketch_distance, filters.sketch_distance),
        schema,
    )
    with_vectors = candidates.join(
        points.select("point", "id", "copies", "vector", "filters"), "point"
    )
    schema = "point bigint, links bigint, id bigint, other bigint"
    return map_groups(
        with_vectors, _TILE_KEYS, partial(_compare_tile, filters.cosine), schema
    )


def _candidate_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of the pairs to compare: those that span the tile's two blocks and do not share a hub."""
    hubs = tile["hub"].to_numpy()
    blocks = tile["block"].to_numpy()
    mask = hubs[:, None] != hubs
    return (
        mask
        if tile["first_block"][0] == tile["second_block"][0]
        else mask & (blocks[:, None] != blocks)
    )


def _filter_by_sketch_distance(distance: float, tile: pa.Table) -> Columns | None:
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint64).reshape(
        len(tile), -1
    )
    hamming_distances = sum(
        np.bitwise_count(word[:, None] ^ word).astype(np.int16) for word in sketches.T
    )
    is_candidate = ((hamming_distances <= distance) & _candidate_pair_mask(tile)).any(
        axis=1
    )
    return (
        {
            name: tile[name].filter(is_candidate).combine_chunks()
            for name in tile.column_names
        }
        if is_candidate.any()
        else None
    )


def _compare_tile(cosine: float, tile: pa.Table) -> Columns:
    """Return each point's count of matching rows attributed to this tile, and its local component representative."""
    vectors = _to_scaled_matrix(tile["vector"])
    ids = tile["id"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (
        vectors @ vectors.T / np.outer(norms, norms) >= cosine
    ) & _candidate_pair_mask(tile)

    # Count each pair only in its lowest shared filter to avoid double counting.
    filter_ids, counts = from_list_array(tile["filters"])
    is_earlier = filter_ids < tile["filter"][0].as_py()
    earlier_filters, columns = np.unique(filter_ids[is_earlier], return_inverse=True)
    incidence = np.zeros((len(tile), len(earlier_filters)), np.float32)
    incidence[ragged_indices(counts)[0][is_earlier], columns] = 1
    adjacency &= incidence @ incidence.T == 0

    labels = np.arange(len(tile))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = min_labels[min_labels]
    match_counts = adjacency @ tile["copies"].to_numpy()
    columns = {
        "point": tile["point"].to_numpy(),
        "links": match_counts,
        "id": ids,
        "other": ids[labels],
    }
    return {name: values[match_counts > 0] for name, values in columns.items()}


def _assign_components(
    points: DataFrame, hubs: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compute each distinct vector's component and its total matches from duplicates, hub members and tiles."""
    members = points.select("point", "id", "copies", "digest").join(
        hubs, "point", "left"
    )
    members = materialize(members.withColumn("hub", coalesce("hub", -1 - col("point"))))
    cliques = members.where(col("hub") >= 0).groupBy("hub")
    cliques = materialize(
        cliques.agg(F.sum("copies").alias("clique"), F.min("id").alias("other"))
    )
    members = skew_join(members, cliques, ["hub"], "point")
    components = connected_components(
        members.select("id", "other").union(matches.select("id", "other"))
    )
    with_counts = members.join(
        matches.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
    )
    n_links = coalesce("clique", "copies") - 1 + coalesce("links", lit(0))
    return with_counts.select("digest", "id", n_links.alias("n_links")).join(
        components, "id", "left"
    )
