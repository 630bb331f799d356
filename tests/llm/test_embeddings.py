import itertools
import math

import numpy as np
import pytest

from echopost.llm.caps import CapFilters, list_decode
from echopost.llm.embeddings import cluster_similar_vectors
from echopost.llm.queries import embedding_duplicates, read_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import find_connected_components, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Randomly rotate each unit vector so that it has the given cosine similarity to the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(rows):
    def is_valid(id, vector):
        return (
            id is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )

    valid_indices = [idx for idx, row in enumerate(rows) if is_valid(*row)]
    degrees, edges = [0] * len(rows), []
    for dimension in {len(rows[idx][1]) for idx in valid_indices}:
        indices = [idx for idx in valid_indices if len(rows[idx][1]) == dimension]
        vectors = np.array([rows[idx][1] for idx in indices])
        unit_vectors = normalize_vectors(
            vectors / np.abs(vectors).max(axis=1, keepdims=True)
        )
        for i, j in zip(*np.nonzero(unit_vectors @ unit_vectors.T >= 0.9)):
            degrees[indices[i]] += i != j
            edges.append((rows[indices[i]][0], rows[indices[j]][0]))
    component_by_id = find_connected_components(
        [id for id, _ in rows if id is not None], edges
    )
    return [
        (id, degree, component_by_id.get(id), component_by_id.get(id) == id)
        for (id, _), degree in zip(rows, degrees)
    ]


def test_list_decode_returns_exactly_the_codewords_meeting_threshold():
    scores = np.random.default_rng(0).normal(size=(3, 20, 5))
    codewords = list(enumerate(itertools.product(range(5), repeat=3)))
    expected = [
        (row, n)
        for row in range(20)
        for n, codeword in codewords
        if scores[range(3), row, codeword].sum() >= 2.5
    ]
    assert expected and list(zip(*list_decode(scores, 2.5))) == expected


@pytest.mark.parametrize(
    "corpus, dimension", [(1000, 3), (10**5, 64), (10**9, 64), (10**7, 256)]
)
def test_collision_rate_is_high_at_threshold_and_low_for_random_pairs(
    corpus, dimension
):
    rng = np.random.default_rng(1)
    filters = CapFilters(corpus, 0.9, meetings=12.0, bucket=64, seed=0)
    vectors = normalize_vectors(rng.normal(size=(500, dimension)))
    neighbors = rotate_vectors(vectors, 0.9, rng)

    def get_matching_filters(unit_vectors):
        filter_ids, counts = filters.decode(unit_vectors)
        return [set(ids) for ids in np.split(filter_ids, np.cumsum(counts)[:-1])]

    filter_sets = get_matching_filters(vectors)
    assert (
        np.mean(
            [bool(a & b) for a, b in zip(filter_sets, get_matching_filters(neighbors))]
        )
        > 0.97
    )
    assert (
        dimension < 64
        or np.mean([bool(a & b) for a, b in itertools.pairwise(filter_sets)]) < 0.05
    )
    distances = np.bitwise_count(
        filters.sketch(vectors) ^ filters.sketch(neighbors)
    ).sum(axis=1)
    assert distances.max() <= filters.sketch_distance


def test_dense_clusters_chains_and_edge_case_vectors_match_brute_force(
    spark, no_broadcast
):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(300, 32)))
    duplicates = np.tile(base_vectors[0], (150, 1))
    chain = itertools.accumulate(
        range(5),
        lambda prev, _: rotate_vectors(prev, 0.94, rng),
        initial=base_vectors[1],
    )
    neighbors = [
        *rotate_vectors(duplicates, 0.995, rng),
        *rotate_vectors(duplicates[:30], 0.965, rng),
        *rotate_vectors(base_vectors[2:30], 0.899, rng),
    ]
    vectors = [
        vector.tolist()
        for vector in (
            *base_vectors,
            *duplicates,
            *chain,
            *neighbors,
            1e200 * base_vectors[40],
            -base_vectors[41],
        )
    ]
    vectors += [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 2.0],
        [3.0],
    ] * 2
    rows = [*enumerate(vectors), (5, vectors[5]), (None, vectors[6]), (-1, [1.0, 2.1])]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    assert_same_rows(
        cluster_similar_vectors(vectors_df, meetings=24.0, tile=40),
        brute_force_duplicates(rows),
    )


def test_recall_just_above_threshold_with_default_settings(spark):
    rng = np.random.default_rng(3)
    vectors = normalize_vectors(rng.normal(size=(1500, 64)))
    rows = list(
        enumerate(
            np.concatenate([vectors, rotate_vectors(vectors, 0.9001, rng)]).tolist()
        )
    )
    result_rows = cluster_similar_vectors(
        spark.createDataFrame(rows, VECTOR_SCHEMA)
    ).collect()
    assert all(
        row.component_id == (row.vec_id % 1500 if row.n_links == 1 else row.vec_id)
        for row in result_rows
    )
    assert np.mean([row.n_links for row in result_rows]) > 0.97


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_vectors(spark.createDataFrame([], VECTOR_SCHEMA)).isEmpty()


def test_sample_embeddings_match_brute_force(spark, data_dirs):
    data_dir = data_dirs["sf0.1"]
    rows = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert_same_rows(
        embedding_duplicates(spark, data_dir), brute_force_duplicates(rows)
    )
