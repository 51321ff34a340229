import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.embedding_dedup import find_embedding_groups
from ordermill.llm.projections import RandomProjections
from tests.llm.corpus import create_test_df, find_connected_components
from tests.support import assert_same_rows, rows_of

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    components = find_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (vec_id, degree, min(components[vec_id]), vec_id == min(components[vec_id]))
        for vec_id, degree in zip(ids, degrees)
    ]


def test_collision_count_filter_has_high_recall_and_few_false_positives():
    rng = np.random.default_rng(0)
    vectors = normalize_vectors(rng.standard_normal((1_000, 64)))
    all_vectors = np.concatenate([vectors, make_vectors_at_cosine(vectors, 0.9, rng)])
    left, right = map(
        np.concatenate, zip(*RandomProjections(0.9, 0.99, 0).candidates(all_vectors, 0))
    )
    true_positives = np.count_nonzero(right - left == 1_000)
    assert true_positives >= 985 and len(left) - true_positives < 500


@pytest.mark.parametrize("cell_size", [1_000, 40], ids=["few cells", "crowded cells"])
def test_groups_match_brute_force(spark, as_on_a_cluster, cell_size):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((500, 32)))
    dense_cluster = make_vectors_at_cosine(
        base_vectors[[0] * 400], rng.uniform(0.96, 1, (400, 1)), rng
    )
    neighbors = make_vectors_at_cosine(
        base_vectors[1:200], rng.choice([0.89, 0.93, 0.99], (199, 1)), rng
    )
    vectors = np.concatenate(
        [
            base_vectors,
            dense_cluster,
            neighbors,
            3 * base_vectors[5:9],
            base_vectors[[7] * 50],
        ]
    )
    embeddings = create_test_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    actual = find_embedding_groups(embeddings, recall=1 - 1e-6, cell_size=cell_size)
    assert_same_rows(
        actual.collect(), brute_force_dedup(list(range(len(vectors))), vectors)
    )


def test_recall_just_above_the_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.standard_normal((4_000, 64)))
    all_vectors = np.concatenate(
        [vectors, make_vectors_at_cosine(vectors, 0.9001, rng)]
    )
    groups = find_embedding_groups(
        spark.createDataFrame(enumerate(all_vectors.tolist()), SCHEMA)
    )
    degree_counts = dict(groups.groupBy("n_links").count().collect())
    assert degree_counts[1] >= 0.99 * len(all_vectors) and max(degree_counts) == 1


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = list(enumerate(2 * invalid_vectors))
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(23, [-1.0, 0.0]), (23, [-1.0, -0.0]), (None, None)]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, None)]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        *2 * [(23, 1, 23, True)],
    ]
    assert_same_rows(
        find_embedding_groups(create_test_df(spark, rows, SCHEMA)).collect(), expected
    )


def test_embedding_near_dedup_query_matches_brute_force(spark, large_tables):
    embeddings = queries.read_table(spark, large_tables, "embeddings")
    ids, vectors = zip(*rows_of(embeddings, "vec_id", "embedding"))
    actual = queries.embedding_near_dedup(spark, large_tables)
    assert_same_rows(actual.collect(), brute_force_dedup(ids, np.array(vectors)))


def test_empty_input_returns_no_groups(spark):
    assert find_embedding_groups(create_test_df(spark, [], SCHEMA)).isEmpty()
