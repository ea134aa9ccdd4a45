import math

import numpy as np
import pyarrow as pa

from hoistway.llm import queries
from hoistway.llm.similar_vectors import (
    RandomProjectionConfig,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import (
    make_df,
    find_connected_components,
    with_conflicting_columns,
)


def embeddings(spark, rows):
    return make_df(
        spark,
        rows,
        vec_id=pa.int64(),
        label=pa.int32(),
        embedding=pa.list_(pa.float64()),
    )


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_pairs_at_similarity_threshold_meet_target_recall():
    rng = np.random.default_rng(1)
    config = RandomProjectionConfig(recall=0.95)
    anchors, orthogonal = l2_normalise(rng.standard_normal((2, 1500, 64)))
    orthogonal = l2_normalise(
        orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
    )
    neighbours = 0.93 * anchors + math.sqrt(1 - 0.93**2) * orthogonal
    is_candidate = config.collisions(anchors, neighbours) >= config.needed_collisions()
    shares_bucket = (
        config.cells(anchors, 10**6) == config.cells(neighbours, 10**6)
    ).any(axis=1)
    assert (is_candidate.diagonal() & shares_bucket).mean() > 0.94
    assert is_candidate.mean() < 0.002


def test_matches_brute_force_when_skewed_group_is_tiled(spark):
    rng = np.random.default_rng(1)
    centroids = l2_normalise(rng.standard_normal((150, 32)))
    cluster_ids = np.concatenate([np.zeros(300, int), rng.integers(150, size=600)])
    vectors = centroids[cluster_ids] + rng.standard_normal((900, 32)) * rng.uniform(
        0.02, 0.06, (900, 1)
    )
    vectors[:40], vectors[500:510] = (
        vectors[0],
        vectors[500] * np.arange(1, 11)[:, None],
    )
    labels = (rng.random(900) < 0.2).astype(int)
    ids = rng.permutation(900)
    adjacency = (
        (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    components = find_connected_components(ids, ids[np.argwhere(adjacency)])
    expected = [
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]
    df = embeddings(spark, list(zip(ids, labels, vectors)))
    result = find_near_duplicate_vectors(
        df, RandomProjectionConfig(recall=1 - 1e-7, cell_size=64)
    )
    assert sorted(result.collect()) == sorted(expected)


def test_production_config_meets_recall_on_large_label_group(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (
        l2_normalise(rng.standard_normal((1000, 64))).repeat(3, axis=0)
        + rng.standard_normal((3000, 64)) * 0.034
    )
    expected_degrees = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.93).sum(
        axis=1
    ) - 1
    df = embeddings(
        spark, [(vec_id, 0, vector) for vec_id, vector in enumerate(vectors)]
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    degrees = np.array(
        [
            row.n_links
            for row in sorted(
                queries.near_duplicate_embeddings(spark, str(tmp_path)).collect()
            )
        ]
    )
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.99 * expected_degrees.sum() > 2000


def test_invalid_or_incompatible_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        (1, 0, [1.0, 1.0]),
        (2, 0, [1e300, 1e300]),
        (3, 0, [1e-300, 1e-300]),
        (4, 0, [1.0, 1.0]),
    ]
    rows += [
        (5, None, [1.0, 1.0]),
        (6, None, [1.0, 1.0]),
        (7, 1, [1.0, 1.0]),
        (8, 0, [1.0, 1.0, 0.0]),
        (9, 0, [-1.0, -1.0]),
    ]
    rows += [(vec_id, 0, vector) for vec_id, vector in enumerate(invalid_vectors, 10)]
    df = with_conflicting_columns(
        embeddings(spark, [*rows, rows[0], (None, 0, [1.0, 1.0])]),
        "kept",
        "weight",
        "first",
        "cell",
    )
    expected = [
        (vec_id, 3, 1, vec_id == 1) if vec_id < 5 else (vec_id, 0, vec_id, True)
        for vec_id, _, _ in rows
    ]
    assert sorted(find_near_duplicate_vectors(df).collect()) == expected


def test_empty_table(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).count() == 0
