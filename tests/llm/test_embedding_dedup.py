from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np

from gradeloom.llm import jobs
from gradeloom.llm.embedding_dedup import HammingIndex, find_embedding_duplicates
from gradeloom.llm.quantiser import fit_quantiser, learn_rotation, normalise_vectors
from gradeloom.sources.local import create_local_df
from tests.llm.corpora import collect, components, sort_rows, with_conflicting_columns
from tests.support import read_records

EMBEDDINGS_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    valid = {}
    for i, (_, embedding, label) in enumerate(rows):
        vector = np.array(embedding or [], np.float32).astype(float)
        if label is not None and vector.any() and np.isfinite(vector).all():
            valid[i] = (label, len(vector)), vector / np.linalg.norm(vector)
    candidate_pairs = (
        (a, b) for a, b in combinations(valid, 2) if valid[a][0] == valid[b][0]
    )
    edges = [(a, b) for a, b in candidate_pairs if valid[a][1] @ valid[b][1] >= 0.98]
    component_by_node = components(range(len(rows)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    min_ids = [
        min({rows[j][0] for j in component_by_node[i]} - {None}, default=None)
        for i in range(len(rows))
    ]
    return sort_rows(
        (row[0], degrees[i], min_ids[i], row[0] == min_ids[i])
        for i, row in enumerate(rows)
    )


def test_matches_brute_force_on_edge_cases_chains_and_tiled_cluster(spark, as_if_large):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(150, 16))
    cluster = base_vectors[0] + rng.normal(size=(90, 16)) * 0.13
    chain = [
        np.cos(step / 6) * np.eye(16)[0] + np.sin(step / 6) * np.eye(16)[1]
        for step in range(12)
    ]
    vectors = [
        *base_vectors,
        *cluster,
        *chain,
        *[base_vectors[1]] * 20,
        base_vectors[2] * 1e-20,
        base_vectors[2] * 1e30,
    ]
    rows = [(1000 - i, vector.tolist(), 1) for i, vector in enumerate(vectors)]
    duplicate = base_vectors[3].tolist()
    rows += [
        (1, duplicate, 2),
        (2, duplicate, None),
        (3, duplicate, None),
        (None, duplicate, 1),
    ]
    rows += [(4, duplicate, 3), (4, duplicate, 3), (None, duplicate, 4)]
    invalid = [
        None,
        [],
        [0.0] * 16,
        [None, *duplicate[1:]],
        [math.nan, *duplicate[1:]],
        [-math.inf, *duplicate[1:]],
    ]
    rows += [(10 + i, vector, 1) for i, vector in enumerate(invalid * 2)]
    rows += [
        (30, [1.0, 2.0, 0.0], 1),
        (31, [1.0, 2.1, -0.0], 1),
        (32, [1.0, 2.0, -0.0], 1),
        (33, duplicate * 2, 1),
    ]
    embeddings_df = with_conflicting_columns(
        create_local_df(spark, rows, EMBEDDINGS_SCHEMA).repartition(3)
    )
    full_recall_index = HammingIndex(n_tables=12, min_recall=1.0, block_size=32)
    assert collect(
        find_embedding_duplicates(embeddings_df, 0.98, full_recall_index)
    ) == brute_force_dedup(rows)


def test_job_matches_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_records(sample_dir, "embeddings")]
    assert collect(jobs.embedding_groups(spark, sample_dir)) == brute_force_dedup(rows)


def test_recall_at_threshold_for_anisotropic_vectors():
    rng = np.random.default_rng(1)
    vectors = normalise_vectors(
        rng.normal(size=(3000, 96)) * np.linspace(1, 0.1, 96) + 1
    )
    perturbed = normalise_vectors(vectors + rng.normal(size=vectors.shape) * 0.02)
    is_similar = (vectors * perturbed).sum(axis=1) >= 0.98
    quantiser = fit_quantiser(vectors[:1000], 0.98, n_tables=32, min_recall=0.999)
    keys = quantiser.keys(vectors)
    assert (keys == quantiser.keys(perturbed)).any(axis=1)[is_similar].mean() >= 0.995
    assert (keys == np.roll(keys, 1, axis=0)).any(axis=1).mean() < 0.05
    assert abs((keys & 1).mean() - 0.5) < 0.02


def test_learned_rotation_is_orthogonal_and_reduces_quantisation_error():
    points = np.random.default_rng(2).normal(size=(500, 8)) * np.arange(1, 9)
    initial, learned = (
        learn_rotation(points, np.random.default_rng(3), steps) for steps in (0, 20)
    )
    assert np.allclose(learned @ learned.T, np.eye(8))
    assert np.abs(points @ learned).sum() > np.abs(points @ initial).sum()


def test_empty_and_two_row_tables(spark):
    for rows in ([], [(1, [1.0, 0.0, 0.0], 1), (2, [1.0, 0.1, 0.0], 1)]):
        assert collect(
            find_embedding_duplicates(create_local_df(spark, rows, EMBEDDINGS_SCHEMA))
        ) == brute_force_dedup(rows)
