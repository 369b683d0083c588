"""Binary codes for unit vectors using iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Vectors are centred to balance the bits, then projected onto their principal axes. A rotation is learnt that
minimises their distance to the hypercube vertices, so that few lie near a boundary where a small perturbation
would flip a bit. Rotations from several random initialisations are concatenated into one long code. As in
multi-index hashing (Norouzi et al., 2012), the code is split into one key per hash table. Two codes whose Hamming
distance is less than the number of tables always share a key, and slightly more distant ones almost always do.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

MAX_KEY_BITS = 31
_MAX_AXES = 64
_ITERATIONS = 20
_PROBES = 4096


@dataclass(frozen=True)
class Quantiser:
    """A fitted quantiser, with its measured ``recall`` for pairs exactly at the similarity threshold."""

    mean: np.ndarray
    projection: np.ndarray
    n_tables: int
    key_bits: int
    recall: float

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one hash key per unit vector and table. Inputs are padded and block-summed to the fitted dimension."""
        dimension = len(self.mean)
        padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % dimension)))
        folded = padded.reshape(len(vectors), -1, dimension).sum(axis=1)
        bits = (folded - self.mean) @ self.projection[
            :, : self.n_tables * self.key_bits
        ] > 0
        substrings = bits.reshape(len(vectors), self.n_tables, self.key_bits)
        return (substrings * (1 << np.arange(self.key_bits, dtype=np.int32))).sum(
            axis=2, dtype=np.int32
        )


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows in double precision. Rows are rescaled first to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn an ITQ rotation from a random start, alternating binarisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0].astype(
        points.dtype
    )
    for _ in range(iterations):
        codes = np.copysign(1, points @ rotation)
        # Regularise towards the previous rotation to preserve it in directions that the points leave unconstrained.
        u, _, vt = np.linalg.svd(points.T @ codes + 1e-3 * rotation)
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray, threshold: float, n_tables: int, min_recall: float
) -> Quantiser:
    """Fit a quantiser to a sample of unit vectors, using the longest keys that still achieve ``min_recall``.

    Recall is measured on held-out vectors, each paired with a random vector at a cosine similarity of
    exactly ``threshold``, which is the worst case. Longer keys give smaller buckets.
    """
    rng = np.random.default_rng(0)
    train = sample[::2]
    held_out = sample[1::2] if len(sample) > 1 else sample
    mean = train.mean(axis=0)
    centred = train - mean
    axes = np.linalg.svd(centred, full_matrices=False)[2][:_MAX_AXES].T
    points = (centred @ axes).astype(np.float32)
    n_rotations = math.ceil(n_tables * MAX_KEY_BITS / axes.shape[1])
    projection = np.hstack(
        [axes @ learn_rotation(points, rng) for _ in range(n_rotations)]
    )

    probes = np.resize(held_out, (_PROBES, sample.shape[1]))
    probe_bits, perturbed_bits = (
        (vectors - mean) @ projection > 0
        for vectors in (probes, _perturb_to_cosine(probes, threshold, rng))
    )
    for key_bits in range(MAX_KEY_BITS, -1, -1):
        bit_matches = (probe_bits == perturbed_bits)[:, : n_tables * key_bits].reshape(
            _PROBES, n_tables, key_bits
        )
        if (recall := bit_matches.all(axis=2).any(axis=1).mean()) >= min_recall:
            break
    return Quantiser(mean, projection, n_tables, key_bits, float(recall))


def _perturb_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
