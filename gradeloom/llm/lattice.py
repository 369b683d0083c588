"""Vectorised lattices that sum over all subword segmentations of a batch of words in log space."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from gradeloom.llm.corpus import lengths_to_offsets

_NO_PIECE = -1


class PieceTrie:
    """Byte trie for matching at every position of a text. Pieces must be distinct and include every single byte."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        # Edges are keyed by source node * 256 + byte. The root is node 0.
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges, self._targets = np.array(sorted(edges.items())).T.copy()
        self._piece_at = np.full(len(edges) + 1, _NO_PIECE, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def match(self, text: bytes) -> np.ndarray:
        """Return a matrix whose row k holds the id of the (k + 1)-byte piece starting at each position, or -1."""
        data = np.frombuffer(text, np.uint8)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        rows = []
        while len(starts):
            edge_keys = nodes * 256 + data[starts + len(rows)]
            edge_indices = np.minimum(
                np.searchsorted(self._edges, edge_keys), len(self._edges) - 1
            )
            has_edge = self._edges[edge_indices] == edge_keys
            starts = starts[has_edge]
            nodes = self._targets[edge_indices[has_edge]]
            rows.append(np.full(len(data), _NO_PIECE, np.int32))
            rows[-1][starts] = self._piece_at[nodes]
            n_in_bounds = np.searchsorted(starts, len(data) - len(rows))
            starts = starts[:n_in_bounds]
            nodes = nodes[:n_in_bounds]
        return np.array(rows)


class Lattice:
    """Segmentation lattice for one or more words, each prefixed with a space. Pieces may only have a leading space.

    A segmentation's weight is the product of its piece weights, which are given as natural logarithms. The sum
    factorises at every boundary that no piece spans, so the lattice is split there into independent *segments*.
    The forward recursion is then vectorised across all segments.
    """

    def __init__(
        self, words: Sequence[str], trie: PieceTrie, log_weights: np.ndarray
    ) -> None:
        prefixed_words = [b" " + word.encode() for word in words]
        self._weights = np.append(log_weights, -np.inf)
        self._starting = trie.match(b"".join(prefixed_words))
        self._ending = np.array(
            [np.roll(row, end_offset) for end_offset, row in enumerate(self._starting)]
        )
        positions = np.arange(self._starting.shape[1])
        max_ends = positions.copy()
        for end_offset, row in enumerate(self._starting):
            np.putmask(max_ends, row != _NO_PIECE, positions + end_offset)
        self._lasts = np.flatnonzero(np.maximum.accumulate(max_ends) == positions)
        self._firsts = np.append(0, self._lasts[:-1] + 1)
        self._lengths = self._lasts - self._firsts + 1
        self._word_of = (
            np.searchsorted(
                lengths_to_offsets(list(map(len, prefixed_words))),
                self._firsts,
                side="right",
            )
            - 1
        )

    def log_marginals(self) -> np.ndarray:
        """Return the log of the total weight of all segmentations of each word."""
        return np.bincount(
            self._word_of, self._forward(self._ending, self._firsts)[self._lasts]
        )

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by ``word_counts``."""
        forward = self._forward(self._ending, self._firsts)
        backward = self._forward(
            self._starting[:, ::-1], len(forward) - 1 - self._lasts
        )[::-1]
        log_prefix = np.roll(forward, 1)
        log_suffix = np.roll(backward, -1)
        log_prefix[self._firsts] = log_suffix[self._lasts] = 0
        log_prefix -= np.repeat(forward[self._lasts], self._lengths)
        frequencies = np.repeat(word_counts[self._word_of], self._lengths)
        counts = np.zeros(len(self._weights) - 1)
        for end_offset, row in enumerate(self._starting):
            starts = np.flatnonzero(row != _NO_PIECE)
            posteriors = np.exp(
                log_prefix[starts]
                + self._weights[row[starts]]
                + log_suffix[starts + end_offset]
            )
            counts += np.bincount(
                row[starts], posteriors * frequencies[starts], len(counts)
            )
        return counts

    def _forward(
        self, pieces_by_end: np.ndarray, segment_starts: np.ndarray
    ) -> np.ndarray:
        """Return, per position, the log total weight of all segmentations from its segment's start through it."""
        starts_by_length = segment_starts[np.argsort(-self._lengths, kind="stable")]
        active_counts = len(segment_starts) - np.cumsum(np.bincount(self._lengths))[:-1]
        piece_lengths = np.arange(1, len(pieces_by_end) + 1)[:, None]
        log_sums = np.empty(pieces_by_end.shape[1])
        for step, n_active in enumerate(active_counts):
            positions = starts_by_length[:n_active] + step
            terms = self._weights[pieces_by_end[: step + 1, positions]]
            terms[:step] += log_sums[positions - piece_lengths[:step]]
            max_terms = terms.max(axis=0)
            log_sums[positions] = max_terms + np.log(
                np.exp(terms - max_terms).sum(axis=0)
            )
        return log_sums
