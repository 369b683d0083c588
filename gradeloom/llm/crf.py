"""A linear-chain conditional random field (CRF) that tags tokens using the word shapes in a context window.

Lines are passed in batches, as a flat array of token shapes plus the length of each line, and each time step is
vectorized across lines. Tag 0 means "outside" and also serves as the start and end state of every line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gradeloom.llm.corpus import lengths_to_offsets
from gradeloom.llm.word_shapes import LINE_END, N_SHAPES

# Number of context tokens on each side of the current token.
WINDOW_RADIUS = 4

_BATCH_LINES = 128
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2
_L2 = 1e-4


@dataclass(frozen=True)
class Crf:
    """CRF weights, indexed as ``emissions[window position, shape, tag]`` and ``transitions[previous tag, next tag]``."""

    emissions: np.ndarray
    transitions: np.ndarray

    def token_scores(self, windows: list[np.ndarray]) -> np.ndarray:
        """Return the emission score of each tag at each token."""
        scores = self.emissions[0].take(windows[0], axis=0)
        for weights, shapes in zip(self.emissions[1:], windows[1:]):
            scores += weights.take(shapes, axis=0)
        return scores

    def viterbi(self, shapes: np.ndarray, line_lengths: np.ndarray) -> np.ndarray:
        """Decode the most probable tag sequence for each line. Ties resolve to the lower tag id."""
        path_scores = self.token_scores(build_shape_windows(shapes, line_lengths))
        line_starts, batch_sizes = _pack_sequences(line_lengths)
        path_scores[line_starts] += self.transitions[0]
        for step, n_active in enumerate(batch_sizes[1:], 1):
            idx = line_starts[:n_active] + step
            prev_scores = np.ascontiguousarray(path_scores[idx - 1].T)
            path_scores[idx] += (
                (prev_scores[:, None, :] + self.transitions[:, :, None]).max(axis=0).T
            )
        tags = np.zeros(len(shapes), np.intp)
        next_tags = np.zeros(len(line_starts), np.intp)
        for step, n_active in reversed(list(enumerate(batch_sizes))):
            idx = line_starts[:n_active] + step
            tags[idx] = next_tags[:n_active] = (
                path_scores[idx] + self.transitions.T[next_tags[:n_active]]
            ).argmax(axis=1)
        return tags

    def gradient(
        self, shapes: np.ndarray, line_lengths: np.ndarray, tags: np.ndarray
    ) -> Crf:
        """Compute the gradient of the negative log-likelihood of ``tags``: expected minus observed feature counts."""
        windows, (line_starts, batch_sizes) = build_shape_windows(
            shapes, line_lengths
        ), _pack_sequences(line_lengths)
        scores = self.token_scores(windows)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        outside_one_hot = np.eye(len(exp_transitions))[0]
        observed = np.eye(len(exp_transitions))[tags]

        # Forward-backward: alpha is the previous tag's distribution given earlier tokens; beta is the backward message.
        alpha = np.tile(outside_one_hot, (len(tags), 1))
        beta = np.tile(exp_transitions[:, 0], (len(tags), 1))
        step_indices = [
            line_starts[:n_active] + step
            for step, n_active in enumerate(batch_sizes[1:], 1)
        ]
        for idx in step_indices:
            alpha[idx] = _normalise_rows(
                alpha[idx - 1] @ exp_transitions * exp_scores[idx - 1]
            )
        for idx in reversed(step_indices):
            beta[idx - 1] = _normalise_rows(
                beta[idx] * exp_scores[idx] @ exp_transitions.T
            )
        weighted_beta = exp_scores * beta
        weighted_beta /= (alpha @ exp_transitions * weighted_beta).sum(
            axis=1, keepdims=True
        )
        residuals = alpha @ exp_transitions * weighted_beta - observed

        prev_observed = np.roll(observed, 1, axis=0)
        prev_observed[line_starts] = outside_one_hot
        transition_grad = (
            alpha.T @ weighted_beta * exp_transitions - prev_observed.T @ observed
        )
        transition_grad[:, 0] += residuals[
            lengths_to_offsets(line_lengths)[1:] - 1
        ].sum(axis=0)
        emission_grad = [
            [np.bincount(window, column, N_SHAPES) for column in residuals.T]
            for window in windows
        ]
        return Crf(np.swapaxes(emission_grad, 1, 2), transition_grad)


def train_crf(lines: list[tuple[np.ndarray, np.ndarray]], n_tags: int) -> Crf:
    """Fit a CRF to ``(shapes, tags)`` pairs with mini-batch Adam, maximising L2-regularised conditional likelihood."""
    rng = np.random.default_rng(0)
    weights = [
        np.zeros((2 * WINDOW_RADIUS + 1, N_SHAPES, n_tags)),
        np.zeros((n_tags, n_tags)),
    ]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, _TRAINING_STEPS + 1 if lines else 1):
        shapes, tags = zip(
            *(lines[idx] for idx in rng.integers(len(lines), size=_BATCH_LINES))
        )
        lengths = np.array(list(map(len, shapes)))
        gradients = Crf(*weights).gradient(
            np.concatenate(shapes), lengths, np.concatenate(tags)
        )
        learning_rate = _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1))
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            weights, (gradients.emissions, gradients.transitions), moments
        ):
            grad = grad / _BATCH_LINES + _L2 * param
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-2)
            )
    return Crf(*(param.astype(np.float32) for param in weights))


def build_shape_windows(
    shapes: np.ndarray, line_lengths: np.ndarray
) -> list[np.ndarray]:
    """Return one array of context shapes per window position. Padding keeps windows from crossing lines."""
    window_starts = np.arange(len(shapes)) + WINDOW_RADIUS * np.repeat(
        np.arange(len(line_lengths)), line_lengths
    )
    padded = np.full(len(shapes) + WINDOW_RADIUS * (len(line_lengths) + 1), LINE_END)
    padded[window_starts + WINDOW_RADIUS] = shapes
    return [
        padded[position:].take(window_starts)
        for position in range(2 * WINDOW_RADIUS + 1)
    ]


def _pack_sequences(line_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's start offset, longest line first, and the number of active lines at each time step."""
    line_starts = lengths_to_offsets(line_lengths)[:-1][
        np.argsort(-line_lengths, kind="stable")
    ]
    return line_starts, len(line_starts) - np.cumsum(np.bincount(line_lengths))[:-1]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
