"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments. Label 0 is a single token outside any entity and
scores 0. An entity is any segment of bounded length, scored by segment-level features, and each
label transition adds a transition score.

Segment-level features are expensive, so an entity's score is capped by a learned upper bound (its
*ceiling*) that is a sum over its tokens. A segment whose ceiling is too low cannot be on the best path
and is pruned before its features are computed.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vacancylens.llm.arrays import rolling_min

OUTSIDE = 0
FEATURE_BITS = 17

_LOG_ZERO = -1e9
_LEARNING_RATE = 0.4
# Hinge margin: gold entities are trained towards a ceiling >= margin, other segments towards <= -margin.
_CEILING_MARGIN = 20.0
# False positives only cost compute time, so they are down-weighted relative to false negatives.
_CEILING_FALSE_POSITIVE_WEIGHT = 0.002


class Segments(NamedTuple):
    """Candidate ``i`` spans tokens ``[first[i], end[i])``, with hashed ``features[i]`` and score cap ``ceiling[i]``."""

    first: np.ndarray
    end: np.ndarray
    features: np.ndarray
    ceiling: np.ndarray | float = np.inf


class TokenBatch(NamedTuple):
    """Hashed token ``features``, a mask of tokens excluded from segments (``barred``) and valid starts (``firsts``)."""

    features: np.ndarray
    barred: np.ndarray
    firsts: range


@dataclass(frozen=True)
class Ceiling:
    """Upper bound on segment scores. ``weights[feature]`` holds a token's start, end and inside contributions."""

    weights: np.ndarray
    max_tokens: int

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenBatch, np.ndarray]],
        max_tokens: int,
        epochs: int,
    ) -> "Ceiling":
        """Minimise a hinge loss over all segments with AdaGrad. Each batch includes gold ``first`` and ``end``."""
        model = cls(np.zeros((1 << FEATURE_BITS, 3), np.float32), max_tokens)
        grad_sq_sum = np.ones_like(model.weights)
        for _ in range(epochs):
            for tokens, (gold_first, gold_end) in batches:
                first, end, _ = model.above(tokens, -_CEILING_MARGIN)
                false_pos = ~np.isin(
                    first * max_tokens + end - first,
                    gold_first * max_tokens + gold_end - gold_first,
                )
                start_scores, end_scores = model._halves(tokens)
                false_neg = (
                    start_scores[gold_first] + end_scores[gold_end - 1]
                    < _CEILING_MARGIN
                )
                first, end = np.append(
                    first[false_pos], gold_first[false_neg]
                ), np.append(end[false_pos], gold_end[false_neg])
                segment_grad = np.repeat(
                    [-_CEILING_FALSE_POSITIVE_WEIGHT, 1],
                    [false_pos.sum(), false_neg.sum()],
                )

                start_grad, end_grad = (
                    np.bincount(idx, segment_grad, len(start_scores))
                    for idx in (first, end - 1)
                )
                token_grad = np.column_stack(
                    [start_grad, end_grad, np.cumsum(start_grad - end_grad) + end_grad]
                )
                features, inverse = np.unique(tokens.features, return_inverse=True)
                grad = np.zeros((len(features), 3))
                np.add.at(grad, inverse, token_grad[:, None])
                grad_sq_sum[features] += grad**2
                model.weights[features] += (
                    _CEILING_MARGIN / 10 * grad / np.sqrt(grad_sq_sum[features])
                )
        return model

    def above(
        self, tokens: TokenBatch, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``first`` token, ``end`` and ceiling of every segment whose ceiling exceeds ``threshold``."""
        start_scores, end_scores = self._halves(tokens)
        valid = slice(tokens.firsts.start, tokens.firsts.stop)
        starts = valid.start + np.flatnonzero(
            start_scores[valid] - rolling_min(-end_scores, self.max_tokens)[valid]
            > threshold
        )
        ceilings = (
            start_scores[starts, None]
            + sliding_window_view(end_scores, self.max_tokens)[starts]
        )
        crosses_gap = np.logical_or.accumulate(
            sliding_window_view(tokens.barred, self.max_tokens)[starts], axis=1
        )
        rows, offsets = np.nonzero((ceilings > threshold) & ~crosses_gap)
        return starts[rows], starts[rows] + offsets + 1, ceilings[rows, offsets]

    def rivals(self, tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that segment-level features must distinguish from gold entities."""
        return self.above(tokens, -_CEILING_MARGIN / 2)[:2]

    def _halves(self, tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end scores, where a segment's ceiling is ``start_scores[first] + end_scores[end - 1]``."""
        start, end, inside = sum(
            self.weights.take(column, axis=0) for column in tokens.features.T
        ).T
        prefix_sum = np.cumsum(inside, dtype=np.float64)
        return start + inside - prefix_sum, end + prefix_sum


class TrainingBatch(NamedTuple):
    """Candidate segments from several sequences, with each sequence's start offset and the gold labels."""

    segments: Segments
    sequence_starts: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class SemiMarkovCrf:
    """A semi-Markov CRF parameterised by ``weights[feature, label - 1]`` and ``transitions[previous label, label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[TrainingBatch], num_entity_labels: int, epochs: int
    ) -> "SemiMarkovCrf":
        """Maximise the conditional likelihood of the gold segmentations with AdaGrad."""
        model = cls(
            np.zeros((1 << FEATURE_BITS, num_entity_labels), np.float32),
            np.zeros((num_entity_labels + 1,) * 2),
        )
        weight_accum = np.ones_like(model.weights)
        transition_accum = np.ones_like(model.transitions)
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            for batch_idx in rng.permutation(len(batches)):
                features, weight_grad, transition_grad = model.gradient(
                    batches[batch_idx]
                )
                weight_accum[features] += weight_grad**2
                model.weights[features] += (
                    _LEARNING_RATE * weight_grad / np.sqrt(weight_accum[features])
                )
                transition_accum += transition_grad**2
                model.transitions[:] += (
                    _LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
                )
        return model

    def scores(self, segments: Segments) -> np.ndarray:
        uncapped = sum(
            self.weights.take(column, axis=0) for column in segments.features.T
        )
        return np.minimum(uncapped, np.reshape(segments.ceiling, (-1, 1)))

    def floor(self) -> float:
        """Return the pruning threshold, at or below which an entity never outscores ``OUTSIDE`` labels."""
        return -self._kindest_neighbours().max(initial=-np.inf)

    def gradient(
        self, batch: TrainingBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return active features, their gradients and the transition gradients (observed minus expected counts)."""
        marginals, expected_transitions = self._expectations(batch)
        residuals = (
            batch.labels[:, None] == np.arange(1, len(self.transitions))
        ) - marginals
        is_active = np.abs(residuals).max(axis=1) > 1e-5
        rows = batch.segments.features[is_active]
        features, inverse = np.unique(rows.ravel(), return_inverse=True)
        weight_grads = [
            np.bincount(inverse, np.repeat(column, rows.shape[1]))
            for column in residuals[is_active].T
        ]

        transition_grad = self._observed_changes(batch) - expected_transitions
        transition_grad[OUTSIDE, OUTSIDE] = 0
        return features, np.stack(weight_grads, axis=1), transition_grad

    def _observed_changes(self, batch: TrainingBatch) -> np.ndarray:
        gold = np.flatnonzero(batch.labels)
        label_by_start = dict(zip(batch.segments.first[gold], batch.labels[gold]))
        label_by_end = dict(zip(batch.segments.end[gold], batch.labels[gold]))
        counts = np.zeros_like(self.transitions)
        for boundary in label_by_start.keys() | label_by_end.keys():
            counts[
                label_by_end.get(boundary, OUTSIDE),
                label_by_start.get(boundary, OUTSIDE),
            ] += 1
        return counts

    def _expectations(self, batch: TrainingBatch) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to compute each candidate's label marginals and the expected transition counts.

        Sequences are processed as one batch, padded with ``OUTSIDE`` tokens, which do not affect scores.
        """
        seq_idx = (
            np.searchsorted(batch.sequence_starts, batch.segments.first, "right") - 1
        )
        first = batch.segments.first - batch.sequence_starts[seq_idx]
        width = batch.segments.end - batch.segments.first
        num_steps = (first + width).max() + 1
        max_width = width.max()
        num_labels = len(self.transitions)
        scores = self.scores(batch.segments)
        lattice = np.full(
            (num_steps, max_width, len(batch.sequence_starts), num_labels - 1),
            _LOG_ZERO,
            np.float32,
        )
        lattice[first, width - 1, seq_idx] = scores

        # Forward (alpha) and backward (beta) log scores per boundary, before (_end) and after (_start) its transition.
        shape = (num_steps + max_width + 1, len(batch.sequence_starts), num_labels)
        alpha_end, alpha_start, beta_end, beta_start = (
            np.full(shape, _LOG_ZERO) for _ in range(4)
        )
        alpha_end[0, :, OUTSIDE] = beta_end[num_steps, :, OUTSIDE] = 0
        for t in range(num_steps):
            alpha_start[t] = _logsumexp(
                alpha_end[t].T[:, :, None] + self.transitions[:, None]
            )
            offsets = np.arange(min(max_width, t + 1))
            alpha_end[t + 1, :, OUTSIDE] = alpha_start[t, :, OUTSIDE]
            alpha_end[t + 1, :, 1:] = _logsumexp(
                alpha_start[t - offsets, :, 1:] + lattice[t - offsets, offsets]
            )
        for t in reversed(range(num_steps)):
            beta_start[t, :, OUTSIDE] = beta_end[t + 1, :, OUTSIDE]
            beta_start[t, :, 1:] = _logsumexp(
                lattice[t] + beta_end[t + 1 : t + 1 + max_width, :, 1:]
            )
            beta_end[t] = _logsumexp(
                beta_start[t].T[:, :, None] + self.transitions.T[:, None]
            )

        log_z = alpha_end[num_steps, :, OUTSIDE]
        segment_scores = (
            alpha_start[first, seq_idx, 1:]
            + scores
            + beta_end[first + width, seq_idx, 1:]
        )
        transition_log_probs = (
            alpha_end[..., None]
            + self.transitions
            + beta_start[:, :, None]
            - log_z[:, None, None]
        )
        return np.exp(segment_scores - log_z[seq_idx, None]), np.exp(
            transition_log_probs[:num_steps]
        ).sum(axis=(0, 1))

    def decode(self, candidates: Iterable[Segments]) -> list[tuple[int, int, int]]:
        """Return the best segmentation's entities as ``(first, end, label)``. Ties go to the earlier end.

        Runs the Viterbi recursion only at the boundaries of entities that could be on a best path,
        since all tokens between them are labelled ``OUTSIDE``.
        """
        transitions = self.transitions.tolist()
        entities = sorted(
            entity for segments in candidates for entity in self._contenders(segments)
        )
        paths_by_end, backpointers = defaultdict(list), []
        # Best paths that have transitioned back to OUTSIDE, ordered by the boundary of that transition.
        exit_positions, exit_paths = [-1], [(0.0, None)]
        for idx, (end, first, label, score) in enumerate(entities):
            path_score, parent = exit_paths[bisect_left(exit_positions, first) - 1]
            path_score += transitions[OUTSIDE][label]
            for prev_idx, prev_label, prev_score in paths_by_end[first]:
                if prev_score + transitions[prev_label][label] > path_score:
                    path_score = prev_score + transitions[prev_label][label]
                    parent = prev_idx
            path_score += score
            backpointers.append(parent)
            paths_by_end[end].append((idx, label, path_score))
            if path_score + transitions[label][OUTSIDE] > exit_paths[-1][0]:
                exit_positions.append(end)
                exit_paths.append((path_score + transitions[label][OUTSIDE], idx))

        path, idx = [], exit_paths[-1][1]
        while idx is not None:
            end, first, label, _ = entities[idx]
            path.append((first, end, label))
            idx = backpointers[idx]
        return path[::-1]

    def _kindest_neighbours(self) -> np.ndarray:
        """Return each entity label's maximum gain over ``OUTSIDE`` from its incoming and outgoing transitions."""
        trans = self.transitions
        return (
            (trans - trans[:, [OUTSIDE]]).max(axis=0)
            + (trans - trans[OUTSIDE]).max(axis=1)
        )[1:]

    def _contenders(self, segments: Segments) -> Iterable[tuple[int, int, int, float]]:
        """Return the entities that outscore ``OUTSIDE`` labels under best-case transitions."""
        scores = self.scores(segments)
        rows, label_idx = np.nonzero(scores + self._kindest_neighbours() > 0)
        columns = (
            segments.end[rows],
            segments.first[rows],
            label_idx + 1,
            scores[rows, label_idx],
        )
        return zip(*(column.tolist() for column in columns))


def _logsumexp(values: np.ndarray) -> np.ndarray:
    max_value = values.max(axis=0)
    return max_value + np.log(np.exp(np.maximum(values - max_value, -60)).sum(axis=0))
