"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments: single tokens outside any entity, and entities of
bounded length. Each segment is scored by span-level features, and dynamic programming selects all
boundaries and labels jointly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

OUTSIDE = 0

Segment = tuple[int, int, int]

# (start token, end token, label, score gain over labelling the tokens OUTSIDE, segment key)
CandidateSegment = tuple[int, int, int, float, list[int]]


@dataclass(frozen=True)
class Lattice:
    """The possible segments of a token sequence: single tokens first, then candidate entities.

    ``features`` has one row of feature indices per candidate.
    """

    tokens: int
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, n_tokens: int, candidates: np.ndarray, features: np.ndarray) -> Lattice:
        """Build a lattice from candidates given as (start, end) rows."""
        positions = np.arange(n_tokens)
        starts, ends = candidates.T
        return cls(
            n_tokens,
            np.append(positions, starts),
            np.append(positions + 1, ends),
            features,
        )


def _forward_pass(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log weights of paths ending in, and continuing with, each label per position."""
    n_tokens = ends.max()
    alpha, alpha_in = np.full((2, n_tokens + 1, len(transitions)), -np.inf)
    alpha[0, OUTSIDE], alpha_in[0] = 0, transitions[OUTSIDE]
    order = np.argsort(ends, kind="stable")
    starts, scores = starts[order], scores[order]
    bounds = np.searchsorted(
        ends[order], np.arange(n_tokens + 1), side="right"
    ).tolist()
    for position, (lo, hi) in enumerate(zip(bounds, bounds[1:]), start=1):
        alpha[position] = np.logaddexp.reduce(alpha_in[starts[lo:hi]] + scores[lo:hi])
        alpha_in[position] = np.logaddexp.reduce(alpha[position, :, None] + transitions)
    return alpha, alpha_in


@dataclass(frozen=True)
class SemiCrf:
    """A model with ``weights`` per feature and entity label, and label transitions in ``steps``.

    Entity labels start at 1.
    """

    weights: np.ndarray
    steps: np.ndarray

    def _entity_scores(self, lattice: Lattice) -> np.ndarray:
        return sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in lattice.features.T
        )

    def _scores(self, lattice: Lattice) -> np.ndarray:
        scores = np.full((len(lattice.starts), len(self.steps)), -np.inf)
        scores[: lattice.tokens, OUTSIDE] = 0
        scores[lattice.tokens :, 1:] = self._entity_scores(lattice)
        return scores

    @cached_property
    def _touching(self) -> np.ndarray:
        """Score bonus per label pair for adjacent segments with no outside token between them."""
        return (
            self.steps
            - self.steps[:, :1]
            - self.steps[:1]
            + self.steps[OUTSIDE, OUTSIDE]
        )

    def contenders(
        self, lattice: Lattice, keys: np.ndarray, offset: int = 0
    ) -> Iterator[CandidateSegment]:
        """Return labelled candidates that could be on the best path, with their rows of ``keys``.

        The rest are pruned: regardless of neighbours, labelling their tokens ``OUTSIDE`` scores at
        least as high.
        """
        starts = lattice.starts[lattice.tokens :]
        ends = lattice.ends[lattice.tokens :]
        gains = self._entity_scores(lattice) + (
            self.steps[OUTSIDE, 1:] + self.steps[1:, OUTSIDE]
        )
        gains -= (ends - starts + 1)[:, None] * self.steps[OUTSIDE, OUTSIDE]
        max_bonus = self._touching.max(axis=0) + self._touching.max(axis=1)
        rows, cols = np.nonzero(gains > -max_bonus[1:])
        segments = starts[rows] + offset, ends[rows] + offset, cols + 1
        return zip(
            *(column.tolist() for column in (*segments, gains[rows, cols], keys[rows]))
        )

    def best_path(
        self, candidates: Iterable[CandidateSegment]
    ) -> list[tuple[int, ...]]:
        """Return the key and label of each entity on the best path, using streaming Viterbi.

        ``candidates`` must be sorted by start token. Only paths ending within one entity length
        ahead are kept in memory, so a sequence of any length is decoded without splitting. Ties
        resolve to ``OUTSIDE``.
        """
        adjacency_bonus = self._touching.tolist()
        # A path is a score and a linked list of its entities in reverse order.
        best_prefix, paths_by_end, position = (0.0, None), {}, None

        def pop_best_before(token: float) -> tuple:
            ended = [
                paths_by_end.pop(end).values()
                for end in sorted(paths_by_end)
                if end < token
            ]
            return max(
                [best_prefix, *(path for paths in ended for path in paths)],
                key=lambda p: p[0],
            )

        for start, end, label, gain, key in candidates:
            if start != position:
                best_prefix, position = pop_best_before(start), start
            score, entities = best_prefix
            for prev_label, (prev_score, prev_entities) in paths_by_end.get(
                start, {}
            ).items():
                if prev_score + adjacency_bonus[prev_label][label] > score:
                    score = prev_score + adjacency_bonus[prev_label][label]
                    entities = prev_entities
            paths = paths_by_end.setdefault(end, {})
            if label not in paths or score + gain > paths[label][0]:
                paths[label] = score + gain, ((*key, label), entities)

        decoded, entities = [], pop_best_before(np.inf)[1]
        while entities:
            entity, entities = entities
            decoded.append(entity)
        return decoded[::-1]

    def marginals(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return marginal probabilities per candidate and label, and expected transition counts."""
        scores = self._scores(lattice)
        starts = lattice.starts
        ends = lattice.ends
        n_tokens = lattice.tokens
        alpha, alpha_in = _forward_pass(starts, ends, scores, self.steps)
        beta, beta_out = _forward_pass(
            n_tokens - ends, n_tokens - starts, scores, self.steps.T
        )
        log_z = alpha_in[n_tokens, OUTSIDE]
        segment_probs = np.exp(
            alpha_in[starts] + scores + beta_out[n_tokens - ends] - log_z
        )
        transition_probs = np.exp(
            alpha[:, :, None] + self.steps + beta[::-1, None, :] - log_z
        )
        return segment_probs[n_tokens:, 1:], transition_probs.sum(axis=0)

    def _gradient(
        self, lattice: Lattice, gold: list[Segment]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return expected minus observed candidate and transition counts for sorted ``gold``."""
        candidate_grad, transition_grad = self.marginals(lattice)
        path, position = [OUTSIDE], 0
        for start, end, label in gold:
            is_gold = (lattice.starts == start) & (lattice.ends == end)
            candidate_grad[is_gold[lattice.tokens :], label - 1] -= 1
            path += [OUTSIDE] * (start - position) + [label]
            position = end
        path += [OUTSIDE] * (lattice.tokens - position + 1)
        np.subtract.at(transition_grad, (path[:-1], path[1:]), 1)
        return candidate_grad, transition_grad

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Lattice, list[Segment]]],
        n_features: int,
        n_entity_labels: int,
        epochs: int = 3,
        learning_rate: float = 0.5,
    ) -> SemiCrf:
        """Maximize the likelihood of the gold entities with AdaGrad, one example at a time."""
        model = cls(
            np.zeros((n_features, n_entity_labels)),
            np.zeros((n_entity_labels + 1,) * 2),
        )
        weight_acc = np.full_like(model.weights, 0.1)
        transition_acc = np.ones_like(model.steps)
        for lattice, gold in [*examples] * epochs:
            candidate_grad, transition_grad = model._gradient(lattice, gold)
            active_ids, inverse = np.unique(lattice.features, return_inverse=True)
            feature_grad = np.zeros((len(active_ids), n_entity_labels))
            np.add.at(feature_grad, inverse, candidate_grad[:, None, :])
            weight_acc[active_ids] += feature_grad**2
            transition_acc += transition_grad**2
            model.weights[active_ids] -= (
                learning_rate * feature_grad / np.sqrt(weight_acc[active_ids])
            )
            model.steps[:] -= learning_rate * transition_grad / np.sqrt(transition_acc)
        return model
