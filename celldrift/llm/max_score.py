"""Top-k retrieval for one query on one shard: MaxScore (Turtle and Flood, 1995) with term pairs.

MaxScore stops scanning full posting lists once the remaining terms cannot move an unseen document
into the top k. The sum of their maximum impacts is a loose upper bound, since a document rarely has
the maximum impact for two terms. A pair's ``joint_peak``, its maximum combined impact on any
document containing both terms, tightens that bound without changing the result.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PostingList(NamedTuple):
    """A term's ascending document indices, its impact on each, and its maximum impact."""

    docs: np.ndarray
    impacts: np.ndarray
    peak: int


class PairPostingList(NamedTuple):
    """The documents containing both terms of a pair, and the pair's maximum combined impact."""

    docs: np.ndarray
    joint_peak: int


class TermGroup(NamedTuple):
    """A single term or a term pair, with an upper ``bound`` on its score contribution."""

    bound: int
    terms: tuple[PostingList, ...]
    pair: PairPostingList | None = None


class SearchHits(NamedTuple):
    """The top documents in rank order, and the number of postings scanned or looked up."""

    doc_ids: np.ndarray
    scores: np.ndarray
    postings: int


def _seek(docs: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``targets`` found in the sorted ``docs``, and their positions there."""
    positions = docs.searchsorted(targets)
    found = (
        docs.take(positions, mode="clip") == targets
        if len(docs)
        else np.zeros(len(targets), bool)
    )
    return found, positions[found]


def intersect_postings(left: PostingList, right: PostingList) -> PairPostingList:
    """Intersect two posting lists and compute their maximum combined impact."""
    shorter, longer = sorted((left, right), key=lambda term: len(term.docs))
    found, positions = _seek(longer.docs, shorter.docs)
    joint_impacts = shorter.impacts[found] + longer.impacts[positions]
    return PairPostingList(shorter.docs[found], int(joint_impacts.max(initial=0)))


def build_term_groups(
    terms: Mapping[str, PostingList], pairs: Mapping[tuple[str, str], PairPostingList]
) -> list[TermGroup]:
    """Split query terms into disjoint groups, preferring the pairs that tighten the bound most."""

    def pair_bound(names: tuple[str, str]) -> int:
        return max(pairs[names].joint_peak, *(terms[name].peak for name in names))

    unpaired, groups = dict(terms), []
    for names in sorted(
        pairs, key=lambda names: pair_bound(names) - sum(terms[n].peak for n in names)
    ):
        if all(name in unpaired for name in names):
            groups.append(
                TermGroup(
                    pair_bound(names), tuple(map(unpaired.pop, names)), pairs[names]
                )
            )
    return groups + [TermGroup(term.peak, (term,)) for term in unpaired.values()]


def _update_threshold(threshold: int, scores: np.ndarray, k: int) -> int:
    """Return the greater of the ``k``-th highest score and the current ``threshold``."""
    higher_scores = scores[scores > threshold]
    return (
        threshold
        if len(higher_scores) < k
        else int(np.partition(higher_scores, -k)[-k])
    )


def top_k_documents(groups: list[TermGroup], doc_ids: np.ndarray, k: int) -> SearchHits:
    """Return the ``k`` documents with the highest positive scores, breaking ties by ascending id.

    A document is pruned only if its upper bound is below the threshold, so possible ties are kept.
    """
    pending = sorted(groups, key=lambda group: group.bound)
    remaining_bound = sum(group.bound for group in pending)
    scores = np.zeros(len(doc_ids), np.int64)
    threshold = 1
    num_postings = 0
    while remaining_bound >= threshold:
        group = pending.pop()
        remaining_bound -= group.bound
        for term in group.terms:
            scores[term.docs] += term.impacts
            num_postings += len(term.docs)
        threshold = _update_threshold(threshold, scores, k)

    candidates = np.flatnonzero(scores + remaining_bound >= threshold)
    for group in reversed(pending):
        remaining_bound -= group.bound
        max_impact = max(term.peak for term in group.terms)
        if group.pair:
            max_impact = np.where(
                _seek(group.pair.docs, candidates)[0], group.pair.joint_peak, max_impact
            )
        candidates = candidates[
            scores[candidates] + max_impact + remaining_bound >= threshold
        ]
        for term in group.terms:
            positions = (
                _seek(term.docs, candidates)[1]
                if len(candidates) < len(term.docs)
                else slice(None)
            )
            scores[term.docs[positions]] += term.impacts[positions]
            num_postings += min(len(candidates), len(term.docs))
        threshold = _update_threshold(threshold, scores[candidates], k)

    top_k = candidates[np.lexsort((doc_ids[candidates], -scores[candidates]))[:k]]
    return SearchHits(doc_ids[top_k], scores[top_k], num_postings)
