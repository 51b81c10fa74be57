"""The Best Position Algorithm (Akbarinia, Pacitti and Valduriez, 2007) on the impact lists of one shard.

Scoring a document reveals its position in every list. A list's best position is the end of its contiguous
prefix of seen positions, which is at or beyond the last one read. The sum of the impacts at the best
positions is an upper bound on the score of any unseen document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class TopKResult(NamedTuple):
    """The top documents' `ids` and `scores` by descending score, and the number of documents `scored` to find them."""

    ids: np.ndarray
    scores: np.ndarray
    scored: int


class ImpactLists:
    """Concatenated posting lists of the given `list_sizes`. Each posting is a document index and its impact.

    Each list must be sorted by ascending document index. `ids` maps each index to its document ID.
    """

    def __init__(
        self,
        list_sizes: np.ndarray,
        doc_indices: np.ndarray,
        impacts: np.ndarray,
        ids: np.ndarray,
    ):
        list_indices = np.repeat(np.arange(len(list_sizes)), list_sizes)
        self._ids = ids
        self._bounds = np.cumsum([0, *list_sizes])
        self._keys = list_indices * len(ids) + doc_indices
        self._impacts = impacts
        impact_order = np.lexsort((-impacts, list_indices))
        self._ranked_numbers = doc_indices[impact_order]
        self._ranked_impacts = impacts[impact_order]
        self._positions = np.empty_like(impact_order)
        self._positions[impact_order] = np.arange(len(impact_order))

    def _random_access(
        self, list_indices: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents' scores over the given lists, and all their positions in those lists."""
        probe_keys = list_indices[:, None] * len(self._ids) + doc_indices
        offsets = np.minimum(
            np.searchsorted(self._keys, probe_keys), len(self._keys) - 1
        )
        is_present = self._keys[offsets] == probe_keys
        return (self._impacts[offsets] * is_present).sum(axis=0), self._positions[
            offsets[is_present]
        ]

    def top(self, list_indices: np.ndarray, k: int, growth: float = 2.0) -> TopKResult:
        """Return the `k` highest positive impact sums over the distinct `list_indices`, breaking ties by ascending ID.

        Each iteration reads a batch right after every best position, `growth` times as large as the previous one. Early
        termination requires a threshold strictly below the k-th score, since an unseen document that ties might have a smaller ID.
        """
        cursors, ends = self._bounds[list_indices], self._bounds[list_indices + 1]
        seen = np.zeros(len(self._keys) + 1, bool)
        ids = scores = np.zeros(0, np.int64)
        batch_size, num_scored = 1.0, 0
        while (cursors < ends).any():
            batch_positions = cursors[:, None] + np.arange(int(batch_size))
            batch_positions = batch_positions[batch_positions < ends[:, None]]
            doc_indices = np.unique(
                self._ranked_numbers[batch_positions[~seen[batch_positions]]]
            )
            batch_scores, positions = self._random_access(
                list_indices[cursors < ends], doc_indices
            )
            seen[positions] = True
            ids = np.concatenate([ids, self._ids[doc_indices]])
            scores = np.concatenate([scores, batch_scores])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            num_scored = num_scored + len(doc_indices)
            batch_size = batch_size * growth

            cursors = np.minimum(
                ends, [start + seen[start:].argmin() for start in cursors.tolist()]
            )
            threshold = self._ranked_impacts[cursors[cursors < ends] - 1].sum()
            if threshold < (scores[-1] if len(scores) == k else 1):
                break
        return TopKResult(ids[scores > 0], scores[scores > 0], num_scored)
