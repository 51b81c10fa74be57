"""DartMinHash (Christiani, 2020): signatures whose per-coordinate collision rate is the weighted Jaccard similarity.

Each element has a weight-by-rank plane of darts, generated by a Poisson process seeded only by the
element's hash. A dart hits a weighted set if it lies below its element's weight. Each dart is assigned
to one coordinate, and the signature keeps the minimum-rank hit per coordinate. The cost is therefore
roughly O(1) per element plus O(k log k) per set, instead of O(k) per element.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from hourloom.llm.hashing import GOLDEN_RATIO_64, fan_out, mix64, odd_constants

# CDF of the Poisson distribution with mean 1, scaled to the 64-bit hash range.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(n_darts) for n_darts in range(15)])
    * 2.0**64
).astype(np.uint64)


def _generate_region_darts(
    elements: np.ndarray,
    weights: np.ndarray,
    rank_limits: np.ndarray,
    column: int,
    row: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and 32 unused hash bits of each hit in one region of the planes.

    Regions double in width with `column` and in height with `row`. Each is divided into unit-area cells,
    narrow at high ranks and short at large weights, so few cells extend past the weight and rank limits.
    """
    left, bottom = 2.0**column - 1, 2.0**row - 1
    cell_width = 2.0 ** (column - row)
    n_cells_x = np.minimum(np.ceil((weights - left) / cell_width), 2.0**row).astype(
        np.int64
    )
    n_cells_y = np.minimum(
        np.ceil((rank_limits - bottom) * cell_width), 2.0**column
    ).astype(np.int64)
    element_idx, cell_idx = fan_out(n_cells_x * n_cells_y)
    x, y = np.divmod(cell_idx, n_cells_y[element_idx])

    region_salt, x_mult, y_mult = odd_constants(3, stream=(column << 10) + row + 1)
    seeds = mix64(
        (elements[element_idx] ^ region_salt)
        + x.view(np.uint64) * x_mult
        + y.view(np.uint64) * y_mult
    )
    cell_idx, dart_idx = fan_out(np.searchsorted(_POISSON_CDF, seeds))
    rank_hashes = mix64(
        seeds[cell_idx] + (dart_idx + 1).view(np.uint64) * GOLDEN_RATIO_64
    )
    ranks = bottom + (y[cell_idx] + (rank_hashes >> 11) * 2.0**-53) / cell_width

    candidates = np.flatnonzero(ranks < rank_limits[element_idx[cell_idx]])
    cell_idx = cell_idx[candidates]
    weight_hashes = mix64(rank_hashes[candidates])
    is_hit = (
        left + (x[cell_idx] + (weight_hashes >> 32) * 2.0**-32) * cell_width
        < weights[element_idx[cell_idx]]
    )
    return (
        element_idx[cell_idx[is_hit]],
        ranks[candidates[is_hit]],
        weight_hashes[is_hit].astype(np.uint32),
    )


def _hits(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the darts below each element's weight and rank limit, one region at a time."""
    in_column = np.arange(len(elements))
    for column in count():
        in_region = in_column = in_column[weights[in_column] > 2.0**column - 1]
        if not len(in_column):
            return
        for row in count():
            in_region = in_region[rank_limits[in_region] > 2.0**row - 1]
            if not len(in_region):
                break
            element_idx, ranks, bits = _generate_region_darts(
                elements[in_region],
                weights[in_region],
                rank_limits[in_region],
                column,
                row,
            )
            yield in_region[element_idx], ranks, bits


def compute_dart_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Return one signature row of `size` hashes per set. Set ids start at 0.

    Set `set_ids[i]` contains the 64-bit hash `elements[i]` with positive weight `weights[i]`. The initial rank
    limit almost always fills every coordinate; sets with unfilled coordinates are retried with the limit doubled.
    """
    total_weights = np.bincount(set_ids, weights)
    min_ranks = np.full((len(total_weights), size), np.inf)
    n_darts = size * (math.log(size) + 3)
    while len(set_ids):
        for element_idx, ranks, bits in _hits(
            elements, weights, n_darts / total_weights[set_ids]
        ):
            np.minimum.at(
                min_ranks.reshape(-1), set_ids[element_idx] * size + bits % size, ranks
            )
        unfilled = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids = set_ids[unfilled]
        elements = elements[unfilled]
        weights = weights[unfilled]
        n_darts = 2 * n_darts
    return mix64(min_ranks.view(np.uint64))
