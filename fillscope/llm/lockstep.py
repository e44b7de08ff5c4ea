"""Vectorized alignment of two tokenizations of the same batch of documents."""

from typing import NamedTuple

import numpy as np

# Split long documents into lanes of roughly this many tokens so they do not stall their batch.
LANE_TOKENS = 256


class TokenBatch(NamedTuple):
    """The concatenated tokens of a batch. Document ``i`` starts at token index ``firsts[i]``.

    ``ends`` holds strictly increasing byte offsets from the start of the batch.
    """

    ids: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def find_aligned_tokens(a: TokenBatch, b: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in ``a`` and ``b`` of all tokens that share an end offset, in order.

    Runs a two-pointer merge over independent segments, or *lanes*. The state has one column per
    lane, holding its two pointers and its stop index. In each step, every lane advances the pointer
    whose token ends first. If the end offsets are equal, it records a match, which closes an
    alignment group, and advances both. Finished lanes are dropped from the state.
    """
    state = _init_lanes(a, b)
    a_to_b = np.full(len(a.ends), -1, np.int32)
    while state.size:
        a_idx, b_idx, stop = state
        offset_diff = a.ends[a_idx] - b.ends[b_idx]
        aligned_lanes = np.flatnonzero(offset_diff == 0)
        a_to_b[a_idx[aligned_lanes]] = b_idx[aligned_lanes]
        a_idx += offset_diff <= 0
        b_idx += offset_diff >= 0
        if not (is_active := a_idx < stop).all():
            state = state.compress(is_active, axis=1)
    aligned_indices = np.flatnonzero(a_to_b >= 0).astype(np.int32)
    return aligned_indices, a_to_b[aligned_indices]


def _init_lanes(a: TokenBatch, b: TokenBatch) -> np.ndarray:
    """Create one lane per non-empty document, split at sampled boundaries that both sides share."""
    num_tokens = len(a.ends)
    stops = np.union1d(
        a.firsts[a.firsts > 0], np.arange(LANE_TOKENS, num_tokens, LANE_TOKENS)
    )
    last_b_idx = np.searchsorted(b.ends, a.ends[stops - 1])
    is_aligned = b.ends[last_b_idx] == a.ends[stops - 1]
    a_bounds = np.append(0, stops[is_aligned])
    b_bounds = np.append(0, last_b_idx[is_aligned] + 1)
    return np.stack([a_bounds[:-1], b_bounds[:-1], a_bounds[1:]])
