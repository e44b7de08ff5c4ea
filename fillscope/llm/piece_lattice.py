"""Encode each chunk of a long text independently of the piece boundaries in adjacent chunks.

A *state* at a chunk boundary is a piece that could cover the character at that boundary. A chunk's
transfer matrix holds, for each pair of entry and exit states, the total score of the pieces in
between. The max-plus product of all matrices is then the score of the best overall path.

For a unigram model, that path is the Viterbi segmentation. SentencePiece breaks ties by preferring
the longest last piece, then the longest preceding piece, and so on. The scan uses the same rule.

For a BPE model, a matrix entry is finite only if the segment's encoding starts and ends with the
two states' pieces. A sequence in which every piece is compatible with both neighbours in this way
is the BPE encoding (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so exactly
one path has a finite score.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import batched, chain, islice, pairwise
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

# Append to a serialized model to override its normalizer: no character map, no leading space and no
# trimming. Chunks are split from text that is already normalized.
IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
MAX_BYTES_PER_CHARACTER = 4

Span = tuple[int, int]


class Chunk(NamedTuple):
    """Normalized text ``window[start:end]``, with up to one max piece length of context per side."""

    window: str
    start: int
    end: int

    SCHEMA = "struct<window: string, start: int, end: int>"


class PieceLattice:
    """Segmentation lattice over text chunks for a SentencePiece model's vocabulary."""

    def __init__(self, model: bytes):
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        self._pieces = processor = SentencePieceProcessor(
            model_proto=model + IDENTITY_NORMALIZER_SPEC
        )
        all_ids = list(range(len(processor)))
        special_masks = (
            check(all_ids)
            for check in (processor.is_control, processor.is_unknown, processor.is_byte)
        )
        ids = [
            piece_id
            for piece_id, *flags in zip(all_ids, *special_masks)
            if not any(flags)
        ]
        self._ids = dict(zip(processor.id_to_piece(ids), ids))
        self._lengths = {piece_id: len(piece) for piece, piece_id in self._ids.items()}
        self._scores = np.array(processor.get_score(all_ids))
        self._reach = max(map(len, self._ids))
        self._is_unigram = _is_unigram_model(processor)

    def chunks(self, text: str, chunk_chars: int) -> list[Chunk]:
        """Normalize the text and split it at a fixed stride of at least twice the max piece length."""
        normalized = self._normalize(text)
        stride = max(chunk_chars, 2 * self._reach)
        chunks = []
        for start in range(0, max(len(normalized), 1), stride):
            offset = max(start - self._reach, 0)
            end = min(start + stride, len(normalized))
            chunks.append(
                Chunk(
                    normalized[offset : end + self._reach], start - offset, end - offset
                )
            )
        return chunks

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Compute the score from each entry state to each exit state, or ``-inf`` if unreachable.

        All paths share the segment between two split points that no piece crosses, so that segment
        is encoded only once.
        """
        window = chunk.window
        interior = range(chunk.start + self._reach, chunk.end - self._reach)
        split_points = [
            *self._first_gap(window, interior),
            *self._first_gap(window, reversed(interior)),
        ]

        @cache
        def summarize_segment(text: str) -> tuple[list[int], list[int], float]:
            ids = self._pieces.encode(text)
            return (
                ids[:MAX_BYTES_PER_CHARACTER],
                ids[-MAX_BYTES_PER_CHARACTER:],
                self._score(ids),
            )

        def score_transition(entry: Span, exit_: Span) -> float:
            entry_ids = self._ids_of(window, entry)
            exit_ids = self._ids_of(window, exit_)
            segments = (
                window[start:end]
                for start, end in pairwise([entry[0], *split_points, exit_[1]])
            )
            prefixes, suffixes, scores = zip(*map(summarize_segment, segments))
            if prefixes[0][: len(entry_ids)] != entry_ids or (
                exit_ids and suffixes[-1][-len(exit_ids) :] != exit_ids
            ):
                return -np.inf
            return sum(scores) - self._score(exit_ids)

        entries = self._states(window, chunk.start)
        exits = self._states(window, chunk.end)
        return np.array(
            [[score_transition(entry, exit_) for exit_ in exits] for entry in entries]
        )

    def tie_ranks(self, chunk: Chunk) -> np.ndarray:
        """Return the zero-based tie-breaking ranks of the entry states for each exit state."""
        window = chunk.window
        entries = self._states(window, chunk.start)
        exits = self._states(window, chunk.end)
        if not self._is_unigram:
            return np.zeros((len(entries), len(exits)), int)
        interior = range(chunk.start + self._reach, chunk.end - self._reach)
        split_point = next(self._first_gap(window, interior), None)

        @cache
        def rank_entry_states(end: int) -> np.ndarray:
            paths = (
                reversed(self._pieces.encode(window[start:end])) for start, _ in entries
            )
            sort_keys = [
                [-self._lengths.get(piece_id, 1) for piece_id in path] for path in paths
            ]
            return np.argsort(sorted(range(len(sort_keys)), key=sort_keys.__getitem__))

        return np.column_stack(
            [rank_entry_states(split_point or end) for _, end in exits]
        )

    def backtrace(self, chunk: Chunk, entry_state: int, exit_state: int) -> list[int]:
        """Return the piece ids between two states. The exit piece belongs to the next chunk."""
        entry = self._states(chunk.window, chunk.start)[entry_state]
        exit_ = self._states(chunk.window, chunk.end)[exit_state]
        ids = self._pieces.encode(chunk.window[entry[0] : exit_[1]])
        return ids[: len(ids) - len(self._ids_of(chunk.window, exit_))]

    def _states(self, window: str, boundary: int) -> list[Span]:
        """List the states at a boundary, which are the same for both adjacent chunks.

        A unigram path depends only on where its piece starts.
        """
        if boundary in (0, len(window)):
            return [(boundary, boundary)]
        spans = list(self._covering(window, boundary))
        if self._is_unigram:
            spans = sorted({(start, start) for start, _ in spans})
        return (
            spans
            if window[boundary] in self._ids
            else [*spans, (boundary, boundary + 1)]
        )

    def _covering(self, window: str, position: int) -> Iterator[Span]:
        for start in range(max(position - self._reach + 1, 0), position + 1):
            for end in range(position + 1, min(start + self._reach, len(window)) + 1):
                if window[start:end] in self._ids:
                    yield start, end

    def _first_gap(self, window: str, positions: Iterable[int]) -> Iterator[int]:
        """Yield the first of ``positions`` at which every path starts a piece, if any."""
        split_points = (
            position
            for position in positions
            if window[position] in self._ids
            and all(start == position for start, _ in self._covering(window, position))
        )
        return islice(split_points, 1)

    def _ids_of(self, window: str, state: Span) -> list[int]:
        piece = window[slice(*state)]
        return [self._ids[piece]] if piece in self._ids else self._pieces.encode(piece)

    def _score(self, ids: list[int]) -> float:
        return self._scores[ids].sum()


def find_viterbi_path(
    matrices: Sequence[np.ndarray], tie_ranks: Sequence[np.ndarray] | None = None
) -> list[int]:
    """Return the best path's state at each chunk boundary, from the start of the text to the end.

    The max-plus product is associative, so this uses a tree-based prefix scan. The up-sweep combines
    adjacent matrices pairwise, and the down-sweep gives each node the best scores up to its entry
    states. Backtracking then picks each chunk's entry state from those scores and its exit state.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        levels.append(
            [reduce(_max_plus_product, pair) for pair in batched(levels[-1], 2)]
        )
    if np.isinf(levels.pop()[0]).all():
        raise ValueError("No sequence of pieces leads through all chunks")
    prefix_scores = [np.zeros((1, 1))]
    for level in reversed(levels):
        child_prefixes = (
            (prefix, _max_plus_product(prefix, left))
            for prefix, left in zip(prefix_scores, level[::2])
        )
        prefix_scores = [*chain.from_iterable(child_prefixes)][: len(level)]
    states = [0]
    for chunk_idx in reversed(range(len(matrices))):
        scores = prefix_scores[chunk_idx][0] + matrices[chunk_idx][:, states[-1]]
        best_states = np.flatnonzero(scores == scores.max())
        states.append(
            int(
                best_states[
                    (
                        tie_ranks[chunk_idx][best_states, states[-1]].argmin()
                        if tie_ranks
                        else 0
                    )
                ]
            )
        )
    return states[::-1]


def _max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None]).max(axis=1)


def _is_unigram_model(processor: SentencePieceProcessor) -> bool:
    """Check for n-best encoding, which only unigram models support.

    SentencePiece has no other way to determine the model type.
    """
    try:
        processor.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return False
    return True
