"""Two tokenizers with a common interface: encode space-prefixed text and map token ids to bytes."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from fillscope.llm.word_encoder import BYTE_SYMBOLS, WordEncoder


class ByteLevelTokenizer:
    """Byte-level BPE tokenizer loaded from JSON. Treats special token strings as plain text."""

    def __init__(self, definition: bytes):
        config = {**json.loads(definition), "added_tokens": []}
        self._encoder = WordEncoder(json.dumps(config).encode())
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        symbol_to_byte = {symbol: byte for byte, symbol in BYTE_SYMBOLS.items()}
        tokens = (
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        )
        token_bytes = [
            token.translate(symbol_to_byte).encode("latin-1") for token in tokens
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each space-prefixed text."""
        return self._encoder.encode(prepend_space(texts))


class PieceTokenizer:
    """Wraps a SentencePiece model that prepends a space to each text."""

    def __init__(self, definition: bytes):
        self._pieces = SentencePieceProcessor(model_proto=definition)
        ids = list(range(len(self._pieces)))
        token_bytes = [
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
            for piece, is_byte in zip(
                self._pieces.id_to_piece(ids), self._pieces.is_byte(ids)
            )
        ]
        self._joins_words = any(b" " in token.lstrip(b" ") for token in token_bytes)
        self.spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each space-prefixed text, encoding each distinct word once."""
        doc_offsets, words = self._words(prepend_space(texts))
        dictionary_array = words.dictionary_encode()
        # Strip each word's leading space, since the model adds it back.
        distinct_words = pc.utf8_slice_codeunits(
            dictionary_array.dictionary, 1
        ).to_pylist()
        encoded = pa.array(
            self._pieces.encode(distinct_words, num_threads=1), pa.list_(pa.int32())
        )
        ids = encoded.take(dictionary_array.indices)
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[doc_offsets[1:-1]]
        )

    def _words(self, texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
        """Split texts before single spaces. Return each text's first word index and all words.

        Texts are not split if the model has pieces that span word boundaries.
        """
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
        is_space = np.append(
            np.frombuffer(data_buffer, np.uint8, text_offsets[-1]) == ord(" "), True
        )
        is_boundary = np.zeros_like(is_space)
        if not self._joins_words:
            is_boundary[1:-1] = is_space[1:-1] & ~is_space[:-2] & ~is_space[2:]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
        )
        return np.searchsorted(word_offsets, text_offsets), words


def prepend_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text."""
    return pc.binary_join_element_wise("", texts.cast(pa.string()), " ")


def join_token_pieces(
    token_bytes: pa.LargeBinaryArray, ids: np.ndarray, doc_offsets: np.ndarray
) -> pa.Array:
    """Concatenate each document's token bytes. ``doc_offsets`` delimits documents in ``ids``."""
    _, offsets_buffer, data_buffer = token_bytes.take(ids).buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[doc_offsets]
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), data_buffer],
    )
