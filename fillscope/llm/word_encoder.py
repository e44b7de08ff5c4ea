"""Byte-level BPE encoder that caches results to tokenize each distinct word only once.

Tokens never cross a pre-token boundary, so a text can be split at those boundaries into *words*
that encode independently. Two kinds of boundary can be identified from a byte pair alone: between
an ASCII letter and a following ASCII non-letter, and before the last whitespace character preceding
a visible character. The token ids are identical to those from encoding the whole text.
"""

import json
import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

WORD_CACHE_BYTES = 32 * 1024 * 1024
# Characters of context needed before and after a position to identify a word boundary.
CONTEXT_BEFORE, CONTEXT_AFTER = 1, 2

_CUT_BEFORE, _CUT_BETWEEN = 1, 2
_SINGLE_PRE_TOKEN_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = {byte: byte for byte in range(256)} | dict(
    zip(_UNPRINTABLE, range(256, 512))
)


class WordBatch(NamedTuple):
    """Texts split into words. Text ``i`` spans the word slice ``firsts[i]:firsts[i + 1]``."""

    firsts: np.ndarray
    spellings: pa.StringArray
    ids: pa.ListArray


class WordEncoder:
    """Encodes batches of texts within one task, caching up to ``WORD_CACHE_BYTES`` of words.

    ``tokenizer_json`` is a serialized tokenizer. Tokenizers other than plain byte-level BPE fall
    back to encoding whole texts, which is slower but still exact.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(tokenizer_json)
        self._byte_level = _is_byte_level(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._cuts = (
            _build_boundary_table(added_tokens)
            if self._byte_level
            else np.zeros(256 * 256, np.uint8)
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each non-null text, without adding special tokens."""
        words = self.words(texts)
        end_offsets = words.ids.offsets.to_numpy()[words.firsts[1:]]
        return np.split(words.ids.values.to_numpy(), end_offsets)[:-1]

    def words(self, texts: pa.Array) -> WordBatch:
        """Split non-null texts into words and return them with their token ids."""
        word_offsets, words = self._cut(texts.cast(pa.string()))
        cached_count = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        new_ids = map(
            self._encode_word, dict_encoded.dictionary[cached_count:].to_pylist()
        )
        new_count = len(dict_encoded.dictionary) - cached_count
        ids = pa.concat_arrays(
            [self._known_ids, pa.array(new_ids, self._known_ids.type, size=new_count)]
        )
        if dict_encoded.dictionary.nbytes + ids.nbytes <= WORD_CACHE_BYTES:
            self._known_words, self._known_ids = dict_encoded.dictionary, ids
        return WordBatch(
            word_offsets, words, ids.take(dict_encoded.indices[cached_count:])
        )

    def _cut(self, texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        text_starts = offsets - offsets[0]

        boundary_types = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_starts] = True
        # Ignore byte pairs that span two texts, as they imply no boundary within either.
        is_boundary[:-2] |= (boundary_types == _CUT_BEFORE) & ~is_boundary[1:-1]
        is_boundary[1:-1] |= boundary_types == _CUT_BETWEEN
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return np.searchsorted(boundaries, text_starts), words

    def _encode_word(self, word: str) -> list[int]:
        if self._byte_level and _SINGLE_PRE_TOKEN_PATTERN.fullmatch(word):
            symbols = word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
            return [token.id for token in self._model.tokenize(symbols)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def _is_byte_level(config: dict) -> bool:
    """Return whether pre-tokenization depends only on the standard byte-level pattern."""
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        config["normalizer"] is None
        and expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and all(
            token["content"].startswith("<")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _build_boundary_table(added_tokens: list[bytes]) -> np.ndarray:
    """Build a byte-pair lookup table of guaranteed boundaries before or between the two bytes."""
    letters = list(string.ascii_letters.encode())
    other_ascii = [byte for byte in range(0x80) if byte not in letters]
    # UTF-8 lead bytes that cannot start a whitespace character.
    visible_lead_bytes = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
    table = np.zeros((256, 256), np.uint8)
    table[np.ix_(letters, other_ascii)] = _CUT_BETWEEN
    table[np.ix_(list(b" \t\r\n"), visible_lead_bytes)] = _CUT_BEFORE
    for token in added_tokens:
        table[:, token[0]] = 0
        table[list(token[:-1]), list(token[1:])] = 0
    return table.ravel()
