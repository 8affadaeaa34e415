"""Batch byte-level BPE tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from carryover.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    flatten_list_array,
)
from carryover.llm.texts import (
    WordCache,
    get_bytes_and_offsets,
    split_words,
    from_bytes,
)

_TEXT_BATCH_SIZE = 256
_WORDS_PER_PHRASE = 32
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _build_byte_mask(byte_values: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_NON_SPACE_START = _build_byte_mask(range(0x21, 0x100)) & ~_build_byte_mask(
    _MULTIBYTE_SPACE_LEAD_BYTES
)


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where splitting does not change byte-level pre-tokenization.

    It is safe to split after a word followed by ASCII punctuation or whitespace, before a word's
    leading space, and after a single line feed.
    """
    is_letter = _IS_LETTER.take(data)
    is_non_space = _IS_NON_SPACE_START.take(data)
    is_graphic = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-1] |= (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[2:] |= is_graphic[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
    return is_boundary


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    """Check that the standard split pattern is used and each token maps exactly to its bytes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", ()))
    )


def _interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays that were split by a boolean mask, restoring the original order."""
    indices = (
        np.where(is_first, is_first.cumsum(), len(first) + (~is_first).cumsum()) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file, serialized and sent to executors.

    ``token_bytes`` holds each token's byte length, or ``None`` if per-word encoding is unsupported.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = file.read()
        config = json.loads(self.definition)
        self.special_names = [
            token["content"] for token in config.get("added_tokens", ())
        ]
        self.token_bytes: np.ndarray | None = None
        if _uses_byte_level_pretokenizer(config):
            vocabulary = config["model"]["vocab"]
            self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.uint16)
            self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Lazily build and cache the tokenizer. A worker retains about 40 MB after each build."""
        # A task has one core, so the library's own threads would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class Encoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    A special token string in the input is encoded as that token, or as ordinary text if
    ``spell_special_tokens`` is set. Encoding falls back from per-word to full-text for texts with
    a recognized special token, and for all texts if the standard byte-level pattern is not used.
    """

    def __init__(
        self, tokenizer_file: TokenizerFile, spell_special_tokens: bool = False
    ):
        self._tokenizer = tokenizer_file.tokenizer
        self._tokenizer.encode_special_tokens = spell_special_tokens
        self._special_names = (
            [] if spell_special_tokens else tokenizer_file.special_names
        )
        self._token_bytes = tokenizer_file.token_bytes
        self._memo = WordCache(self._encode_words)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = (
                texts.slice(start, _TEXT_BATCH_SIZE).cast(pa.large_string()).to_pylist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            lengths += map(len, batch_ids)
        return build_list_array(
            np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, batching space-prefixed ones into phrases to avoid most tokenizer calls."""
        data, offsets = get_bytes_and_offsets(words)
        data = np.append(data, np.uint8(0))
        starts = offsets[:-1]
        is_prefixed = (data[starts] == ord(" ")) & _IS_NON_SPACE_START[data[starts + 1]]
        is_prefixed &= np.diff(offsets) > 1
        data, offsets = get_bytes_and_offsets(words.filter(is_prefixed))
        phrases = from_bytes(
            data, np.append(offsets[:-1:_WORDS_PER_PHRASE], offsets[-1])
        )
        ids, _ = flatten_list_array(self._encode_each(phrases))
        prefixed_ids = build_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        return _interleave(
            is_prefixed, prefixed_ids, self._encode_each(words.filter(~is_prefixed))
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = split_words(texts, _find_safe_boundaries)
        ids, token_offsets = flatten_list_array(self._memo(words))
        return ids, token_offsets[word_offsets]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token ids and per-text offsets."""
        if self._token_bytes is None:
            return flatten_list_array(self._encode_each(texts))
        has_special = np.zeros(len(texts), bool)
        for token in self._special_names:
            has_special |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        if not has_special.any():
            return self._encode_by_word(texts)
        special_text_ids = self._encode_each(texts.filter(has_special))
        plain_text_ids = build_list_array(
            *self._encode_by_word(texts.filter(~has_special))
        )
        return flatten_list_array(
            _interleave(has_special, special_text_ids, plain_text_ids)
        )
