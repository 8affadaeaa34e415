"""Split texts into sentences of normalised words, reversing common word obfuscations."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carryover.llm.arrays import lengths_to_offsets, owners, concat_ranges
from carryover.llm.whole_words import WholeWordMatcher

MAX_WORDS = 24
# Treat three or more consecutive space-separated letters as a single word.
_SPACED_LETTERS = re.compile(r"(?<!\S)[^\W\d_](?: [^\W\d_](?!\w)){2,}")
_MAY_HAVE_SPACED_LETTERS = r"(^|\s)\S \S \S"


@dataclass(frozen=True)
class Sentences:
    """Dictionary-encoded sentences for a batch of texts.

    ``words`` is a flat array of indices into ``vocabulary``. Sentence s starts at word
    ``word_offsets[s]``, and text t starts at sentence ``text_offsets[t]``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    word_offsets: np.ndarray
    text_offsets: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over each sentence."""
        return np.add.reduceat(word_values[self.words], self.word_offsets[:-1])

    def words_of(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word ids of the given sentences and each sentence's offset."""
        starts = self.word_offsets[sentence_ids]
        lengths = self.word_offsets[sentence_ids + 1] - starts
        return self.words[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


def _join_spaced_letters(texts: pa.Array) -> pa.Array:
    is_candidate = pc.match_substring_regex(texts, _MAY_HAVE_SPACED_LETTERS)
    joined = [
        _SPACED_LETTERS.sub(lambda match: match[0].replace(" ", ""), text)
        for text in texts.filter(is_candidate).to_pylist()
    ]
    return pc.replace_with_mask(texts, is_candidate, pa.array(joined, texts.type))


def split_sentences(
    texts: pa.Array,
    max_words: int = MAX_WORDS,
    bigram_matcher: WholeWordMatcher | None = None,
) -> Sentences:
    """Tokenize non-null texts on whitespace and split sentences at ``.``, ``!`` or ``?``.

    Words are lowercased and keep only letters, marks and digits. They are deduplicated within each
    sentence so that repeating a harmless word has no effect. Sentences longer than ``max_words``
    are split into chunks. If two adjacent words together match an entry in ``bigram_matcher``, the
    pair is also added as a single word, including the space.
    """
    tokens = pc.utf8_split_whitespace(_join_spaced_letters(texts))
    text_ids = owners(tokens.value_lengths().to_numpy())
    tokens = tokens.flatten().dictionary_encode()
    unique_tokens = tokens.dictionary
    token_ids = tokens.indices.to_numpy()
    is_end = pc.match_substring_regex(unique_tokens, r"[.!?]\pP*$").to_numpy(
        zero_copy_only=False
    )
    normalised = pc.utf8_lower(pc.utf8_normalize(unique_tokens, "NFKC"))
    normalised = pc.replace_substring_regex(normalised, r"[^\pL\pM\pN]+", "")
    nonempty = np.flatnonzero(pc.binary_length(normalised).to_numpy()[token_ids])
    preceding_ends = lengths_to_offsets(is_end[token_ids])[nonempty]
    text_ids = text_ids[nonempty]
    is_start = np.diff(preceding_ends + text_ids, prepend=-1) != 0
    starts = np.flatnonzero(is_start)
    num_chunks = -(-np.diff(starts, append=len(nonempty)) // max_words)
    starts = (
        np.repeat(starts, num_chunks)
        + concat_ranges(np.zeros_like(num_chunks), num_chunks) * max_words
    )
    normalised = normalised.dictionary_encode()
    vocabulary = normalised.dictionary
    word_ids = normalised.indices.to_numpy()[token_ids[nonempty]]
    sentence_ids = owners(np.diff(starts, append=len(nonempty)))
    if bigram_matcher:
        positions, bigrams = bigram_matcher.across_spaces(vocabulary, word_ids)
        in_same_sentence = ~is_start[positions + 1]
        bigrams = bigrams.filter(in_same_sentence).dictionary_encode()
        word_ids = np.append(word_ids, len(vocabulary) + bigrams.indices.to_numpy())
        sentence_ids = np.append(
            sentence_ids, sentence_ids[positions[in_same_sentence]]
        )
        vocabulary = pa.concat_arrays([vocabulary, bigrams.dictionary])
    packed_ids = np.sort(sentence_ids << 32 | word_ids)
    packed_ids = packed_ids[np.diff(packed_ids, prepend=-1) != 0]
    return Sentences(
        vocabulary=vocabulary,
        words=packed_ids.astype(np.int32),
        word_offsets=lengths_to_offsets(np.bincount(packed_ids >> 32)),
        text_offsets=lengths_to_offsets(
            np.bincount(text_ids[starts], minlength=len(texts))
        ),
    )
