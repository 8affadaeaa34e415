"""Detect licence texts and notices in documents using the Dice coefficient over word bigrams.

For bigram sets A and B, the coefficient is 2|A & B| / (|A| + |B|). It can reach a threshold t only
if neither set is more than (2 - t) / t times the size of the other. These size bounds prune most
templates for a text up front and limit the passage size searched for the remaining candidates.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter, OrderedDict, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from carryover.llm.frames import column, pack_record, unpack_record
from carryover.llm.license_templates import COMMON_TEMPLATES, Template
from carryover.llm.texts import ArrayFunction, make_text_udf

Bigram = tuple[str, str]

# Maps equivalent spellings to the canonical form used for comparison. A newline marks the end of
# a word.
_SPELLING_VARIANTS = {
    "licenc": "licens",
    "&": "and",
    "https\n": "http\n",
    "acknowledge": "acknowledg",
    "gplv\n": "gpl\n",
    ".0\n": "\n",
}
# A dotted number is a single token and consumes any preceding "version" or "v".
_WORD = re.compile(r"(?:\b(?i:v(?:ersion)?)[\s.]*+(?=\d))?([^\W\d_]+|\d+(?:\.\d+)*|&)")
# Matches a trailing negation, followed by at most three more words in the same clause.
_NEGATION = re.compile(
    r"(?i)(?:\b(?:not|never|nor|no longer)|n['’]t)(?: +\w+){0,3} +\Z"
)
_NEGATION_LOOKBACK_CHARS = 80
_MATCHES_SCHEMA = (
    "array<struct<license string, kind string, dice double, start int, end int>>"
)
_TOLERANCE = 1e-9


class Match(NamedTuple):
    """A template match, with zero-based character offsets ``start`` and ``end`` (exclusive)."""

    license: str
    kind: str
    dice: float
    start: int
    end: int


class _IndexedTemplate(NamedTuple):
    """A template with its bigrams, required bigrams (``marks``) and minimum overlap (``least``)."""

    template: Template
    bigrams: frozenset[Bigram]
    marks: frozenset[Bigram]
    least: int


class Passage(NamedTuple):
    """A span of bigrams from ``first`` to ``last`` (inclusive), scored against a template.

    ``evidence`` is the size of the bigram intersection minus the size of the symmetric difference.
    """

    evidence: int
    dice: float
    first: int
    last: int
    like: _IndexedTemplate


def tokenize_words(text: str) -> list[str]:
    """Tokenize a text, normalizing case and spelling and dropping punctuation and comment markers."""
    normalized = unicodedata.normalize(
        "NFKC", "\n".join([*_WORD.findall(text), ""])
    ).lower()
    for variant, canonical in _SPELLING_VARIANTS.items():
        normalized = normalized.replace(variant, canonical)
    return normalized.split("\n")[:-1]


def extract_bigrams(*texts: str) -> frozenset[Bigram]:
    """Return the distinct word bigrams that occur in any of the given texts."""
    return frozenset(
        chain.from_iterable(pairwise(tokenize_words(text)) for text in texts)
    )


class TemplateIndex:
    """Inverted index from bigrams to templates, with templates sorted by bigram count."""

    def __init__(self, templates: Iterable[Template], threshold: float):
        self._threshold = threshold
        self._widest_ratio = (2 - threshold) / threshold + _TOLERANCE
        entries = [
            _IndexedTemplate(
                tmpl,
                bigrams,
                extract_bigrams(*tmpl.marks),
                math.ceil(len(bigrams) / self._widest_ratio),
            )
            for tmpl in templates
            if (bigrams := extract_bigrams(tmpl.text))
        ]
        self._templates = sorted(entries, key=lambda entry: len(entry.bigrams))
        self._holders = defaultdict(list)
        for idx, entry in enumerate(self._templates):
            for bigram in entry.bigrams:
                self._holders[bigram].append(idx)
        self._known = frozenset(self._holders)

    def candidates(self, words: Sequence[str]) -> list[_IndexedTemplate]:
        """Return the templates that pass the size and required-phrase filters, smallest first."""
        known_bigrams = self._known.intersection(pairwise(words))
        cutoff = bisect_right(
            self._templates, len(known_bigrams), key=lambda entry: entry.least
        )
        postings = chain.from_iterable(
            self._holders[bigram] for bigram in known_bigrams
        )
        overlaps = Counter(idx for idx in postings if idx < cutoff)
        hits = (
            (self._templates[idx], overlap) for idx, overlap in sorted(overlaps.items())
        )
        return [
            entry
            for entry, overlap in hits
            if overlap >= entry.least and entry.marks <= known_bigrams
        ]

    def _best_ending_at(
        self,
        last: int,
        last_seen: OrderedDict[Bigram, int],
        candidate: _IndexedTemplate,
        max_overlap: int,
    ) -> Passage | None:
        """Find the best passage by scanning distinct bigrams backwards, up to the size bound."""
        max_unmatched = max_overlap * self._widest_ratio - len(candidate.bigrams)
        best = None
        overlap = 0
        missing_required = len(candidate.marks)
        for size, bigram in enumerate(reversed(last_seen), 1):
            if bigram in candidate.bigrams:
                overlap = overlap + 1
                missing_required = missing_required - (bigram in candidate.marks)
                total_size = size + len(candidate.bigrams)
                evidence = 3 * overlap - total_size
                dice = 2 * overlap / total_size
                if not missing_required and dice >= self._threshold:
                    if best is None or evidence > best.evidence:
                        best = Passage(
                            evidence, dice, last_seen[bigram], last, candidate
                        )
            elif size - overlap > max_unmatched:
                break
        return best

    def passages(self, words: Sequence[str]) -> Iterator[Passage]:
        """For each template, yield the best passage at the end of each run of matching bigrams.

        Adding a matching bigram never lowers a passage's score, so other end positions can be
        skipped. Bigrams are ordered by last occurrence, so duplicates add no scanning cost.
        """
        candidates = self.candidates(words)
        if not candidates:
            return
        candidate_bigrams = frozenset().union(
            *[candidate.bigrams for candidate in candidates]
        )
        last_seen: OrderedDict[Bigram, int] = OrderedDict()
        overlaps = [0] * len(candidates)
        for position, (bigram, next_bigram) in enumerate(
            pairwise(chain(pairwise(words), [None]))
        ):
            is_new = last_seen.pop(bigram, None) is None
            last_seen[bigram] = position
            if bigram not in candidate_bigrams:
                continue
            for idx, candidate in enumerate(candidates):
                if bigram in candidate.bigrams:
                    overlaps[idx] += is_new
                    if (
                        overlaps[idx] >= candidate.least
                        and next_bigram not in candidate.bigrams
                    ):
                        if best := self._best_ending_at(
                            position, last_seen, candidate, overlaps[idx]
                        ):
                            yield best

    def matches(self, text: str) -> list[Match]:
        """Return the non-overlapping matches in a text, strongest first."""
        words = tokenize_words(text)
        ranked_passages = sorted(
            self.passages(words), key=lambda passage: -passage.evidence
        )
        if not ranked_passages:
            return []
        spans = [word.span() for word in _WORD.finditer(text)]
        matches, covered = [], bytearray(len(words))
        for _, dice, first, last, (template, bigrams, *_) in ranked_passages:
            if covered.find(1, first, last + 2) >= 0:
                continue
            while (
                first
                and not covered[first - 1]
                and (words[first - 1], words[first]) in bigrams
            ):
                first -= 1
            covered[first : last + 2] = [1] * (last + 2 - first)
            start, end = spans[first][0], spans[last + 1][1]
            if not _NEGATION.search(
                text, max(0, start - _NEGATION_LOOKBACK_CHARS), start
            ):
                matches.append(Match(template.license, template.kind, dice, start, end))
        return matches


def scan_licenses(
    documents: DataFrame,
    templates: Iterable[Template] = COMMON_TEMPLATES,
    threshold: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Scan each document for passages whose Dice coefficient with a template meets ``threshold``.

    A passage is any contiguous span of words, so a licence is detected whether it is the whole
    text, a wrapped comment or part of a sentence in a long article. It must contain the template's
    required phrases, such as the name and version. Among overlapping passages, the highest evidence
    score is kept, so a full licence is not reported as the header it quotes. Ties go to the earlier
    passage, then to the smaller template. Passages directly after a negation are excluded. No
    shuffle is required.

    Returns all input rows and columns, plus ``matches`` (strongest first; see :class:`Match`), the
    sorted distinct ``licenses``, and the strongest match's ``license`` and ``dice``. Existing
    columns with these names are overwritten. Null, empty and unmatched texts get empty arrays and a
    null licence. Texts may be any length, duplicate rows are scanned like any other, and an empty
    input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    templates, arrow_type = list(templates), to_arrow_type(
        DataType.fromDDL(_MATCHES_SCHEMA)
    )

    def build_matcher() -> ArrayFunction:
        index = TemplateIndex(templates, threshold)
        return lambda texts: pa.array(map(index.matches, texts.to_pylist()), arrow_type)

    matches = make_text_udf(build_matcher, _MATCHES_SCHEMA)(column(text_col))
    return unpack_record(
        documents.select(pack_record(documents), matches.alias("matches")),
        {
            "license": expr("get(matches, 0).license"),
            "dice": expr("get(matches, 0).dice"),
            "licenses": expr("sort_array(array_distinct(matches.license))"),
            "matches": col("matches"),
        },
    )
