"""Sample distinct SentencePiece segmentations of whole texts and decode them back to text.

Adding Gumbel noise to each segmentation's log probability and taking the top k is equivalent to
sampling without replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). Noise
is sampled top-down, as in Maddison et al., "A* Sampling" (2014): each set of segmentations is
scored by its maximum perturbed value, which is an exact heuristic for A* search.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, coalesce, lit, xxhash64
from pyspark.sql.types import StructType

from carryover.llm.arrays import (
    iter_batch_spans,
    build_list_array,
    lengths_to_offsets,
    flatten_list_array,
)
from carryover.llm.frames import column
from carryover.llm.piece_lattice import Lattice, Vocabulary
from carryover.llm.texts import get_bytes_and_offsets, iter_chunks

_SAMPLE_SCHEMA = """
    sample int, piece_ids array<int>, log_probability double, perturbed double,
    log_inclusion double, round_trips boolean"""
# A lattice and its samples use roughly 70 times the memory of the input text.
_LATTICE_BYTES = 2 << 20
_IDS_PER_BATCH = 1 << 21


@dataclass(order=True)
class _Hypothesis:
    """The set of segmentations starting with ``prefix`` whose next edge is not in ``taken``."""

    cost: float
    prefix: np.ndarray = field(compare=False)
    taken: tuple[int, ...] = field(compare=False)


@dataclass
class _SampledPath:
    """A random path through each word of a text, with each word's offset into ``edges``."""

    edges: np.ndarray
    word_offsets: np.ndarray

    def from_word(self, word_index: int) -> np.ndarray:
        """Return the edges from the start of the given word to the end of the text."""
        return self.edges[self.word_offsets[word_index] : self.word_offsets[-1]]


class _PerturbedAStarSearch:
    """Perturbed A* search over one text's lattice, returning segmentations in best-first order.

    The best child of a hypothesis inherits its score, so the top hypothesis in the priority queue
    expands directly to a full segmentation. The best child is sampled by transition probability.
    """

    def __init__(self, lattice: Lattice, rng: np.random.Generator):
        self._lattice, self._random = lattice, rng
        self._agenda = [_Hypothesis(-rng.gumbel(), np.zeros(0, np.int64), ())]

    def _draw(self, edges: Sequence[int]) -> int:
        noise = self._random.gumbel(size=len(edges))
        return edges[(self._lattice.log_chance[edges] + noise).argmax()]

    def _untaken(self, visited: tuple[int, ...]) -> list[int]:
        return [
            edge for edge in self._lattice.siblings(visited[0]) if edge not in visited
        ]

    def _complete(self, hypothesis: _Hypothesis, rollout: _SampledPath) -> np.ndarray:
        """Return a hypothesis's best segmentation. Later words are independent of earlier ones."""
        if not hypothesis.taken:
            return rollout.from_word(0)
        lattice = self._lattice
        branch_edges = [self._draw(self._untaken(hypothesis.taken))]
        while (node := lattice.target[branch_edges[-1]]) != lattice.END:
            branch_edges.append(self._draw(lattice.edges_of(node)))
        word_index = np.count_nonzero(lattice.target[hypothesis.prefix] == lattice.END)
        return np.concatenate(
            [hypothesis.prefix, branch_edges, rollout.from_word(word_index + 1)]
        )

    def _branch(
        self, parent: _Hypothesis, path: np.ndarray, log_probs: np.ndarray, keep: int
    ) -> None:
        """Enqueue the top ``keep`` branches off a path; the rest cannot affect the result."""
        start = len(parent.prefix)
        visited = (*parent.taken, path[start])
        with np.errstate(divide="ignore"):
            branch_log_probs = np.log(-np.expm1(log_probs[start:]))
        branch_log_probs[0] = np.logaddexp.reduce(
            self._lattice.log_chance[self._untaken(visited)]
        )
        noise = -np.log(self._random.standard_exponential(len(branch_log_probs)))
        scores = (log_probs.cumsum() - log_probs)[start:] + branch_log_probs + noise
        for offset in (
            (-scores).argpartition(min(keep, len(scores)) - 1)[:keep].tolist()
        ):
            if scores[offset] > -np.inf:
                # Truncated Gumbel sample, bounded above by the parent path's perturbed score.
                cost = float(np.logaddexp(parent.cost, -scores[offset]))
                excluded = (path[start + offset],) if offset else visited
                heapq.heappush(
                    self._agenda, _Hypothesis(cost, path[: start + offset], excluded)
                )

    def run(
        self, rollouts: Sequence[_SampledPath]
    ) -> list[tuple[np.ndarray, float, float, float]]:
        """Return up to one (path, log probability, perturbed score, log inclusion) per rollout."""
        results = []
        while self._agenda and len(results) < len(rollouts):
            best = heapq.heappop(self._agenda)
            path = self._complete(best, rollouts[len(results)])
            log_probs = self._lattice.log_chance[path]
            if len(path):
                self._branch(best, path, log_probs, keep=len(rollouts) - len(results))
            results.append((path, float(log_probs.sum()), -best.cost))
        threshold = -self._agenda[0].cost if self._agenda else -math.inf
        return [
            (*sample, _gumbel_log_survival(sample[1] - threshold)) for sample in results
        ]


def _gumbel_log_survival(margin: float) -> float:
    """Return the log probability that ``margin`` plus standard Gumbel noise is positive."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))


def _sample_texts(
    vocabulary: Vocabulary,
    texts: pa.Array,
    seeds: Iterable[int],
    num_samples: int,
    alpha: float,
) -> tuple[pa.Array, list[pa.Array]]:
    """Sample segmentations, returning each sample's source text index and the result columns."""
    words, word_offsets = vocabulary.words(texts)
    byte_offsets = get_bytes_and_offsets(words)[1]
    encoded_words = words.dictionary_encode()
    lattice = Lattice(vocabulary, encoded_words.dictionary, alpha)
    start_nodes = lattice.word_starts[encoded_words.indices.to_numpy()]
    rngs = [np.random.default_rng(seed % 2**64) for seed in seeds]
    text_sizes = np.diff(byte_offsets[word_offsets])
    walks = []
    for _ in range(num_samples):
        draws = np.concatenate(
            [rng.random(size) for rng, size in zip(rngs, text_sizes)]
        )
        walks.append(lattice.walk(start_nodes, draws, byte_offsets))
    results = []
    for text_index, rng in enumerate(rngs):
        word_slice = slice(word_offsets[text_index], word_offsets[text_index + 1] + 1)
        rollouts = [
            _SampledPath(edges, offsets[word_slice]) for edges, offsets in walks
        ]
        for rank, (path, *scores) in enumerate(
            _PerturbedAStarSearch(lattice, rng).run(rollouts), 1
        ):
            results.append((text_index, rank, lattice.piece[path], *scores))
    text_indices, ranks, paths, *scores = zip(*results)
    ids = np.concatenate(paths)
    offsets = lengths_to_offsets(np.array([len(path) for path in paths]))
    round_trips = pc.equal(
        vocabulary.decode(ids, offsets), texts.take(pa.array(text_indices))
    )
    columns = [
        pa.array(ranks, pa.int32()),
        build_list_array(ids, offsets),
        *map(pa.array, scores),
    ]
    return pa.array(text_indices), [*columns, round_trips]


def sample_segmentations(
    documents: DataFrame,
    model_path: str,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each whole text, without replacement.

    A segmentation's probability is proportional to the product of its piece weights (see
    :class:`Vocabulary`) raised to ``alpha``: 0 is uniform, and higher values favour the most likely
    segmentation. A row's samples depend only on its key, its text and ``seed``, so they are
    deterministic across retries and repartitioning. No shuffle is required.

    Returns ``key``, ``sample`` (1-based, in draw order), ``piece_ids``, ``log_probability``, its
    ``perturbed`` value, ``log_inclusion`` and ``round_trips``. The inclusion probability is the
    probability of being sampled; weighting by its inverse makes sums over the samples unbiased.
    ``round_trips`` indicates whether the ids decode to the original text. It is false only when
    the model's normalisation or an unknown character loses information.

    A text with fewer than ``samples`` segmentations returns all of them, each with inclusion
    probability 1. A null or empty text has one empty segmentation. Null and duplicate keys are
    seeded normally, so duplicate rows get identical samples. Other columns are ignored.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive and alpha must not be negative")
    model = Path(model_path).read_bytes()
    texts = documents.select(
        column(key).alias("key"),
        xxhash64(lit(seed), column(key)).alias("seed"),
        coalesce(column(text).cast("string"), lit("")).alias("text"),
    )
    schema = StructType([texts.schema["key"], *StructType.fromDDL(_SAMPLE_SCHEMA)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model)
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _LATTICE_BYTES):
                keys, seeds, chunk_texts = batch[chunk].columns
                indices, columns = _sample_texts(
                    vocabulary, chunk_texts, seeds.to_pylist(), samples, alpha
                )
                yield pa.record_batch(
                    [keys.take(indices), *columns], names=schema.names
                )

    return texts.mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode_pieces(piece_ids: Column | str, model_path: str) -> Column:
    """Decode a column of piece id arrays to text.

    A null array returns null and an empty array returns an empty string. Null elements and control
    pieces are skipped. An out-of-vocabulary id fails the job.
    """
    model = Path(model_path).read_bytes()

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model)
        for id_lists in batches:
            ids, offsets = flatten_list_array(id_lists.fill_null([]))
            for start, stop in iter_batch_spans(offsets, _IDS_PER_BATCH):
                bounds = offsets[start : stop + 1]
                texts = vocabulary.decode(
                    ids[bounds[0] : bounds[-1]], bounds - bounds[0]
                )
                yield pc.if_else(id_lists[start:stop].is_valid(), texts, None)

    return decode(array_compact(piece_ids))
