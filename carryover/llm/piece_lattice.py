"""SentencePiece vocabulary and a lattice of all possible segmentations of a batch of words."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from carryover.llm.arrays import lengths_to_offsets, concat_ranges
from carryover.llm.texts import get_bytes_and_offsets, split_words, from_bytes

_SPACE_MARKER = "▁"
# This sentinel byte never occurs in valid UTF-8, so it terminates every trie traversal.
_WORD_END = 0xFF
# UTF-8 character length indexed by leading byte; 0 for continuation bytes.
_UTF8_CHAR_LENGTHS = np.repeat(
    np.array([1, 0, 2, 3, 4], np.uint8), [0x80, 0x40, 0x20, 0x10, 0x10]
)


class Vocabulary:
    """A byte trie of a model's pieces, with their ``log_weights``.

    Unigram scores are log probabilities and are used directly. BPE scores are only ranks, so BPE
    weights are derived from rank using Zipf's law.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._pads_start = processor.normalize("a").startswith(_SPACE_MARKER)
        self.byte_ids = np.full(256, processor.unk_id())
        piece_bytes, normal_ids = [], []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
                self.byte_ids[piece_bytes[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                piece_bytes.append(processor.decode([piece_id]).encode())
            else:
                piece_bytes.append(piece.replace(_SPACE_MARKER, " ").encode())
                normal_ids += [] if processor.is_unused(piece_id) else [piece_id]
        self.has_byte_pieces = processor.unk_id() not in self.byte_ids
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self.log_weights = self._weigh(np.array(normal_ids))
        self._plant_trie({piece_bytes[piece_id]: piece_id for piece_id in normal_ids})

    def _weigh(self, normal_ids: np.ndarray) -> np.ndarray:
        scores = np.array(
            [self._processor.get_score(piece_id) for piece_id in normal_ids.tolist()]
        )
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(self._spellings) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())[normal_ids]
        weights = np.full(len(self._spellings), scores.min())
        weights[normal_ids] = scores
        return weights

    def _plant_trie(self, pieces: dict[bytes, int]) -> None:
        transitions: dict[int, int] = {}
        piece_id_by_state: dict[int, int] = {}
        self._is_spanned = np.zeros((256, 256), bool)
        self._is_spanned[:, _UTF8_CHAR_LENGTHS == 0] = True
        for piece_bytes, piece_id in pieces.items():
            state = 0
            for byte in piece_bytes:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            piece_id_by_state[state] = piece_id
        self._steps = pd.Index(list(transitions))
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[list(piece_id_by_state)] = list(piece_id_by_state.values())
        parents, last_bytes = np.divmod(self._steps.to_numpy(), 256)
        self._is_spanned[
            last_bytes[parents[parents > 0] - 1], last_bytes[parents > 0]
        ] = True

    def step(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie state by one byte, returning 0 (the root) if there is no transition."""
        return self._steps.get_indexer(states * 256 + next_bytes) + 1

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and split them at boundaries that no piece can span."""
        normalised = map(self._processor.normalize, texts.to_pylist())
        unescaped = pa.array(
            [text.replace(_SPACE_MARKER, " ") for text in normalised], pa.string()
        )
        is_spanned = self._is_spanned.ravel()
        return split_words(
            unescaped,
            lambda data: ~is_spanned[np.roll(data, 1) * np.uint16(256) + data],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode lists of piece ids to text, replacing invalid UTF-8 with U+FFFD."""
        data, piece_offsets = get_bytes_and_offsets(self._spellings.take(ids))
        decoded = from_bytes(data, piece_offsets[offsets])
        if self._pads_start:
            unpadded = pc.binary_replace_slice(decoded, 0, 1, b"")
            decoded = pc.if_else(pc.starts_with(decoded, " "), unpadded, decoded)
        try:
            return decoded.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [raw.decode(errors="replace") for raw in decoded.to_pylist()]
            )


def _find_edges(
    vocabulary: Vocabulary, data: np.ndarray, positions: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray | int]]:
    """Return (nodes, piece ids, lengths) edge groups, shortest first, each with unique nodes."""
    first_bytes = data[positions]
    char_lengths = _UTF8_CHAR_LENGTHS[first_bytes]
    needs_fallback = np.ones(len(positions), bool)
    nodes = np.flatnonzero(char_lengths)
    states = np.zeros(len(nodes), np.int64)
    edge_groups = []
    while len(nodes):
        length = len(edge_groups) + 1
        states = vocabulary.step(states, data[length - 1 :][positions[nodes]])
        active = np.flatnonzero(states)
        nodes, states = nodes[active], states[active]
        piece_ids = vocabulary.piece_at[states]
        match_indices = np.flatnonzero(piece_ids >= 0)
        matched_nodes = nodes[match_indices]
        needs_fallback[matched_nodes[char_lengths[matched_nodes] == length]] = False
        edge_groups.append((matched_nodes, piece_ids[match_indices], length))
    fallback_nodes = np.flatnonzero(needs_fallback)
    lengths = 1 if vocabulary.has_byte_pieces else char_lengths[fallback_nodes].clip(1)
    return [
        (fallback_nodes, vocabulary.byte_ids[first_bytes[fallback_nodes]], lengths),
        *edge_groups,
    ]


class Lattice:
    """A lattice of all segmentations of a batch of non-empty words.

    Each node is the position before a byte, and :data:`END` marks the end of any word. Node n has
    edges ``first_edge[n]`` to ``first_edge[n + 1]`` (exclusive), longest piece first. Each edge has
    a ``piece``, a ``target`` node and a transition probability, ``chance``. A segmentation's
    probability is proportional to the product of its piece weights raised to ``alpha``.
    """

    END = -1

    def __init__(self, vocabulary: Vocabulary, words: pa.Array, alpha: float):
        data, offsets = get_bytes_and_offsets(words)
        sizes = np.diff(offsets)
        data = np.insert(data, offsets[1:], _WORD_END)
        ends = offsets[1:] + np.arange(len(words))
        # Nodes are numbered level by level, by their distance from the end of their word.
        level_sizes = np.cumsum(np.bincount(sizes, minlength=1)[::-1])[::-1][1:]
        word_ranks = concat_ranges(np.zeros_like(level_sizes), level_sizes)
        distances = np.repeat(np.arange(1, len(level_sizes) + 1), level_sizes)
        positions = ends[np.argsort(-sizes, kind="stable")][word_ranks] - distances
        node_by_position = np.full(len(data), self.END, np.int32)
        node_by_position[positions] = np.arange(len(positions))
        self.word_starts = node_by_position[ends - sizes]

        edge_groups = _find_edges(vocabulary, data, positions)
        degrees = np.zeros(len(positions), np.int32)
        for nodes, _, _ in edge_groups:
            degrees[nodes] += 1
        self.first_edge = lengths_to_offsets(degrees)
        self.piece, self.target = np.zeros((2, self.first_edge[-1]), np.int32)
        write_offsets = self.first_edge[1:].copy()
        for nodes, piece_ids, lengths in edge_groups:
            write_offsets[nodes] = slots = write_offsets[nodes] - 1
            self.piece[slots], self.target[slots] = (
                piece_ids,
                node_by_position[positions[nodes] + lengths],
            )
        self.log_chance = self._normalise(
            alpha * vocabulary.log_weights, lengths_to_offsets(level_sizes)
        )
        self.chance = np.exp(self.log_chance)

    def _normalise(
        self, log_weights: np.ndarray, level_offsets: np.ndarray
    ) -> np.ndarray:
        """Compute each edge's log transition probability using the backward algorithm."""
        backward_scores = np.zeros(len(self.first_edge))
        log_probs = log_weights[self.piece]
        for low, high in zip(level_offsets, level_offsets[1:]):
            bounds = self.first_edge[low : high + 1]
            edges = slice(bounds[0], bounds[-1])
            starts = bounds[:-1] - bounds[0]
            degrees = np.diff(bounds)
            scores = log_probs[edges] + backward_scores[self.target[edges]]
            max_scores = np.maximum.reduceat(scores, starts)
            scores -= np.repeat(max_scores, degrees)
            log_sums = np.log(np.add.reduceat(np.exp(scores), starts))
            log_probs[edges] = scores - np.repeat(log_sums, degrees)
            backward_scores[low:high] = max_scores + log_sums
        return log_probs

    def siblings(self, edge: int) -> range:
        """Return all edges with the same source node as ``edge``, including itself."""
        node = self.first_edge.searchsorted(edge, "right") - 1
        return self.edges_of(node)

    def edges_of(self, node: int) -> range:
        """Return the outgoing edges of a node."""
        return range(self.first_edge[node], self.first_edge[node + 1])

    def walk(
        self, nodes: np.ndarray, draws: np.ndarray, draw_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a random walk from each node to the end of its word.

        Step s of walk w uses the uniform random value ``draws[draw_offsets[w] + s]``. Returns the
        concatenated edges of all walks and the offset of each walk.
        """
        walk_ids, steps = np.arange(len(nodes)), []
        lengths = np.zeros(len(nodes), np.int64)
        while len(walk_ids):
            edges = self.first_edge[nodes]
            residual = draws[len(steps) :][draw_offsets[walk_ids]] - self.chance[edges]
            pending = np.flatnonzero(residual >= 0)
            while len(
                pending := pending[
                    edges[pending] + 1 < self.first_edge[nodes[pending] + 1]
                ]
            ):
                edges[pending] += 1
                residual[pending] -= self.chance[edges[pending]]
                pending = pending[residual[pending] >= 0]
            steps.append((walk_ids, edges))
            lengths[walk_ids] = len(steps)
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != self.END)
            walk_ids, nodes = walk_ids[active], nodes[active]
        offsets = lengths_to_offsets(lengths)
        sampled_edges = np.zeros(offsets[-1], np.int64)
        for step, (walk_ids, edges) in enumerate(steps):
            sampled_edges[step:][offsets[walk_ids]] = edges
        return sampled_edges, offsets
