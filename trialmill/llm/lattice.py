"""Word segmentation lattices over a SentencePiece vocabulary, and dynamic programming algorithms on them.

Nodes are the positions between characters. An Aho-Corasick automaton finds an edge for each matching piece.
The lattice splits into independent segments at nodes that no edge spans. The algorithms are vectorised across all
segments of all words and advance one character per step. A word too long for that, such as an encoded image or a
very long separator line, is processed one edge at a time.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise, starmap

import ahocorasick
import numpy as np
from sentencepiece import SentencePieceProcessor

from trialmill.llm.arrays import lengths_to_offsets, row_sums, run_offsets

SPACE_MARKER = "▁"
BYTE_LENGTHS = np.arange(1, 5)

_UTF8_LENGTH_BOUNDARIES = [0x80, 0x800, 0x10000]
_CHARS_PER_BATCH = 1 << 17
_CHARS_PER_CHUNK = 1 << 12


class Vocabulary:
    """The normal (non-special) pieces of a SentencePiece model, with their scores.

    Four extra piece IDs follow the last piece. They represent an unknown character of one to four bytes.
    """

    def __init__(self, model: bytes) -> None:
        self.processor = sp = SentencePieceProcessor(model_proto=model)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        ids = range(sp.get_piece_size())
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        self.pieces: list[str] = sp.id_to_piece(normal_ids)
        self.scores = np.array(sp.get_score(normal_ids))
        self.byte_fallback = any(map(sp.is_byte, ids))
        self.lengths = np.array([len(piece) for piece in self.pieces])
        self.is_known = np.zeros(0x110000, bool)
        self.is_known[[ord(piece) for piece in self.pieces if len(piece) == 1]] = True
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(self.pieces):
            self.automaton.add_word(piece, piece_id)
        self.automaton.make_automaton()

    def edges(
        self, text: str, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece ID of each edge in the words ``text[offsets[i]:offsets[i + 1]]``.

        Edges are sorted by end node, then longest first.
        """
        matches = np.fromiter(
            chain.from_iterable(self.automaton.iter(text)), np.int64
        ).reshape(-1, 2)
        word_start = np.repeat(offsets[:-1], np.diff(offsets))
        last_pos, piece = matches[
            matches[:, 0] + 1 - self.lengths[matches[:, 1]] >= word_start[matches[:, 0]]
        ].T

        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        unknown_pos = np.flatnonzero(~self.is_known[code_points])
        fallback_ids = len(self.pieces) + np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, code_points[unknown_pos], side="right"
        )
        insert_at = np.searchsorted(last_pos, unknown_pos, side="right")
        end = np.insert(last_pos, insert_at, unknown_pos) + 1
        piece = np.insert(piece, insert_at, fallback_ids)
        return (
            end - np.append(self.lengths, np.ones_like(BYTE_LENGTHS))[piece],
            end,
            piece,
        )

    def lattices(
        self, words: Sequence[str]
    ) -> Iterator[tuple[slice, Lattice | LongLattice]]:
        """Yield slices of ``words`` with their lattices, in batches of a bounded number of characters."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        is_long = lengths > _CHARS_PER_BATCH
        for start, end in pairwise(
            run_offsets(np.cumsum(lengths) // _CHARS_PER_BATCH, is_long)
        ):
            text = "".join(words[start:end])
            offsets = lengths_to_offsets(lengths[start:end])
            yield slice(start, end), (
                LongLattice(self, text)
                if is_long[start]
                else Lattice(self, text, offsets)
            )


@lru_cache(maxsize=1)
def load_vocabulary(model: bytes) -> Vocabulary:
    """Load the vocabulary from a serialised model. The result is cached per process."""
    return Vocabulary(model)


class Lattice:
    """The segmentation lattice of the words ``text[offsets[i]:offsets[i + 1]]``, with edges grouped by step."""

    def __init__(self, vocabulary: Vocabulary, text: str, offsets: np.ndarray) -> None:
        self._offsets = offsets
        self._n_pieces = len(vocabulary.pieces)
        start, end, piece = vocabulary.edges(text, offsets)
        nodes = np.arange(len(text) + 1)
        earliest_start = np.minimum.accumulate(start[run_offsets(end)[:-1]][::-1])[::-1]
        self._is_cut = np.append(earliest_start, len(text)) == nodes
        if not vocabulary.byte_fallback:
            # Without byte fallback, a run of unknown characters is one token, so it must stay in one segment.
            unknown_pos = start[piece >= self._n_pieces]
            self._is_cut[unknown_pos[1:][np.diff(unknown_pos) == 1]] = False
            self._is_cut[offsets] = True
        step = end - np.maximum.accumulate(nodes * self._is_cut)[end - 1]
        order = np.argsort(
            step.astype(np.min_scalar_type(step.max(initial=0))), kind="stable"
        )
        # Every segment starts at node 0, which holds the value of the empty path.
        self._start = np.where(self._is_cut[start], 0, start)[order]
        self._end = end[order]
        self._piece = piece[order]
        # Index the edges and nodes of each step, and each node's first incoming edge within its step.
        edge_bounds = run_offsets(step[order])
        first_edges = run_offsets(self._end)[:-1]
        node_bounds = np.searchsorted(first_edges, edge_bounds)
        self._nodes = self._end[first_edges]
        self._heads = first_edges - np.repeat(edge_bounds[:-1], np.diff(node_bounds))
        self._steps = list(
            zip(
                *(
                    starmap(slice, pairwise(bounds.tolist()))
                    for bounds in (edge_bounds, node_bounds)
                )
            )
        )

    def best_path_lengths(self, scores: np.ndarray, byte_fallback: bool) -> np.ndarray:
        """Return the number of tokens on each word's highest-scoring path (Viterbi).

        Each node stores its best score and that path's token count, so no backtracking is needed. Ties go to the
        edge that starts first. With byte fallback, an unknown character produces one token per byte; otherwise a
        run of unknown characters produces a single token.
        """
        best_scores = self._sweep(np.maximum, weights := scores[self._piece])
        tied_edges = np.flatnonzero(
            best_scores[self._start] + weights == best_scores[self._end]
        )
        best_edges = tied_edges[run_offsets(self._end[tied_edges])[:-1]]
        n_bytes = self._piece[best_edges] - self._n_pieces + 1
        prev_nodes = self._start[best_edges]
        token_counts = np.zeros(len(best_scores), np.int64)
        ends_unknown = np.zeros(len(best_scores), bool)
        ends_unknown[self._nodes] = n_bytes > 0
        n_added = (
            np.maximum(n_bytes, 1)
            if byte_fallback
            else ~(ends_unknown[self._nodes] & ends_unknown[prev_nodes])
        )
        for _, nodes in self._steps:
            token_counts[self._nodes[nodes]] = (
                token_counts[prev_nodes[nodes]] + n_added[nodes]
            )
        return self._per_word(token_counts)

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the natural log of the total weight of all paths through each word (forward algorithm)."""
        return self._per_word(self._sweep(np.logaddexp, log_weights[self._piece]))

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        forward = self._sweep(np.logaddexp, weights := log_weights[self._piece])
        edge_probs = np.exp(forward[self._start] + weights - forward[self._end])
        flow = (
            np.append(0.0, np.repeat(word_counts, np.diff(self._offsets)))
            * self._is_cut
        )
        for edges, _ in reversed(self._steps):
            flow[self._start[edges]] += flow[self._end[edges]] * edge_probs[edges]
        return np.bincount(self._piece, flow[self._end] * edge_probs, len(log_weights))

    def _sweep(self, reducer: np.ufunc, weights: np.ndarray) -> np.ndarray:
        """Compute each node's value by reducing edge weight plus start-node value over its incoming edges."""
        values = np.zeros(len(self._is_cut))
        for edges, nodes in self._steps:
            path_scores = values[self._start[edges]] + weights[edges]
            values[self._nodes[nodes]] = reducer.reduceat(
                path_scores, self._heads[nodes]
            )
        return values

    def _per_word(self, node_values: np.ndarray) -> np.ndarray:
        return row_sums(np.where(self._is_cut, node_values, 0)[1:], self._offsets)


class LongLattice:
    """A streaming version of ``Lattice`` for one word of any length. Edges are generated lazily and not stored."""

    def __init__(self, vocabulary: Vocabulary, word: str) -> None:
        self._vocabulary, self._word = vocabulary, word

    def best_path_lengths(self, scores: np.ndarray, byte_fallback: bool) -> np.ndarray:
        """See ``Lattice.best_path_lengths``."""
        best_scores = self._nodes("d", -math.inf)
        token_counts = self._nodes("q")
        ends_unknown = self._nodes("b")
        weights = scores.tolist()
        n_pieces = len(self._vocabulary.pieces)
        for start, end, piece in self._edges():
            if (score := best_scores[start] + weights[piece]) > best_scores[end]:
                ends_unknown[end] = is_unknown = piece >= n_pieces
                n_added = (
                    max(piece - n_pieces + 1, 1)
                    if byte_fallback
                    else not (is_unknown and ends_unknown[start])
                )
                best_scores[end], token_counts[end] = (
                    score,
                    token_counts[start] + n_added,
                )
        return np.array(token_counts[-1:])

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """See ``Lattice.log_marginals``."""
        return np.array(self._forward(log_weights.tolist())[-1:])

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """See ``Lattice.expected_uses``."""
        forward, flow = self._forward(weights := log_weights.tolist()), self._nodes("d")
        piece_counts, flow[-1] = [0.0] * len(weights), word_counts[0]
        for start, end, piece in self._edges(direction=-1):
            edge_flow = flow[end] * math.exp(
                forward[start] + weights[piece] - forward[end]
            )
            flow[start] += edge_flow
            piece_counts[piece] += edge_flow
        return np.array(piece_counts)

    def _forward(self, weights: list[float]) -> array:
        values = self._nodes("d", -math.inf)
        for start, end, piece in self._edges():
            current = values[end]
            path_score = values[start] + weights[piece]
            values[end] = max(current, path_score) + math.log1p(
                math.exp(-abs(current - path_score))
            )
        return values

    def _nodes(self, typecode: str, fill_value: float = 0) -> array:
        """Allocate one value per node: 0 for the first and ``fill_value`` for the rest."""
        values = array(typecode, [fill_value]) * (len(self._word) + 1)
        values[0] = 0
        return values

    def _edges(self, direction: int = 1) -> Iterator[tuple[int, int, int]]:
        """Yield edges chunk by chunk. Each chunk overlaps the previous one to find pieces that cross the boundary."""
        overlap = int(self._vocabulary.lengths.max())
        for chunk_start in range(0, len(self._word), _CHARS_PER_CHUNK)[::direction]:
            offset = max(chunk_start - overlap, 0)
            text = self._word[offset : chunk_start + _CHARS_PER_CHUNK]
            start, end, piece = self._vocabulary.edges(text, np.array([0, len(text)]))
            in_chunk = np.flatnonzero(offset + end > chunk_start)[::direction]
            yield from zip(
                (offset + start[in_chunk]).tolist(),
                (offset + end[in_chunk]).tolist(),
                piece[in_chunk].tolist(),
            )
