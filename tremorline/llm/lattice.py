"""Subword segmentation lattices, with a log-space forward-backward algorithm vectorized across words."""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tremorline.llm.batches import get_utf8_buffer, iter_text_slices

_SLICE_BYTES = 2**16
_SPACE = b" "


class Vocabulary(NamedTuple):
    """Subword pieces (byte strings) and their log probabilities. Words are segmented with a leading space.

    ``children`` is a trie over the pieces, rooted at node 0. ``piece_of`` maps each node to the index
    of the piece that ends there, or -1 if there is none.
    """

    pieces: list[bytes]
    log_probs: np.ndarray
    children: np.ndarray
    piece_of: np.ndarray

    @classmethod
    def from_weights(cls, weights: Mapping[bytes, float]) -> Self:
        """Build a vocabulary, giving missing single bytes the minimum weight so that every word can be segmented."""
        piece_weights = {
            bytes([byte]): min(weights.values())
            for byte in range(256)
            if bytes([byte]) not in weights
        }
        piece_weights |= {
            piece: weight
            for piece, weight in weights.items()
            if piece and _SPACE not in piece[1:]
        }
        prefixes = sorted(
            {
                piece[:length]
                for piece in piece_weights
                for length in range(len(piece) + 1)
            }
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        children = np.zeros((len(node_ids), 256), np.min_scalar_type(len(node_ids)))
        for prefix in prefixes[1:]:
            children[node_ids[prefix[:-1]], prefix[-1]] = node_ids[prefix]
        piece_of = np.full(len(node_ids), -1)
        piece_of[[node_ids[piece] for piece in piece_weights]] = np.arange(
            len(piece_weights)
        )
        weight_values = np.array(list(piece_weights.values()))
        return cls(
            list(piece_weights),
            np.log(weight_values / weight_values.sum()),
            children,
            piece_of,
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load the pieces and scores of a SentencePiece model, lowercasing ASCII letters.

        Unigram model scores are log probabilities. BPE model scores are integers (negated merge
        ranks) and are converted to weights using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_token_checks)
        ]
        scores = np.array(model.get_score(piece_ids))
        scores_are_ranks = (scores == scores.round()).all()
        weights = Counter()
        for piece, score in zip(model.id_to_piece(piece_ids), scores):
            weight = (
                1 / (1 + min(-score, len(piece_ids)))
                if scores_are_ranks
                else np.exp(score)
            )
            weights[piece.replace("▁", " ").encode().lower()] += weight
        return cls.from_weights(weights)

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        chunk_marginals = [
            lattice.forward()[lattice.ends] for _, lattice in self._lattices(words)
        ]
        return np.concatenate([np.empty(0), *chunk_marginals])

    def expected_uses(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count given ``word_counts``, weighting segmentations by their probability."""
        piece_counts = np.zeros(len(self.pieces))
        for word_slice, lattice in self._lattices(words):
            log_alpha = lattice.forward()
            log_beta = lattice.backward()
            edge_log_probs = (
                log_alpha[lattice.sources] + lattice.weights + log_beta[lattice.targets]
            )
            posteriors = np.exp(edge_log_probs - log_alpha[lattice.ends][lattice.words])
            piece_counts += np.bincount(
                lattice.pieces,
                posteriors * word_counts[word_slice][lattice.words],
                len(piece_counts),
            )
        return piece_counts

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, "_Lattice"]]:
        return (
            (word_slice, _Lattice(self, words[word_slice]))
            for word_slice in iter_text_slices(words, _SLICE_BYTES)
        )


class _Lattice:
    """Segmentation lattice with one node per byte boundary of each word and one edge per matching piece."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = get_utf8_buffer(words)
        # Pieces have no interior spaces, so the next word's leading space terminates every trie traversal.
        data = np.insert(data, offsets, _SPACE[0])
        word_lengths = np.diff(offsets) + 1
        self.ends = np.cumsum(word_lengths + 1) - 1
        self.starts = self.ends - word_lengths

        edges = []
        start_offsets = np.arange(len(data) - 1)
        length = 0
        trie_nodes = np.zeros(len(start_offsets), np.intp)
        while len(start_offsets):
            trie_nodes = vocabulary.children[trie_nodes, data[start_offsets + length]]
            length = length + 1
            active = np.flatnonzero(trie_nodes)
            trie_nodes = trie_nodes[active]
            start_offsets = start_offsets[active]
            piece_ids = vocabulary.piece_of[trie_nodes]
            matches = np.flatnonzero(piece_ids >= 0)
            edges.append(
                [
                    start_offsets[matches],
                    np.full(len(matches), length),
                    piece_ids[matches],
                ]
            )
        start_offsets, length, self.pieces = np.concatenate(edges, axis=1)
        self.words = np.repeat(np.arange(len(word_lengths)), word_lengths)[
            start_offsets
        ]
        self.sources = start_offsets + self.words
        self.targets = self.sources + length
        self.weights = vocabulary.log_probs[self.pieces]

    def forward(self) -> np.ndarray:
        """Return, for each node, the log probability of all paths from the start of its word to the node."""
        return self._sweep(self.starts, self.sources, self.targets)

    def backward(self) -> np.ndarray:
        """Return, for each node, the log probability of all paths from the node to the end of its word."""
        return self._sweep(self.ends, self.targets, self.sources)

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Sum path probabilities, batching edges by distance from their origin since those never share a target."""
        distance = np.abs(sources - origins[self.words])
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = self.weights[order]
        log_probs = np.full(self.ends[-1] + 1, -np.inf)
        log_probs[origins] = 0
        for start, end in pairwise([0, *np.cumsum(np.bincount(distance)).tolist()]):
            step_targets = targets[start:end]
            log_probs[step_targets] = np.logaddexp(
                log_probs[step_targets],
                log_probs[sources[start:end]] + weights[start:end],
            )
        return log_probs
