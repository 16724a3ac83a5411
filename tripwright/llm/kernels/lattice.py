"""Segmentation lattices for summing over all tokenizations of a word into vocabulary pieces."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tripwright.llm.kernels.ragged import Ragged, concat_ranges


class PieceTrie:
    """A trie of vocabulary pieces. The vocabulary must include all 256 single-byte pieces."""

    def __init__(self, pieces: Sequence[bytes]):
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = -1
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions))
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_after = np.full(len(transitions), -1)
        self._piece_after[terminal_nodes] = np.arange(len(pieces))

    def occurrences(self, words: Ragged) -> np.ndarray:
        """Return all piece matches within each word as three rows: byte positions, lengths and piece ids."""
        word_ends = np.repeat(words.offsets[1:], words.lengths)
        positions = np.arange(len(word_ends))
        nodes = np.full(len(word_ends), -1)
        matches, length = [np.empty((3, 0), np.int64)], 0
        while len(positions):
            nodes = self._steps.get_indexer(
                nodes * 256 + words.values[positions + length]
            )
            length += 1
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            piece_ids = self._piece_after[nodes]
            matches.append(
                np.stack([positions, np.full(len(positions), length), piece_ids])[
                    :, piece_ids >= 0
                ]
            )
            can_extend = positions + length < word_ends[positions]
            positions = positions[can_extend]
            nodes = nodes[can_extend]
        return np.concatenate(matches, axis=1)


class Lattice:
    """A segmentation graph with a node at each byte boundary of each word and an edge for each matching piece."""

    def __init__(self, words: Ragged, trie: PieceTrie):
        positions, lengths, self.pieces = trie.occurrences(words)
        self.words = words.row_numbers[positions]
        self._first_nodes = words.offsets[:-1] + np.arange(len(words))
        self._last_nodes = self._first_nodes + words.lengths
        self._node_count = len(words.values) + len(words)
        self._sources = positions + self.words
        self._targets = self._sources + lengths
        self._from_start = concat_ranges(0, words.lengths)[positions]
        self._to_end = words.lengths[self.words] - self._from_start - lengths

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood, marginalized over all segmentations, with the forward algorithm.

        `weights` holds each edge's log-probability, or a row of them to evaluate several models at once.
        """
        return self._forward(weights)[self._last_nodes]

    def edge_shares(self, weights: np.ndarray) -> np.ndarray:
        """Compute the posterior probability of each edge given its word, with the forward-backward algorithm."""
        forward = self._forward(weights)
        backward = self._sweep(
            weights, self._last_nodes, self._targets, self._sources, self._to_end
        )
        word_log_likelihoods = forward[self._last_nodes][self.words]
        return np.exp(
            forward[self._sources]
            + weights
            + backward[self._targets]
            - word_log_likelihoods
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            weights, self._first_nodes, self._sources, self._targets, self._from_start
        )

    def _sweep(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths to each node. Edges from the same depth never share a target."""
        log_probs = np.full(
            (self._node_count, *weights.shape[1:]), -np.inf, weights.dtype
        )
        log_probs[start_nodes] = 0
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        for edges in Ragged.of_lengths(depth_order, np.bincount(depths)):
            target_nodes = targets[edges]
            incoming_log_probs = log_probs.take(sources[edges], axis=0) + weights.take(
                edges, axis=0
            )
            log_probs[target_nodes] = np.logaddexp(
                log_probs.take(target_nodes, axis=0), incoming_log_probs
            )
        return log_probs
