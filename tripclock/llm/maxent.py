"""Scoring and training for a hashed maximum-entropy language model, in sparse NumPy batches.

As in Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models" (2011),
features are hashed into a fixed-size weight table. As in Goodman, "Classes for Fast Maximum Entropy
Training" (2001), the softmax is hierarchical: it predicts one of 16 classes, then one of 16
subclasses, and so on down to the token. Frequent tokens have the shortest paths.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tripclock.llm.words import mix_hashes

BRANCHING_FACTOR = 16

# Bound on weight magnitude that keeps the exponential of summed weights within float32 range.
MAX_WEIGHT = 20

# Context token distances for each feature template: bigram, trigram and skip-bigram.
TEMPLATES = ((1,), (1, 2), (2,))
CONTEXT_LENGTH = max(map(max, TEMPLATES))

_START_OF_TEXT = -1


@dataclass(frozen=True)
class ClassTree:
    """A Huffman tree of tokens. Token nodes are numbered first, then classes, with the root last.

    ``parents`` holds each node's parent class and ``choices`` its child index. ``log_shares`` holds
    the unigram feature: the log probability of each child (row) within its class (column).
    """

    n_tokens: int
    parents: np.ndarray
    choices: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(cls, frequencies: np.ndarray) -> "ClassTree":
        """Build the tree. Requires at least two tokens, all with positive frequencies."""
        n_tokens = len(frequencies)
        n_classes = -(-(n_tokens - 1) // (BRANCHING_FACTOR - 1))
        parents, choices = np.zeros((2, n_tokens + n_classes), np.intp)
        log_shares = np.full((BRANCHING_FACTOR, n_classes), -np.inf, np.float32)
        heap = sorted(zip(frequencies.tolist(), range(n_tokens), strict=True))
        for class_id in range(n_classes):
            n_children = (
                BRANCHING_FACTOR
                if class_id
                else (n_tokens - 2) % (BRANCHING_FACTOR - 1) + 2
            )
            child_freqs, children = map(
                np.array,
                zip(*(heapq.heappop(heap) for _ in range(n_children)), strict=True),
            )
            parents[children], choices[children] = class_id, np.arange(n_children)
            log_shares[:n_children, class_id] = np.log(child_freqs / child_freqs.sum())
            heapq.heappush(heap, (float(child_freqs.sum()), n_tokens + class_id))
        return cls(n_tokens, parents, choices, log_shares)

    def decisions(
        self, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token position, class and child index for every step on each token's path."""
        root, levels = len(self.parents) - 1, []
        positions, nodes = np.arange(len(tokens)), tokens
        while len(nodes):
            levels.append((positions, self.parents[nodes], self.choices[nodes]))
            nodes = self.n_tokens + levels[-1][1]
            positions = positions[nodes != root]
            nodes = nodes[nodes != root]
        return tuple(map(np.concatenate, zip(*levels, strict=True)))


@dataclass(frozen=True)
class Batch:
    """Tree decisions for a batch of tokens. ``columns`` holds the weight indices per template."""

    positions: np.ndarray
    classes: np.ndarray
    choices: np.ndarray
    columns: list[np.ndarray]


def build_histories(
    hashes: np.ndarray, offsets: np.ndarray, positions: np.ndarray | None = None
) -> np.ndarray:
    """Return the signed hashes of preceding tokens, by distance (row) and position (column).

    ``positions`` defaults to all positions. Histories never cross document boundaries.
    """
    positions = np.arange(len(hashes)) if positions is None else positions
    n_preceding = (
        positions - offsets[np.searchsorted(offsets, positions, side="right") - 1]
    )
    distances = np.arange(1, CONTEXT_LENGTH + 1)[:, None]
    return np.where(
        n_preceding >= distances,
        hashes.take(positions - distances, mode="clip"),
        _START_OF_TEXT,
    )


def batches(
    tokens: np.ndarray, histories: np.ndarray, tree: ClassTree, n_buckets: int
) -> Iterator[Batch]:
    """Split tokens and their histories into batches with hashed features.

    Batch size scales with ``n_buckets`` to amortise the cost of updating the whole weight table.
    """
    batch_size = max(n_buckets // 4, 1)
    for start in range(0, len(tokens), batch_size):
        batch_slice = slice(start, start + batch_size)
        positions, classes, choices = tree.decisions(tokens[batch_slice])
        columns = []
        for template in TEMPLATES:
            context_hash = np.uint64(0)
            for distance in template:
                context_hash = mix_hashes(
                    context_hash + histories[distance - 1, batch_slice].view(np.uint64)
                )
            feature_hash = mix_hashes(
                context_hash[positions] + classes.view(np.uint64)
            ) >> np.uint64(32)
            columns.append(
                (feature_hash * np.uint64(n_buckets) >> np.uint64(32)).view(np.intp)
            )
        yield Batch(positions, classes, choices, columns)


class Scorer:
    """Token scorer with fixed weights. Each feature's 16 weights are contiguous for locality."""

    def __init__(self, tree: ClassTree, weights: np.ndarray):
        self._tree = tree
        self._log_shares = np.ascontiguousarray(tree.log_shares.T)
        self._tables = np.ascontiguousarray(weights.swapaxes(1, 2))

    def log10_chances(
        self, tokens: np.ndarray, offsets: np.ndarray, hashes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log10 probability of each token, given the preceding tokens in its document.

        Context tokens are identified by ``hashes`` if provided, and by token id otherwise.
        """
        histories = build_histories(tokens if hashes is None else hashes, offsets)
        return self.log10_chances_after(tokens, histories)

    def log10_chances_after(
        self, tokens: np.ndarray, histories: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token, given its history."""
        log_probs = [np.empty(0)]
        for batch in batches(tokens, histories, self._tree, self._tables.shape[1]):
            logits = self._log_shares.take(batch.classes, axis=0)
            for table, columns in zip(self._tables, batch.columns, strict=True):
                logits += table.take(columns, axis=0)
            target_logits = logits.take(
                np.arange(len(logits)) * BRANCHING_FACTOR + batch.choices
            )
            sum_exp = np.exp(logits, out=logits) @ np.ones(BRANCHING_FACTOR, np.float32)
            log_probs.append(
                np.bincount(batch.positions, target_logits - np.log(sum_exp))
            )
        return np.concatenate(log_probs) / np.log(10)


class AdaGradOptimiser:
    """AdaGrad on a copy of the weights, updating one cache-sized row (child index) at a time."""

    def __init__(self, tree: ClassTree, weights: np.ndarray, learning_rate: float):
        self.weights = weights.copy()
        self._tree = tree
        self._rate = np.float32(learning_rate)
        self._squares = np.ones_like(weights)

    def learn(self, tokens: np.ndarray, histories: np.ndarray) -> None:
        gradient, buffer = np.empty((2, self.weights.shape[-1]), np.float32)
        for batch in batches(tokens, histories, self._tree, len(gradient)):
            errors = self._chances(batch)
            errors[batch.choices, np.arange(len(batch.choices))] -= 1
            for template, columns in enumerate(batch.columns):
                rows = zip(
                    errors, self._squares[template], self.weights[template], strict=True
                )
                for error, sum_squares, weights in rows:
                    gradient.fill(0)
                    np.add.at(gradient, columns, error)
                    sum_squares += np.square(gradient, out=buffer)
                    gradient /= np.sqrt(sum_squares, out=buffer)
                    weights -= np.multiply(gradient, self._rate, out=buffer)

    def _chances(self, batch: Batch) -> np.ndarray:
        """Return softmax probabilities over the children (rows) for each decision (column)."""
        logits = np.empty((BRANCHING_FACTOR, len(batch.classes)), np.float32)
        for child, row in enumerate(logits):
            self._tree.log_shares[child].take(batch.classes, out=row, mode="wrap")
            for table, columns in zip(self.weights, batch.columns, strict=True):
                row += table[child].take(columns, mode="wrap")
            np.exp(row.clip(max=len(TEMPLATES) * MAX_WEIGHT), out=row)
        logits *= 1 / logits.sum(axis=0)
        return logits
