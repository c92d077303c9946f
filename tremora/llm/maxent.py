"""NumPy implementation of the class-factored softmax, applied to blocks of token IDs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BRANCHES = 16
_FEATURES = 4
# Small enough for a batch's probabilities to fit in the CPU cache.
_TOKENS_PER_BATCH = 2**12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STEP_SIZE = 0.5
# Dampens updates for weights with counts of this order or lower, which are noisy.
_DAMPING = 8.0


@dataclass(frozen=True)
class ClassSoftmax:
    """Two-level softmax that predicts a token's class and subclass from the previous three tokens.

    ``leaf[token]`` is ``BRANCHES * class + subclass``. Row 0 of ``priors`` holds the class priors,
    and row ``1 + class`` holds that class's subclass priors. Each (feature, prior row) pair is
    hashed to a slot with one weight per branch. ``weights`` has one row per slot, covering either
    all slots or only those used by one block of texts. It is ``None`` if stored externally.
    """

    leaf: np.ndarray
    priors: np.ndarray
    slot_bits: int
    weights: np.ndarray | None

    @classmethod
    def untrained(cls, counts: np.ndarray, slot_bits: int) -> ClassSoftmax:
        """Create a zero-weight model, binning consecutive tokens into subclasses.

        The subclasses have roughly equal total ``counts``.
        """
        leaf = ((np.cumsum(counts) - counts / 2) / counts.sum() * BRANCHES**2).astype(
            np.int64
        )
        subclass_counts = np.bincount(leaf, counts, BRANCHES**2).reshape(
            BRANCHES, BRANCHES
        )
        totals = np.vstack([subclass_counts.sum(axis=1), subclass_counts])
        priors = totals / np.maximum(totals.sum(axis=1, keepdims=True), 1)
        weights = np.broadcast_to(np.float32(0), (_FEATURES << slot_bits, BRANCHES))
        return cls(leaf, priors.astype(np.float32), slot_bits, weights)

    @property
    def n_slots(self) -> int:
        return _FEATURES << self.slot_bits

    def log_gains(
        self, ids: np.ndarray, offsets: np.ndarray, hashes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log10 ratio of each token's probability in context to its prior.

        ``hashes`` distinguishes context tokens that share an ID.
        """
        return self.gains_at(
            ids, self.slots(ids, offsets, ids if hashes is None else hashes)
        )

    def slots(
        self, ids: np.ndarray, offsets: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Hash context features to slots, indexed by (softmax level, feature type, token)."""
        nodes, _ = self._paths(ids)
        keys = self._features(ids, offsets, hashes) * (BRANCHES + 1) + nodes[:, None]
        slots = (keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - self.slot_bits).view(
            np.int64
        )
        return slots + (np.arange(_FEATURES)[:, None] << self.slot_bits)

    def gains_at(self, ids: np.ndarray, slot_rows: np.ndarray) -> np.ndarray:
        """Compute :meth:`log_gains` given the row indices of :meth:`slots` in ``weights``."""
        gains = np.zeros(len(ids))
        for _, batch, node, branch, probs in self._decisions(ids, slot_rows):
            target_probs = probs[np.arange(len(branch)), branch]
            gains[batch] += np.log10(target_probs / self.priors[node, branch])
        return gains

    def observed_at(
        self, ids: np.ndarray, slot_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted flat weight indices of the observed branches, and their counts."""
        _, branches = self._paths(ids)
        return np.unique(slot_rows * BRANCHES + branches[:, None], return_counts=True)

    def expected_at(self, ids: np.ndarray, slot_rows: np.ndarray) -> np.ndarray:
        """Return each weight's expected count. The gradient is observed minus expected."""
        expected = np.zeros(self.weights.size)
        for rows, _, _, _, probs in self._decisions(ids, slot_rows):
            probs = probs.ravel().astype(float)
            for row_offsets in rows * BRANCHES:
                np.add.at(
                    expected,
                    (row_offsets[:, None] + np.arange(BRANCHES)).ravel(),
                    probs,
                )
        return expected.astype(np.float32).reshape(-1, BRANCHES)

    def _decisions(self, ids: np.ndarray, slot_rows: np.ndarray) -> Iterator[tuple]:
        """Run the forward pass for each batch and softmax level.

        Yields (weight rows, batch slice, prior rows, target branches, probabilities).
        """
        for start in range(0, len(ids), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            for rows, node, branch in zip(
                slot_rows[..., batch], *self._paths(ids[batch])
            ):
                logits = sum(self.weights.take(row, axis=0) for row in rows)
                scores = np.exp(logits) * self.priors.take(node, axis=0)
                yield rows, batch, node, branch, scores / np.einsum("ij->i", scores)[
                    :, None
                ]

    def _paths(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's row in ``priors`` and its target branch at both softmax levels."""
        classes, subclasses = np.divmod(self.leaf[ids], BRANCHES)
        return np.stack([np.zeros_like(classes), classes + 1]), np.stack(
            [classes, subclasses]
        )

    def _features(
        self, ids: np.ndarray, offsets: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Build four context features: lag-1 token, both lags, lag-2 token, last three classes."""
        positions = np.arange(len(ids)) - np.repeat(offsets[:-1], np.diff(offsets))

        def lag(values: np.ndarray, n: int) -> np.ndarray:
            return np.where(positions >= n, np.roll(values, n), np.int64(-1))

        lag1 = lag(hashes, 1)
        lag2 = lag(hashes, 2)
        classes = self.leaf[ids] // BRANCHES
        class_trigram = sum(lag(classes, n + 1) * (BRANCHES + 1) ** n for n in range(3))
        return np.stack(
            [lag1, lag2 * _HASH_MULTIPLIER.view(np.int64) + lag1, lag2, class_trigram]
        )


def step(observed: np.ndarray, expected: np.ndarray, iteration: int) -> np.ndarray:
    """Compute a weight update, scaling the gradient by the counts as a curvature estimate."""
    direction = (observed - expected) / ((observed + expected) / 2 + _DAMPING)
    return _STEP_SIZE / (1 + iteration / 8) * direction
