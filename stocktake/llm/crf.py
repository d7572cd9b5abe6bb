"""A linear-chain conditional random field (CRF) that tags each word as negative (0) or positive (1)."""

from collections.abc import Sequence
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from stocktake.llm.arrays import ALPHANUMERIC_TABLE, TextBuffer

# A word's features are the word itself, its prefixes, and the word with a short suffix removed. The last two let
# the model generalize to unseen words with the same stem.
PREFIX_BYTE_LENGTHS = (4, 5, 6, 7)
SUFFIX_BYTE_LENGTHS = (1, 2, 3, 4)

_MIN_MARKS = 3
_MAX_SCORE = 30.0


class WordFeatures:
    """The ASCII-lowercased words in a batch of binary texts, and the hashed features of each distinct word."""

    def __init__(self, column: pa.Array):
        self.texts = TextBuffer(column, lower=True)
        self.starts, self.ends, self.offsets = self.texts.words(ALPHANUMERIC_TABLE)
        self.owners = np.repeat(
            np.arange(len(column), dtype=np.int32), np.diff(self.offsets)
        )
        self.kinds, hashes = pd.factorize(self.texts.hashes(self.starts, self.ends))
        representatives = np.empty(len(hashes), np.int64)
        representatives[self.kinds] = np.arange(len(self.kinds))
        starts = self.starts[representatives]
        ends = self.ends[representatives]
        prefixes = [
            self.texts.hashes(starts, np.minimum(ends, starts + size)) + size
            for size in PREFIX_BYTE_LENGTHS
        ]
        min_ends = np.minimum(ends, starts + PREFIX_BYTE_LENGTHS[0])
        stems = [
            self.texts.hashes(starts, np.maximum(min_ends, ends - size)) + 1
            for size in SUFFIX_BYTE_LENGTHS
        ]
        self.features = np.stack([hashes, *prefixes, *stems], axis=1)


class Crf(NamedTuple):
    """CRF parameters: the positive tag's feature ``weights`` and ``bias``, and the 1-to-1 transition ``cohesion``.

    Every sequence starts and ends in the negative state, so ``bias`` and ``cohesion`` determine all four transitions.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    cohesion: float

    def marginals(self, words: WordFeatures) -> np.ndarray:
        """Return the marginal probability that each word is positive, given its full text."""
        return forward_backward(
            self._scores(words, self._slots(words)), words.owners, self.cohesion
        )[0]

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[WordFeatures, np.ndarray]],
        n_steps: int = 80,
        decay: float = 0.01,
    ) -> "Crf":
        """Maximize the conditional likelihood of (words, tags) batches, using one batch per AdaGrad step.

        Only features that occur in several positive words get a weight, so the model learns a rare word's stem
        instead of memorizing the word. If no feature qualifies, the model never tags a word as positive.
        """
        positive_features = [
            words.features[words.kinds[tags]].ravel() for words, tags in batches
        ]
        features, counts = np.unique(
            np.concatenate([np.empty(0, np.uint64), *positive_features]),
            return_counts=True,
        )
        features = features[counts >= _MIN_MARKS]
        if not len(features):
            return cls(features, np.empty(0), -_MAX_SCORE, 0.0)
        parameters = np.zeros(len(features) + 2)
        squared_grad_sum = np.ones(len(features) + 2)
        parameters[-2] = np.log(
            sum(tags.sum() for _, tags in batches)
            / sum(len(tags) for _, tags in batches)
        )
        model = cls(features, parameters[:-2], *parameters[-2:])
        feature_indices = [model._slots(words) for words, _ in batches]
        for step in range(n_steps):
            batch_index = step % len(batches)
            gradient = (
                model._gradient(*batches[batch_index], feature_indices[batch_index])
                - decay * parameters
            )
            squared_grad_sum += gradient**2
            parameters = parameters + gradient / np.sqrt(squared_grad_sum)
            model = cls(features, parameters[:-2], *parameters[-2:])
        return model

    def _slots(self, words: WordFeatures) -> np.ndarray:
        """Return the 1-based weight indices of each distinct word's features, with 0 for unknown features."""
        return (
            pd.Index(self.features)
            .get_indexer(words.features.ravel())
            .reshape(words.features.shape)
            + 1
        )

    def _scores(self, words: WordFeatures, feature_indices: np.ndarray) -> np.ndarray:
        return (np.append(0, self.weights)[feature_indices].sum(axis=1) + self.bias)[
            words.kinds
        ]

    def _gradient(
        self, words: WordFeatures, tags: np.ndarray, feature_indices: np.ndarray
    ) -> np.ndarray:
        unary_probs, pair_probs = forward_backward(
            self._scores(words, feature_indices), words.owners, self.cohesion
        )
        residuals = np.bincount(words.kinds, tags - unary_probs, len(feature_indices))
        weight_grads = np.bincount(
            feature_indices.ravel(),
            np.repeat(residuals, feature_indices.shape[1]),
            len(self.weights) + 1,
        )[1:]
        n_pairs = np.count_nonzero(
            tags[1:] & tags[:-1] & (words.owners[1:] == words.owners[:-1])
        )
        return np.append(weight_grads, [residuals.sum(), n_pairs - pair_probs.sum()])


def forward_backward(
    scores: np.ndarray, text_indices: np.ndarray, cohesion: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each word is positive, and that both it and the previous word are.

    ``scores`` holds each word's log-potential for the positive tag, and ``text_indices`` the index of its text, in
    ascending order.
    """
    # Separate texts with a zero-potential position so that independent sequences can be processed as one chain.
    positions = np.arange(len(scores)) + text_indices + 1
    potentials = np.zeros(positions.max(initial=0) + 2)
    potentials[positions] = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    pair_potential = np.exp(cohesion)
    forward = _compute_forward_odds(potentials, pair_potential)
    backward = _compute_forward_odds(potentials[::-1], pair_potential)[::-1][
        positions + 1
    ]
    odds = forward[positions] * (1 + pair_potential * backward) / (1 + backward)
    unary_probs = odds / (1 + odds)
    prev_odds = pair_potential * forward[positions - 1]
    return unary_probs, unary_probs * prev_odds / (1 + prev_odds)


def _compute_forward_odds(potentials: np.ndarray, pair_potential: float) -> np.ndarray:
    """Compute the forward messages as odds: x[t] = potentials[t] * (1 + pair_potential * x[t-1]) / (1 + x[t-1]).

    The chain is split into blocks, and the recurrence is vectorized across them. Each block's transfer matrix gives
    the exact incoming message of the next block, and a second pass computes the messages within each block.
    """
    block_size = isqrt(len(potentials) // 8) + 1
    steps = (
        np.pad(potentials, (0, -len(potentials) % block_size))
        .reshape(-1, block_size)
        .T.copy()
    )
    negative, positive = np.eye(2)[:, :, None].repeat(steps.shape[1], axis=2)
    for step in steps:
        negative, positive = (
            negative + positive,
            (negative + pair_potential * positive) * step,
        )
        negative, positive = negative / negative[0], positive / negative[0]
    incoming_messages, message = [], 0.0
    for a, b, c, d in np.concatenate([negative, positive]).T.tolist():
        incoming_messages.append(message)
        message = (c + d * message) / (a + b * message)
    odds = np.array(incoming_messages)
    for step in steps:
        step *= (1 + pair_potential * odds) / (1 + odds)
        odds = step
    return steps.T.ravel()[: len(potentials)]
