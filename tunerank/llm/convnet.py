"""A small convolutional text classifier (Kim, 2014) on hashed word embeddings."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunerank.llm.arrays import (
    hash_texts,
    split_lowercase_words,
    flatten_non_empty,
    lengths_to_offsets,
    mix_bits,
)

BUCKET_BITS = 20
WORD_HASHES = 3
STEM_LETTERS = (4, 6)

DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

WORDS_PER_STRETCH = 2**17

_LOW_BITS = 64 - BUCKET_BITS


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of hash codes, one per lowercased alphanumeric word, and the offsets of each text.

    The high bits of a code hold hashes of the word's prefixes, so inflected forms share part of their embedding.
    """
    tokens, offsets = split_lowercase_words(texts)
    words, word_offsets = flatten_non_empty(
        pc.split_pattern_regex(tokens.dictionary, r"[^\pL\pM\pN]+")
    )
    codes = hash_texts(words)
    for stem_length in STEM_LETTERS:
        stems = pc.utf8_slice_codeunits(words, 0, stem_length).dictionary_encode()
        codes = (
            hash_texts(stems.dictionary)[stems.indices.to_numpy()] << _LOW_BITS
            | codes >> BUCKET_BITS
        )
    token_codes = pa.LargeListArray.from_arrays(word_offsets, codes).take(
        tokens.indices
    )
    return token_codes.flatten().to_numpy(), token_codes.offsets.to_numpy()[offsets]


def _buckets(codes: np.ndarray) -> np.ndarray:
    """Return the embedding rows to sum for each word. Multiple hashes keep words distinct when one collides."""
    hashes = [codes << BUCKET_BITS * i for i in range(len(STEM_LETTERS))]
    hashes += [codes := mix_bits(codes) for _ in range(WORD_HASHES)]
    return (np.stack(hashes) >> _LOW_BITS).astype(np.int32)


class ConvNet:
    """Text CNN with embeddings, filters of several widths, ReLU, global max pooling and a sigmoid output."""

    def __init__(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        steps: int,
        seed: int,
        batch_size: int = 32,
    ):
        """Train on encoded texts with Adam. If either class is missing, the model predicts the smoothed label mean."""
        rng = np.random.default_rng(seed)
        widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
        self._taps = np.arange(max(WIDTHS) * DIMENSIONS) < widths[:, None] * DIMENSIONS
        self._embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
        self._kernels = (
            0.1 * rng.standard_normal(self._taps.shape) * self._taps
        ).astype(np.float32)
        self._kernels[:, 0] += 1
        self._biases = -rng.uniform(0, 2, len(widths)).astype(np.float32)
        self._readout = np.zeros(len(widths), np.float32)
        self._offset = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 2)])
        if 0 < labels.sum() < len(labels):
            self._train(
                texts, labels, rng.integers(len(texts), size=(steps, batch_size))
            )

    def scores(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text.

        Words are convolved in overlapping chunks with a running maximum, so long texts need no extra memory.
        """
        overlap = max(WIDTHS) - 1
        codes = np.insert(codes, np.repeat(offsets[1:], overlap), 0)
        offsets = offsets + overlap * np.arange(len(offsets))
        pooled = np.zeros((len(offsets) - 1, len(self._kernels)), np.float32)
        for start in range(0, len(codes), WORDS_PER_STRETCH):
            stop = min(start + WORDS_PER_STRETCH, len(codes))
            chunk = codes[start : stop + overlap]
            activations = self._convolve(chunk, np.array([0, len(chunk)]))[2][
                :, : stop - start
            ]
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, stop),
            )
            chunk_max = np.maximum.reduceat(
                activations, (offsets[text_slice] - start).clip(0), axis=1
            )
            pooled[text_slice] = np.maximum(pooled[text_slice], chunk_max.T)
        return self._output(pooled)

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * (pooled @ self._readout + self._offset))

    def _convolve(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        loo_correction: np.ndarray | None = None,
    ) -> tuple:
        """Pad the end of each text and return the padded codes, sliding windows, filter activations and new offsets.

        Activations at padding positions are 0, which applies ReLU to the maximum and lets empty texts be scored.
        """
        padding = max(WIDTHS) - 1
        pad_positions = np.repeat(offsets[1:], padding)
        codes = np.insert(codes, pad_positions, 0)
        dict_encoded = pa.array(
            np.append(codes, np.zeros(padding, np.uint64))
        ).dictionary_encode()
        unique_codes = dict_encoded.dictionary.to_numpy()
        embeddings = (
            self._embeddings.take(_buckets(unique_codes), axis=0).sum(axis=0)
            * (unique_codes != 0)[:, None]
        )
        vectors = embeddings.take(dict_encoded.indices.to_numpy(), axis=0)
        if loo_correction is not None:
            vectors[: len(codes), 0] -= np.insert(loo_correction, pad_positions, 0)
        windows = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), self._taps.shape[1]
        )[::DIMENSIONS].copy()
        activations = self._kernels @ windows.T
        activations += self._biases[:, None]
        activations[:, codes == 0] = 0
        return codes, windows, activations, offsets + padding * np.arange(len(offsets))

    def _train(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        batches: np.ndarray,
        base_lr: float = 0.02,
    ) -> None:
        """Fit the weights, initializing one embedding dimension from ``_wilson_excess_rate``.

        Max pooling only passes gradients to the argmax windows, so random initialization would usually miss rare,
        predictive words. A leave-one-out (LOO) correction removes each text's own contribution to that statistic,
        so training inputs resemble unseen texts.
        """
        counts = np.zeros((2, 2**BUCKET_BITS), np.float32)
        for codes, label in zip(texts, labels):
            counts[label, _buckets(codes)] += 1
        base_rate = counts[1].sum() / max(counts.sum(), 1)
        self._embeddings[:, 0] = excess_rate = _wilson_excess_rate(counts, base_rate)
        loo_deltas = [
            excess_rate
            - _wilson_excess_rate((counts - one_hot[:, None]).clip(0), base_rate)
            for one_hot in np.eye(2, dtype=np.float32)
        ]

        weights = self._kernels, self._biases, self._readout, self._offset
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step, batch in enumerate(batches, 1):
            lr = base_lr * (1 - (step - 1) / len(batches))
            loo_correction = np.concatenate(
                [loo_deltas[labels[i]][_buckets(texts[i])].sum(axis=0) for i in batch]
            )
            dense_grads, word_codes, word_grads = self._gradients(
                [texts[i] for i in batch], labels[batch], loo_correction
            )
            np.subtract.at(self._embeddings, _buckets(word_codes), lr * word_grads)
            for weight, grad, m, v in zip(
                weights, dense_grads, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                weight -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                )

    def _gradients(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        loo_correction: np.ndarray,
    ) -> tuple:
        """Return the dense weights' log-loss gradients, the word codes in the argmax windows, and their gradients."""
        offsets = lengths_to_offsets([len(codes) for codes in texts])
        codes, windows, activations, offsets = self._convolve(
            np.concatenate(texts), offsets, loo_correction
        )
        max_indices = np.array(
            [
                start + activations[:, start:stop].argmax(axis=1)
                for start, stop in pairwise(offsets)
            ]
        )
        pooled = activations[np.arange(len(activations)), max_indices]
        errors = (self._output(pooled) - labels) / len(labels)
        pooled_grads = errors[:, None] * self._readout * (pooled > 0)
        kernel_grads = (
            np.einsum("tf,tfw->fw", pooled_grads, windows[max_indices]) * self._taps
        )
        word_codes = codes.take(
            max_indices[..., None] + np.arange(max(WIDTHS)), mode="clip"
        ).ravel()
        word_grads = (
            (pooled_grads[..., None] * self._kernels)
            .reshape(-1, DIMENSIONS)
            .astype(np.float32)
        )
        return (
            (kernel_grads, pooled_grads.sum(axis=0), errors @ pooled, errors.sum()),
            word_codes[word_codes != 0],
            word_grads[word_codes != 0],
        )


def _wilson_excess_rate(
    counts: np.ndarray, base_rate: float, z: float = 2.0
) -> np.ndarray:
    """Return the Wilson lower bound of each bucket's positive rate minus ``base_rate``, clipped at 0."""
    totals = counts.sum(axis=0)
    margin = z * np.sqrt(counts[0] * counts[1] / np.maximum(totals, 1) + z * z / 4)
    return ((counts[1] + z * z / 2 - margin) / (totals + z * z) - base_rate).clip(0)
