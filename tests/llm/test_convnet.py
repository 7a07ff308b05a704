"""Test the batched ConvNet against a reference forward pass and finite-difference gradients."""

import math
import random
from copy import deepcopy

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.llm.corpora import generate_words
from tunerank.llm import convnet
from tunerank.llm.convnet import DIMENSIONS, WIDTHS, ConvNet, encode_words


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    texts = [
        " ".join(generate_words(rng, rng.randrange(25), 40) + ["nasty"] * (i % 2))
        for i in range(60)
    ]
    codes, offsets = encode_words(pa.array([*texts, "", None]))
    return codes, offsets, np.split(codes, offsets[1:-1]), np.arange(len(texts) + 2) % 2


@pytest.fixture(scope="module")
def network(corpus):
    return ConvNet(*corpus[2:], steps=20, seed=1)


def reference_score(network, codes):
    embeddings = [
        network._embeddings[bucket_ids].sum(axis=0)
        for bucket_ids in convnet._buckets(codes).T
    ]
    padded = np.array([*embeddings, *np.zeros((max(WIDTHS), DIMENSIONS))], float)
    windows = [padded[i : i + max(WIDTHS)].ravel() for i in range(len(embeddings))]
    filters = zip(network._kernels, network._biases)
    pooled = [
        max([0, *(kernel @ window + bias for window in windows)])
        for kernel, bias in filters
    ]
    return 1 / (1 + math.exp(-(np.dot(pooled, network._readout) + network._offset[0])))


@pytest.mark.parametrize("stretch", [1, 7, convnet.WORDS_PER_STRETCH])
def test_scores_match_reference_for_any_chunk_size(
    corpus, network, monkeypatch, stretch
):
    monkeypatch.setattr(convnet, "WORDS_PER_STRETCH", stretch)
    codes, offsets, texts, _ = corpus
    assert network.scores(codes, offsets) == approx(
        [reference_score(network, text) for text in texts], abs=1e-5
    )


def test_gradients_match_finite_differences(corpus, network):
    texts, labels = corpus[2][:8], corpus[3][:8]
    gradients, _, _ = network._gradients(
        texts, labels, np.zeros(sum(map(len, texts)), np.float32)
    )

    def compute_loss(param, delta):
        perturbed = deepcopy(network)
        setattr(perturbed, param, getattr(network, param).astype(float) + delta)
        return -np.mean(
            [
                math.log(abs(1 - label - reference_score(perturbed, text)))
                for text, label in zip(texts, labels)
            ]
        )

    for param, gradient in zip(
        ("_kernels", "_biases", "_readout", "_offset"), gradients
    ):
        step = 1e-6 * np.sign(gradient).astype(float)
        assert (compute_loss(param, step) - compute_loss(param, -step)) / 2 == approx(
            np.sum(gradient * step), rel=1e-2
        )
