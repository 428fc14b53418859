"""The learnt models and estimates against direct computations, and operators on empty tables."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import zstandard

from rentscope.llm import (
    compression_rules, fingerprints, language_id, page_text, quality_model, token_files, web_archive,
)


def test_gradients_match_differences():
    network = language_id.Network(["one", "two", "three"])
    data = np.concatenate([language_id.segments(t) for t in (b"some text, " * 6, b"Other words", "é漢字 x".encode())])
    language = np.arange(len(data)) % 3
    counted = language_id.LETTER_BYTES[data].T

    def loss():
        right = network.probabilities(data)[:, language, np.arange(len(data))].astype(np.float64)
        return -(np.log(right) * counted).sum() / counted.sum()

    pick = np.random.default_rng(3)
    for name, gradient in network.gradients(data, language).items():
        weights = network.weights[name]
        largest = np.argsort(-abs(gradient), axis=None)[:5]
        for at in [*largest, *pick.integers(0, weights.size, 5)]:
            at = np.unravel_index(at, weights.shape)
            before = weights[at]
            around = []
            for step in (0.01, -0.01):
                weights[at] = before + step
                around.append(loss())
            weights[at] = before
            assert gradient[at] == pytest.approx((around[0] - around[1]) / 0.02, rel=0.02, abs=1e-4), (name, at)


def test_scores_are_those_of_two_gaussians():
    pick = np.random.default_rng(8)
    size = 4
    classes = [pick.normal(m, s, (n, size)) @ pick.normal(0, 1, (size, size)) for m, s, n in [(0, 1, 40), (1, 0.5, 90)]]
    model = quality_model.Discriminant.from_sums(
        np.array([len(c) for c in classes]), np.array([c.sum(0) for c in classes]), np.array([c.T @ c for c in classes])
    )
    own = [np.cov(c.T, bias=True) for c in classes]
    pooled = sum(len(c) * v for c, v in zip(classes, own)) / 130
    vectors = np.concatenate([c[:20] for c in classes])
    density = []
    for rows, covariance in zip(classes, own):
        covariance = 0.7 * covariance + 0.3 * pooled
        covariance = 0.7 * covariance + 0.3 * np.diag(np.diag(covariance)) + 0.05**2 * np.eye(size)
        apart = vectors - rows.mean(0)
        distance = np.einsum("ri,ij,rj->r", apart, np.linalg.inv(covariance), apart)
        density.append((len(rows) + 1) / 132 * np.exp(-distance / 2) / np.sqrt(np.linalg.det(covariance)))
    assert model.scores(vectors) == pytest.approx(density[1] / (density[0] + density[1]), abs=1e-9)


def test_compression_verdicts(spark):
    """Random words, repeated phrases and letters without order, made up for the test."""
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefghiklmnoprstu", k=pick.randint(2, 9))) for _ in range(900)]
    every = [chr(c) for c in range(0x21, 0x7F)]

    def prose(n):
        return " ".join(pick.choices(words, k=n))

    def noise(n):
        return " ".join("".join(pick.choices(every, k=60)) for _ in range(n))

    # Each third word is new, so no three words come again, but most of the text does.
    dull = " ".join(f"{'very' * 12} {'dull' * 12} {i}" for i in range(300))
    texts = {
        "prose": prose(200), "long prose": prose(20_000), "few words": prose(49), "dull": dull, "noise": noise(300),
        "half noise": prose(3000) + " " + noise(300), "a little noise": prose(20_000) + " " + noise(100),
    }
    found = {
        r["name"]: r for r in compression_rules.text_verdicts(
            spark.createDataFrame(list(texts.items()), "name string, text string"), "name"
        ).collect()
    }
    assert {name for name, r in found.items() if r["kept"]} == {"prose", "long prose", "a little noise"}
    assert {name for name, r in found.items() if r["base_failed"]} == {"few words"}
    for name, text in texts.items():
        data = text.encode()
        assert found[name]["ratio"] == len(data) / len(zstandard.ZstdCompressor(level=3).compress(data))


@pytest.mark.parametrize("changed", [0, 40, 200, 1000])
def test_likeness_is_near_the_exact_one(spark, changed):
    words = [f"w{i}" for i in range(2000)]
    other = [f"new{i}" if i < changed else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(2, " ".join(words)), (1, " ".join(other))], "doc_id long, text string")
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (words, other)]
    exact = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    for r in fingerprints.fingerprinted(docs).collect():
        assert r["near_next"] == pytest.approx(exact, abs=0.05)


def test_empty_tables(spark, documents):
    none = documents.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.learnt(none, labels)
    assert quality_model.text_statistics(none).count() == quality_model.passing(none, model).count() == 0
    assert compression_rules.passing(none).count() == 0
    assert language_id.predicted(none, language_id.Network(["one"])).count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)) as file:
        assert token_files.read_token_files(token_files.write_token_files(none, file.read())).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_text.extracted(pages).count() == 0
    assert web_archive.read_archives(web_archive.write_archives(pages)).count() == 0
