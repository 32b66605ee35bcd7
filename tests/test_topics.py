"""Mixtures of topics in made-up texts."""

import numpy as np
import pytest

from reviewlake.operators import topics


def test_digamma_and_trigamma():
    x = np.array([0.05, 1, 2.5, 300])
    assert topics.digamma(np.array([1.0]))[0] == pytest.approx(-0.5772156649)
    assert topics.trigamma(np.array([1.0]))[0] == pytest.approx(np.pi ** 2 / 6)
    assert topics.digamma(x + 1) == pytest.approx(topics.digamma(x) + 1 / x)
    assert topics.trigamma(x + 1) == pytest.approx(topics.trigamma(x) - 1 / x ** 2)


def test_similar_topics_are_told_apart_in_few_updates(monkeypatch):
    pick = np.random.default_rng(3)
    chances, counts = pick.gamma(100, 0.01, (40, 25, 4)), pick.integers(0, 4, (40, 25))
    counts[:, 0] = 1
    prior = np.full(4, 0.25)
    found, updates = prior + counts.sum(axis=1, keepdims=True) / 4, 0
    while True:  # the plain updates, one after another
        share = np.exp(topics.digamma(found))
        before, found = found, prior + share * np.einsum(
            "tw,twk->tk", counts / np.einsum("twk,tk->tw", chances, share), chances)
        updates += 1
        if np.abs(found - before).max() < 1e-9:
            break
    calls, digamma = [], topics.digamma
    monkeypatch.setattr(topics, "digamma", lambda x: calls.append(1) or digamma(x))
    quick = topics.mixtures(chances, counts, prior)
    assert len(calls) < updates / 5
    assert np.abs(quick - found).max() < 0.1
    monkeypatch.setattr(topics, "LONG_STEPS", 0)
    assert np.abs(topics.mixtures(chances, counts, prior) - found).max() < 1
