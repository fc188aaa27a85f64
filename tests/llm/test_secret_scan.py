"""Tests for the randomness checks used in secret scanning. All keys here are synthetic."""

import hashlib
import random
import re

import pytest
from tremorline.llm.randomness import ALPHABETS, assess_randomness

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
NON_RANDOM_TOKENS = [
    "donaudampfschifffahrtsgesellschaft",
    "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBeanDefinitionReader",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
    "org/articles/2024/about/the/weather",
    "a-rather-long-slug-about-the-year-2024",
    "3141592653589793238462",
]


def key(encoding: str, length: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=length))


@pytest.mark.parametrize("encoding", ALPHABETS)
@pytest.mark.parametrize("length", [20, 64])
def test_p_values_of_random_keys_are_approximately_uniform(encoding, length):
    p_values = [
        result[1]
        for seed in range(1_000)
        if (result := assess_randomness(key(encoding, length, seed)))
    ]
    assert len(p_values) > 970
    assert (
        sum(p < 0.01 for p in p_values) < 30
        and 400 < sum(p < 0.5 for p in p_values) < 600
    )
