"""Small documents made up for the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def made_up():
    """A function that writes n made-up words; the same seed gives the same words."""

    def words(n: int, seed: int, size: int = 4000) -> list[str]:
        rng = random.Random(seed)
        vocabulary = ["".join(random.Random(i).choices("abcdefghijklmnoprstuvwz", k=3 + i % 6)) for i in range(size)]
        return rng.choices(vocabulary, k=n)

    return words
