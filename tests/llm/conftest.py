"""Fixture for the sample corpus directory."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(samples) -> str:
    return str(samples / "sf0.01")
