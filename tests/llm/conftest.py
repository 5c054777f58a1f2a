"""Fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_corpus_dir() -> str:
    """Sample corpus with 200 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Sample corpus with 1,000 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
