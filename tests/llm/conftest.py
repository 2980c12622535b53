"""Fixtures for the corpus operator tests."""

import os

import pyarrow.parquet as pq
import pytest

from tests.llm.builders import repetitive_corpus
from timbrel.llm.chunks import tokenizer_file


@pytest.fixture(scope="session")
def corpus() -> dict:
    return repetitive_corpus()


@pytest.fixture(scope="session")
def tokenizer_path():
    """Return a function that resolves the file path of a public tokenizer."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers.")
    return tokenizer_file


@pytest.fixture(scope="module")
def sample(data_dir):
    """Return a function that reads two columns of a sample table as (key, value) pairs."""

    def read_pairs(table: str, key: str, value: str) -> list[tuple]:
        rows = pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[key, value]
        ).to_pylist()
        return [(row[key], row[value]) for row in rows]

    return read_pairs
