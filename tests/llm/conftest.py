"""Shared tokenizer and sample corpus fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from shelfworks.llm.queries import TOKENIZER_FILE, load_default_codec
from tests.llm.texts import read_sample_rows


@pytest.fixture(scope="session")
def codec():
    return load_default_codec()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE))


@pytest.fixture(scope="session")
def sample_documents():
    return {row["doc_id"]: row for row in read_sample_rows("documents")}


@pytest.fixture(scope="session")
def sample_labels():
    return {row["doc_id"]: row for row in read_sample_rows("labels")}
