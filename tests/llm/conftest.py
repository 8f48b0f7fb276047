"""Shared tokenizer and corpus fixtures for the LLM tests."""

import os

import pytest
import tokenizers

from celldrift.llm.queries import BYTE_BPE
from celldrift.llm.tokenizer import load_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def byte_bpe():
    return load_tokenizer(BYTE_BPE)


@pytest.fixture(scope="session")
def library_bpe():
    """The same vocabulary loaded with ``tokenizers``, used as the reference for token IDs."""
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)
    )


@pytest.fixture(scope="session")
def true_ids(library_bpe):
    return lambda text: library_bpe.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])
