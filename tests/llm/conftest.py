"""Fixtures for the provided corpus and tokenizer."""

import os

import pytest
from tokenizers import Tokenizer

from vouchercast.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small inputs still span many shuffle partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
