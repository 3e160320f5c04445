"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tapledger.llm.tokens import default_tokenizer_file
from tapledger.session import session_conf


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="session")
def sample_table(sample_dir):
    """Return a function that reads columns of a sample table as a list of tuples."""

    def read_columns(name: str, *columns: str) -> list[tuple]:
        table = pq.read_table(
            os.path.join(sample_dir, f"{name}.parquet"), columns=list(columns)
        )
        return [tuple(row.values()) for row in table.to_pylist()]

    return read_columns


@pytest.fixture
def many_partitions(spark, small_tasks):
    """Spread small shuffles over several partitions and disable automatic broadcast joins."""
    overrides = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(spark, overrides):
        yield
