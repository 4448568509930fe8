import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from choicespark.llm import scratch
from choicespark.llm.jobs import TOKENIZER
from choicespark.workspace import scratch_table
from tests.llm.corpora import uses_python_workers


@pytest.fixture(scope="session")
def sample_docs(larger_sample_dir):
    return pq.read_table(f"{larger_sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER)))


@pytest.fixture
def only_built_ins(monkeypatch):
    """Fail if any materialised intermediate step runs Python on the executors."""

    def checked_scratch_table(df):
        assert not uses_python_workers(df)
        return scratch_table(df)

    monkeypatch.setattr(scratch, "scratch_table", checked_scratch_table)
