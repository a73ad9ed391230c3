from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import CONFLICTING_COLUMNS


@pytest.fixture(scope="session")
def corpus(spark):
    """``corpus([(doc_id, text), ...])`` builds a documents DataFrame, with extra columns to expose name collisions."""

    def build_corpus(rows, id_column="doc_id"):
        ids, texts = zip(*rows) if rows else ((), ())
        table = pa.table(
            {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
        return spark.createDataFrame(table).withColumns(
            {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        )

    return build_corpus


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files.")
    return os.environ["TOKENIZER_DIR"]
