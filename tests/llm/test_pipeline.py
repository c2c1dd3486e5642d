"""The whole chain from documents to packed sequences."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from orderscope.llm.tables import read_table


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_chain_of_stages(spark, odd_dir, tmp_path, rows):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = odd_dir
    if rows == "none":
        folder = str(tmp_path)
        for name in ("documents", "labels"):
            read_table(spark, odd_dir, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert (packed.count() > 0) == (rows == "odd")
