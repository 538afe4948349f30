"""The corpus pipeline on a small made-up table."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from socialmart.llm.tokens import word_encoder
from tests.llm.test_documents import byte_tokenizer


@pytest.mark.parametrize("top", [50, 2**63 - 1])
def test_rows_with_shared_or_null_ids_are_documents_of_their_own(spark, tmp_path, monkeypatch, top):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30 + i)) for i in range(8)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[4]), (3, texts[5]), (None, texts[5]), (top, texts[6]), (top, texts[7]), (4, None)]
    spark.createDataFrame([(*r, "aa") for r in rows], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "an item of eight words that nobody ever copied"), (2, texts[1].split()[3])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    byte_tokenizer(tmp_path / "byte_bpe_50k.json")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = [(1, 0), (2, 1), (2, 2), (None, 3), (None, 4), (3, 5), (top, 6), (top, 7)]
    encoder = word_encoder(str(tmp_path / "byte_bpe_50k.json"))
    assert sorted((r.doc_id or 0, r.length) for r in got) == sorted((i or 0, len(encoder.encode(pa.array([texts[t]]))[0]) + 1) for i, t in expected)
    assert all(len(r.ids) == r.length and r.ids[-1] == 0 and zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32 for r in got)
