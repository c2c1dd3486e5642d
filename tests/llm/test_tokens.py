"""Token counts and packing against the tokenizers' own output."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderscope.llm import packing, token_counts
from orderscope.llm.tables import read_table, tokenizer_file
from tests.llm.conftest import ODD_TEXTS


def test_counts_equal_whole_encoding(odd_docs):
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(odd_docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(ODD_TEXTS)}


def test_cut_texts_count_alike(spark, sf0001):
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in read_table(spark, sf0001, "documents").collect():
        pieces = list(token_counts.cut_between_words(row.text, 50))
        assert sum(map(len, model.encode(pieces))) == len(model.encode(row.text))


@pytest.fixture(scope="module")
def reference_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_library(spark, sf0001, reference_ids):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    letters = [f"a{chr(c)}b 1{chr(c)} {chr(c)}." for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    texts = [r.text for r in read_table(spark, sf0001, "documents").collect()] + letters
    for text in texts + [t or "" for t in ODD_TEXTS]:
        assert packing.encode_ids(text, path, longest=100).tolist() == reference_ids(text)


def test_packing_round_trip(odd_docs, reference_ids):
    window = 64
    pieces = packing.pack(odd_docs.repartition(3), tokenizer_file("byte_bpe_50k.tiktoken"), window).collect()
    documents, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        documents[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(ODD_TEXTS):
        assert sum((ids for _, ids in sorted(documents[i].items())), []) == reference_ids(text) + [0]
    assert sorted(sequences) == list(range(len(sequences)))
    for number, spans in sequences.items():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at == window or number == len(sequences) - 1


def test_checksum_of_pieces(spark):
    row = spark.createDataFrame([(bytes([1, 0, 0, 0]),)], "ids binary").select(F.crc32("ids")).first()
    assert row[0] == zlib.crc32(np.array([1], "<u4").tobytes())


def test_empty_tables(no_docs):
    assert token_counts.count_tokens(no_docs, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert packing.pack(no_docs, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
