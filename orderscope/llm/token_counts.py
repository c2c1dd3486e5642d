"""Token counts of whole texts, without keeping the tokens.

An Arrow function receives batches of texts, regroups their pieces into
encoder calls of about equal bytes and returns lengths only.  Texts longer
than :data:`LONGEST_PIECE` are encoded in pieces.  A piece ends before a
single space between two other characters: the vocabulary has no entry that
runs from a word into the next one (:func:`load_model` checks this), so no
merge crosses that place and the lengths add up to the length of the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.tables import read_table, tokenizer_file

#: Characters of a text that are encoded at once.
LONGEST_PIECE = 20_000
#: Characters in one call of the encoder.
CALL_CHARS = 500_000

_WORD_GAP = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


@lru_cache(maxsize=2)
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """The encoder of one vocabulary file, loaded once for each worker."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    entries = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    if any(re.search("[^▁]▁", entry) for entry in entries):
        raise ValueError(f"{path}: entries run across words, so texts can't be cut between words")
    return model


def cut_between_words(text: str, longest: int = LONGEST_PIECE) -> Iterator[str]:
    """Pieces of about ``longest`` characters; the space at each cut is left
    out, since the encoder puts one before every piece.  A stretch without a
    word gap stays whole."""
    start = 0
    while len(text) - start > longest:
        gap = _WORD_GAP.search(text, start + longest)
        if not gap:
            break
        yield text[start : gap.start()]
        start = gap.end()
    yield text[start:]


def text_lengths(texts: list[str], path: str) -> list[int]:
    """Tokens of each text."""
    model, counts = load_model(path), [0] * len(texts)
    owners: list[int] = []
    pieces: list[str] = []
    held = 0

    def encode() -> None:
        for owner, ids in zip(owners, model.encode(pieces, num_threads=1)):
            counts[owner] += len(ids)

    for i, text in enumerate(texts):
        for piece in cut_between_words(text):
            owners.append(i)
            pieces.append(piece)
            held += len(piece)
            if held >= CALL_CHARS:
                encode()
                owners, pieces, held = [], [], 0
    if pieces:
        encode()
    return counts


def count_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` for every row of ``docs``.

    A null text counts as empty: 0 bytes, 0 tokens.  Repeated rows are
    counted each; other columns are not read; an empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(text_lengths(texts, path), pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(lengths, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(
    spark: SparkSession, folder: str, limit: int = 4096, tokenizers: str | None = None
) -> DataFrame:
    """Tokens of every document and whether it exceeds a context of ``limit``."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
