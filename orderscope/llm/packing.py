"""Packing token streams into fixed windows: concatenate and cut.

1. Each task encodes its documents, numbers their tokens from the task's
   first one, and the ids are written to the checkpoint folder.
2. Running sums over the tokens of each task (one row per task) turn these
   numbers into positions in one long stream of all documents.
3. Windows of a fixed size cut the stream.  A document that crosses a window
   boundary leaves one record on each side, so nothing is padded but the end
   of the last window.

No token moves between tasks: only the sums per task do.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.llm.tables import read_table, tokenizer_file
from orderscope.operators.staging import stage

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
ID_BYTES = 4


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tiktoken.Encoding:
    """A byte-level encoder from a file of ranks; the end-of-text string has
    the first free id, as in the same vocabulary's JSON file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def encode_ids(text: str, path: str, longest: int = 200_000) -> np.ndarray:
    """Token ids of a whole text.  A long text is encoded in pieces that begin
    at a single space between two other characters, where the split pattern
    always starts a new part."""
    encoder, parts, start = load_encoder(path), [], 0
    while len(text) - start > longest:
        cut = next(
            (
                i
                for i in range(start + longest, len(text) - 1)
                if text[i] == " " and not text[i - 1].isspace() and not text[i + 1].isspace()
            ),
            None,
        )
        if cut is None:
            break
        parts.append(encoder.encode(text[start:cut], allowed_special="all"))
        start = cut
    parts.append(encoder.encode(text[start:], allowed_special="all"))
    return np.concatenate([np.asarray(p, dtype="<u4") for p in parts])


def encode_documents(
    docs: DataFrame, path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's ids (little-endian unsigned 32-bit) with ``end_id``
    after them, and the number of tokens before it in its task."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids, starts, counts = [], [], []
                for text in rows.column(1).to_pylist():
                    tokens = np.concatenate([encode_ids(text or "", path), end])
                    ids.append(tokens.tobytes())
                    starts.append(before)
                    counts.append(len(tokens))
                    before += len(tokens)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array([task] * len(ids), pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["id", "task", "task_start", "doc_tokens", "ids"],
                )

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encoded, f"id {id_type}, task int, task_start long, doc_tokens long, ids binary"
    )


def cut_windows(start: Column, count: Column, ids: Column, window: int) -> Column:
    """The pieces of one document, as an array: one for each window it meets."""
    size = F.lit(window).cast("long")

    def piece(w: Column) -> Column:
        first = F.greatest(w * size, start)
        length = F.least((w + 1) * size, start + count) - first
        return F.struct(
            w.alias("sequence_id"),
            (first - w * size).alias("offset"),
            (first - start).alias("start"),
            length.alias("length"),
            F.substring(ids, ((first - start) * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")).alias("ids"),
        )

    first_window = F.floor(start / size).cast("long")
    last_window = F.floor((start + count - 1) / size).cast("long")
    return F.transform(F.sequence(first_window, last_window), piece)


def pack(
    docs: DataFrame,
    path: str,
    window: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents in sequences of ``window`` tokens.

    One row for each document and window it meets: ``id_col``, ``doc_tokens``
    (with the end id), ``sequence_id``, ``offset`` in the sequence, ``start``
    in the document, ``length`` and ``ids``.  A null or empty text is its end
    id alone.  Repeated rows are packed each.  An empty table gives no rows.
    """
    encoded = stage(encode_documents(docs, path, end_id, id_col, text_col), "token-ids", compression="zstd")
    totals = encoded.groupBy("task").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that encoded: bounded by the number of tasks.
    offsets = totals.select("task", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens_before"))
    pieces = encoded.join(F.broadcast(offsets), "task").select(
        "id",
        "doc_tokens",
        F.explode(
            cut_windows(F.col("tokens_before") + F.col("task_start"), F.col("doc_tokens"), F.col("ids"), window)
        ).alias("piece"),
    )
    return pieces.select(F.col("id").alias(id_col), "doc_tokens", "piece.*")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every token of the corpus lies in sequences of 1,024 tokens, with
    a checksum of each piece's ids."""
    pieces = pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
