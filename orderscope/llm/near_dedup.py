"""Near-duplicate documents: universal hash minima, bands, full verification.

1. Documents with the same set of word shingles form a class; the document
   with the smallest id stands for it.
2. A class has :data:`HASHES` minima of universal hashes over its set.  Groups
   of :data:`BAND_ROWS` of them are its bands.  Two sets with a similarity of
   0.8 share none of the 50 bands with a probability of 3 in 10 million.
3. In each bucket of classes with a common band, all are compared with the
   smallest.  The share of equal minima rules out what can't be similar
   enough; the rest is decided on the full sets.
4. Links are joined into components.  Only classes that share a bucket but are
   still apart can have links that step 3 has missed.  They are compared
   with each other, and the links found complete the components.

So a group of thousands of copies costs about one comparison for each of them,
and no pair that could matter is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.components import connect
from orderscope.llm.tables import by_bytes, read_table
from orderscope.llm.words import shingle_sets
from orderscope.operators.staging import stage

HASHES, BAND_ROWS = 300, 6
#: Standard deviations of the estimate that a pair may lie below the threshold.
DOUBT = 5
#: Classes of one bucket that are compared in one go.
GROUP_ROWS = 2048
#: Bytes of text that a Python worker turns into shingles at once.
TEXT_BYTES = 4_000_000

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)


def hash_minima(shingles: np.ndarray) -> bytes:
    """One byte of the minimum of each universal hash over the set."""
    codes, least = (shingles >> np.uint64(32)).astype(np.uint32), None
    for i in range(0, len(codes), 4096):
        part = (_FACTORS * codes[i : i + 4096] + _TERMS).min(1)
        least = part if least is None else np.minimum(least, part)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def describe_sets(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """id, n_shingles, digest of the set and minima; both null without words."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in by_bytes(batch, "text", TEXT_BYTES):
                sets = list(shingle_sets(rows.column("text"), size))
                digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                minima = [hash_minima(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()), pa.array(minima, pa.binary())],
                    ["id", "n_shingles", "digest", "minima"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(described, f"id {id_type}, n_shingles long, digest binary, minima binary")


def shared_buckets(classes: DataFrame) -> DataFrame:
    """(bucket, band, id, hub, members) for all buckets with more than one class; hub
    is the smallest id in it."""
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(HASHES // BAND_ROWS - 1)),
        lambda i: F.xxhash64(i, F.substring("minima", i * BAND_ROWS + 1, F.lit(BAND_ROWS))),
    )
    rows = classes.select("id", F.posexplode(bands).alias("band", "bucket"))
    # Counted apart, so that no task has to hold a bucket with many classes.
    counted = rows.groupBy("bucket").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("members"))
    return rows.join(counted.where("members > 1"), "bucket").select("bucket", "band", "id", "hub", "members")


def _estimate(equal_share: np.ndarray) -> np.ndarray:
    """Estimated similarity; unequal minima have the same byte once in 256."""
    return (equal_share - 1 / 256) / (1 - 1 / 256)


def _least_estimate(percent: int) -> float:
    s = percent / 100
    return s - DOUBT * (s * (1 - s) / HASHES) ** 0.5


def are_similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(other) - common)


def confirm(pairs: DataFrame, minima: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The (high, low) pairs whose full sets are similar enough, after their
    minima have ruled out most others."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES)
                for c in ("high_minima", "low_minima")
            )
            keep = _estimate((one == other).mean(1)) >= _least_estimate(percent)
            yield batch.select(["high", "low"]).filter(pa.array(keep))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in by_bytes(batch, "high_text", TEXT_BYTES // 2):
                hubs = rows.column("low_text").dictionary_encode()
                low_sets, places = list(shingle_sets(hubs.dictionary, size)), hubs.indices.to_pylist()
                highs = shingle_sets(rows.column("high_text"), size)
                keep = [are_similar(high, low_sets[place], percent) for high, place in zip(highs, places)]
                yield rows.select(["high", "low"]).filter(pa.array(keep, pa.bool_()))

    def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for end in ("low", "high"):
            pairs = pairs.join(table.select(F.col("id").alias(end), F.col(column).alias(f"{end}_{column}")), end)
        return pairs

    kind = pairs.schema["high"].dataType.simpleString()
    pairs = with_both(pairs, minima, "minima").mapInArrow(likely, f"high {kind}, low {kind}")
    return with_both(pairs, texts, "text").mapInArrow(similar, f"high {kind}, low {kind}")


def missed_links(
    buckets: DataFrame, stars: DataFrame, minima: DataFrame, texts: DataFrame, size: int, percent: int
) -> DataFrame:
    """(high, low) links between classes of one bucket that ``stars`` leave in
    different components; their hub has been compared with all of them.

    Members outside the hub's component are apart.  They are compared with all
    members, in groups of bounded size: blocks of those apart times blocks of
    all.  A pair with several common buckets is compared in the first one."""
    labels = stars.select(F.col("high").alias("id"), F.col("low").alias("component"))
    hub_labels = stars.select(F.col("high").alias("hub"), F.col("low").alias("hub_component"))
    placed = (
        buckets.where("members > 2 and id != hub")
        .join(labels, "id", "left")
        .join(hub_labels, "hub", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .withColumn("apart", F.col("component") != F.coalesce("hub_component", "hub"))
    )
    counts = placed.groupBy("bucket").agg(F.count_if("apart").alias("n_apart"), F.count(F.lit(1)).alias("n_all"))

    def blocks(count: str) -> Column:
        return F.ceil(F.col(count) / GROUP_ROWS).cast("int")

    def own_block(count: str) -> Column:
        return F.array(F.pmod(F.xxhash64("id"), blocks(count)).cast("int"))

    def every_block(count: str) -> Column:
        return F.sequence(F.lit(0), blocks(count) - 1)

    rows = placed.join(counts.where("n_apart > 0 and n_all > 1"), "bucket")
    sides = [
        (rows.where("apart"), True, own_block("n_apart"), every_block("n_all")),
        (rows, False, every_block("n_apart"), own_block("n_all")),
    ]
    dealt = None
    for side, first, block, other_block in sides:
        side = side.withColumn("block", F.explode(block)).withColumn("other_block", F.explode(other_block))
        side = side.select("bucket", "band", "block", "other_block", F.lit(first).alias("first"), "id", "component", "apart")
        dealt = side if dealt is None else dealt.unionByName(side)
    group = ["bucket", "block", "other_block"]
    dealt = (
        dealt.join(minima.select("id", "minima"), "id")
        .join(texts, "id")
        .repartition(*group)
        .sortWithinPartitions(*group, F.desc("first"))
    )
    kind = buckets.schema["id"].dataType.simpleString()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for rows in (part for batch in batches for part in by_bytes(batch, "text", TEXT_BYTES)):
            highs, lows = [], []
            columns = (rows.column(c).to_pylist() for c in ("band", "first", "id", "component", "apart", "minima"))
            keys = zip(*(rows.column(c).to_pylist() for c in group))
            for key, shingles, (band, first, id_, component, apart, own) in zip(
                keys, shingle_sets(rows.column("text"), size), zip(*columns)
            ):
                if current != key:
                    current, known, linked = key, [], set()
                    bands = np.zeros((16, HASHES // BAND_ROWS, BAND_ROWS), np.uint8)
                own = np.frombuffer(own, np.uint8).reshape(-1, BAND_ROWS)
                if first:
                    if len(known) == len(bands):
                        bands = np.concatenate([bands, np.zeros_like(bands)])
                    bands[len(known)] = own
                    known.append((id_, component, shingles))
                    continue
                equal = bands[: len(known)] == own
                likely = _estimate(equal.mean((1, 2))) >= _least_estimate(percent)
                likely &= equal.all(2).argmax(1) == band
                for i in np.flatnonzero(likely):
                    other, other_component, other_shingles = known[i]
                    joint = (component, other_component)
                    if component == other_component or joint in linked or (apart and other <= id_):
                        continue
                    if are_similar(shingles, other_shingles, percent):
                        linked.add(joint)
                        highs.append(max(id_, other))
                        lows.append(min(id_, other))
            type_ = rows.schema.field("id").type
            yield pa.RecordBatch.from_arrays([pa.array(highs, type_), pa.array(lows, type_)], ["high", "low"])

    return dealt.mapInArrow(compared, f"high {kind}, low {kind}")


def group_near_copies(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their sets of ``size``-word shingles have at least
    ``percent`` % of their union in common; component_id is the smallest id
    that links lead to.  Fewer words than ``size`` count as one shingle; null
    texts and texts without words are linked with nothing.  Rows with equal
    ids count as one document; a null id stays alone.  An empty table gives no
    rows.
    """
    described = stage(describe_sets(docs, size, id_col, text_col), "shingle-sets")
    classes = stage(
        described.where("digest is not null and id is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("minima").alias("minima")),
        "shingle-classes",
    )
    buckets = stage(shared_buckets(classes), "shingle-buckets")
    suspects = buckets.select(F.col("id").alias("suspect")).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = stage(texts.join(suspects, F.col("id") == F.col("suspect"), "left_semi"), "suspect-texts", compression="zstd")

    hubs = buckets.where("id != hub").select(F.col("id").alias("high"), F.col("hub").alias("low")).distinct()
    stars = connect(confirm(hubs, classes, texts, size, percent))
    missed = stage(missed_links(buckets, stars, classes, texts, size, percent), "missed-links")
    if not missed.isEmpty():
        stars = connect(stars.unionByName(missed))

    labels = classes.join(stars.withColumnRenamed("high", "id"), "id", "left").select(
        "digest", F.coalesce("low", "id").alias("component_id")
    )
    return described.join(labels, "digest", "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    )


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the document
    with the smallest id stays, and one without an id only if no other has one.

    A document is a row's id, a whole number, with its text.  So texts that share
    an id or have none are judged apart; rows that repeat both stay or go together.
    """
    # Sorts like the id; eight bytes of it and eight of the text.
    order = F.coalesce(F.col(f"doc.{id_col}").cast("long"), F.lit((1 << 63) - 1)).bitwiseXOR(F.lit(-(1 << 63)))
    parts = (F.lpad(F.hex(part), 16, "0") for part in (order, F.xxhash64(f"doc.{text_col}")))
    keyed = docs.select(F.struct("*").alias("doc")).withColumn("document", F.unhex(F.concat(*parts)))
    groups = group_near_copies(keyed.select("document", F.col(f"doc.{text_col}").alias("text")), size, percent, "document")
    dropped = groups.where("id != component_id").select(F.col("id").alias("document")).distinct()
    return keyed.join(dropped, "document", "left_anti").select("doc.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the component of near copies that it belongs to, by
    two-word shingles."""
    groups = group_near_copies(read_table(spark, folder, "documents"), size=2)
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
