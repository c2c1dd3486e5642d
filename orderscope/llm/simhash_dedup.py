"""Near-duplicate documents by SimHash fingerprints.

1. A fingerprint has 64 bits.  A bit is set if more than half of the hashes of
   a text's word shingles have it set.  Similar texts differ in few bits.
2. A fingerprint is cut into segments of two bits, and the bits set in each
   segment are counted.  The sum of the differences between two such lists of
   counts (their Manhattan distance) is at most the number of differing bits.
3. Each half of a list of counts is a point on a grid.  Two fingerprints that
   differ in at most four bits are at most two steps apart in the first half,
   or at most one step in the second.  Each point is dealt to its own cell and
   to those one step away, so all such pairs meet in a cell.
4. In each cell the bits themselves decide.  Only as many links are handed on as
   hold the linked fingerprints together, and links are joined into components.

Equal fingerprints are one point, however many documents have them.  Cells with
very many points are cut into blocks, and each pair of blocks is a task's work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.components import connect
from orderscope.llm.tables import by_bytes, read_table
from orderscope.llm.words import split_words
from orderscope.operators.staging import stage

#: Seed of the shingle hashes.
SEED = 42
#: Differing bits that the grid finds at most.
MOST_BITS = 4
#: Segments in each half of a fingerprint, of two bits each: 0, 1 or 2 of them set.
SEGMENTS = 16
#: Points of a cell that are compared in one go.
BLOCK_POINTS = 4096
#: Points of a cell from which the search for links goes point by point.
FEW_POINTS = 16
#: Bytes of text that a Python worker turns into shingles at once.
TEXT_BYTES = 4_000_000
#: Shingle hashes whose bits are counted at once.
HASH_ROWS = 1 << 16


def shingle_hashes(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The hash of every run of ``size`` words of each text, repeats included.  A
    text with fewer words has its whole sequence as the only one."""
    coded, ends = split_words(texts)
    words = coded.dictionary_decode()
    count = max(0, len(words) - size + 1)
    hashes = np.zeros(0, np.uint64)
    if count:
        runs = pc.binary_join_element_wise(*(words.slice(i, count) for i in range(size)), " ")
        runs = runs.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, count)
    start = 0
    for end in ends.tolist():
        if end - start >= size or end == start:
            yield hashes[start : max(start, end - size + 1)]
        else:
            whole = " ".join(words.slice(start, end - start).to_pylist())
            yield np.array([xxhash.xxh64_intdigest(whole, SEED)], np.uint64)
        start = end


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that more than half of the hashes have set."""
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASH_ROWS):
        part = hashes[i : i + HASH_ROWS].astype("<u8")
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprint_texts(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in by_bytes(batch, "text", TEXT_BYTES)):
            prints = pa.array(map(majority_bits, shingle_hashes(rows.column("text"), size)), pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("id"), prints], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(described, f"id {id_type}, fingerprint long")


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """How many bits are set in each two-bit segment."""
    bits = np.unpackbits(prints.astype("<i8").view(np.uint8), bitorder="little").reshape(len(prints), -1, 2)
    return bits.sum(2, dtype=np.int64)


def grid_cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells that fingerprints are dealt to, and the place of the fingerprint
    in ``prints`` for each of them."""
    steps = 3 ** np.arange(SEGMENTS)
    cells, places = [], []
    for half in (0, 1):
        counts = segment_counts(prints)[:, half * SEGMENTS : (half + 1) * SEGMENTS]
        own = counts @ steps
        near = np.column_stack([own, own[:, None] + steps, own[:, None] - steps])
        there = np.column_stack([np.ones(len(prints), bool), counts < 2, counts > 0])
        if half:
            # Of two points one step apart, one has an odd sum; its steps suffice.
            there[:, 1:] &= (counts.sum(1) % 2 == 1)[:, None]
        place, step = np.nonzero(there)
        cells.append(near[place, step] * 2 + half)
        places.append(place)
    return np.concatenate(cells), np.concatenate(places)


def deal_to_cells(prints: DataFrame) -> DataFrame:
    """(cell, fingerprint) for all cells of all fingerprints."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.asarray(batch.column("fingerprint"))
            cells, places = grid_cells(points)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(points[places])], ["cell", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(dealt, "cell long, fingerprint long")


def hold_together(points: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links between points that differ in at most ``most`` bits, as few as hold
    the same points together as all such links do."""
    left = np.unique(points)
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            point = waiting.pop()
            near = np.bitwise_count((left ^ point).view(np.uint64)) <= most
            if near.any():
                found, left = left[near], left[~near]
                waiting.extend(found)
                yield point, found


def groups_with_links(groups: np.ndarray, points: np.ndarray, most: int) -> np.ndarray:
    """Where those groups start in sorted ``groups`` that are large or have links,
    as pairs of start and end."""
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    ends = np.append(starts[1:], len(groups))
    worth = ends - starts > FEW_POINTS
    owner = np.repeat(np.arange(len(starts)), ends - starts)
    small = np.flatnonzero(~worth[owner])
    for apart in range(1, FEW_POINTS):
        one, other = small[:-apart], small[apart:]
        one, other = (side[owner[one] == owner[other]] for side in (one, other))
        if not len(one):
            break
        near = np.bitwise_count((points[one] ^ points[other]).view(np.uint64)) <= most
        worth[owner[one[near]]] = True
    return np.column_stack([starts, ends])[worth]


def link_fingerprints(prints: DataFrame, most: int) -> DataFrame:
    """(high, low) links that join all of the different fingerprints in ``prints``
    that differ in at most ``most`` bits."""
    dealt = deal_to_cells(prints)
    crowded = stage(dealt.groupBy("cell").count().where(F.col("count") > BLOCK_POINTS), "crowded-cells")
    blocks = F.ceil(F.col("count") / BLOCK_POINTS)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda i: F.xxhash64("cell", F.least(own, i), F.greatest(own, i)))
    groups = dealt.join(crowded, "cell", "left").select(
        F.explode(F.when(F.col("count").isNull(), F.array("cell")).otherwise(pairs)).alias("group"), "fingerprint"
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_rows, point_rows = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def search(groups: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
            ends: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
            for start, end in groups_with_links(groups, points, most) if len(groups) else ():
                for point, found in hold_together(points[start:end], most):
                    ends[0].append(np.maximum(found, point))
                    ends[1].append(np.minimum(found, point))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in ends], ["high", "low"])

        for batch in batches:
            group_rows = np.concatenate([group_rows, np.asarray(batch.column("group"))])
            point_rows = np.concatenate([point_rows, np.asarray(batch.column("fingerprint"))])
            whole = int(np.searchsorted(group_rows, group_rows[-1])) if len(group_rows) else 0
            yield search(group_rows[:whole], point_rows[:whole])
            group_rows, point_rows = group_rows[whole:], point_rows[whole:]
        yield search(group_rows, point_rows)

    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(linked, "high long, low long")


def group_by_fingerprint(
    docs: DataFrame, size: int = 5, most: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints, over shingles of ``size`` words,
    differ in at most ``most`` bits (up to :data:`MOST_BITS`); component_id is the
    smallest id that links lead to.  Texts that are null or have no words have
    the fingerprint 0 and are linked like others.  Repeated rows count each.  A
    null id links nothing and has no component.  An empty table gives no rows.
    """
    if not 0 <= most <= MOST_BITS:
        raise ValueError(f"fingerprints can be linked at 0 to {MOST_BITS} differing bits, not {most}")
    described = stage(fingerprint_texts(docs, size, id_col, text_col), "fingerprints")
    classes = described.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("least"))
    classes = stage(classes, "fingerprint-classes")
    stars = connect(link_fingerprints(classes, most))
    rooted = classes.join(stars.withColumnRenamed("high", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("low", "fingerprint")
    )
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = rooted.select("fingerprint", "root").join(components, "root").select("fingerprint", "component_id")
    return described.join(labels, "fingerprint", "left").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document over four-word shingles, and the component
    of documents whose fingerprints are linked at four differing bits or fewer."""
    groups = group_by_fingerprint(read_table(spark, folder, "documents"), size=4, most=4)
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
