"""A class-based language model over the whole corpus.

Words are assigned to classes by exchange clustering; a word's probability is
that of its class after the class before it, times that of the word in its
class.  All counts are over all training documents:

1. Each task cuts its documents into blocks and writes, for each block, its
   different words with their counts and its tokens as places in that list.
2. The counts of a word are summed over the blocks and handed back to them, so
   every block knows the corpus count of each of its words.
3. Words seen :data:`LEAST_COUNT` times are items of their own; rarer and
   unknown words share an item with the others of the same ending.
4. The :data:`SEEDS` most frequent items are clustered first.  How often each
   follows each in the corpus is summed up, and one task moves them between
   classes, one after another, as long as that makes the corpus more likely.
5. Every other item goes to the class that makes its contexts most likely: the
   blocks count the classes before and after it, these counts meet in one place,
   and its blocks are told.
6. Classes after classes are counted over all blocks, and texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.llm.tables import by_bytes, read_table
from orderscope.llm.words import split_words
from orderscope.operators.staging import stage

#: Bytes of text in a block.
BLOCK_BYTES = 8_000_000
#: Added to the count of every word, and of one unknown word.
ADDED = 0.1
#: How often a word must occur to be an item of its own.
LEAST_COUNT = 5
#: The item of unknown words with an unknown ending.
UNKNOWN = -(1 << 62)
#: Classes, the last of which is for items that have no class yet.
CLASSES = 65
WAITING = CLASSES - 1
#: Items that are clustered among themselves, and rounds of that at most.
SEEDS, ROUNDS = 1024, 12
#: Every document with this remainder of crc32(id) mod :data:`FOLDS` is held out.
FOLDS, HELD_OUT = 10, 0
#: The token after each text; no word holds white space.
END = "\n"


def pack_tokens(tokens: np.ndarray) -> bytes:
    return zstandard.compress(tokens.astype("<i4").tobytes(), 1)


def unpack_tokens(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), "<i4")


def held_out(id_: Column) -> Column:
    return F.crc32(id_.cast("string").cast("binary")) % FOLDS == HELD_OUT


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents: ids, held, lengths (with the end token), tokens (as
    places in words), words and their counts in the training documents.  The
    numbers of blocks leave room for one number for each of their words."""
    id_type = docs.schema["id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 40
        for rows in (part for batch in batches for part in by_bytes(batch, "text", BLOCK_BYTES)):
            words, ends = split_words(rows.column("text"))
            held = np.asarray(rows.column("held"))
            lengths = np.diff(ends, prepend=0) + 1
            tokens = np.insert(np.asarray(words.indices, dtype=np.int32), ends, len(words.dictionary))
            trained = np.repeat(~held, lengths)
            counts = np.bincount(tokens[trained], minlength=len(words.dictionary) + 1)
            columns = {
                "block": pa.array([block], pa.int64()),
                "ids": pa.array([rows.column("id").to_pylist()], pa.list_(rows.schema.field("id").type)),
                "held": pa.array([held.tolist()], pa.list_(pa.bool_())),
                "lengths": pa.array([lengths], pa.list_(pa.int32())),
                "tokens": pa.array([pack_tokens(tokens)], pa.binary()),
                "words": pa.array([[*words.dictionary.to_pylist(), END]], pa.list_(pa.string())),
                "counts": pa.array([counts], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
            block += len(words.dictionary) + 1

    return docs.mapInArrow(
        encoded,
        f"block long, ids array<{id_type}>, held array<boolean>, lengths array<int>, tokens binary, words array<string>, counts array<long>",
    )


def count_words(blocks: DataFrame) -> DataFrame:
    """(block, place, count, first, item) of every word of every block: its count
    in the whole corpus, whether this is the first row of the word, and its item.
    The item of an ending is a negative number made of its two letters."""
    rows = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
    same = Window.partitionBy("word")
    number = F.col("block") + F.col("place")
    counted = rows.select("block", "place", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n")).select(
        "block", "place", "word", F.sum("n").over(same).alias("count"), F.min(number).over(same).alias("number")
    )
    last, other = F.ascii(F.substring("word", -1, 1)), F.when(F.length("word") > 1, F.ascii(F.substring("word", -2, 1))).otherwise(0)
    ending = -(F.shiftleft(other.cast("long"), 21) + last)
    return counted.select(
        "block",
        "place",
        "count",
        (F.col("number") == number).alias("first"),
        F.when(F.col("count") >= LEAST_COUNT, F.col("number")).otherwise(ending).alias("item"),
    )


def weigh_words(counted: DataFrame) -> DataFrame:
    """(block, place, count, item, weight) of every word of every block: log10 of
    its count, or of its share of the count of its ending."""
    endings = counted.where("first and count > 0 and item < 0").groupBy("item").agg(
        F.sum("count").alias("total"), F.count(F.lit(1)).alias("different")
    )
    total, different = F.coalesce("total", F.lit(0)), F.coalesce("different", F.lit(0))
    shared = F.log10(total + ADDED) - F.log10(total + ADDED * (different + 1))
    alone = F.col("item") >= 0
    return counted.join(stage(endings, "word-endings"), "item", "left").select(
        "block",
        "place",
        "count",
        F.when(alone | F.col("total").isNotNull(), F.col("item")).otherwise(UNKNOWN).alias("item"),
        (F.log10(F.col("count") + ADDED) + F.when(alone, 0.0).otherwise(shared)).alias("weight"),
    )


def place_items(blocks: DataFrame, weighed: DataFrame, tokens: int, different: int) -> DataFrame:
    """Blocks with their items and their tokens as places in these, and for each
    document the known tokens, the base score, and the weight of its words."""
    id_list = blocks.schema["ids"].dataType.simpleString()

    def placed(block: pa.Table, words: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(words["place"]))
        count, item, weight = (np.asarray(words[c])[order] for c in ("count", "item", "weight"))
        items, place = np.unique(item, return_inverse=True)
        base = np.log10((count + ADDED) / (tokens + ADDED * (different + 1)))
        sequence = unpack_tokens(block["tokens"][0].as_py())
        lengths = np.asarray(block["lengths"].combine_chunks().flatten())
        starts = np.cumsum(lengths) - lengths

        def per_document(values: np.ndarray, kind: pa.DataType) -> pa.Array:
            return pa.array([np.add.reduceat(values[sequence], starts)], pa.list_(kind))

        columns = {
            "block": block["block"].combine_chunks(),
            "ids": block["ids"].combine_chunks(),
            "held": block["held"].combine_chunks(),
            "lengths": block["lengths"].combine_chunks(),
            "tokens": pa.array([pack_tokens(place[sequence])], pa.binary()),
            "items": pa.array([items], pa.list_(pa.int64())),
            "known": per_document((count > 0).astype(np.int64), pa.int64()),
            "base": per_document(base, pa.float64()),
            "weight": per_document(weight, pa.float64()),
        }
        return pa.table(columns)

    schema = (
        f"block long, ids {id_list}, held array<boolean>, lengths array<int>, tokens binary, items array<long>, "
        "known array<long>, base array<double>, weight array<double>"
    )
    texts = blocks.select("block", "ids", "held", "lengths", "tokens").groupBy("block")
    return texts.cogroup(weighed.groupBy("block")).applyInArrow(placed, schema)


def find_seeds(counted: DataFrame) -> np.ndarray:
    """The most frequent items, at most :data:`SEEDS`, in order of their numbers."""
    rows = counted.where("first and item >= 0").orderBy(F.desc("count"), "item").limit(SEEDS).select("item").collect()
    return np.sort(np.array([r["item"] for r in rows], np.int64))


def seed_places(items: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The place in ``seeds`` of each item, or their number for any other item."""
    places = np.searchsorted(seeds, items)
    places[places == len(seeds)] = 0
    return np.where(seeds[places] == items, places, len(seeds)) if len(seeds) else places


def trained_pairs(lengths: pa.Array, held: pa.Array, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token of the training documents and the one before it; a text follows
    the end of another."""
    trained = np.repeat(~np.asarray(held), np.asarray(lengths))
    return np.roll(sequence, 1)[trained], sequence[trained]


def count_seed_pairs(placed: DataFrame, seeds: np.ndarray) -> DataFrame:
    """(seed, after): how often each seed, or any other item, follows a seed."""
    width = len(seeds) + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width**2, np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            sequence = seed_places(np.array(row["items"], np.int64), seeds)[unpack_tokens(row["tokens"])]
            before, after = trained_pairs(row["lengths"], row["held"], sequence)
            total += np.bincount(before * width + after, minlength=width**2)
        rows = pa.array([pack_tokens(line) for line in total.reshape(width, width)], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), rows], ["seed", "after"])

    def added(rows: pa.Table) -> pa.Table:
        total = sum(unpack_tokens(part).astype(np.int64) for part in rows["after"].to_pylist())
        return pa.table({"seed": rows["seed"].slice(0, 1), "after": pa.array([total.tobytes()], pa.binary())})

    partial = placed.select("items", "tokens", "lengths", "held").mapInArrow(counted, "seed long, after binary")
    return partial.groupBy("seed").applyInArrow(added, "seed long, after binary")


def _weigh(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange(pairs: np.ndarray, classes: int, rounds: int) -> np.ndarray:
    """The class of each item, of which ``pairs`` has how often it is followed by
    each.  The last row and column are for other items, which stay in a class of
    their own.  Each item in turn moves to the class that makes the pairs most
    likely, until none moves."""
    size = len(pairs) - 1
    own = np.append(np.argsort(np.argsort(-pairs.sum(0)[:size], kind="stable")) % classes, classes)
    member = np.zeros((size + 1, classes + 1), np.int64)
    member[np.arange(size + 1), own] = 1
    table, each = member.T @ pairs @ member, np.arange(classes)
    for _ in range(rounds):
        moved = False
        for item in range(size):
            old, itself = own[item], pairs[item, item]
            member[item, old] = 0
            after, before = pairs[item] @ member, pairs[:, item] @ member
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            rows, columns = table[:classes] + after, table[:, :classes] + before[:, None]
            rows[each, each] += before[:classes] + itself
            columns[each, each] = 0
            gain = (_weigh(rows) - _weigh(table[:classes])).sum(1) + _weigh(columns).sum(0)
            gain -= _weigh(table[:, :classes]).sum(0) - _weigh(table[each, each])
            for side, added in ((table.sum(1), after.sum() + itself), (table.sum(0), before.sum() + itself)):
                gain -= _weigh(side[:classes] + added) - _weigh(side[:classes])
            best = int(gain.argmax())
            new = best if gain[best] > gain[old] + 1e-6 else old
            moved |= new != old
            own[item], member[item, new] = new, 1
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
        if not moved:
            break
    return own[:size]


def cluster_seeds(placed: DataFrame, seeds: np.ndarray) -> np.ndarray:
    """The class of each seed."""

    def clustered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row["seed"], row["after"]) for batch in batches for row in batch.to_pylist())
        if rows:
            pairs = np.frombuffer(b"".join(after for _, after in rows), np.int64).reshape(len(rows), -1)
            yield pa.RecordBatch.from_arrays([pa.array([exchange(pairs, WAITING, ROUNDS).tolist()], pa.list_(pa.int64()))], ["classes"])

    # At most SEEDS + 1 rows of as many numbers.
    found = count_seed_pairs(placed, seeds).coalesce(1).mapInArrow(clustered, "classes array<long>").first()
    return np.array(found.classes if found else [], np.int64)


def count_contexts(placed: DataFrame, seeds: np.ndarray, seed_classes: np.ndarray) -> DataFrame:
    """(block, place, item, contexts) for each item of each block that is no seed: how
    often each class comes before it (0 to CLASSES - 1) and after it (from CLASSES
    on) in the training documents, as counts times 2 * CLASSES plus that number."""
    width, known = 2 * CLASSES, np.append(seed_classes, WAITING)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            items = np.array(row["items"], np.int64)
            classes = known[seed_places(items, seeds)]
            before, after = trained_pairs(row["lengths"], row["held"], unpack_tokens(row["tokens"]).astype(np.int64))
            keys = []
            for item, other, side in ((after, before, 0), (before, after, CLASSES)):
                of_rest = classes[item] == WAITING
                keys.append(item[of_rest] * width + side + classes[other[of_rest]])
            there, counts = np.unique(np.concatenate(keys), return_counts=True)
            rest = np.flatnonzero(classes == WAITING)
            ends = np.searchsorted(there, (rest + 1) * width) * 8
            contexts = pa.Array.from_buffers(
                pa.binary(), len(rest), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(counts * width + there % width)]
            )
            block = pa.array(np.full(len(rest), row["block"]))
            yield pa.RecordBatch.from_arrays([block, pa.array(rest), pa.array(items[rest]), contexts], ["block", "place", "item", "contexts"])

    rows = placed.select("block", "items", "tokens", "lengths", "held")
    return rows.mapInArrow(counted, "block long, place long, item long, contexts binary")


def class_parameters(moves: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each class after each class, and log10 of the count
    of each class, which has ``sizes`` items."""
    smooth = moves + ADDED
    return np.log10(smooth / smooth.sum(1, keepdims=True)), np.log10(moves.sum(0) + ADDED * np.maximum(sizes, 1))


def as_classes(placed: DataFrame, seeds: np.ndarray, known: np.ndarray) -> DataFrame:
    """Blocks with the classes of their tokens, as far as seeds have them."""

    def classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            classes = known[seed_places(np.array(row["items"], np.int64), seeds)]
            columns = [pa.array([pack_tokens(classes[unpack_tokens(row["tokens"])])], pa.binary()), pa.array([row["lengths"]], pa.list_(pa.int32())), pa.array([row["held"]])]
            yield pa.RecordBatch.from_arrays(columns, ["tokens", "lengths", "held"])

    return placed.select("items", "tokens", "lengths", "held").mapInArrow(classed, "tokens binary, lengths array<int>, held array<boolean>")


def choose_classes(contexts: DataFrame, moves: np.ndarray) -> DataFrame:
    """Give every item the class that makes its contexts most likely: (block, entry,
    first), where an entry is the item's place in the block times :data:`CLASSES`,
    plus its class, and ``first`` is set on one row of each item."""
    width = 2 * CLASSES
    likely, totals = class_parameters(moves, np.zeros(CLASSES))[0], np.log10(moves.sum(0) + 1)

    def choose(rows: pa.Table) -> pa.RecordBatch:
        items = np.asarray(rows["item"])
        first = np.concatenate([[True], items[1:] != items[:-1]])
        index = np.cumsum(first) - 1
        found = rows["contexts"].to_pylist()
        entries = np.frombuffer(b"".join(found), np.int64)
        owner = np.repeat(index, np.fromiter(map(len, found), np.int64, len(found)) // 8)
        size = index[-1] + 1
        counts = np.bincount(owner * width + entries % width, entries // width, size * width).reshape(size, width)
        before, after = counts[:, :CLASSES], counts[:, CLASSES:]
        gain = before @ likely + after @ likely.T - before.sum(1)[:, None] * totals
        entry = np.asarray(rows["place"]) * CLASSES + gain[:, :WAITING].argmax(1)[index]
        return pa.RecordBatch.from_arrays([rows["block"].combine_chunks(), pa.array(entry), pa.array(first)], ["block", "entry", "first"])

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # rows of the last item, which may go on in the next batch
        for batch in (b for b in batches if b.num_rows):
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            items = np.asarray(rows["item"])
            whole = int(np.searchsorted(items, items[-1]))
            if whole:
                yield choose(rows.slice(0, whole))
            waiting = rows.slice(whole)
        if waiting is not None:
            yield choose(waiting)

    return contexts.repartition("item").sortWithinPartitions("item").mapInArrow(chosen, "block long, entry long, first boolean")


def place_classes(placed: DataFrame, classes: DataFrame, seeds: np.ndarray, seed_classes: np.ndarray) -> DataFrame:
    """Blocks with the classes of their tokens in place of the items."""
    known = np.append(seed_classes, WAITING)

    def classed(block: pa.Table, entries: pa.Table) -> pa.Table:
        of_items = known[seed_places(np.asarray(block["items"].combine_chunks().flatten()), seeds)]
        entry = np.asarray(entries["entry"])
        of_items[entry // CLASSES] = entry % CLASSES
        sequence = of_items[unpack_tokens(block["tokens"][0].as_py())]
        return block.drop_columns("items").set_column(1, "tokens", pa.array([pack_tokens(sequence)], pa.binary()))

    columns = ["block", "tokens", "ids", "held", "lengths", "known", "base", "weight"]
    schema = placed.select(*columns).schema
    blocks = placed.select(*columns, "items").groupBy("block")
    return blocks.cogroup(classes.select("block", "entry").groupBy("block")).applyInArrow(classed, schema)


def count_moves(sequences: DataFrame) -> np.ndarray:
    """How often each class comes after each class in the training documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**2, np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            before, after = trained_pairs(row["lengths"], row["held"], unpack_tokens(row["tokens"]))
            total += np.bincount(before * CLASSES + after, minlength=CLASSES**2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES**2)), pa.array(total)], ["pair", "n"])

    table = np.zeros(CLASSES**2, np.int64)
    for row in sequences.select("tokens", "lengths", "held").mapInArrow(counted, "pair long, n long").groupBy("pair").sum("n").collect():
        table[row[0]] = row[1]
    return table.reshape(CLASSES, CLASSES)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, held_out, n_tokens, n_known, train_tokens, base_score and
    score for every row of ``docs``.

    Both scores are log10 probabilities of the whole text and its end: of
    single words, and by the class model.  A null or empty text is its end
    alone.  Repeated rows count each; a null id is in no held-out part.  An
    empty table gives no rows."""
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out(F.col(id_col)), F.lit(False)).alias("held")
    )
    blocks = stage(encode_blocks(rows), "text-blocks", compression="zstd")
    counted = stage(count_words(blocks), "word-counts", compression="zstd")
    seen = counted.where("first and count > 0").agg(F.sum("count"), F.count(F.lit(1))).first()
    tokens, different = seen[0] or 0, seen[1]
    placed = stage(place_items(blocks, weigh_words(counted), tokens, different), "item-blocks", compression="zstd")

    seeds = find_seeds(counted)
    seed_classes = cluster_seeds(placed, seeds)
    known = np.append(seed_classes, WAITING)
    seed_moves = count_moves(as_classes(placed, seeds, known))
    classes = stage(choose_classes(count_contexts(placed, seeds, seed_classes), seed_moves), "item-classes", compression="zstd")
    sizes = np.bincount(seed_classes, minlength=CLASSES)
    for row in classes.where("first").groupBy((F.col("entry") % CLASSES).alias("class")).count().collect():
        sizes[row["class"]] += row["count"]
    sequences = stage(place_classes(placed, classes, seeds, seed_classes), "class-blocks", compression="zstd")
    moves, totals = class_parameters(count_moves(sequences), sizes)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            after = unpack_tokens(block["tokens"][0].as_py())
            ids, held, lengths, known, base, weight = (block[c].flatten() for c in ("ids", "held", "lengths", "known", "base", "weight"))
            by_class = moves[np.roll(after, 1), after] - totals[after]
            starts = np.cumsum(lengths) - np.asarray(lengths)
            score = np.asarray(weight) + np.add.reduceat(by_class, starts)
            yield pa.RecordBatch.from_arrays(
                [ids, held, lengths.cast(pa.int64()), known, base, pa.array(score)],
                ["id", "held_out", "n_tokens", "n_known", "base_score", "score"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    scores = sequences.mapInArrow(
        scored, f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scores.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under the language model."""
    return score_texts(read_table(spark, folder, "documents"))
