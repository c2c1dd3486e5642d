"""Spelling variants: words of a corpus that differ by one letter.

1. Words are counted over all texts; each task sums up its own words first.
2. Letters belong to groups.  A word's counts of letters of each group, one group
   after another, are its path in a trie.  One edit changes these counts by at
   most one letter too many and one too few.
3. The first groups cut the trie into cells.  A word is dealt to its own cell and
   to the later cells that one edit leads to, so two near words meet once.
4. In each cell all its words go down the trie together, depth first.  Each has a
   budget of one surplus and one missing letter and leaves where that is spent.
   At the leaves, letters are compared.
5. A word's form is its near word that is much more frequent, if there is one.
   Following forms leads to its root.

Cells with very many words are cut into blocks, and each pair of blocks is a
task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.tables import by_bytes
from orderscope.operators.staging import stage

#: What parts words: anything but letters of the first 256 characters, and × and ÷.
BETWEEN_WORDS = r"[^A-Za-z\x{C0}-\x{FF}]+"
#: Letters and occurrences that a word has at least.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: How much more frequent a word's form is.
FORM_RATIO = 5
#: Letters from frequent to rare in most languages written with these letters.
LETTERS = "enitarhosulcdgbmzfwyqxvpkj"
#: Letter groups, and how many of them make a cell.
GROUPS, CELL_GROUPS = 16, 5
#: Largest count of a group that cells tell apart.
MOST_COUNTED = 4095
#: Words of a cell that are dealt to one block.
BLOCK_WORDS = 20_000
#: Letters that are compared in one go.
LETTERS_AT_ONCE = 4_000_000
#: Bytes of text that a Python worker counts at once.
TEXT_BYTES = 8_000_000

_GROUP = np.arange(256) % GROUPS
_GROUP[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS)) % GROUPS


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """(word, n) for all words that are long and frequent enough."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in by_bytes(batch, "text", TEXT_BYTES)):
            texts = pc.ascii_lower(pc.fill_null(rows.column("text"), ""))
            found = pc.value_counts(pc.split_pattern_regex(texts, BETWEEN_WORDS).flatten())
            words, counts = found.field("values"), found.field("counts")
            long = pc.greater_equal(pc.utf8_length(words), LEAST_LETTERS)
            yield pa.RecordBatch.from_arrays([words.filter(long), counts.filter(long)], ["word", "n"])

    partial = docs.select(F.col(text_col).alias("text")).mapInArrow(counted, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


class Words:
    """Words as one row of letters, with their letter-group counts."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes
        owner = np.repeat(np.arange(len(words)), self.sizes)
        counts = np.bincount(owner * GROUPS + _GROUP[self.letters], minlength=len(words) * GROUPS)
        self.counts = counts.reshape(len(words), GROUPS)

    def spell(self, places: np.ndarray, size: int) -> np.ndarray:
        """The letters of words of one size, a row for each."""
        return self.letters[self.starts[places][:, None] + np.arange(size)]


def cells_to_visit(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The own cell of each word and the later ones that one edit leads to, with the
    place of the word; own cells come first."""
    first = np.minimum(counts[:, :CELL_GROUPS], MOST_COUNTED)
    weights = (MOST_COUNTED + 1) ** np.arange(CELL_GROUPS)[::-1]
    own, places = first @ weights, np.arange(len(first))
    cells, owners = [own], [places]
    for more in range(CELL_GROUPS):
        for less in (None, *range(more + 1, CELL_GROUPS)):
            able = first[:, more] < MOST_COUNTED
            if less is not None:
                able &= first[:, less] > 0
            cells.append(own[able] + weights[more] - (0 if less is None else weights[less]))
            owners.append(places[able])
    return np.concatenate(cells), np.concatenate(owners)


def deal_to_cells(words: DataFrame) -> DataFrame:
    """(cell, own, word, n) for all cells of all words."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, places = cells_to_visit(Words(batch.column("word").to_pylist()).counts)
            rows = batch.take(pa.array(places))
            own = pa.array(np.arange(len(cells)) < batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(cells), own, rows.column("word"), rows.column("n")], ["cell", "own", "word", "n"])

    return words.mapInArrow(dealt, "cell long, own boolean, word string, n long")


def one_edit_apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each row of ``one`` and of ``other``, whether one inserted, deleted or
    replaced letter makes them equal.  Sizes differ by at most one."""
    if one.shape[1] == other.shape[1]:
        return (one[:, None] != other[None]).sum(2) == 1
    if one.shape[1] < other.shape[1]:
        return one_edit_apart(other, one).T
    head = np.logical_and.accumulate(one[:, None, :-1] == other[None], 2).sum(2)
    tail = np.logical_and.accumulate((one[:, None, 1:] == other[None])[:, :, ::-1], 2).sum(2)
    return head + tail >= other.shape[1]


def search_trie(words: Words, stored: np.ndarray, asking: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of near words: some of ``stored``, and as many of ``asking``."""
    if not len(stored) or not len(asking):
        return
    stored = stored[np.lexsort(words.counts[stored].T[::-1])]
    paths = words.counts[stored]
    first = np.flatnonzero(np.concatenate([[True], (paths[1:] != paths[:-1]).any(1)]))
    last, paths = np.append(first[1:], len(stored)), paths[first]

    def compare(leaf: int, visitors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        here = stored[first[leaf] : last[leaf]]
        size = int(words.sizes[here[0]])
        for other_size in (size - 1, size, size + 1):
            others = visitors[words.sizes[visitors] == other_size]
            step = max(1, LETTERS_AT_ONCE // (len(here) * size))
            for i in range(0, len(others), step):
                part = others[i : i + step]
                one, other = np.nonzero(one_edit_apart(words.spell(here, size), words.spell(part, other_size)))
                yield here[one], part[other]

    def descend(level: int, low: int, high: int, visitors: np.ndarray, surplus: np.ndarray, missing: np.ndarray):
        if high - low == 1:  # a single path is left
            change = paths[low, level:] - words.counts[visitors, level:]
            able = (np.maximum(change, 0).sum(1) <= surplus) & (np.maximum(-change, 0).sum(1) <= missing)
            yield from compare(low, visitors[able])
            return
        column, own = paths[low:high, level], words.counts[visitors, level]
        cuts = [low, *(np.flatnonzero(column[1:] != column[:-1]) + low + 1).tolist(), high]
        for start, end in zip(cuts, cuts[1:]):
            change = paths[start, level] - own
            able = (change == 0) | ((change == 1) & (surplus > 0)) | ((change == -1) & (missing > 0))
            if able.any():
                change = change[able]
                yield from descend(level + 1, start, end, visitors[able], surplus[able] - (change > 0), missing[able] - (change < 0))

    budget = np.ones(len(asking), np.int64)
    yield from descend(0, 0, len(paths), asking, budget, budget)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for each word of ``words`` with near ones: how many, and
    the most frequent one, as a struct of its negative count and itself."""
    dealt = stage(deal_to_cells(words), "word-cells", compression="zstd")
    counted = dealt.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("blocks"), F.max("own").alias("any"))
    rows = dealt.join(counted.where("any"), "cell").withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    # An own word is stored in one block and asks in all; any other word only asks.
    asking = F.transform(every, lambda i: F.struct(i.alias("one"), F.col("block").alias("other"), (F.col("own") & (i == F.col("block"))).alias("stored")))
    storing = F.transform(
        F.filter(every, lambda i: F.col("own") & (i != F.col("block"))),
        lambda i: F.struct(F.col("block").alias("one"), i.alias("other"), F.lit(True).alias("stored")),
    )
    rows = rows.select("cell", "own", "word", "n", F.inline(F.concat(asking, storing)))

    def searched(table: pa.Table) -> pa.Table:
        spelt, n = table["word"].to_pylist(), np.asarray(table["n"])
        stored, own = np.asarray(table["stored"]), np.asarray(table["own"])
        asks = ~stored | (np.asarray(table["one"]) == np.asarray(table["other"]))
        order = np.array(sorted(range(len(spelt)), key=lambda i: (-n[i], spelt[i])), np.int64)
        rank = np.empty(len(spelt), np.int64)
        rank[order] = np.arange(len(spelt))
        near, best = np.zeros(len(spelt), np.int64), np.full(len(spelt), len(spelt))
        for one, other in search_trie(Words(spelt), np.flatnonzero(stored), np.flatnonzero(asks)):
            # Two words of this cell find each other twice.
            once = ~own[other] | (rank[one] < rank[other])
            for here, there in ((one[once], other[once]), (other[once], one[once])):
                near += np.bincount(here, minlength=len(near))
                np.minimum.at(best, here, rank[there])
        found = np.flatnonzero(near)
        top = order[best[found]]
        return pa.table(
            {
                "word": table["word"].take(pa.array(found)),
                "n_near": pa.array(near[found]),
                "form": table["word"].take(pa.array(top)),
                "form_n": pa.array(n[top]),
            }
        )

    partial = rows.groupBy("cell", "one", "other").applyInArrow(searched, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word")))
    return partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each ``word`` ends.  Each round
    doubles the steps taken."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return roots


def group_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``docs`` with at
    least six letters and five occurrences.

    Words are runs of Latin letters, with A-Z in lower case.  ``n_near`` counts the
    words that one inserted, deleted or replaced letter leads to.  ``form`` is
    the most frequent of them, the first in code-point order of equals, if it is
    five times as frequent as the word, else null.  ``root`` is where forms lead,
    the word itself without a form.  Null and empty texts have no words; repeated
    rows count each.  An empty table gives no rows."""
    words = stage(count_words(docs, text_col), "corpus-words")
    found = stage(words.join(near_words(words), "word", "left"), "near-words")
    much = -F.col("best.n") >= FORM_RATIO * F.col("n")
    found = found.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(much, F.col("best.word")).alias("form"),
        F.when(much, -F.col("best.n")).alias("form_n"),
    )
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
