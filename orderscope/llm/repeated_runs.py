"""Passages that repeat a few words over and over (periodic runs).

A run is a stretch of words with a period: words that far apart are the same.
Every run has a root, one period of it that is smaller than all its rotations (a
Lyndon word), under the usual order of the words or under the opposite one.

1. A run of four periods or six words is covered by four-word sequences that
   occur again in the text.  Only stretches covered like that go on.
2. For each position, the longest Lyndon word that starts there comes from the
   grouping phase of a linear-time suffix sorter, once for each order.
3. Where two equal Lyndon words follow each other, a run has that period.  How
   far it reaches to both sides is the longest common extension of the two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.llm.tables import by_bytes
from orderscope.llm.words import mix_bits

#: Words and periods that a run has at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Length of the word sequences that show where runs can be.
SEQUENCE = 4
#: Bytes of text that a Python worker searches at once.
TEXT_BYTES = 4_000_000
#: Words that are compared in one go, to begin with.
FIRST_REACH = 16


def lyndon_words(ranks: list[int]) -> tuple[list[int], list[int]]:
    """The longest Lyndon word that starts at each position of a sequence of
    numbers 0, 1, ..., each of which occurs: its length, and its group, which is
    the same for equal words.

    Positions are grouped by the word that is known to start there, at first by
    their number.  From the largest group down, the members of a group leave the
    sequence; each stretch of them is added to the word of the position before
    it, which moves to a new group just above its old one."""
    group, size = list(ranks), max(ranks, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(size)]
    for position, rank in enumerate(ranks):
        members[rank].append(position)
    lengths, above, below = [1] * size, [*range(1, size), -1], list(range(-1, size - 1))
    before, after = list(range(-1, len(ranks) - 1)), list(range(1, len(ranks) + 1))
    found = [0] * len(ranks)
    current = size - 1
    while current >= 0:
        length, moving = lengths[current], {}
        for position in members[current]:
            if group[position] != current:
                continue
            left = before[position]
            if left >= 0 and group[left] == current:
                continue
            times = 0
            while position < len(ranks) and group[position] == current:
                found[position] = length
                times += 1
                position = after[position]
            if position < len(ranks):
                before[position] = left
            if left >= 0:
                after[left] = position
                moving.setdefault((times, group[left]), []).append(left)
        for times, old in sorted(moving, reverse=True):
            new = len(members)
            members.append(moving[times, old])
            for position in members[new]:
                group[position] = new
            lengths.append(lengths[old] + times * length)
            above.append(above[old])
            below.append(old)
            if above[old] >= 0:
                below[above[old]] = new
            above[old] = new
        current = below[current]
    return found, group


def common_extension(words: np.ndarray, one: int, other: int, step: int) -> int:
    """How many words from ``one`` on are the same as from ``other`` on, going right
    (``step`` 1) or left (-1); ``one`` is left of ``other``."""
    most = len(words) - other if step > 0 else one + 1
    done, reach = 0, FIRST_REACH
    while done < most:
        reach = min(reach, most - done)
        sides = []
        for place in (one + step * done, other + step * done):
            sides.append(words[place : place + reach] if step > 0 else words[place - reach + 1 : place + 1][::-1])
        different = sides[0] != sides[1]
        if different.any():
            return done + int(different.argmax())
        done, reach = done + reach, reach * 4
    return done


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word codes, in order."""
    ranks = np.unique(words, return_inverse=True)[1]
    runs = set()
    for order in (ranks, ranks.max(initial=0) - ranks):
        roots, group = (np.array(part, np.int64) for part in lyndon_words(order.tolist()))
        places = np.arange(len(roots))
        following, earlier = places + roots, places - roots
        twice, again = following < len(roots), earlier >= 0
        twice[twice] = group[following[twice]] == group[twice]
        # The first of several equal roots in a row stands for all of them.
        again[again] = group[earlier[again]] == group[again]
        for place in np.flatnonzero(twice & ~again).tolist():
            period = int(roots[place])
            right = common_extension(ranks, place, place + period, 1)
            if right < period:
                continue
            left = common_extension(ranks, place - 1, place + period - 1, -1)
            length = left + right + period
            if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.add((place - left, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeating_stretches(codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(text, start, end) of the stretches of each text that are covered by word
    sequences which occur in it again; texts end at ``ends`` in ``codes``."""
    owner = np.repeat(np.arange(len(ends), dtype=np.uint64), np.diff(ends, prepend=0))
    count = max(0, len(codes) - SEQUENCE + 1)
    same_text = owner[:count] == owner[len(codes) - count :]
    hashes = owner[:count]
    for i in range(SEQUENCE if count else 0):
        hashes = mix_bits(hashes + codes[i : i + count])
    places = np.flatnonzero(same_text)
    order = np.argsort(hashes[places])
    ranked = hashes[places][order]
    equal = np.concatenate([[False], ranked[1:] == ranked[:-1], [False]]) if len(ranked) else np.zeros(1, bool)
    again = places[order[equal[1:] | equal[:-1]]]
    covered = np.zeros(len(codes) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + SEQUENCE, -1)
    inside = np.cumsum(covered)[:-1] > 0
    # A stretch also ends with its text.
    first = inside & ~np.concatenate([[False], (inside[:-1] & (owner[1:] == owner[:-1]))]) if len(inside) else inside
    last = inside & ~np.concatenate([(inside[1:] & (owner[1:] == owner[:-1])), [False]]) if len(inside) else inside
    for start, end in zip(np.flatnonzero(first).tolist(), (np.flatnonzero(last) + 1).tolist()):
        if end - start >= LEAST_WORDS:
            yield int(owner[start]), start, end


def split_texts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts as they are written, and where each text's end."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    there = np.asarray(pc.not_equal(words, ""))
    reach = np.cumsum(np.asarray(lists.value_lengths(), dtype=np.int64))
    return words.filter(pa.array(there)).dictionary_encode(), np.concatenate([[0], np.cumsum(there)])[reach]


def search_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text with each run cut to one period and its
    words parted by single spaces."""
    words, ends = split_texts(texts)
    codes = np.asarray(words.indices).astype(np.uint64)
    runs: list[list[dict]] = [[] for _ in ends]
    kept = np.ones(len(codes), bool)
    starts = np.concatenate([[0], ends[:-1]])
    for text, start, end in repeating_stretches(codes, ends):
        for first, length, period in find_runs(codes[start:end]):
            runs[text].append({"start": start + first - int(starts[text]), "length": length, "period": period})
            kept[start + first + period : start + first + length] = False
    offsets = np.concatenate([[0], np.concatenate([[0], np.cumsum(kept)])[ends]])
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(kept)).dictionary_decode())
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.array(runs, kind), pc.binary_join(lists, " ")


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``runs`` and ``collapsed`` for every row of ``docs``.

    ``runs`` are structs of start, length and period, counted in words, by start
    and period: every stretch with its smallest period that no neighbouring word
    extends, of at least six words and four periods.  ``collapsed`` is the text
    without the words that only repeat a run's first period.  A null text counts
    as empty and gives no runs and an empty text.  Repeated rows and null ids are
    rows like others.  An empty table gives no rows."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in by_bytes(batch, "text", TEXT_BYTES)):
            yield pa.RecordBatch.from_arrays([rows.column("id"), *search_texts(rows.column("text"))], ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(searched, f"id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def _longest(run: Column, other: Column) -> Column:
    """The run with more periods; the earlier one, then the shorter period, of equals."""
    mine, others = run.length * other.period, other.length * run.period
    return F.when(mine >= others, run).otherwise(other)


def report_runs(docs: DataFrame) -> DataFrame:
    """For every document, how many runs it has, the one with most periods, and
    digests of all runs and of the text without the repetition."""
    runs = F.col("runs")
    best = F.aggregate(runs, F.get(runs, F.lit(0)), _longest)
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (
        collapse_runs(docs)
        .withColumn("best", best)
        .select(
            F.col("id").alias("doc_id"),
            F.size(runs).cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
