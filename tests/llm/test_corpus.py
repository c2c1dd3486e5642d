"""Mixing, exact and near deduplication against brute force."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderscope.llm import components, exact_dedup, mixing, near_dedup
from orderscope.llm.tables import read_table
from tests.llm.conftest import ODD_TEXTS


def reshared_targets(sizes, weights, share, most):
    """Share by weight; cut what exceeds a limit and share it again."""
    targets, left, open_ = {s: 0.0 for s in sizes}, share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            targets[s] += left * weights[s] / total
        left = sum(max(0, targets[s] - most * sizes[s]) for s in open_)
        open_ = {s for s in open_ if targets[s] < most * sizes[s]}
        targets = {s: min(t, most * sizes[s]) for s, t in targets.items()}
    return targets


@pytest.mark.parametrize("sizes", [(10, 400, 30, 5), (100, 100, 100, 0), (1, 1, 1000, 1000), (0, 0, 0, 0)])
def test_targets(spark, sizes):
    named = dict(zip(["a", "b", "c", None], sizes))
    table = spark.createDataFrame(list(named.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    want = reshared_targets(named, weights, mixing.SHARE, mixing.MOST_REPEATS)
    assert got == pytest.approx(want)


def test_mix_reaches_targets_and_repeats(spark, sf001, odd_docs, no_docs):
    docs = read_table(spark, sf001, "documents")
    plan = mixing.plan_mix(docs).select("doc.doc_id", "size", "source_size", "target", "copies").collect()
    taken = sum(r.size * r.copies for r in plan)
    assert taken == pytest.approx(1.5 * sum(r.size for r in plan), rel=0.05)
    assert all(int(r.target / r.source_size) <= r.copies <= 2 for r in plan)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert copies == {r.doc_id: r.copies for r in plan if r.copies}
    assert mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix(no_docs).count() == 0


def test_exact_groups(odd_docs, no_docs):
    groups = defaultdict(list)
    for i, text in enumerate(ODD_TEXTS):
        groups[text or ""].append(i)
    want = {i: (max(groups[t or ""]), len(groups[t or ""])) for i, t in enumerate(ODD_TEXTS)}
    # with one hexadecimal digit as digest, different texts share one
    for digest in (exact_dedup.text_digest, lambda text: F.substring(F.sha2(text, 256), 1, 1), lambda text: F.lit("same")):
        got = {r.id: (r.keep_id, r.group_size) for r in exact_dedup.group_copies(odd_docs, digest).collect()}
        assert got == want
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {keep for keep, _ in want.values()}
    assert exact_dedup.group_copies(no_docs).count() == 0


def test_copies_with_repeated_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "b"), (None, "d"), (None, "e"), (None, "e"), (None, "a"), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for digest in (exact_dedup.text_digest, lambda text: F.lit("same")):
        kept = [(r.doc_id, r.text or "") for r in exact_dedup.drop_copies(docs, digest).collect()]
        assert sorted(kept, key=str) == sorted([(1, "a"), (2, "c"), (3, "b"), (None, "d"), (None, "e"), (4, "")], key=str)


def test_state_continues_after_a_restart(spark, tmp_path):
    schema = "id long, digest string, size int"
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    for batch, rows in enumerate([[(1, "a", 1), (2, "b", 1)], [(3, "a", 1)]]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(source)
        groups = exact_dedup.update_groups(spark.readStream.schema(schema).parquet(source), state)
        got = {r.digest: (r.keep_id, r.group_size) for r in groups.collect()}
        assert got == [{"a": (1, 1), "b": (2, 1)}, {"a": (3, 2), "b": (2, 1)}][batch]


def test_later_runs_compare_with_stored_texts(spark, tmp_path):
    # made-up batches; under the second digest different texts look the same
    batches = [[(1, "a"), (2, "b"), (3, "a")], [(4, "a"), (5, "c"), (6, "c")], [(7, "b"), (8, "d"), (9, None)], [(10, "c"), (11, "")]]
    for name, digest in (("strong", exact_dedup.text_digest), ("weak", lambda text: F.lit("same"))):
        folder, seen = str(tmp_path / name), []
        for run, rows in enumerate(batches):
            docs = spark.createDataFrame(rows, "doc_id long, text string")
            rows = [(i, text or "") for i, text in rows]
            before, seen = {text for _, text in seen}, seen + rows
            want = [(i, max(j for j, t in seen if t == text), sum(t == text for _, t in seen), text in before) for i, text in rows]
            for _ in range(2 if run == 1 else 1):  # a repeated run counts once
                got = exact_dedup.group_copies(docs, digest, folder=folder, run=run)
                assert sorted(got.select("id", "keep_id", "group_size", "seen").collect()) == want
            kept = exact_dedup.drop_copies(docs, digest, folder=folder, run=run)
            assert {r.doc_id for r in kept.collect()} == {i for i, keep, _, old in want if i == keep and not old}


def brute_components(texts, size, percent):
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[j : j + size]) for j in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets[i] = runs
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            low, high = sorted((len(sets[a]), len(sets[b])))
            if low and 100 * low >= percent * high:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    x, y = find(a), find(b)
                    root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies(spark, sf0001, size):
    docs = read_table(spark, sf0001, "documents")
    got = {r.id: (r.n_shingles, r.component_id) for r in near_dedup.group_near_copies(docs, size).collect()}
    assert got == brute_components([(r.doc_id, r.text) for r in docs.collect()], size, 80)


def test_chain_of_near_copies(spark):
    # each text differs from the next in one word, so only neighbours are near
    words = [f"w{i}" for i in range(30)]
    texts = []
    for i in range(30):
        words[i] = f"changed{i}"
        texts.append((100 - i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = near_dedup.group_near_copies(docs, 2).collect()
    assert {r.component_id for r in got} == {71}


def test_near_copies_of_odd_texts(odd_docs, no_docs):
    got = {r.id: (r.n_shingles, r.component_id) for r in near_dedup.group_near_copies(odd_docs, 2).collect()}
    assert got == brute_components(list(enumerate(ODD_TEXTS)), 2, 80)
    assert near_dedup.drop_near_copies(odd_docs).columns == odd_docs.columns
    assert near_dedup.group_near_copies(no_docs).count() == 0


def test_near_copies_with_repeated_and_null_ids(spark):
    # made-up texts: b differs from a in one word of forty
    a = " ".join(f"w{i}" for i in range(40))
    b, other, more = a + " end", "quite another text of a few more words", "and one more text that no other is like"
    rows = [(1, a), (2, b), (2, other), (None, b), (None, more), (None, None), (-5, more), (3, other), (3, ""), (1, a)]
    kept = near_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, a), (1, a), (2, other), (None, None), (-5, more), (3, "")]
    assert sorted(map(tuple, kept), key=str) == sorted(want, key=str)


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "high long, low long")
    got = {r.high: r.low for r in components.connect(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}
