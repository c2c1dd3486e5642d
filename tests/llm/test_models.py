"""Toxicity and language model on held-out documents and odd texts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderscope.llm import language_model, toxicity
from orderscope.llm.tables import read_table
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def insulting(spark):
    """Made-up documents: the toxic ones hold invented insults among ordinary
    words."""
    random, usual = np.random.default_rng(1), [f"word{i}" for i in range(300)]
    rows = []
    for i in range(600):
        words = [f"{w}x" for w in random.choice(usual, 60)]
        if i % 4 == 0:
            words[5::15] = random.choice(["zorkhead", "grumblit", "fnarfer"], 4)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return table.drop("toxic"), table.drop("text")


def test_held_out_toxicity(insulting):
    docs, labels = insulting
    scored = docs.withColumn("score", toxicity.toxicity(docs.text, toxicity.learn_toxicity(docs, labels)))
    rows = scored.join(labels, "doc_id").where(toxicity.held_out(docs.doc_id)).collect()
    right = np.mean([(r.score >= 0.5) == r.toxic for r in rows])
    assert len(rows) > 80 and right > 0.95


def hide(random, usual, marks, size, gap=" "):
    """Made-up texts of usual words, each with four of ``marks`` among them."""
    texts = []
    for _ in range(size):
        words = random.choice(usual, 60).astype(object)
        if marks:
            words[5::15] = random.choice(marks, 4)
        texts.append(gap.join(words))
    return pa.array(texts)


def test_words_that_begin_like_toxic_ones():
    random, usual = np.random.default_rng(2), [f"w{i}ord" + "_" * 9 for i in range(300)]
    # invented insults, and harmless words with the same beginnings
    insults, harmless = ["zorkhead", "grumblit", "fnarfer"], ["zorkmill", "grumbles", "fnarfing"]
    model = toxicity.fit_model(hide(random, usual, insults, 200), hide(random, usual, [], 600))
    assert np.mean(model.score(hide(random, usual, harmless, 100)) < 0.5) > 0.95
    assert np.mean(model.score(hide(random, usual, [f"({w}!)" for w in insults], 100)) >= 0.5) > 0.95


def test_toxicity_without_spaces():
    random, usual = np.random.default_rng(4), [chr(0x4E00 + i) * 2 for i in range(60)]
    marks = [chr(0x7000 + i) + chr(0x7100 + i) for i in range(3)]  # invented words
    model = toxicity.fit_model(hide(random, usual, marks, 200, ""), hide(random, usual, [], 600, ""))
    assert np.mean(model.score(hide(random, usual, marks, 100, "")) >= 0.5) > 0.95
    assert np.mean(model.score(hide(random, usual, [], 100, "")) < 0.5) > 0.95


@pytest.mark.parametrize("different", [200, 1600])
def test_many_different_insults(different):
    random, usual = np.random.default_rng(7), [f"word{i}" for i in range(300)]
    insults = [f"zork{i}head" for i in range(different)]  # invented
    model = toxicity.fit_model(hide(random, usual, insults, 4000), hide(random, usual, [], 4000))
    assert np.mean(model.score(hide(random, usual, insults, 500)) >= 0.5) > 0.97
    assert np.mean(model.score(hide(random, usual, [], 500)) < 0.5) > 0.97


def test_odd_labels(spark, insulting):
    docs, labels = insulting
    odd = labels.unionByName(labels).unionByName(spark.createDataFrame([(None, 1), (0, 0), (5, None)], labels.schema))
    both = docs.unionByName(docs.limit(3)).unionByName(spark.createDataFrame([(None, "zorkhead")], docs.schema))
    model = toxicity.learn_toxicity(both, odd)
    scores = model.score(hide(np.random.default_rng(8), ["word1x"], ["zorkhead", "grumblit"], 5))
    assert (scores > 0.5).all()
    assert toxicity.learn_toxicity(docs.limit(0), labels) is None
    assert both.where("doc_id is null").select(toxicity.held_out(F.col("doc_id"))).first()[0] is False


def test_pieces_cover_long_runs():
    long = "".join(chr(97 + i % 26) for i in range(40))
    for word, size in ((long, toxicity.PIECE), ("东京大学很大", toxicity.UNSPACED_PIECE)):
        pieces = toxicity.cut_word(word)
        assert pieces == [word[i : i + size] for i in range(len(word) - size + 1)]
    assert toxicity.cut_word("short") == ["short"]


def test_toxicity_of_odd_texts(odd_docs, no_docs, insulting):
    docs, labels = insulting
    model = toxicity.learn_toxicity(docs, labels)
    scores = odd_docs.select(toxicity.toxicity(odd_docs.text, model)).collect()
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s[0] <= 1 for s in scores)
    # no labels of one kind, then no documents
    assert toxicity.learn_toxicity(docs, labels.where("toxic = 0")) is None
    assert toxicity.drop_toxic(no_docs, labels).count() == 0
    assert toxicity.drop_toxic(odd_docs, labels).columns == odd_docs.columns


def check_base_scores(rows, texts):
    words = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in texts}
    counts = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total = sum(counts.values())
    below = total + 0.1 * (len(counts) + 1)
    assert len(rows) == len(words)
    for r in rows:
        ws = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / below) for w in ws))


def test_scores_of_held_out_texts(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = language_model.score_texts(docs).collect()
    check_base_scores(rows, [(r.doc_id, r.text) for r in docs.collect()])
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)


def test_scores_of_odd_texts(odd_docs, no_docs):
    rows = language_model.score_texts(odd_docs).collect()
    check_base_scores(rows, list(enumerate(ODD_TEXTS)))
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert language_model.score_texts(no_docs).count() == 0


def test_rare_words_have_classes_of_their_own(spark):
    # Made-up words with one ending, each seen 8 times among 100,000 tokens:
    # some only stand where "it" does, the others where "on" does.
    rare = [f"so r{i}zz goes on so it goes b{i}zz" for i in range(40)]
    texts = [" ".join(rare) + " so it goes on" * 400 for _ in range(8)] + ["so it goes on " * 500] * 45
    free = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 10]
    held = [i for i in range(1000) if not zlib.crc32(str(i).encode()) % 10]
    tried = ["so r7zz goes on", "so b7zz goes on", "so it goes b9zz", "so it goes r9zz"]
    docs = spark.createDataFrame([*zip(free, texts), *zip(held, tried)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    assert score[held[0]] > score[held[1]] + 0.5 and score[held[2]] > score[held[3]] + 0.5


def corpus_weight(pairs, own, classes):
    """The part of the corpus' log likelihood that depends on the classes."""
    member = np.eye(classes + 1, dtype=np.int64)[np.append(own, classes)]
    table = member.T @ pairs @ member
    return sum((x * np.log(np.maximum(x, 1))).sum() * sign for x, sign in ((table, 1), (table.sum(0), -1), (table.sum(1), -1)))


def test_exchange_stops_where_no_single_move_helps():
    random = np.random.default_rng(11)
    pairs = random.poisson(random.gamma(0.3, 8, (13, 13)))
    own = language_model.exchange(pairs, 3, 100)
    best = corpus_weight(pairs, own, 3)
    for item in range(12):
        for other in range(3):
            moved = own.copy()
            moved[item] = other
            assert corpus_weight(pairs, moved, 3) <= best + 1e-5


def test_class_probabilities_add_up():
    random = np.random.default_rng(3)
    classes = random.integers(0, language_model.CLASSES, 200)
    tokens = random.integers(0, 200, 5000)
    table = np.zeros((language_model.CLASSES, language_model.CLASSES))
    np.add.at(table, (classes[np.roll(tokens, 1)], classes[tokens]), 1)
    moves, totals = language_model.class_parameters(table, np.bincount(classes, minlength=language_model.CLASSES))
    emissions = np.log10(np.bincount(tokens, minlength=200) + language_model.ADDED) - totals[classes]
    assert np.allclose((10**moves).sum(1), 1)
    assert np.allclose(np.bincount(classes, 10**emissions), 1)
