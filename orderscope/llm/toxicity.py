"""Toxicity by compression distance.

Two zstandard dictionaries are trained.  One holds what ordinary texts repeat, the
other what toxic texts repeat beyond that; both are as large as the texts make
them.  Windows of a text are compressed with the first alone and with the second
added.  What the second saves speaks for toxic text, and a calibrated threshold on
the savings decides.

Letters alone are too cheap to compress for a single short word to show.  So a
text is compressed as codes of equal length, one for each word without the
punctuation around it.  Scripts without spaces and very long words are coded as
overlapping pieces that cover them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.llm.tables import by_bytes, read_table
from orderscope.llm.words import hash_words, split_words

#: Toxic documents to learn from, at most, and how many ordinary ones for each of
#: them.  A quarter of the ordinary ones only calibrates the threshold.
SAMPLE, ORDINARY_SHARE = 4000, 4
#: Bytes of text of each kind to learn from, at most.
LEARN_BYTES = 64_000_000
#: How many texts must share a code for it to count as repeated in their kind.
ORDINARY_TEXTS, TOXIC_TEXTS = 2, 3
#: Codes in a window.
WINDOW = 16
#: Letters of the longest word with a code of its own, and of the pieces of longer ones.
LONGEST, PIECE = 24, 6
#: Letters of the pieces of scripts that put no spaces between words.
UNSPACED_PIECE = 2
#: Compression level of the windows; lower ones overlook single words.
LEVEL = 9
#: Bytes of text that a Python worker turns into codes at once.
TEXT_BYTES = 4_000_000
#: Every document with this remainder of crc32(id) mod :data:`FOLDS` is held out.
FOLDS, HELD_OUT = 5, 0


#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese letters.
_UNSPACED = "\u0e01-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_RUNS = re.compile(f"([{_UNSPACED}]+)|[^{_UNSPACED}]+")
_AROUND = r"^[\p{P}$+<=>^`|~]+|[\p{P}$+<=>^`|~]+$"


def trim_words(words: pa.Array) -> pa.Array:
    """Words without the punctuation around them; mere punctuation stays."""
    bare = pc.replace_substring_regex(words, _AROUND, "")
    return pc.if_else(pc.equal(bare, ""), words, bare)


def cut_word(word: str) -> list[str]:
    """The word itself, or overlapping pieces of its long or unspaced runs."""
    pieces = []
    for run in _RUNS.finditer(word):
        size = UNSPACED_PIECE if run[1] else PIECE if len(run[0]) > LONGEST else len(run[0])
        pieces += [run[0][i : i + size] for i in range(max(1, len(run[0]) - size + 1))]
    return pieces


def code_words(words: pa.DictionaryArray, ends: np.ndarray) -> list[np.ndarray]:
    """The codes of the words of each text, which end at ``ends``."""
    different = trim_words(words.dictionary)
    cut = pc.or_(pc.greater(pc.utf8_length(different), LONGEST), pc.match_substring_regex(different, f"[{_UNSPACED}]"))
    pieces = [cut_word(w) if c else [w] for w, c in zip(different.to_pylist(), cut.to_pylist())]
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    codes = hash_words(pa.array([p for word in pieces for p in word], pa.string()).dictionary_encode())
    order = np.asarray(words.indices)
    lengths = sizes[order]
    reach = np.concatenate([[0], np.cumsum(lengths)])
    # where each word's pieces start, less how many pieces come before it
    first = (np.cumsum(sizes) - sizes)[order] - reach[:-1]
    return np.split(codes[np.repeat(first, lengths) + np.arange(reach[-1])], reach[ends[:-1]])


def code_texts(texts: pa.Array) -> list[np.ndarray]:
    """The codes of each text's words."""
    out: list[np.ndarray] = []
    for part in by_bytes(pa.RecordBatch.from_arrays([texts], ["text"]), "text", TEXT_BYTES):
        words, ends = split_words(part.column(0))
        out += code_words(words, ends)
    return out


def cut_windows(codes: np.ndarray) -> list[bytes]:
    return [codes[i : i + WINDOW].tobytes() for i in range(0, len(codes), WINDOW)]


def repeated_codes(texts: list[np.ndarray], least: int) -> np.ndarray:
    """The codes that at least ``least`` of the texts share.  Their order has nothing
    to do with how usual they are: adding a second dictionary behind this one
    makes all its codes dearer alike."""
    codes, shared = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, texts)]), return_counts=True)
    return codes[shared >= least]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL,
        window_log=max(20, (2 * len(content)).bit_length()),  # the whole dictionary stays in reach
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_dict_id=False,
    )
    # Matches can't begin in the last bytes of a dictionary.
    held = zstandard.ZstdCompressionDict(content + bytes(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=held if content else None)


def measure(texts: list[np.ndarray], ordinary: bytes, toxic: bytes) -> np.ndarray:
    """For each text: savings in all its windows, in the best one, and the
    number of windows, all as logarithms."""
    plain, added = _compressor(ordinary), _compressor(ordinary + toxic)
    out = np.zeros((len(texts), 3))
    for i, codes in enumerate(texts):
        saved = [len(plain.compress(w)) - len(added.compress(w)) for w in cut_windows(codes)]
        if saved:
            out[i] = np.log1p([sum(max(0, s) for s in saved), max(0, *saved), len(saved)])
    return out


def fit_threshold(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve over the measures, by Newton's method with a
    penalty on the weights; steps that would overshoot are halved."""
    centre, spread = features.mean(0), features.std(0) + 1e-9
    rows = np.column_stack([np.ones(len(features)), (features - centre) / spread])
    weights, penalty = np.zeros(rows.shape[1]), np.diag([1e-6] + [0.1] * features.shape[1])

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * toxic) * (rows @ weights)).sum() + weights @ penalty @ weights / 2

    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (toxic - chance) - penalty @ weights
        step = np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + penalty, slope)
        while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    weights[1:] /= spread
    weights[0] -= weights[1:] @ centre
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """0 to 1 for each text; higher is more likely toxic."""
        features = measure(code_texts(texts), self.ordinary, self.toxic)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + features @ self.weights[1:], -30, 30)))


def fit_model(toxic: pa.Array, ordinary: pa.Array) -> ToxicityModel | None:
    """A model from texts of both kinds; None if there are none of one kind."""
    if not len(toxic) or not len(ordinary):
        return None
    toxic, ordinary = code_texts(toxic), code_texts(ordinary)
    learnt = max(1, len(ordinary) * 3 // 4)
    plain = repeated_codes(ordinary[:learnt], ORDINARY_TEXTS)
    marked = repeated_codes(toxic, TOXIC_TEXTS)
    marked = marked[~np.isin(marked, plain)]
    plain, marked, others = plain.tobytes(), marked.tobytes(), ordinary[learnt:] or ordinary
    features = measure(toxic + others, plain, marked)
    return ToxicityModel(plain, marked, fit_threshold(features, np.repeat([1.0, 0.0], [len(toxic), len(others)])))


def held_out(id_: Column) -> Column:
    """Whether a document is held out; one with a null id is not."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> ToxicityModel | None:
    """Learn from labelled documents that are not held out: at most ``most`` toxic
    ones, :data:`ORDINARY_SHARE` times as many others, and :data:`LEARN_BYTES` of each
    kind, chosen by a hash of their ids.  An id with both labels counts as toxic.
    None without texts of both kinds.  One task learns; only the model leaves it."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = None
    for kind, share in ((1, 1), (0, ORDINARY_SHARE)):
        ids = known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(share * most)
        sampled = ids if sampled is None else sampled.unionByName(ids)
    # At most (1 + ORDINARY_SHARE) * most ids.
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
    texts = texts.withColumn("reach", F.sum(F.octet_length(F.coalesce("text", F.lit("")))).over(order.rowsBetween(Window.unboundedPreceding, 0)))

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.Table.from_batches(batches, pa.schema([("toxic", pa.int32()), ("text", pa.string())]))
        kinds = np.asarray(texts["toxic"])
        model = fit_model(*(texts["text"].combine_chunks().filter(pa.array(kinds == kind)) for kind in (1, 0)))
        if model is not None:
            columns = [pa.array([model.ordinary], pa.binary()), pa.array([model.toxic], pa.binary()), pa.array([model.weights.tolist()])]
            yield pa.RecordBatch.from_arrays(columns, ["ordinary", "toxic", "weights"])

    few = texts.where(F.col("reach") <= LEARN_BYTES).select(F.col("toxic").cast("int").alias("toxic"), "text")
    found = few.coalesce(1).mapInArrow(learnt, "ordinary binary, toxic binary, weights array<double>").first()
    return found and ToxicityModel(bytes(found.ordinary), bytes(found.toxic), np.array(found.weights))


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """The score of a text column.  A null text counts as empty.  Without a
    model (no labels of one kind) every score is 0."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a score under ``least``, repeated ones and those with
    null ids included.  An empty table stays empty."""
    return docs.where(toxicity(F.col("text"), learn_toxicity(docs, labels)) < least)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, with the documents that the labels were
    not learnt from marked as held out."""
    docs = read_table(spark, folder, "documents")
    model = learn_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
