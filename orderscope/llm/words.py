"""Words, word codes and shingle sets of many texts at once.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  Each different word of a batch is hashed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts one after another, as codes into the different
    words, and where each text's words end.  A null text has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten()
    there = np.asarray(pc.not_equal(words, ""))
    kept = np.concatenate([[0], np.cumsum(there)])
    ends = kept[np.cumsum(np.asarray(lists.value_lengths(), dtype=np.int64))] if len(lists) else np.zeros(0, np.int64)
    return words.filter(pa.array(there)).dictionary_encode(), ends


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit code for every word."""
    codes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    return codes[np.asarray(words.indices)]


def mix_bits(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * _SPREAD
    return codes ^ (codes >> np.uint64(29))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The different runs of ``size`` words of each text, as sorted 64-bit
    hashes.  A text with fewer words has its whole sequence as the only one; a
    text without words has none."""
    words, ends = split_words(texts)
    codes = hash_words(words)
    runs = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for i in range(size if len(runs) else 0):
        runs = mix_bits(runs + codes[i : i + len(runs)] + np.uint64(i + 1))
    start = 0
    for end in ends:
        if end - start >= size:
            yield np.unique(runs[start : end - size + 1])
        elif end > start:
            whole = np.zeros(1, np.uint64)
            for i in range(start, end):
                whole = mix_bits(whole + codes[i : i + 1] + np.uint64(i - start + 1))
            yield whole
        else:
            yield np.zeros(0, np.uint64)
        start = end
