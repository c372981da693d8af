"""Benchmark passages in documents, by SimHash over windows of an item's size.

Similarity is the weighted Jaccard similarity of five-word shingles, each
weighted by how often it occurs.  A window can only be similar to an item if
both hold a common shingle, so windows are laid where a document's shingle
occurs in an item, at the item's own offset and size.  Each window's SimHash
(over its words) is then compared with those of all items that are long enough
and short enough to be similar, and what lies within 72 of 256 bits is verified
by the exact similarity.  At a similarity of 0.8 an item cut at one end differs
by 34 bits on average, and by 64 at most in 118,000 trials with random words;
two unrelated items of prose seldom come as close as 72.

The benchmark is cut into blocks of items by bytes, and one pass over the
documents serves one block, so neither memory nor the code sent to the
executors grows with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import bytewise as bw
from ledgerlens.llm.tables import read

SIZE = 5
SIMILARITY = 0.8
HASH_PARTS = np.arange(4, dtype=np.uint64)  # 64 bits each
RADIUS = 72  # differing bits of two hashes
BENCHMARK_BLOCK_BYTES = 4 << 20


def simhash(words: np.ndarray) -> np.ndarray:
    """SimHash of word hashes in parts of 64 bits: each bit is the majority of the words' bits."""
    bits = np.unpackbits(bw.mixed(words[:, None] + HASH_PARTS).view(np.uint8), axis=1)
    return np.packbits(bits.sum(0) * 2 > len(words)).view(np.uint64)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over total weight of two runs of shingles, each weighted by its occurrences."""
    names, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(which[:len(a)], minlength=len(names)), np.bincount(which[len(a):], minlength=len(names))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """Benchmark items by shingle, and their SimHashes."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        data, bounds = bw.text_bytes(pa.array(texts, pa.string()))
        words, first = bw.word_hashes(data, bounds, bw.ALPHANUMERIC)
        runs = [(i, words[a:b]) for i, a, b in zip(ids, first[:-1], first[1:]) if b > a]
        self.ids = [i for i, _ in runs]
        self.lengths = np.array([len(w) for _, w in runs], np.int64)
        self.shingles = [bw.shingle_hashes(w, SIZE) for _, w in runs]
        self.hashes = np.array([simhash(w) for _, w in runs], np.uint64).reshape(-1, len(HASH_PARTS))
        owner = np.repeat(np.arange(len(runs)), [len(s) for s in self.shingles])
        place = np.concatenate([np.arange(len(s)) for s in self.shingles] or [np.zeros(0, np.int64)])
        every = np.concatenate(self.shingles or [np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.known, self.owner, self.place = every[order], owner[order], place[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(every >> np.uint64(44)).astype(np.int64)] = True
        self.sizes = np.array([len(s) for s in self.shingles], np.int64)

    def within_radius(self, window: np.ndarray, size: int) -> list[int]:
        """Items of similar size whose hashes differ from ``window`` in at most RADIUS bits."""
        near = np.bitwise_count(self.hashes ^ window).sum(1) <= RADIUS
        near &= np.minimum(self.sizes, size) / np.maximum(self.sizes, size) >= SIMILARITY
        return np.flatnonzero(near).tolist()

    def windows(self, shingles: np.ndarray, n_words: int) -> set[tuple[int, int]]:
        """(first word, words) of every window that shares a shingle with an item at the same offset."""
        at = np.flatnonzero(self.seen[(shingles >> np.uint64(44)).astype(np.int64)])
        low, high = np.searchsorted(self.known, shingles[at], "left"), np.searchsorted(self.known, shingles[at], "right")
        hits = high - low
        entry = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
        begin = np.repeat(at, hits) - self.place[entry]
        length = self.lengths[self.owner[entry]]
        end = np.minimum(begin + length, n_words)
        begin = np.maximum(begin, 0)
        return set(zip(begin.tolist(), (end - begin).tolist()))

    def matches(self, words: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Best window of each item found: (item_id, first word, words, similarity)."""
        best: dict[int, tuple[float, int, int]] = {}
        shingles = bw.shingle_hashes(words, SIZE)
        windows = self.windows(shingles, len(words))
        for short in set(self.lengths[self.lengths < SIZE].tolist()):
            windows |= self.windows(bw.shingle_hashes(words, short), len(words))
        for begin, length in sorted(windows):
            part = words[begin: begin + length]
            own = bw.shingle_hashes(part, SIZE)
            for k in self.within_radius(simhash(part), len(own)):
                score = weighted_similarity(own, self.shingles[k])
                if score >= SIMILARITY and score > best.get(k, (0.0,))[0]:
                    best[k] = (score, begin, length)
        return [(self.ids[k], b, n, s) for k, (s, b, n) in sorted(best.items())]


def _search(ids: list[int], texts: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(ids, texts)
        for rows, data, bounds in bw.slices(batches, "text"):
            words, first = bw.word_hashes(data, bounds, bw.ALPHANUMERIC)
            doc_ids, out = rows.column("doc_id").to_pylist(), []
            for doc_id, a, b in zip(doc_ids, first[:-1], first[1:]):
                if b > a:
                    out += [(doc_id, *match) for match in index.matches(words[a:b])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*out) if out else [[]] * 5, (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                ["doc_id", "item_id", "first_word", "n_words", "similarity"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that repeat an item of ``benchmark`` (item_id, text).

    One row for each document and item, at the item's most similar window:
    doc_id, item_id, first_word (from 0), n_words, similarity (0.8 to 1).
    Words are lower-cased (A-Z) runs of digits, letters and other non-ASCII
    characters.  Items of fewer than five words match as one shingle.  Null
    and empty texts match nothing; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null")
    found, ids, block, held = None, [], [], 0

    def search(found, ids, block):
        one = texts.mapInArrow(_search(ids, block), "doc_id long, item_id long, first_word long, "
                                                    "n_words long, similarity double")
        return one if found is None else found.union(one)

    for row in items.toLocalIterator():
        if held + len(row.text) > BENCHMARK_BLOCK_BYTES and block:
            found, ids, block, held = search(found, ids, block), [], [], 0
        ids.append(row.item_id)
        block.append(row.text)
        held += len(row.text)
    return search(found, ids, block)


def contaminated_passages(spark, folder: str) -> DataFrame:
    """Every passage of ``documents`` that repeats an item of ``benchmark``."""
    return benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
