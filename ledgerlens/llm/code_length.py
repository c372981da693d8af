"""Probability of texts under a context tree over bytes, beside a word-frequency model.

Context-tree weighting: the bytes before a position lead down a tree, the
nearest byte first.  A byte is coded as eight binary decisions.  At every
context on the way each decision has a Krichevsky-Trofimov estimate, and all
depths are mixed: a context counts for half, its longer contexts together for
the other half, and the training text decides how these weights shift.  The
cost of a text in bits is its code length.

Every context that occurs in the training texts has its own estimates, however
rare it is.  The tree is never held in one place: runs of bytes are counted with
Spark, and each group of contexts that end in the same two bytes is weighted in a
task of its own.  Only contexts of one byte or none, at most 257, are brought
together.  The result is a table with the probability of every run of bytes that
occurs.  Its most frequent runs, one for each of ``SLOTS`` hashes, go to every
task; the others of each document are joined with the table.

Words are counted in full.  Those that make up at least one in ``FREQUENT`` of
all tokens, so at most ``FREQUENT`` of them, go to every task; the rarer ones
of each document are joined with the table of counts.  No word of a join can
therefore hold a large part of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import bytewise as bw
from ledgerlens.llm.tables import read, saved

DEPTH = 5        # bytes of context
GROUP = 1 << 18  # runs of bytes that are weighted together, on average
SLOT_BITS = 21
SLOTS = 1 << SLOT_BITS  # runs of bytes whose probabilities go to every task
FREQUENT = 1 << 17  # a word goes to every task if it makes up one in so many tokens
END = 0          # the byte that ends a text and stands before its first byte
RUN_BYTES = 8 << 20  # text that a task counts before it passes the counts on
HALF_LOGS = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1 << 16) + 0.5))])  # log G(n + 1/2) / G(1/2)
WHOLE_LOGS = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, 1 << 16)))])    # log n!


def framed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts, each after DEPTH ends, with one more set at the last; and the places of bytes to predict."""
    texts = len(bounds) - 1
    place = np.arange(len(data)) + DEPTH * (1 + np.repeat(np.arange(texts), np.diff(bounds)))
    line = np.full(len(data) + DEPTH * (texts + 1), END, np.uint8)
    line[place] = bw.LOWER[data]
    ends = bounds[1:] + DEPTH * np.arange(1, texts + 1)
    return line, np.insert(place, bounds[1:], ends)


def context_keys(line: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The DEPTH bytes before each place, the nearest highest, and the byte there, as one integer."""
    key = np.zeros(len(places), np.int64)
    for back in range(1, DEPTH + 1):
        key = key << 8 | line[places - back]
    return key << 8 | line[places]


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        marked, n = np.unique(np.concatenate(held), return_counts=True)
        keys = marked >> 1
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(np.add.reduceat(n * (marked & 1), first))], ["key", "n"])

    for rows, data, bounds in bw.slices(batches, "text"):
        learned = np.repeat(rows.column("learned").to_numpy(zero_copy_only=False), np.diff(bounds) + 1)
        held.append(context_keys(*framed(data, bounds)) << 1 | learned)
        size += len(held[-1])
        if size >= RUN_BYTES:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a run of so many zeros and ones."""
    def of(n: np.ndarray, known: np.ndarray, shift: float) -> np.ndarray:
        x = np.maximum(n, len(known) - 1) + shift  # Stirling's series beyond the table, exact to rounding there
        far = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x)
        if shift < 1:
            far -= 0.5 * np.log(np.pi)
        return np.where(n < len(known), known[np.minimum(n, len(known) - 1)], far)
    return of(zeros, HALF_LOGS, 0.5) + of(ones, HALF_LOGS, 0.5) - of(zeros + ones, WHOLE_LOGS, 1.0)


def _weighted(own: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of contexts with their longer ones, and the share that their own estimates have in it."""
    both = np.logaddexp(own, longer) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


def _mixed(zeros: np.ndarray, ones: np.ndarray, weight: np.ndarray, above: tuple) -> tuple:
    """(chances, what is left for longer contexts, mixture) of contexts, from those of the contexts above them.

    Zeros are kept beside ones, as one of them may be nearly certain.  A context
    without a decision of this kind takes over the chances from above.
    """
    total = zeros + ones
    chance = np.where(total, (np.stack([zeros, ones]) + 0.5) / (total + 1), above[0])
    return chance, above[1] * (1 - weight), above[2] + above[1] * weight * chance


class _Branches:
    """The contexts of two and more bytes behind sorted ``keys`` that occur ``n`` times; whole branches of the tree."""

    def __init__(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.runs, self.counts, self.up = [keys], [n], []
        for _ in range(DEPTH - 2):  # each time without the farthest byte
            runs, up = np.unique(self.runs[0] >> 16 << 8 | self.runs[0] & 255, return_inverse=True)
            self.counts.insert(0, np.bincount(up, self.counts[0], len(runs)).astype(np.int64))
            self.runs.insert(0, runs)
            self.up.insert(0, up)

    def decisions(self, bit: int) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
        """For each depth from 2 on (zeros, ones, weight, place above) of all decisions on a bit of the next byte.

        Then, for depth 2, their log probabilities with all longer contexts and
        their places among those of one-byte contexts; and each key's decision.
        """
        levels, place = [], None
        for depth, (runs, n) in enumerate(zip(self.runs, self.counts)):
            names = runs >> (8 - bit)
            first = np.flatnonzero(np.diff(names, prepend=-1))
            ones = np.add.reduceat(n * (runs >> (7 - bit) & 1), first)
            if depth:
                above = place[self.up[depth - 1][first]]
            else:
                above = (runs[first] >> 16) * 255 + (1 << bit) - 1 + ((runs[first] & 255) >> (8 - bit))
            levels.append([np.add.reduceat(n, first) - ones, ones, np.ones(len(first)), above])
            place = np.cumsum(np.diff(names, prepend=-1) != 0) - 1
        logs = _log_estimate(*levels[-1][:2])
        for level, longer in zip(levels[-2::-1], levels[:0:-1]):
            logs, level[2] = _weighted(_log_estimate(*level[:2]), np.bincount(longer[3], logs, len(level[0])))
        return levels, logs, levels[0][3], place

    def evidence(self) -> pa.Table:
        """Per one-byte context and decision: zeros, ones and log probability of all longer contexts."""
        parts = [(where, zeros, ones, logs) for levels, logs, where, _ in map(self.decisions, range(8))
                 for zeros, ones, *_ in levels[:1]]
        return pa.table([np.concatenate(column) for column in zip(*parts)], ["place", "zeros", "ones", "longer"])

    def log10(self, top: tuple) -> np.ndarray:
        """log10 probability of each key's last byte after the others; ``top`` is the mixture of one-byte contexts."""
        logs = np.zeros(len(self.runs[-1]))
        for bit in range(8):
            levels, _, _, place = self.decisions(bit)
            above = top
            for zeros, ones, weight, up in levels:
                above = _mixed(zeros, ones, weight, tuple(x[..., up] for x in above))
            logs += np.log10(above[2][self.runs[-1] >> (7 - bit) & 1, place])
        return logs


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * bw.BASE >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _branches(rows: pa.Table) -> _Branches:
    rows = rows.sort_by("key")
    return _Branches(rows["key"].to_numpy(), rows["n"].to_numpy())


class ContextTree:
    """Mixed probabilities of each next byte after every context of ``runs`` (key, n).

    ``log10`` holds those after no known byte and after each single byte, where nothing longer is known.
    """

    def __init__(self, runs: DataFrame) -> None:
        self.runs = runs
        evidence = (self._grouped(runs).applyInArrow(lambda rows: _branches(rows).evidence(),
                                                     "place long, zeros long, ones long, longer double")
                    .groupBy("place").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer"))).toArrow())
        zeros, ones, longer = (np.zeros(256 * 255, t) for t in (np.int64, np.int64, float))
        for table, name in ((zeros, "zeros"), (ones, "ones"), (longer, "longer")):
            table[evidence["place"].to_numpy()] = evidence[name].to_numpy()
        logs, weight = _weighted(_log_estimate(zeros, ones), longer)
        of_root = [x.reshape(256, 255).sum(0) for x in (zeros, ones, logs)]
        root = _mixed(*of_root[:2], _weighted(_log_estimate(*of_root[:2]), of_root[2])[1],
                      (np.full((2, 255), 0.5), np.ones(255), np.zeros((2, 255))))
        self.top = _mixed(zeros, ones, weight, tuple(np.tile(x, 256) for x in root))
        ended = np.log10(np.concatenate([(mix + left * chance).reshape(2, -1, 255) for chance, left, mix in (root, self.top)], 1))
        self.log10 = np.zeros((257, 1))
        for bit in range(8):
            own = ended[:, :, (1 << bit) - 1: (2 << bit) - 1]
            self.log10 = (self.log10[:, :, None] + own.transpose(1, 2, 0)).reshape(257, -1)

    @staticmethod
    def _grouped(runs: DataFrame):
        groups = runs.count() // GROUP + 1
        return runs.groupBy(F.pmod(F.hash(F.shiftright("key", 8 * (DEPTH - 1))), F.lit(groups)))

    def probabilities(self, asked: DataFrame | None = None) -> DataFrame:
        """(key, n, slot, log10) of all runs of bytes, and of those in ``asked`` (key) that the tree was not given."""
        top, runs = self.top, self.runs
        if asked is not None:
            runs = runs.unionByName(asked.select("key", F.lit(0).cast("long").alias("n"))).groupBy("key").agg(F.sum("n").alias("n"))

        def worked_out(rows: pa.Table) -> pa.Table:
            branches = _branches(rows)
            keys = branches.runs[-1]
            return pa.table([keys, branches.counts[-1], _slots(keys), branches.log10(top)], ["key", "n", "slot", "log10"])

        return self._grouped(runs).applyInArrow(worked_out, "key long, n long, slot long, log10 double")

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 probability of each of a few texts at hand, with its end; ``score_texts`` is for tables."""
        keys, at = np.unique(context_keys(*framed(data, bounds)), return_inverse=True)
        asked = self.runs.sparkSession.createDataFrame(pa.table([keys], ["key"]))
        found = self.probabilities(asked).join(F.broadcast(asked), "key", "left_semi").toArrow().sort_by("key")
        sums = np.concatenate([[0.0], np.cumsum(found["log10"].to_numpy()[at])])
        return np.diff(sums[bounds + np.arange(len(bounds))])


def fit_context_tree(texts: DataFrame, learned: Column | None = None) -> ContextTree:
    """The context tree of the rows of ``texts`` (text) for which ``learned`` holds, by default all.

    Runs of bytes that only other rows have are counted as 0, so that their probabilities can be asked for.
    """
    rows = texts.select("text", (F.lit(True) if learned is None else learned).alias("learned"))
    return ContextTree(saved(rows.mapInArrow(_count_bytes, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")),
                             "byte-runs"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in bw.slices(batches, "text", RUN_BYTES):
        words, first = bw.word_hashes(data, bounds, bw.NON_SPACE)
        learned = np.repeat(rows.column("learned").to_numpy(zero_copy_only=False), np.diff(first))
        names, at, n = np.unique(words, return_inverse=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), pa.array(n),
             pa.array(np.bincount(at, learned, len(names)).astype(np.int64))], ["word", "n", "known"])


RARE = pa.list_(pa.struct([("key", pa.int64()), ("here", pa.int64())]))


def _per_text(text: np.ndarray, keys: np.ndarray, texts: int) -> pa.Array:
    """For each of ``texts`` texts a list of its distinct keys and how often it has them."""
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    each = pa.StructArray.from_arrays([pa.array(keys[begin].view(np.int64)), pa.array(np.diff([*begin, len(keys)]))],
                                      fields=list(RARE.value_type))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[begin], np.arange(texts + 1)).astype(np.int32)), each)


def _score(slot_keys: np.ndarray, slot_logs: np.ndarray, frequent: np.ndarray, known: np.ndarray):
    """Sums up the frequent runs of bytes and words of texts and lists the others; ``frequent`` is sorted."""
    logs = np.log10(known + 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in bw.slices(batches, "text"):
            words, first = bw.word_hashes(data, bounds, bw.NON_SPACE)
            at = np.searchsorted(frequent, words)
            at[at == len(frequent)] = 0
            common = frequent[at] == words if len(frequent) else np.zeros(len(words), bool)
            total = lambda x, first: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
            own_logs = total(np.where(common, logs[at], 0.0), first) if len(frequent) else np.zeros(len(rows))
            own_known = total(common & (known[at] > 0), first) if len(frequent) else np.zeros(len(rows), np.int64)
            rare_words = _per_text(np.repeat(np.arange(len(rows)), np.diff(first))[~common], words[~common], len(rows))
            keys, first_key = context_keys(*framed(data, bounds)), bounds + np.arange(len(bounds))
            slot = _slots(keys)
            here = slot_keys[slot] == keys
            other = np.flatnonzero(~here)
            rare_runs = _per_text(np.searchsorted(first_key, other, "right") - 1, keys[other], len(rows))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("learned"), pa.array(np.diff(first) + 1), pa.array(own_logs),
                 pa.array(own_known.astype(np.int64)), pa.array(total(np.where(here, slot_logs[slot], 0.0), first_key)),
                 rare_words, rare_runs],
                ["doc_id", "learned", "n_tokens", "logs", "n_known", "score", "rare_words", "rare_runs"])
    return run


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """log10 probabilities of every text of ``docs`` (doc_id, text), learned from the rows for which ``learned`` holds.

    doc_id, learned, n_tokens, n_known, train_tokens, base_score, score.  Texts
    are lower-cased (A-Z).  Tokens are runs of non-blanks and one end for each
    text; base_score adds up their add-one estimates, n_known counts those that
    were learned.  ``score`` is the context tree's probability of all bytes and
    the end.  Null texts are empty, repeated rows count as often as they stand
    there, a null ``learned`` is false, and other columns are ignored.  With
    nothing learned, every byte is equally likely.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(learned, F.lit(False)).alias("learned"))
    runs = saved(fit_context_tree(texts, F.col("learned")).probabilities(), "byte-probabilities")
    best = (runs.groupBy("slot").agg(F.max(F.struct("n", "key", "log10")).alias("best"))
            .select("slot", "best.key", F.col("best.log10").cast("float").alias("log10")).toArrow())
    slot_keys, slot_logs = np.full(SLOTS, -1), np.zeros(SLOTS)
    slot_keys[best["slot"].to_numpy()], slot_logs[best["slot"].to_numpy()] = best["key"].to_numpy(), best["log10"].to_numpy()
    words = saved(texts.select("text", "learned").mapInArrow(_count_words, "word long, n long, known long")
                  .groupBy("word").agg(F.sum("n").alias("n"), F.sum("known").alias("known")), "word-counts")
    every = words.agg(F.sum("n"), F.sum("known"), F.count_if(F.col("known") > 0)).first()
    ends = texts.filter("learned").count()
    train_tokens, distinct = (every[1] or 0) + ends, every[2] + (ends > 0)
    is_frequent = F.col("n") >= max((every[0] or 0) / FREQUENT, 1)
    frequent = words.filter(is_frequent).select("word", "known").toArrow()
    names, known = frequent["word"].to_numpy().view(np.uint64), frequent["known"].to_numpy()
    order = np.argsort(names)
    scored = saved(texts.mapInArrow(
        _score(slot_keys, slot_logs, names[order], known[order]),
        "doc_id long, learned boolean, n_tokens long, logs double, n_known long, score double, "
        "rare_words array<struct<key: long, here: long>>, rare_runs array<struct<key: long, here: long>>")
        .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (scored.select("row", F.inline("rare_words"))
            .join(words.filter(~is_frequent & (F.col("known") > 0)).select(F.col("word").alias("key"), "known"), "key")
            .groupBy("row").agg(F.sum(F.col("here") * F.log10(F.col("known") + 1)).alias("rare_logs"),
                                F.sum("here").alias("rare_known")))
    rare_runs = (scored.select("row", F.inline("rare_runs")).join(runs.select("key", "log10"), "key")
                 .groupBy("row").agg(F.sum(F.col("here") * F.col("log10")).alias("rare_score")))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + float(np.log10(ends + 1))
    return scored.join(rare, "row", "left").join(rare_runs, "row", "left").select(
        "doc_id", "learned", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def document_scores(spark, folder: str) -> DataFrame:
    """Scores of all ``documents``, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(read(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
