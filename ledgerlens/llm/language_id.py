"""Language of documents, by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions and gives every
position a probability for each language; a document's probabilities are the
means over all its positions.  It is trained in numpy by backpropagation
through time on short windows of a bounded sample of labelled documents
(``SAMPLE_DOCS`` for each language), and then sent to the tasks that label
all documents.  Long texts are read as windows of ``READ_BYTES`` bytes that
run side by side, so a text of any length is read in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import bytewise as bw
from ledgerlens.llm.tables import read

SAMPLE_DOCS = 400     # labelled documents for each language that the network learns from
SAMPLE_WINDOWS = 8    # windows taken from each, spread over the text
TRAIN_CHARS = 48
TRAIN_STEPS, BATCH, RATE = 350, 256, 0.01
STATES = 8            # hidden states of each direction
READ_BYTES = 128
READ_WINDOWS = 2048   # windows read side by side
UNKNOWN = "und"


class Direction:
    """One gated recurrent layer; arrays are (windows, states).

    Gates are straight lines cut off at 0 and 1, and candidates are x / (1 + |x|):
    both cost a fraction of the usual exponentials and learn as well here.
    """

    def __init__(self, rng: np.random.Generator) -> None:
        # For reset, update and candidate: what a byte adds, and what the old states add.
        self.byte = rng.normal(0, 0.3, (3, 256, STATES)).astype(np.float32)
        self.byte[:2] = self.byte[:2] / 3 + 0.5
        self.state = rng.normal(0, STATES ** -0.5, (3, STATES, STATES)).astype(np.float32)
        self.state[:2] /= 4

    def read(self, data: np.ndarray) -> Iterator[tuple]:
        """For each step, what ``learn`` needs; the new hidden states come first."""
        h = np.zeros((data.shape[1], STATES), np.float32)
        for step in data:
            reset, update, candidate = (table.take(step, axis=0) for table in self.byte)
            reset += h @ self.state[0]
            np.clip(reset, 0, 1, out=reset)
            update += h @ self.state[1]
            np.clip(update, 0, 1, out=update)
            recurrent = h @ self.state[2]
            candidate += reset * recurrent
            size = np.abs(candidate)
            size += 1
            candidate /= size
            new = h - candidate
            new *= update
            new += candidate
            yield new, h, reset, update, candidate, recurrent
            h = new

    def learn(self, data: np.ndarray, steps: list[tuple], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``byte`` and ``state`` from those of all hidden states, back through time."""
        d_byte, d_state = np.zeros_like(self.byte), np.zeros_like(self.state)
        d_inputs = np.empty((3, *data.shape, STATES), np.float32)
        d_h = np.zeros_like(steps[0][0])
        for t in range(len(data) - 1, -1, -1):
            _, before, reset, update, candidate, recurrent = steps[t]
            d_h = d_h + wanted[t]
            d_candidate = d_h * (1 - update) * (1 - np.abs(candidate)) ** 2
            d_update = d_h * (before - candidate) * ((update > 0) & (update < 1))
            d_reset = d_candidate * recurrent * ((reset > 0) & (reset < 1))
            d_inputs[:, t] = d_reset, d_update, d_candidate
            d_sums = np.stack([d_reset, d_update, d_candidate * reset])
            d_state += before.T @ d_sums
            d_h = d_h * update + (d_sums @ self.state.transpose(0, 2, 1)).sum(0)
        order = np.argsort(data.ravel(), kind="stable")
        present, begin = np.unique(data.ravel()[order], return_index=True)
        d_byte[:, present] = np.add.reduceat(d_inputs.reshape(3, -1, STATES)[:, order], begin, axis=1)
        return d_byte, d_state


class ByteNetwork:
    """Both directions and the layer that gives each position its language probabilities."""

    def __init__(self, languages: list[str], seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = Direction(rng), Direction(rng)
        self.out = np.zeros((2 * STATES, len(languages)), np.float32)

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """(bytes, windows, languages) for windows of bytes in columns."""
        scores = np.stack([step[0] @ self.out[:STATES] for step in self.ahead.read(data)])
        for t, step in enumerate(self.back.read(data[::-1])):
            scores[len(data) - 1 - t] += step[0] @ self.out[STATES:]
        np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
        scores /= scores @ np.ones((len(self.languages), 1), np.float32)
        return scores

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 2) -> None:
        """Fits all weights to (windows, bytes) with one label each, by Adam."""
        rng = np.random.default_rng(seed)
        weights = [self.ahead.byte, self.ahead.state, self.back.byte, self.back.state, self.out]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for k in range(1, TRAIN_STEPS + 1):
            pick = rng.integers(0, len(windows), BATCH)
            data = np.ascontiguousarray(windows[pick].T)
            ahead, back = list(self.ahead.read(data)), list(self.back.read(data[::-1]))
            states = np.stack([np.concatenate([a[0], b[0]], 1) for a, b in zip(ahead, back[::-1])])
            scores = np.exp(np.clip(states @ self.out, -40, 40))
            error = scores / scores.sum(2, keepdims=True)
            error[:, np.arange(BATCH), labels[pick]] -= 1
            error /= error.shape[0] * BATCH
            wanted = error @ self.out.T
            slopes = [*self.ahead.learn(data, ahead, wanted[:, :, :STATES]),
                      *self.back.learn(data[::-1], back, wanted[::-1, :, STATES:]),
                      states.reshape(-1, 2 * STATES).T @ error.reshape(-1, error.shape[2])]
            rate = RATE * min(1.0, 2 * (1 - k / (TRAIN_STEPS + 1)))
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)


def train_network(docs: DataFrame) -> ByteNetwork:
    """A network trained on a sample of ``docs`` (doc_id, text, lang); rows without lang or text are left out."""
    labelled = docs.filter("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    network = ByteNetwork(sorted(counts))
    if not counts:
        return network
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, SAMPLE_DOCS / n)])
    drawn = F.pmod(F.xxhash64(F.lit(SAMPLE_DOCS), "doc_id"), F.lit(1 << 30)) / (1 << 30) < share[F.col("lang")]
    begins = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_WINDOWS - 1)), lambda k: F.substring(
        F.col("text"), (F.length("text") * k / SAMPLE_WINDOWS + 1).cast("int"), F.lit(TRAIN_CHARS)))
    sample = labelled.filter(drawn).select("doc_id", "lang", F.explode(begins).alias("window")).toPandas()
    sample = sample.sort_values(["doc_id", "window"])
    windows = np.full((len(sample), TRAIN_CHARS), 32, np.uint8)
    for row, text in zip(windows, sample.window):
        data = np.frombuffer(text.encode()[:TRAIN_CHARS], np.uint8)
        row[: len(data)] = data
    if len(sample):
        network.train(windows, np.array([network.languages.index(x) for x in sample.lang]))
    return network


def _label(network: ByteNetwork):
    n_languages = len(network.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in bw.slices(batches, "text"):
            sizes = np.diff(bounds)
            count = -(-sizes // READ_BYTES)
            owner = np.repeat(np.arange(len(rows)), count)
            padded = np.full(int(count.sum()) * READ_BYTES, 32, np.uint8)
            shift = np.repeat((np.cumsum(count) - count) * READ_BYTES - bounds[:-1], sizes)
            padded[np.arange(len(data)) + shift] = data
            windows, held = padded.reshape(-1, READ_BYTES), np.full(len(owner), READ_BYTES)
            some = count > 0
            held[np.cumsum(count)[some] - 1] = (sizes - (count - 1) * READ_BYTES)[some]
            total, own = np.zeros((n_languages, len(rows))), np.zeros((n_languages, len(rows)))
            for k in range(0, len(windows), READ_WINDOWS):
                part, which = windows[k: k + READ_WINDOWS], owner[k: k + READ_WINDOWS]
                given = network.probabilities(np.ascontiguousarray(part.T))
                # Padding takes no part, so every byte of the text weighs the same.
                short = np.flatnonzero(held[k: k + READ_WINDOWS] < READ_BYTES)
                given[:, short] *= (np.arange(READ_BYTES)[:, None] < held[k: k + READ_WINDOWS][short])[:, :, None]
                sums, labelled = given.sum(0), (given > 0.5).sum(0)
                for lang in range(n_languages):
                    total[lang] += np.bincount(which, sums[:, lang], len(rows))
                    own[lang] += np.bincount(which, labelled[:, lang], len(rows))
            total, own = total / np.maximum(sizes, 1), own / np.maximum(sizes, 1)
            known = rows.column("has_letter").to_numpy(zero_copy_only=False) & (count > 0) & (n_languages > 0)
            lang = total.argmax(0) if n_languages else np.zeros(len(rows), int)
            names = [network.languages[k] if ok else UNKNOWN for k, ok in zip(lang, known)]
            score, positions = np.zeros(len(rows)), np.zeros(len(rows))
            score[known] = total[lang, np.arange(len(rows))][known] if n_languages else 0
            positions[known] = own[lang, np.arange(len(rows))][known] if n_languages else 0
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1)),
                 pa.array(np.clip(positions, 0, 1))], ["doc_id", "lang_pred", "score", "positions"])
    return run


def predict_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, lang_pred, score and positions.

    score is the language's mean probability over the text, positions the
    share of positions that are more likely of it than not.  A text that is
    null or holds no letter is ``und`` with score 0, as is every text if
    nothing was learnt.  Repeated rows each get their result, no rows give
    none, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return texts.mapInArrow(_label(network), "doc_id long, lang_pred string, score double, positions double")


def held_out() -> Column:
    """Documents that nothing is learnt from: a third, by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of all ``documents``, learnt from those that are not held out."""
    docs = read(spark, folder, "documents")
    network = train_network(docs.filter(~held_out()))
    return predict_language(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score",
                                                  "positions")
