"""Training sequences of fixed length: concatenate all documents' tokens and cut.

1. Every partition is tokenised once; each document is written with its place
   among the partition's tokens.
2. The partitions' totals (one number each) are summed up to give every
   partition its place among all tokens.
3. Each document is cut where a window of ``length`` tokens ends.  A document
   that crosses such a boundary gives one piece for each window.

Only the last sequence can need padding.  Both passes run over partitions of
any size without gathering anything but the totals.

Token ids are those of the byte-level BPE file ``byte_bpe_50k`` of the
tokenizer folder, read here as ranks, which encodes several times faster than
the JSON form of the same vocabulary and gives the same ids.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import bytewise as bw
from ledgerlens.llm.tables import read, saved

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 1


def load_encoding(folder: str):
    """The vocabulary of the tokenizer folder; special tokens' strings are ordinary text."""
    import tiktoken

    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _tokenise(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, partition, place = load_encoding(folder), TaskContext.get().partitionId(), 0
        for rows, _, _ in bw.slices(batches, "text"):
            ids = [np.array(encoding.encode_ordinary(text or "") + [END_OF_DOCUMENT], np.int32)
                   for text in rows.column("text").to_pylist()]
            ends = np.cumsum([len(i) for i in ids])
            bounds = np.concatenate([[0], ends]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.full(len(ids), partition, np.int32)),
                 pa.array(place + bounds[:-1].astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))],
                ["doc_id", "partition", "place", "ids"])
            place += int(ends[-1])
    return run


def _cut(partitions: np.ndarray, places: np.ndarray, length: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, bounds = lists.values.to_numpy(), lists.offsets.to_numpy().astype(np.int64)
            total = np.diff(bounds)
            at = places[np.searchsorted(partitions, batch.column("partition").to_numpy())]
            at = at + batch.column("place").to_numpy()
            pieces = (at + total - 1) // length - at // length + 1
            row = np.repeat(np.arange(len(batch)), pieces)
            window = at[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(window * length, at[row])
            end = np.minimum((window + 1) * length, (at + total)[row])
            start, first = begin - at[row], bounds[row] + begin - at[row]
            stop = first + end - begin
            columns = [batch.column("doc_id").take(pa.array(row)), start, end - begin,
                       np.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(first, stop)], np.int64),
                       total[row], window, begin - window * length]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(
                    pa.array(np.concatenate([first, stop[-1:]]).astype(np.int32)), pa.array(ids)))
                names.append("ids")
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)
    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str, length: int = 2048, with_ids: bool = True) -> DataFrame:
    """Pieces of documents (columns doc_id, text) in sequences of ``length`` tokens.

    One row per piece: doc_id, start (the document's tokens before it),
    length, ids_crc32 (unsigned, of the ids as little-endian 32-bit numbers),
    doc_tokens, sequence_id, offset (its place in the sequence) and, unless
    ``with_ids`` is off, the ids.  Every document ends with id 1; a null or
    empty text is that id alone.  Other columns are ignored, repeated rows are
    packed as often as they occur, and no rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokens = saved(texts.mapInArrow(_tokenise(tokenizer_dir),
                                    "doc_id long, partition int, place long, ids array<int>"), "tokens")
    totals = tokens.groupBy("partition").agg(F.max(F.col("place") + F.size("ids")).alias("n")).toPandas()
    totals = totals.sort_values("partition")
    places = np.concatenate([[0], np.cumsum(totals.n.to_numpy(np.int64))])[:-1]
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long" + ", ids array<int>" * with_ids)
    return tokens.mapInArrow(_cut(totals.partition.to_numpy(np.int32), places, length, with_ids), schema)


def packed_documents(spark, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens, with a checksum for each piece."""
    return pack_documents(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"], with_ids=False)
