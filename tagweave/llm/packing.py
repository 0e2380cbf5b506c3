"""Pack tokenised documents into sequences of one length, by best-fit decreasing.

Documents are cut into full windows and a rest. Rests are placed from the
longest to the shortest, each into the open sequence with the least room that
still holds it. Which rests of one length go where depends only on how many
there are of each length, so the driver plans with those counts, at most one
for each token of a sequence, and Spark numbers and places the rests.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagweave.llm.common import map_batches, pieces_of, whole_text, written
from tagweave.sources.tables import read_table

SIZE = 2048
#: The token id that ends every document.
END = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How texts are split into words before byte pairs are merged.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded at once, about.
PART = 1 << 20

_WORD_END = re.compile(r"(?<=\S)(?= )")


class RoomTree:
    """A segment tree over the room left in sequences: which amounts do open sequences have?"""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        node = length + self.leaves
        if self.open[node]:
            return length
        while node > 1 and (node % 2 or not self.open[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go; ``counts[n]`` is the number with n tokens, the last n being a full sequence.

    Rows are (length, first, sequence, each, offset): pieces of ``length``
    numbered from ``first`` go into sequences from ``sequence`` on, ``each``
    of them side by side from ``offset``. Sequences with the same filling are
    handled together, so there are a few rows for each length, however many
    pieces there are.
    """
    size = len(counts) - 1
    tree, rooms, plan, made = RoomTree(size), {}, [], 0

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            rooms.setdefault(room, []).append((first, number))
            tree.set(room, True)

    for length in range(size, 0, -1):
        left, piece = int(counts[length]), 0
        while left:
            room = tree.tightest(length)
            if room is None:
                room, number = size, -(-left // (size // length))
                leave(size, made, number)
                made += number
            first, number = rooms[room].pop()
            if not rooms[room]:
                tree.set(room, False)
            each = room // length
            full = min(number, left // each)
            if full:
                plan.append((length, piece, first, each, size - room))
                leave(room - each * length, first, full)
                piece, left = piece + full * each, left - full * each
            if full < number and left:
                plan.append((length, piece, first + full, left, size - room))
                leave(room - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(room, first + full, number - full)
    return np.array(plan, np.int64).reshape(-1, 5)


def read_tokenizer(vocabulary_file: str):
    """The byte-pair tokenizer of a vocabulary in rank form: a line for each token, in base 64, and its id."""
    import tiktoken

    with open(vocabulary_file, "rb") as file:
        ranks = {base64.b64decode(token): int(number) for token, number in map(bytes.split, file)}
    return tiktoken.Encoding("documents", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def token_ids(tokenizer, text: str) -> bytes:
    """The ids of a text as little-endian 32-bit numbers.

    Long texts are encoded a part at a time, cut where a space follows a word, which no token spans.
    """
    ids, at = [], 0
    while at < len(text):
        cut = _WORD_END.search(text, at + PART)
        stop = cut.start() if cut else len(text)
        ids.append(tokenizer.encode_to_numpy(text[at:stop], disallowed_special=()).astype("<u4").tobytes())
        at = stop
    return b"".join(ids)


def cut_documents(docs: DataFrame, vocabulary_file: str, size: int = SIZE, end: int = END) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, part, nth): full windows and the rest of every document.

    ``nth`` numbers the pieces of one length in each ``part`` of the table from 0.
    """
    tokenizer = read_tokenizer(vocabulary_file)
    rows = docs.select("doc_id", whole_text().alias("text"), F.spark_partition_id().alias("part"))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, counts = np.array(end, "<u4").tobytes(), np.zeros(size + 1, np.int64)
        for batch in pieces_of(batches):
            owner, start, length, crc, total = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = token_ids(tokenizer, text.as_py()) + last
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at : at + 4 * size]
                    owner.append(i)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids) // 4)
            lengths = np.array(length)
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + counts[ordered]
            counts += np.bincount(lengths, minlength=size + 1)
            columns = [
                batch.column(0).take(pa.array(owner)), *(pa.array(c, pa.int64()) for c in (start, length, crc, total)),
                batch.column(2).take(pa.array(owner)), pa.array(nth),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part int, nth bigint"
    )


def pack_documents(docs: DataFrame, vocabulary_file: str, size: int = SIZE, end: int = END) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset) for every piece of every document.

    A document is the token ids of its text and then ``end``; a null or empty
    text has that one id. Each id lies in one piece: ids ``start`` to
    ``start + length`` of its document, stored in sequence ``sequence_id``
    from ``offset`` on. Sequences are filled from 0 without gaps up to at
    most ``size``. ``ids_crc32`` is the checksum of the piece's ids as
    little-endian 32-bit numbers. Names of special tokens in a text are
    ordinary text. Rows that repeat are packed each; an empty table has no
    sequences.
    """
    pieces = written(cut_documents(docs, vocabulary_file, size, end), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counts.withColumn("before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)))
    numbered = written(numbered, "piece-numbers")
    histogram = np.zeros(size + 1, np.int64)
    for row in numbered.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        histogram[row["length"]] = row["pieces"]
    plan = best_fit_plan(histogram)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    # Lengths and numbers of pieces in one sorted key.
    step = int(histogram.max()) + 1
    keys = plan[:, 0] * step + plan[:, 1]
    result = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        length, number = np.asarray(batch.column(2)), np.asarray(batch.column(5))
        row = np.searchsorted(keys, length * step + number, "right") - 1
        _, first, sequence, each, offset = plan[row].T
        nth = number - first
        columns = [*batch.columns[:5], pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
        return pa.RecordBatch.from_arrays(columns, names=[*result, "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        pieces.join(numbered, ["part", "length"]).select(*result, (F.col("before") + F.col("nth")).alias("number")), place,
        f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    )


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with the vocabulary in the folder TOKENIZER_DIR."""
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(read_table(spark, sf_dir, "documents"), vocabulary_file)
