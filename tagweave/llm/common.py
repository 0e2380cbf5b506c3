"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import tagweave
from tagweave.session import written as written

# Functions travel with the job, so executors need not have this package installed.
register_pickle_by_value(tagweave)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until the table has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_text(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def text_key(text: Column) -> Column:
    """128 bits that stand for a text in joins and groupings."""
    return F.unhex(F.md5(text))


def marked(docs: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """Join documents with marks on (doc_id, text_key) and keep the documents' columns.

    ``how`` is ``left_semi`` or ``left_anti``. A null doc_id equals a null.
    """
    key = free_name(docs, "text_key")
    left = docs.withColumn(key, text_key(whole_text()))
    right = marks.select(F.col("doc_id").alias("mark_id"), F.col("text_key").alias("mark_key"))
    same = left["doc_id"].eqNullSafe(right["mark_id"]) & (left[key] == right["mark_key"])
    return left.join(right, same, how).drop(key)


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str, row_bytes: int = 8
) -> DataFrame:
    """Apply ``work`` to Arrow batches, cut so that neither long texts nor results add up in memory.

    ``row_bytes`` is what ``work`` needs for a row besides its texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, row_bytes):
            out = work(batch)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)


def pieces_of(batches: Iterator[pa.RecordBatch], row_bytes: int = 8) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BATCH_BYTES``, or of one row."""
    for batch in batches:
        sizes = np.full(batch.num_rows, row_bytes, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                sizes += pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        total, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + BATCH_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


#: Text bytes that one call of a batch function gets, unless a single row has more.
BATCH_BYTES = 4 << 20


#: Bits of a filter for each hash in it, and most bits that one has, 128 MB. Beyond 30 million
#: hashes more others pass it, which costs time and changes no result.
BITS_EACH, MOST_BITS = 32, 1 << 30


class HashFilter:
    """Bits that tell which hashes are in a table; some others pass too."""

    def __init__(self, hashes: DataFrame):
        count = hashes.count()
        self.size = min(1 << max(20, (BITS_EACH * count).bit_length()), MOST_BITS)
        # Spark's bitmaps begin with the number 1.
        bit = F.pmod("hash", F.lit(self.size)) + 1
        words = hashes.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
        )
        bits = np.zeros(self.size // 8, np.uint8)
        # At most MOST_BITS bits come to the driver, in rows of 4 KB.
        for row in words.toLocalIterator():
            start = (row["bucket"] - 1) * 4096
            bits[start : start + 4096] = np.frombuffer(row["bits"], np.uint8)
        self.shared = hashes.sparkSession.sparkContext.broadcast(bits)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bit = (hashes & np.uint64(self.size - 1)).astype(np.int64)
        return (self.shared.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1

    def contains(self, hashes: Column) -> Column:
        """Whether each hash passes."""

        @F.pandas_udf("boolean")
        def passes(values: pd.Series) -> pd.Series:
            return pd.Series(self.passes(values.to_numpy().view(np.uint64)))

        return passes(hashes)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets between them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; another seed gives independent values."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and the n + 1 offsets between texts.

    Words are separated by ASCII white space and control characters. A word's
    hash is a polynomial in its bytes, evaluated for all words at once.
    """
    data, ends = utf8(texts)
    inside = np.concatenate(([False], data > 32, [False]))
    inside_here = inside[1:-1]
    first = inside_here & ~inside[:-2]
    last = inside_here & ~inside[2:]
    cut = ends[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    first[cut] = inside_here[cut]
    last[cut - 1] = inside_here[cut - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    length = stops - starts
    place = np.arange(len(data), dtype=np.int64)
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    power = np.cumprod(np.full(int(length.max()) + 1, _BASE, np.uint64))
    place = np.minimum(place, len(power) - 1)
    terms = np.where(inside_here, (data.astype(np.uint64) + np.uint64(1)) * power[place], np.uint64(0))
    hashes = mix(np.add.reduceat(terms, starts) + length.astype(np.uint64))
    return hashes, np.searchsorted(starts, ends)


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``words`` words, and the text that each lies in.

    A text with fewer words has one shingle, all of its words; one without
    words has none. Both arrays are in text order.
    """
    hashes, ends = word_hashes(texts)
    count = np.diff(ends)
    runs = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    owner = np.repeat(np.arange(len(count)), runs)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + ends[:-1][owner]
    stop = ends[1:][owner]
    out = np.zeros(len(owner), np.uint64)
    for k in range(words):
        at = start + k
        there = at < stop
        out = mix(out, k) + np.where(there, hashes[np.minimum(at, max(len(hashes) - 1, 0))], np.uint64(0))
    return mix(out), owner
