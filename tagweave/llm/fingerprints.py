"""MinHash fingerprints of documents, and of how they compare with edited texts.

A fingerprint holds, for each of a number of universal hash functions, the
smallest value over a text's word shingles. The share of equal values
estimates the Jaccard similarity of two texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.common import map_batches, mix, pieces_of, shingles, text_key, whole_text, written
from tagweave.llm.links import code_lists, sketch_bits, text_classes
from tagweave.sources.tables import read_table

#: Hash functions of a fingerprint, and its bands. A pair with similarity 0.8 shares none once in 20 million pairs.
SIZE, BANDS = 128, 32
#: Hash functions of the longer fingerprints whose sketches are compared in buckets with several classes.
LONG_SIZE = 1024


def minhash(texts: pa.Array, words: int = 5, size: int = SIZE) -> np.ndarray:
    """uint16 array (texts, size): 16 bits of a hash of each minimum; all ones without words.

    The minima of long texts are small numbers, so their own upper bits would be alike in all of them.
    """
    values, owner = shingles(texts, words)
    values = (values >> np.uint64(32)).astype(np.uint32)
    out = np.full((len(texts), size), 0xFFFF, np.uint16)
    if len(values) == 0:
        return out
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    some = owner[starts]
    hashed = np.empty_like(values)
    # Odd multipliers and additions of the hash functions h(x) = a x + b modulo 2^32.
    seeds = mix(np.arange(2 * size, dtype=np.uint64), 77).astype(np.uint32)
    times, plus = seeds[:size] | np.uint32(1), seeds[size:]
    for k in range(size):
        np.multiply(values, times[k], out=hashed)
        np.add(hashed, plus[k], out=hashed)
        out[some, k] = mix(np.minimum.reduceat(hashed, starts).astype(np.uint64)) >> np.uint64(48)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal values, row by row."""
    return (a == b).mean(axis=1)


def _bytes(prints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in prints.astype(">u2")], pa.binary())


RESULT = (
    "n_chars bigint, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double"
)


def _compared(texts: list[str], following: list[str]) -> list[pa.Array]:
    """The columns of ``RESULT`` for texts and the text that follows each."""
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
    chained = all(a is b for a, b in zip(texts[1:], following))
    prints = minhash(pa.array([*texts, *following[-1:]] if chained else [*texts, *following], pa.large_string()))
    own, after = prints[: len(texts)], prints[1:] if chained else prints[len(texts) :]
    changed = minhash(pa.array(edited, pa.large_string()))
    return [
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        _bytes(own), _bytes(changed),
        pa.array(likeness(own, changed)), pa.array(likeness(own, after)),
    ]


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """doc_id and the columns of ``RESULT`` for every row, fingerprints as hexadecimal text.

    The edited text of a document has its last half, rounded down, replaced
    by as many characters from the start of the next document (or all it
    has), in descending order of doc_id; the first follows the last. Nulls
    come last, and rows with equal ids are ordered by their text's hash. Null
    texts count as empty. Texts with fewer than five words have one shingle,
    all their words; those without words have fingerprints that are equal to
    each other and unlike all others.

    Documents are sorted into ranges of doc_id. Only the first and last
    document of each range are matched across ranges.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    order = [F.col("doc_id").desc_nulls_last(), F.col("key")]
    rows = docs.select("doc_id", whole_text().alias("text"), F.xxhash64(whole_text()).alias("key"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select("doc_id", "text", F.spark_partition_id().alias("part"))
    schema = f"doc_id {kind}, part int, edge string, text string, {RESULT}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "part", "edge", "text", *[c.split()[0] for c in RESULT.split(", ")]]
        types = [pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]

        def edge(name: str, row: pa.RecordBatch) -> pa.RecordBatch:
            columns = [row.column(0), row.column(2), pa.array([name]), row.column(1), *[pa.nulls(1, t) for t in types]]
            return pa.RecordBatch.from_arrays(columns, names=names)

        held = None
        for batch in pieces_of(batches):
            if held is None:
                yield edge("first", batch.slice(0, 1))
            else:
                batch = pa.concat_batches([held, batch])
            texts, n = batch.column(1).to_pylist(), batch.num_rows - 1
            if n:
                done = batch.slice(0, n)
                columns = [done.column(0), done.column(2), pa.nulls(n, pa.string()), pa.nulls(n, pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, *_compared(texts[:-1], texts[1:])], names=names)
            held = batch.slice(n)
        if held is not None:
            yield edge("last", held)

    found = written(rows.mapInArrow(run, schema), "fingerprints")
    results = [c.split()[0] for c in RESULT.split(", ")]
    # One number for each range, in order.
    parts = sorted(r[0] for r in found.where("edge = 'last'").select("part").collect())
    after = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    first = found.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("next_text"))
    last = found.where("edge = 'last'").select("doc_id", "part", "text")
    pairs = last.join(after, "part").join(first, "next_part").select("doc_id", "text", "next_text")

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = _compared(batch.column(1).to_pylist(), batch.column(2).to_pylist())
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *results])

    edges = map_batches(pairs, compare, f"doc_id {kind}, {RESULT}")
    whole = found.where("edge IS NULL").select("doc_id", *results).unionByName(edges)
    return whole.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def signed_texts(docs: DataFrame, words: int = 5, size: int = SIZE, bands: int = BANDS) -> DataFrame:
    """(doc_id, text_key, bands, sketch): codes of the bands of each fingerprint, null for texts without words."""
    rows = docs.select("doc_id", text_key(whole_text()).alias("text_key"), whole_text().alias("text"))

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = minhash(batch.column(2), words, size).astype(np.uint64)
        parts = prints.reshape(len(prints), bands, -1)
        codes = np.zeros(parts.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
        for k in range(parts.shape[2]):
            codes = mix(codes ^ parts[:, :, k], k)
        codes = code_lists(codes.view(np.int64))
        codes = pc.if_else(pa.array((prints == 0xFFFF).all(axis=1)), pa.scalar(None, codes.type), codes)
        columns = [batch.column(0), batch.column(1), codes, code_lists(sketch_bits(prints))]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "bands", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key binary, bands array<bigint>, sketch array<bigint>"
    return map_batches(rows, sign, schema, row_bytes=8 * size)


def similar_texts(docs: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """(doc_id, text_key, class_id, class_key) for every row.

    Documents are in one class if their texts are equal, or share a band of
    their fingerprints and have a Jaccard similarity of at least ``least``,
    directly or through others. ``class_id`` is the smallest doc_id with the
    class's first text. Texts that are null or have no words are classes of
    their own, without a ``class_key``.
    """
    return text_classes(
        docs, signed_texts(docs, words), lambda texts: signed_texts(texts, words, LONG_SIZE),
        LONG_SIZE, words, least,
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and of its edited text, and the class of similar texts it belongs to.

    Rows with one doc_id and different texts all get the smallest of their classes.
    """
    docs = read_table(spark, sf_dir, "documents")
    # This moves all texts, so it comes first, while nothing else is stored.
    prints = fingerprint_with_edits(docs)
    classes = similar_texts(docs).groupBy(F.col("doc_id").alias("of")).agg(F.min("class_id").alias("class_id"))
    return prints.join(classes, F.col("doc_id").eqNullSafe(F.col("of")), "left").drop("of")
