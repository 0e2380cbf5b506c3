"""Near-duplicate documents by BagMinHash over weighted word shingles.

A text is a multiset of runs of five words. Every shingle owns a Poisson
process for each doubling interval of its weight, 0-1, 1-2, 2-4, 4-8, ...;
a point counts if its place in the interval lies below the shingle's weight.
Each point falls into one component of the signature, which keeps its
earliest point. Two signatures agree in a component with the probability of
the weighted Jaccard similarity. Bands of components find candidates, which
are then compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.common import free_name, map_batches, mix, shingles, text_key, whole_text, written
from tagweave.llm.links import code_lists, differing_bits, sketch_bits, text_classes
from tagweave.sources.tables import read_table

#: A pair with similarity 0.8 is missed with probability (1 - 0.8 ** ROWS) ** BANDS, 3 in 100,000.
BANDS, ROWS = 26, 5
#: Bands of the longer signatures whose sketches are compared in buckets with several classes.
LONG_BANDS = 200


def bag_signatures(texts: pa.Array, words: int = 5, size: int = BANDS * ROWS) -> np.ndarray:
    """Signatures as an array (texts, size); all infinite for a text without words."""
    values, owner = shingles(texts, words)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    weight = np.diff(np.append(first, len(values)))
    values, owner = values[first], owner[first]

    # One process for each element and interval that its weight reaches into.
    low, level, nodes = 0, 0, []
    while (reach := weight > low).any():
        nodes.append((mix(values[reach], 1000 + level), owner[reach], weight[reach], np.full(reach.sum(), low)))
        low, level = max(1, 2 * low), level + 1
    signature = np.full(len(texts) * size, np.inf)
    if not nodes:
        return signature.reshape(-1, size)
    seed, owner, weight, low = (np.concatenate(x) for x in zip(*nodes))
    time, number = np.zeros(len(seed)), 0
    while len(seed):
        # The next points of every process, more at once when few are left.
        points = int(np.clip(65536 // len(seed), 1, 32))
        draw = mix(seed[:, None] + mix(np.arange(number, number + points, dtype=np.uint64)))
        width = np.maximum(low, 1)[:, None]
        chance = ((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
        times = np.cumsum(np.concatenate((time[:, None], -np.log(chance) / width), axis=1), axis=1)[:, 1:]
        place = mix(draw, 1)
        component = (place % np.uint64(size)).astype(np.int64)
        unit = ((place >> np.uint64(32)) % width.astype(np.uint64)).astype(np.int64)
        counts = low[:, None] + unit < weight[:, None]
        np.minimum.at(signature, (owner[:, None] * size + component)[counts], times[counts])
        latest = signature.reshape(-1, size).max(axis=1)
        time, number = times[:, -1], number + points
        on = time < latest[owner]
        seed, owner, weight, low, time = seed[on], owner[on], weight[on], low[on], time[on]
    return signature.reshape(-1, size)


def band_codes(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit code for each band of each signature."""
    parts = np.ascontiguousarray(signature).view(np.uint64).reshape(len(signature), bands, -1)
    codes = np.zeros(parts.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
    for k in range(parts.shape[2]):
        codes = mix(codes ^ parts[:, :, k], k)
    return codes.view(np.int64)


def signed_documents(docs: DataFrame, words: int = 5, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, text_key, bands, sketch); bands is null for texts without words."""
    texts = docs.select("doc_id", text_key(whole_text()).alias("text_key"), whole_text().alias("text"))

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        signature = bag_signatures(batch.column(2), words, bands * rows)
        codes = code_lists(band_codes(signature, bands))
        empty = pa.array(np.isinf(signature[:, 0]))
        codes = pa.compute.if_else(empty, pa.scalar(None, codes.type), codes)
        columns = [batch.column(0), batch.column(1), codes, code_lists(sketch_bits(signature))]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "bands", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key binary, bands array<bigint>, sketch array<bigint>"
    return map_batches(texts, sign, schema, row_bytes=8 * bands * rows)


def near_copy_classes(docs: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """(doc_id, text_key, class_id, class_key) for every row.

    Documents are in one class if they have the same text, or texts at least
    ``least`` alike, directly or through others. ``class_id`` is the smallest
    doc_id with the class's first text and ``class_key`` that text's key.
    Texts with fewer than ``words`` words have one shingle, all their words.
    Documents whose text is null or has no words are classes of their own,
    with their own id and no class_key. Rows that repeat get a result each.
    """
    return text_classes(
        docs, signed_documents(docs, words), lambda texts: signed_documents(texts, words, LONG_BANDS),
        LONG_BANDS * ROWS, words, least,
    )


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_copy_classes(read_table(spark, sf_dir, "documents")).select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """One document of each class, that with the smallest doc_id, with its columns as they were.

    Documents without words all stay.
    """
    classes = near_copy_classes(docs, words, least)
    kept = F.col("class_key").isNull() | (
        (F.col("text_key") == F.col("class_key")) & F.col("doc_id").eqNullSafe(F.col("class_id"))
    )
    chosen = written(
        classes.where(kept).select("doc_id", "text_key", F.col("class_key").isNull().alias("all")).distinct(), "kept"
    ).select(F.col("doc_id").alias("chosen_id"), F.col("text_key").alias("chosen_key"), F.col("all").alias("chosen_all"))
    key, every = free_name(docs, "text_key"), free_name(docs, "chosen_all")
    keyed = docs.withColumn(key, text_key(whole_text()))
    chosen = chosen.withColumnRenamed("chosen_all", every)
    found = keyed.join(chosen, keyed["doc_id"].eqNullSafe(chosen["chosen_id"]) & (keyed[key] == chosen["chosen_key"]))
    # Rows that repeat a chosen document are told apart by a number for those that may all stay.
    number = F.when(F.col(every), F.monotonically_increasing_id())
    return found.withColumn(every, number).dropDuplicates(["doc_id", key, every]).select(*docs.columns)
