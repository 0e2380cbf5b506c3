"""Find benchmark passages in documents by spaced-seed hashing.

A seed is a hash of some of the words in a short stretch; the mask says which
words count and which are ignored. A replaced word breaks only the seeds in
which it counts, so passages that were edited still share seeds. Wherever a
document and a benchmark item share a seed, the two are laid against each
other and compared word by word.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.common import marked, text_key, whole_text, written
from tagweave.sources.tables import read_table

#: Places of the words that count, in stretches of at most ten words.
MASKS = ((0, 1, 3, 4, 7, 9), (0, 2, 3, 5, 6, 7))

#: Items with at most so many words are found by their parts instead, see ``_parts``.
SHORT = 12

#: Benchmark seeds that are sent to every executor, about 100 MB; more are joined by a shuffle.
BROADCAST_SEEDS = 2_000_000
#: Words of the items to compare with documents that are sent likewise, about 50 MB.
BROADCAST_WORDS = 10_000_000


def _words(text):
    """Hashes of the lower-case words, which are runs of letters and digits."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda w: F.hash(w))


def _seeds(words: str, masks):
    """array<array<bigint>>: for each mask the seed at every place."""
    w = F.col(words)

    def of(number, mask):
        places = F.when(F.size(w) > max(mask), F.sequence(F.lit(0), F.size(w) - 1 - max(mask)))
        return F.transform(places, lambda i: F.xxhash64(F.lit(number), *[w[i + o] for o in mask]))

    return [of(n, m) for n, m in enumerate(masks)]


def _parts(size: int, least: float) -> list[tuple[int, int]]:
    """(start, length) of the parts of a short item: one more than words may be replaced, so that one is whole."""
    count = size - math.ceil(size * least) + 1
    cuts = [size * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _run(words, start, length: int):
    """The seed of ``length`` words in a row."""
    return F.xxhash64(F.lit(-length), F.slice(words, start + 1, length))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, least: float = 0.8, masks=MASKS
) -> DataFrame:
    """(doc_id, text_key, item_id, n_equal, n_words, word) for each document and item it holds.

    An item is in a document if some ``window`` words of it, or all if it has
    fewer, lie in the document in their order, at least the share ``least``
    of them unchanged and none inserted or dropped. ``n_equal`` of the item's
    ``n_words`` words are the same; ``word`` is where in the document the
    item would begin, from 0. Null texts count as empty, and items
    without words are in no document. Items with equal ids or texts are found
    alike, and documents that repeat once. Items of up to ``SHORT`` words are
    always found; of longer ones a passage with as many replaced words as
    allowed may rarely be missed, if every seed in it holds one.
    """
    items = benchmark.select("item_id", _words(whole_text()).alias("item_words")).distinct()
    items = written(items, "benchmark-words")
    item_seeds = items.select("item_id", F.explode(F.array(*[
        F.transform(s, lambda x, i: F.struct(x.alias("seed"), i.alias("item_place")))
        for s in _seeds("item_words", masks)
    ])).alias("found")).select("item_id", F.inline("found"))
    sizes = [r[0] for r in items.select(F.size("item_words")).distinct().collect() if 0 < r[0] <= SHORT]
    for size in sizes:
        parts = [F.struct(_run("item_words", F.lit(start), n).alias("seed"), F.lit(start).alias("item_place")) for start, n in _parts(size, least)]
        item_seeds = item_seeds.unionByName(items.where(F.size("item_words") == size).select("item_id", F.inline(F.array(*parts))))
    lengths = sorted({n for size in sizes for _, n in _parts(size, least)})
    seeds = written(item_seeds, "benchmark-seeds")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)

    keyed = docs.select("doc_id", text_key(whole_text()).alias("text_key"), whole_text().alias("text"))
    words = keyed.select("doc_id", "text_key", _words(F.col("text")).alias("words"))
    # Only lengths that short items need, so mostly none.
    runs = lambda n: F.transform(F.when(F.size("words") >= n, F.sequence(F.lit(0), F.size("words") - n)), lambda i: _run("words", i, n))
    by_mask = words.select("doc_id", "text_key", F.explode(F.array(*_seeds("words", masks), *map(runs, lengths))).alias("seeds"))
    places = by_mask.select("doc_id", "text_key", F.posexplode("seeds").alias("place", "doc_seed"))
    # The item's words run from ``begin`` in the document, which may be before its first word.
    begin = F.col("place") - F.col("item_place")
    hits = (
        places.join(seeds, F.col("doc_seed") == F.col("seed"))
        .select("doc_id", "text_key", "item_id", begin.alias("begin"))
        .distinct()
        .join(items, "item_id")
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
        .agg(F.collect_list(F.struct("item_id", "begin", "item_words")).alias("hits"))
    )
    hits = written(hits, "benchmark-hits")
    size = F.aggregate("hits", F.lit(0), lambda n, hit: n + F.size(hit["item_words"]) + 10)
    if (hits.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_WORDS:
        hits = F.broadcast(hits)
    total = lambda values: F.aggregate(values, F.lit(0), lambda a, x: a + x)

    def equal(hit):
        return F.transform(
            hit["item_words"],
            lambda word, i: F.coalesce(
                (F.when(i + hit["begin"] >= 0, F.get("words", i + hit["begin"])) == word).cast("int"), F.lit(0)
            ),
        )

    def dense(hit):
        size = F.size(hit["same"])
        width = F.least(size, F.lit(window))
        starts = F.sequence(F.lit(1), size - width + 1)
        return F.exists(starts, lambda start: total(F.slice(hit["same"], start, width)) >= F.ceil(width * least))

    compared = F.transform("hits", lambda h: F.struct(h["item_id"].alias("item_id"), h["begin"].alias("word"), equal(h).alias("same")))
    same_text = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return (
        keyed.join(hits, same_text)
        .select("doc_id", "text_key", "hits", _words(F.col("text")).alias("words"))
        .select("doc_id", "text_key", F.explode(F.filter(compared, dense)).alias("hit"))
        .groupBy("doc_id", "text_key", "hit.item_id")
        .agg(F.max(F.struct(
            total(F.col("hit.same")).alias("n_equal"), F.size("hit.same").alias("n_words"), F.col("hit.word").alias("word")
        )).alias("best"))
        .select("doc_id", "text_key", "item_id", "best.*")
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it begins."""
    found = find_benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.drop("text_key")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark passage, with their columns as they were."""
    found = find_benchmark_passages(docs, benchmark).select("doc_id", "text_key").distinct()
    return marked(docs, written(found, "contaminated"), "left_anti")
