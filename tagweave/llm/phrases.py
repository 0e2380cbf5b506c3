"""Mine the phrases of each language whose words stand together more often than apart.

The counts are exact and found by partitioning (SON): a phrase that is
frequent in all texts is frequent in at least one shard of them, measured by
the shard's share of the words. So every shard is mined by itself for the
phrases that reach its share of the support, and only those that can be
frequent by what the shards report are counted in all texts. Phrases grow
word by word: longer ones are only looked for where the shorter ones in them
can be frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagweave.llm.common import HashFilter, mix, pieces_of, utf8, whole_text, written
from tagweave.llm.words import find_words, letter_table
from tagweave.sources.tables import read_table

BREAKS = b".,;:!?\n\x0b\x0c\r"
WORDS = letter_table(BREAKS + b" \t")
#: Words from which on a shard is full. A task mines one at once, and several tasks share an executor's memory.
SHARD_WORDS = 500_000
#: Parts in which the best phrases of a language are found before they are ranked together.
RANK_PARTS = 64

_BREAK = np.zeros(256, bool)
_BREAK[list(BREAKS)] = True


@dataclass(frozen=True)
class Shard:
    """The words of some texts: hashes that differ by language, and the piece of text that each lies in."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray
    languages: np.ndarray
    names: dict[int, str]

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of the ``size`` words from every word on, and whether they lie in one piece."""
        count = max(len(self.hashes) - size + 1, 0)
        out = self.hashes[:count]
        for k in range(1, size):
            out = mix(out, k) + self.hashes[k : k + count]
        return out, self.pieces[:count] == self.pieces[size - 1 : size - 1 + count]

    def texts(self, first: np.ndarray, size: int) -> list[str]:
        """The ``size`` words from each of the places ``first`` on."""
        places = first[:, None] + np.arange(size)
        words = zip(self.starts[places].tolist(), self.stops[places].tolist())
        return [b" ".join([self.data[i:j] for i, j in zip(a, b)]).lower().decode() for a, b in words]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Shards of about ``SHARD_WORDS`` words from batches of (language, lang, text)."""
    held, count = [], 0
    for batch in pieces_of(batches):
        data, ends = utf8(batch.column(2))
        hashes, starts, stops, places = find_words(data, ends, WORDS)
        owner = np.repeat(np.arange(batch.num_rows), np.diff(places))
        language = np.asarray(batch.column(0))
        held.append((data, starts, stops, hashes, np.cumsum(_BREAK[data], dtype=np.int64)[starts] + owner, language[owner], batch))
        count += len(hashes)
        if count >= SHARD_WORDS:
            yield _joined(held)
            held, count = [], 0
    if count:
        yield _joined(held)


def _joined(held: list[tuple]) -> Shard:
    data, starts, stops, hashes, pieces, languages, batches = zip(*held)
    before = np.cumsum([0, *map(len, data[:-1])])
    # Pieces of different batches get different numbers.
    passed = np.cumsum([0, *(len(d) + b.num_rows for d, b in zip(data, batches))])
    languages = np.concatenate(languages)
    names = {}
    for batch in batches:
        names |= dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
    return Shard(
        b"".join(d.tobytes() for d in data),
        np.concatenate([s + b for s, b in zip(starts, before)]), np.concatenate([s + b for s, b in zip(stops, before)]),
        mix(np.concatenate(hashes) ^ languages.view(np.uint64)),
        np.concatenate([p + b for p, b in zip(pieces, passed)]), languages, names,
    )


def _each_shard(docs: DataFrame, work: Callable[[Shard], pa.RecordBatch], schema: str) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    rows = docs.select(F.xxhash64(lang).alias("language"), lang.alias("lang"), whole_text().alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(work, _shards(batches))

    return rows.mapInArrow(run, schema)


def _inside(shard: Shard, size: int, part: int, known: HashFilter) -> np.ndarray:
    """Whether all runs of ``part`` words in the phrase of ``size`` words at every place pass ``known``."""
    hashes, whole = shard.phrases(part)
    passed = whole & known.passes(hashes)
    count = max(len(shard.hashes) - size + 1, 0)
    out = np.ones(count, bool)
    for k in range(size - part + 1):
        out &= passed[k : k + count]
    return out


def _locally_frequent(docs: DataFrame, sizes: tuple[int, ...], part: int, known: HashFilter, totals: dict, least: int) -> DataFrame:
    """(hash) of the phrases of ``sizes`` words that can occur ``least`` times by what the shards report.

    A shard with a share s of a language's words reports the phrases that
    occur ceil(least * s) times in it, with what exceeds the most that an
    unreported phrase can have there.
    """

    def mine(shard: Shard) -> pa.RecordBatch:
        languages, words = np.unique(shard.languages, return_counts=True)
        support = np.array([-(-least * int(n) // totals[code]) for code, n in zip(languages.tolist(), words)])
        # Rows without a hash tell what an unreported phrase can have.
        out = [(languages, np.zeros(len(languages), np.int64), support - 1, np.zeros(len(languages), bool))]
        for size in sizes:
            hashes, whole = shard.phrases(size)
            places = whole & _inside(shard, size, part, known)
            for code, needed in zip(languages, support):
                some, times = np.unique(hashes[places & (shard.languages[: len(places)] == code)], return_counts=True)
                some, times = some[times >= needed], times[times >= needed]
                out.append((np.full(len(some), code), some.view(np.int64), times - needed + 1, np.ones(len(some), bool)))
        language, hashes, excess, given = (np.concatenate(x) for x in zip(*out))
        columns = [pa.array(language), pa.array(hashes, mask=~given), pa.array(excess.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["language", "hash", "excess"])

    sums = _each_shard(docs, mine, "language bigint, hash bigint, excess bigint").groupBy("language", "hash").agg(F.sum("excess").alias("excess"))
    sums = written(sums.where(f"hash IS NULL OR excess > 0"), "local-phrases")
    unseen = sums.where("hash IS NULL").select(F.col("language").alias("of"), F.col("excess").alias("unseen"))
    return sums.where("hash IS NOT NULL").join(F.broadcast(unseen), F.col("language") == F.col("of")).where(
        F.col("excess") + F.col("unseen") >= least
    ).select("hash")


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, times) with exact counts from ``least`` on, and (lang, n), each language's words.

    Single words are phrases too.
    """

    def count_words(shard: Shard) -> pa.RecordBatch:
        languages = np.unique(shard.languages)
        counts = [np.unique(shard.hashes[shard.languages == code], return_counts=True) for code in languages]
        language = np.repeat(languages, [len(hashes) for hashes, _ in counts])
        hashes, times = (np.concatenate(x) for x in zip(*counts))
        lang = pa.array([shard.names[code] for code in language.tolist()], pa.string())
        columns = [pa.array(language), lang, pa.array(hashes.view(np.int64)), pa.array(times)]
        return pa.RecordBatch.from_arrays(columns, names=["language", "lang", "hash", "times"])

    words = _each_shard(docs, count_words, "language bigint, lang string, hash bigint, times bigint")
    words = written(words.groupBy("language", "lang", "hash").agg(F.sum("times").alias("times")), "word-counts")
    sizes = written(words.groupBy("language", "lang").agg(F.sum("times").alias("n")), "language-sizes")
    totals = {row["language"]: row["n"] for row in sizes.collect()}
    single = words.where(F.col("times") >= least).select("hash")
    known, found = HashFilter(single), [single]
    if longest > 1:
        found.append(written(_locally_frequent(docs, (2,), 1, known, totals, least), "pairs"))
        known = HashFilter(found[-1])
    if longest > 2:
        found.append(written(_locally_frequent(docs, tuple(range(3, longest + 1)), 2, known, totals, least), "phrases"))
    candidates = [HashFilter(f) for f in found]

    def count(shard: Shard) -> pa.RecordBatch:
        language, phrases, sizes_of, times_of = [], [], [], []
        for size in range(1, longest + 1):
            hashes, whole = shard.phrases(size)
            places = np.flatnonzero(whole)
            places = places[candidates[min(size, 3) - 1].passes(hashes[places])]
            _, first, times = np.unique(hashes[places], return_index=True, return_counts=True)
            phrases += shard.texts(places[first], size)
            language.append(shard.languages[places[first]])
            sizes_of.append(np.full(len(first), size, np.int32))
            times_of.append(times)
        lang = pa.array([shard.names[code] for code in np.concatenate(language).tolist()], pa.string())
        columns = [lang, pa.array(phrases, pa.string()), pa.array(np.concatenate(sizes_of)), pa.array(np.concatenate(times_of))]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "times"])

    counted = _each_shard(docs, count, "lang string, phrase string, words int, times bigint")
    counted = counted.groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    return written(counted, "phrase-counts"), sizes.select("lang", "n")


def mine_phrases(
    docs: DataFrame, least: int = 30, longest: int = 4, covered: float = 0.8, top: int = 2000
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language, the closest first.

    Texts are cut at punctuation and line ends, and words at spaces and tabs;
    A-Z are lower-cased. A phrase has 2 to ``longest`` words and occurs
    ``a``, at least ``least``, times. Of its cuts in two parts, which occur
    ``l`` and ``r`` times, the one with the least score counts, the first of
    equals; the score is a's share of the mean of l and r in millionths. A
    phrase that mostly (``covered``) occurs inside one longer frequent phrase
    is left out. Equal scores go by falling ``a``, then by phrase. ``n``
    counts all words of the language. Null texts are empty and a null
    language is ``und``; rows that repeat count each, and tables without
    frequent phrases give no rows.
    """
    counts, sizes = frequent_phrases(docs, least, longest)
    part = lambda first, size: F.array_join(F.slice("list", first, size), " ")
    listed = counts.where("words > 1").withColumn("list", F.split("phrase", " "))
    cuts = listed.select(
        "lang", "phrase", F.col("times").alias("a"), "words", "list", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    ).select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    times = lambda name, value: counts.select(F.col("lang"), F.col("phrase").alias(name), F.col("times").alias(value))
    scored = cuts.join(times("left", "l"), ["lang", "left"]).join(times("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("CAST(2000000 AS DECIMAL(18,0)) * CAST(a AS DECIMAL(20,0)) div (l + r)")
    )
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = [F.struct(F.lit(i + 1).alias("first"), F.lit(n).alias("size"), F.lit(w).alias("of"))
             for w in range(3, longest + 1) for n in range(2, w) for i in range(w - n + 1)]
    longer = listed.where("words > 2").select("lang", "list", "times", "words", F.explode(F.array(*spans)).alias("span")).where(
        "span.of = words"
    ).groupBy("lang", part(F.col("span.first"), F.col("span.size")).alias("phrase")).agg(F.max("times").alias("longer")) if spans else None
    if longer is not None:
        share = round(100 * covered)
        best = best.join(longer, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {share} * a")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)).alias("part"))
    first = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 closest phrases of each language in all documents."""
    return mine_phrases(read_table(spark, sf_dir, "documents"))
