"""Ranked lexical search of all documents for a set of queries, with a document FP-tree.

Only the terms that occur in queries matter. Each document's terms, the most
frequent first, are a path in a tree; documents that begin alike share it.
Every subtree knows the most that any of its documents has of each term and
the least length norm, which bounds what a document in it can score. A search
goes down the tree, best bound first, and leaves out the subtrees that cannot
reach the best scores found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagweave.llm.common import map_batches, utf8, whole_text, written
from tagweave.llm.words import find_words, letter_table
from tagweave.sources.tables import read_table

#: Terms are runs of ASCII letters and digits and all characters beyond ASCII.
TERMS = letter_table(bytes(c for c in range(128) if not chr(c).isalnum()))
#: Characters of the queries that are searched for in one pass over the documents, about.
QUERY_CHARS = 200_000
#: Documents in one tree, and documents that are scored together at its ends.
TREE_ROWS, LEAF_ROWS = 8192, 64
_LAST = np.iinfo(np.int64).max


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms and the n + 1 offsets between texts."""
    hashes, _, _, ends = find_words(*utf8(texts), TERMS)
    return hashes, ends


@dataclass(frozen=True)
class Queries:
    """Terms of queries, as numbers by falling document frequency. Query i has ``terms[starts[i]:starts[i + 1]]``."""

    terms: np.ndarray
    starts: np.ndarray
    weights: np.ndarray


def restricted_documents(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, size, terms, times): a document's number of terms, and those in the sorted ``vocabulary`` with their counts."""

    def restrict(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, ends = _terms(batch.column(1))
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[at] == hashes)
        owner = np.searchsorted(ends, known, "right") - 1
        pairs, times = np.unique(owner * len(vocabulary) + at[known], return_counts=True)
        places = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(places, pa.array(x.astype(np.int32))) for x in (pairs % len(vocabulary), times)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(ends)), *lists], names=["doc_id", "size", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text"))
    return map_batches(rows, restrict, "doc_id bigint, size bigint, terms array<int>, times array<int>")


class DocumentTree:
    """Documents as paths of their terms, with bounds for every subtree.

    Document i has the terms ``terms[starts[i]:starts[i + 1]]``, ascending,
    ``times`` of each, and the length norm ``norms[i]``. Small neighbouring
    branches share one leaf.
    """

    def __init__(self, terms: np.ndarray, times: np.ndarray, starts: np.ndarray, norms: np.ndarray, vocabulary: int):
        paths = terms.astype(">i4")
        order = sorted(range(len(norms)), key=lambda i: paths[starts[i] : starts[i + 1]].tobytes())
        self.order = np.array(order, np.int64)
        size = np.diff(starts)[self.order]
        self.starts = np.concatenate(([0], np.cumsum(size)))
        at = np.repeat(starts[self.order] - self.starts[:-1], size) + np.arange(self.starts[-1])
        self.terms, self.times, self.norms = terms[at], times[at].astype(np.int64), norms[self.order]
        self.ranges, self.children, parents = [], [], []
        waiting = [(0, len(order), -1)]
        while waiting:
            first, stop, parent = waiting.pop()
            node = len(self.ranges)
            self.ranges.append((first, stop))
            self.children.append([])
            parents.append(parent)
            if parent >= 0:
                self.children[parent].append(node)
            waiting += [(*part, node) for part in self._branches(first, stop)]
        self.most = np.zeros((len(parents), vocabulary), np.int32)
        self.least = np.full(len(parents), _LAST)
        for node in range(len(parents) - 1, -1, -1):
            first, stop = self.ranges[node]
            if not self.children[node] and stop > first:
                own = slice(self.starts[first], self.starts[stop])
                np.maximum.at(self.most[node], self.terms[own], self.times[own])
                self.least[node] = self.norms[first:stop].min()
            if (parent := parents[node]) >= 0:
                np.maximum(self.most[parent], self.most[node], out=self.most[parent])
                self.least[parent] = min(self.least[parent], self.least[node])

    def _branches(self, first: int, stop: int) -> list[tuple[int, int]]:
        """Ranges of the documents that differ in the first term that not all have."""
        if stop - first <= LEAF_ROWS:
            return []
        a, b = (self.terms[self.starts[i] : self.starts[i + 1]] for i in (first, stop - 1))
        both = min(len(a), len(b))
        differ = np.flatnonzero(a[:both] != b[:both])
        depth = int(differ[0]) if len(differ) else both
        if depth == len(a) == len(b):
            return []
        at = self.starts[first:stop] + depth
        term = np.where(at < self.starts[first + 1 : stop + 1], self.terms[np.minimum(at, len(self.terms) - 1)], -1)
        cuts = [first, *(np.flatnonzero(term[1:] != term[:-1]) + first + 1).tolist(), stop]
        parts = [(cuts[0], cuts[1])]
        for begin, end in zip(cuts[1:-1], cuts[2:]):
            if end - parts[-1][0] <= LEAF_ROWS:
                parts[-1] = (parts[-1][0], end)
            else:
                parts.append((begin, end))
        return parts


def _gain(times: np.ndarray, norms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What ``times`` occurrences of a term add to a score."""
    return weights * (1_000_000_000 * times // (1000 * times + 12 * norms))


class BestDocuments:
    """The ``top`` documents of every query among those seen: by score, then by smallest doc_id."""

    def __init__(self, queries: Queries, top: int):
        self.queries = queries
        self.scores = np.zeros((len(queries.starts) - 1, top), np.int64)
        self.documents = np.full(self.scores.shape, _LAST)

    def search(self, tree: DocumentTree, documents: np.ndarray) -> None:
        """Take in a tree; ``documents`` has the doc_id of its rows as they were given."""
        queries, ids = self.queries, documents[tree.order]
        gains = _gain(tree.times, np.repeat(tree.norms, np.diff(tree.starts)), queries.weights[tree.terms])

        def bounds(node: int) -> np.ndarray:
            gain = _gain(tree.most[node].astype(np.int64), tree.least[node], queries.weights)
            return np.add.reduceat(gain[queries.terms], queries.starts[:-1])

        waiting = [(0, bounds(0))]
        while waiting:
            node, bound = waiting.pop()
            open_queries = np.flatnonzero(bound >= np.maximum(self.scores[:, -1], 1))
            if len(open_queries) == 0:
                continue
            if tree.children[node]:
                below = [(child, bounds(child)) for child in tree.children[node]]
                waiting += sorted(below, key=lambda x: int(x[1][open_queries].sum()))
                continue
            first, stop = tree.ranges[node]
            for begin in range(first, stop, LEAF_ROWS):
                self._score(tree, gains, ids, begin, min(begin + LEAF_ROWS, stop), open_queries)

    def _score(self, tree: DocumentTree, gains: np.ndarray, ids: np.ndarray, first: int, stop: int, chosen: np.ndarray) -> None:
        starts, own = self.queries.starts, slice(tree.starts[first], tree.starts[stop])
        gain = np.zeros((stop - first, len(self.queries.weights)), np.int64)
        gain[np.repeat(np.arange(stop - first), np.diff(tree.starts[first : stop + 1])), tree.terms[own]] = gains[own]
        size = np.diff(starts)[chosen]
        begin = np.cumsum(size) - size
        terms = self.queries.terms[np.repeat(starts[:-1][chosen] - begin, size) + np.arange(size.sum())]
        scores = np.add.reduceat(gain[:, terms], begin, axis=1)
        better = (scores > 0) & (scores >= self.scores[chosen, -1])
        for i in np.flatnonzero(better.any(axis=0)):
            query, rows = chosen[i], better[:, i]
            found = np.concatenate((self.scores[query], scores[rows, i]))
            names = np.concatenate((self.documents[query], ids[first:stop][rows]))
            best = np.lexsort((names, -found))[: self.scores.shape[1]]
            self.scores[query], self.documents[query] = found[best], names[best]


def _ranked(docs: DataFrame, queries: list, top: int) -> DataFrame | None:
    """(query, doc_id, score) of the best documents of each text in ``queries``; query is its place in the list."""
    hashes, ends = _terms(pa.array(queries, pa.large_string()))
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    if len(vocabulary) == 0:
        return None
    stored = written(restricted_documents(docs, vocabulary), "restricted-documents")
    count, total = stored.where("size > 0").agg(F.count("*"), F.sum("size")).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[row["term"]] = row["count"]
    by_frequency = np.argsort(-frequency, kind="stable")
    number = np.empty(len(vocabulary), np.int64)
    number[by_frequency] = np.arange(len(vocabulary))
    weights = np.floor(1000 * np.log((2 * count + 2) / (2 * frequency[by_frequency] + 1))).astype(np.int64)
    # Queries without terms have no place in the arrays of starts.
    some = np.flatnonzero(np.diff(ends))
    asked = Queries(number[terms], np.append(ends[:-1][some], ends[-1]), weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(asked, top)
        for batch in batches:
            for begin in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(begin, TREE_ROWS)
                lists, times = part.column(2), part.column(3).flatten().to_numpy()
                starts = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()))).astype(np.int64)
                own = number[lists.flatten().to_numpy()]
                order = np.lexsort((own, np.repeat(np.arange(len(lists)), np.diff(starts))))
                tree = DocumentTree(own[order], times[order], starts, part.column(1).to_numpy(), len(vocabulary))
                best.search(tree, part.column(0).fill_null(_LAST).to_numpy())
        query, place = np.nonzero(best.scores)
        columns = [pa.array(some[query].astype(np.int32)), pa.array(best.documents[query, place]), pa.array(best.scores[query, place])]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    # A decimal holds the product, which may pass 64 bits.
    norm = F.expr(f"75 + CAST(25 * CAST(size AS DECIMAL(18,0)) * {count} div {total or 1} AS BIGINT)")
    rows = stored.where("size(terms) > 0").select("doc_id", norm.alias("norm"), "terms", "times")
    return rows.mapInArrow(run, "query int, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for the text of every item, the best first.

    A document's score adds, for every term of the item with its repeats, the
    term's weight times a saturating count of it in the document, damped by
    the document's length. All is whole numbers, so every run ranks alike;
    equal scores go by the smaller doc_id, and a null doc_id comes last and
    is the largest number. Only scores above 0 count, so null and empty texts
    neither find nor are found. Items that repeat in id and text are asked
    once; documents that repeat are ranked each.

    Items are searched for in blocks that fit in memory, each over all documents.
    """
    spark = docs.sparkSession
    asked = written(items.select("item_id", "text").where("text IS NOT NULL").distinct(), "queries")
    blocks = int((asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS) + 1
    kind = items.schema["item_id"].dataType
    out = []
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _ranked(docs, [r["text"] for r in rows], top)
        if found is None:
            continue
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"number int, item_id {kind.simpleString()}")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        out.append(ranked.join(names, F.col("query") == F.col("number")).select("item_id", "rank", "doc_id", "score"))
    if not out:
        return spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionByName, out)


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return search_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
