"""From signatures to classes: candidate pairs, exact checks and connected texts.

Texts are known by their ``text_key``, so copies take part once, whatever
their number. In large buckets every text first meets the texts that are
central there, which connects most that belong together. Texts of one class
need no further comparison. Where a bucket still holds several classes, each
of its texts then meets all texts of the other classes that it can be alike.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.llm.common import HashFilter, map_batches, mix, shingles, text_key, whole_text, written
from tagweave.operators.components import connected

#: Central texts that every text of a large bucket is compared with first.
CENTRES = 8
#: Texts in a bucket of which all pairs are compared at once.
SMALL = 4
#: Texts of a bucket that the others are compared with in one task, about.
SLICE = 2048
#: Texts from which on a bucket is divided by rare shingles before texts of different classes meet.
LARGE = 10_000
#: Codes of a text that are looked through for the first one it shares with another.
LISTED = 128


def sketch_bits(signature: np.ndarray) -> np.ndarray:
    """One bit of each component, in 64-bit integers: int64 array (texts, components / 64, rounded up).

    Components that agree have equal bits, and half of those that do not.
    """
    bits = (mix(np.ascontiguousarray(signature).view(np.uint64), 7) & np.uint64(1)).astype(np.uint8)
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.int64)


def differing_bits(size: int, least: float) -> int:
    """Bits in which sketches of ``size`` components differ at most if texts are ``least`` alike, but for 3 in 100,000."""
    chance = (1 - least) / 2
    return int(size * chance + 4 * (size * chance * (1 - chance)) ** 0.5)


def code_lists(values: np.ndarray) -> pa.ListArray:
    """One list for each row of an array."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def shared_bands(signed: DataFrame) -> DataFrame:
    """(text_key, code, size) for each band whose code several texts share.

    ``signed`` has one row per text, with ``text_key`` and ``bands``, the
    codes of its signature's bands. ``size`` is the number of texts in the
    bucket.
    """
    rows = signed.select("text_key", F.explode("bands").alias("code"))
    sizes = rows.groupBy("code").agg(F.count("*").alias("size")).where("size > 1").withColumnRenamed("code", "shared")
    return written(rows.join(sizes, F.col("code") == F.col("shared")).drop("shared"), "shared-bands")


def rare_shingles(texts: DataFrame, words: int, least: float) -> DataFrame:
    """(text_key, bands): codes of each text's rarest shingles, of which texts that are ``least`` alike share one.

    ``texts`` has (key, text). Texts that are alike have at least the share
    ``least`` of their shingles in common. So if all are put in one order, they
    share one of those that remain without that share, and one more. With the
    rarest first, a passage of many texts brings few of them together.
    """

    def number(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, owner = shingles(batch.column(1), words)
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        # A shingle's repeats in a text count as different ones.
        new = np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[: len(values)]
        first = np.flatnonzero(new)
        nth = np.arange(len(values)) - np.repeat(first, np.diff(np.append(first, len(values))))
        codes = mix(values + mix(nth.astype(np.uint64))).view(np.int64)
        ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(codes))], names=["text_key", "codes"])

    rows = map_batches(texts.select("key", "text"), number, "text_key binary, codes array<bigint>")
    rows = rows.select("text_key", F.size("codes").alias("count"), F.explode("codes").alias("code"))
    rows = written(rows, "shingles")
    shared = rows.groupBy(F.col("code").alias("shared")).agg(F.count("*").alias("texts")).where("texts > 1")
    ranked = rows.join(shared, F.col("code") == F.col("shared")).groupBy("text_key", "count").agg(
        F.array_sort(F.collect_list(F.struct("texts", "code"))).alias("codes")
    )
    # Shingles of one text only come first, and bring it together with none.
    chosen = F.size("codes") + 1 - F.ceil(F.col("count") * least - 1e-6).cast("int")
    return ranked.select("text_key", F.slice("codes", 1, F.greatest(chosen, F.lit(0))).getField("code").alias("bands"))


def _pairs(rows: DataFrame) -> DataFrame:
    """Distinct (a, b), a < b, of the columns text_key and other."""
    rows = rows.where("text_key != other")
    return rows.select(F.least("text_key", "other").alias("a"), F.greatest("text_key", "other").alias("b")).distinct()


def central_pairs(shared: DataFrame) -> DataFrame:
    """(a, b) text keys, a < b, that are to be compared first.

    In buckets of up to ``SMALL`` texts all pairs come out. In larger ones a
    text is paired with the ``CENTRES`` members whose bands are the commonest,
    which is where groups of edited copies have their original. What these
    leave apart is left to ``pairs_between_classes``.
    """
    order = Window.partitionBy("code").orderBy("text_key")
    before = F.array(*[F.lag("text_key", i).over(order) for i in range(1, SMALL)])
    in_small = (
        shared.where(F.col("size") <= SMALL)
        .select("text_key", before.alias("before"))
        .select("text_key", F.explode("before").alias("other"))
    )

    large = shared.where(F.col("size") > SMALL)
    central = large.groupBy(F.col("text_key").alias("key")).agg(F.sum(F.log2("size")).alias("rank"))
    ranked = large.join(central, F.col("text_key") == F.col("key")).select(
        "code", F.pmod(F.hash("text_key"), F.lit(CENTRES)).alias("slice"), F.struct("rank", "text_key").alias("text")
    )
    centres = ranked.groupBy("code", "slice").agg(F.max("text").alias("centre")).groupBy(
        F.col("code").alias("centre_code")
    ).agg(F.collect_list("centre.text_key").alias("centres"))
    # The buckets of a text mostly have the same centres, so each is named once before rows are made.
    to_centres = (
        large.join(centres, F.col("code") == F.col("centre_code"))
        .groupBy("text_key").agg(F.array_distinct(F.flatten(F.collect_list("centres"))).alias("centres"))
        .select("text_key", F.explode("centres").alias("other"))
    )
    return _pairs(to_centres.unionByName(in_small))


def split_buckets(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """(code, text_key, size, root, main_root) of the buckets with texts of several classes.

    ``roots`` has the (node, root) of the texts linked so far; other texts are
    classes of their own. ``main_root`` is the bucket's largest class.
    """
    placed = shared.join(roots, F.col("text_key") == F.col("node"), "left").select(
        "code", "text_key", "size", F.coalesce("root", "text_key").alias("root")
    )
    classes = placed.groupBy("code", "root").agg(F.count("*").alias("members"))
    split = classes.groupBy(F.col("code").alias("split_code")).agg(
        F.max(F.struct("members", "root")).alias("main"), F.count("*").alias("classes")
    ).where("classes > 1").select("split_code", F.col("main.root").alias("main_root"))
    return placed.join(split, F.col("code") == F.col("split_code")).drop("split_code")


def pairs_between_classes(members: DataFrame, sketches: DataFrame, size: int, least: float) -> DataFrame:
    """(a, b) text keys, a < b, of all texts of different classes that are together in a bucket.

    ``members`` is what ``split_buckets`` returns. Only pairs whose
    ``sketches`` (text_key, sketch) of ``size`` bits allow that they are
    ``least`` alike come out. Texts of a bucket's largest class do not meet
    each other, and large buckets are dealt to several tasks.
    """
    texts = members.withColumn("slices", F.ceil(F.col("size") / SLICE).cast("int")).groupBy("text_key").agg(
        F.any_value("root").alias("root"), F.slice(F.array_sort(F.collect_list("code")), 1, LISTED).alias("codes"),
        F.collect_list(F.struct("code", "slices", (F.col("root") == F.col("main_root")).alias("main"))).alias("buckets"),
    )
    rows = texts.join(sketches.select("text_key", "sketch"), "text_key").select("*", F.inline("buckets")).drop("buckets")
    rows = written(rows, "split-buckets")
    every = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")).drop("slices")
    others = rows.where("NOT main").select(
        "code", F.pmod(F.hash("text_key"), F.col("slices")).alias("slice"), F.col("text_key").alias("other"),
        F.col("root").alias("other_root"), F.col("codes").alias("other_codes"), F.col("sketch").alias("other_sketch"),
    )
    unlike = sum(
        (F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("other_sketch", F.lit(i)))) for i in range(-(-size // 64))), F.lit(0)
    )
    near = (F.col("root") != F.col("other_root")) & (F.col("main") | (F.col("text_key") < F.col("other")))
    near &= unlike <= differing_bits(size, least)
    # Texts that are together in several buckets are paired in the first, or in all if that is not listed.
    near &= F.coalesce(F.col("code") == F.array_min(F.array_intersect("codes", "other_codes")), F.lit(True))
    return _pairs(every.join(others, ["code", "slice"]).where(near).select("text_key", "other"))


def multiset_jaccard(a: pa.Array, b: pa.Array, words: int) -> np.ndarray:
    """Similarity of the shingle multisets of a[i] and b[i]; 0 if neither has words."""
    sides = []
    for texts in (a, b):
        values, owner = shingles(texts, words)
        keys, first, count = np.unique(values ^ mix(owner.astype(np.uint64)), return_index=True, return_counts=True)
        sides.append((keys, owner[first], count, np.bincount(owner, minlength=len(texts))))
    (keys_a, owner, count_a, size_a), (keys_b, _, count_b, size_b) = sides
    _, at_a, at_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
    common = np.bincount(owner[at_a], np.minimum(count_a[at_a], count_b[at_b]), minlength=len(a))
    return common / np.maximum(size_a + size_b - common, 1)


def chosen_texts(docs: DataFrame, owners: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, text), stored, of the text keys in ``wanted``.

    ``owners`` names for each text_key one doc_id that has the text, so that
    of a thousand copies only one is read on. A filter of their ids keeps most
    other texts from being moved for the join.
    """
    wanted = owners.join(wanted, "text_key").select(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"))
    wanted = written(wanted, "chosen")
    known = HashFilter(wanted.select(F.xxhash64("own_id").alias("hash")))
    keyed = docs.where(known.contains(F.xxhash64("doc_id"))).select("doc_id", text_key(whole_text()).alias("key"), whole_text().alias("text"))
    own = keyed["doc_id"].eqNullSafe(wanted["own_id"]) & (keyed["key"] == wanted["own_key"])
    return written(keyed.join(wanted, own).select("key", "text"), "candidate-texts").dropDuplicates(["key"])


def paired_texts(docs: DataFrame, owners: DataFrame, pairs: DataFrame) -> DataFrame:
    """(key, text), stored, of all texts in the stored ``pairs``."""
    return chosen_texts(docs, owners, pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct())


def verified_links(texts: DataFrame, pairs: DataFrame, words: int, least: float) -> DataFrame:
    """(a, b, similarity) of the ``pairs`` that are at least ``least`` alike, by their ``texts`` (key, text)."""
    both = (
        pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        alike = multiset_jaccard(batch.column(2), batch.column(3), words)
        out = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(alike)], names=["a", "b", "similarity"])
        return out.filter(pa.array(alike >= least))

    return map_batches(both, compare, "a binary, b binary, similarity double")


def linked_classes(
    docs: DataFrame, texts: DataFrame, sign_longer: Callable[[DataFrame], DataFrame], size: int, words: int, least: float
) -> DataFrame:
    """(node, root) of the texts that are linked with others; a class has one root.

    ``texts`` has one row per text: text_key, bands and the doc_id of one of
    its documents. In large buckets texts are first compared with central
    ones. Where a bucket still holds several classes, all pairs of texts of
    different classes are compared, first by the sketches of their longer
    signatures of ``size`` components and then exactly. Buckets of more than
    ``LARGE`` texts, which mostly share no more than a common passage, are
    divided by the rarest shingles of their texts before, which parts none
    that are ``least`` alike.
    """
    shared = shared_bands(texts)
    compared = written(central_pairs(shared), "central-pairs")
    roots = connected(verified_links(paired_texts(docs, texts, compared), compared, words, least))
    members = written(split_buckets(shared.where(F.col("size") > SMALL), roots), "unsettled")
    unsettled = chosen_texts(docs, texts, members.select("text_key").distinct())
    sketches = sign_longer(unsettled.select(F.col("key").alias("doc_id"), "text")).select("text_key", "sketch")
    sketches = written(sketches, "sketches")
    large = members.where(F.col("size") > LARGE).select("text_key").distinct()
    if not large.isEmpty():
        crowded = unsettled.join(large, F.col("key") == F.col("text_key"), "left_semi")
        divided = split_buckets(shared_bands(rare_shingles(crowded, words, least)), roots)
        members = members.where(F.col("size") <= LARGE).unionByName(divided)
    between = pairs_between_classes(members, sketches, size, least).join(compared, ["a", "b"], "left_anti")
    found = written(verified_links(unsettled, written(between, "pairs-between-classes"), words, least), "links")
    if found.isEmpty():
        return roots
    known = roots.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))
    return connected(known.unionByName(found.select("a", "b")))


def text_classes(
    docs: DataFrame, signed: DataFrame, sign_longer: Callable[[DataFrame], DataFrame], size: int, words: int, least: float
) -> DataFrame:
    """(doc_id, text_key, class_id, class_key) for every row of ``signed``.

    ``signed`` has the doc_id, text_key and bands of all documents; bands are
    null for texts without words, which are classes of their own.
    ``sign_longer`` gives texts (doc_id, text) a text_key and a sketch of
    ``size`` bits.
    """
    signed = written(signed, "signatures")
    texts = signed.where("bands IS NOT NULL").groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands")
    )
    texts = written(texts, "texts")
    owners = texts.select("text_key", "doc_id")
    members = linked_classes(docs, texts, sign_longer, size, words, least).join(owners, F.col("node") == F.col("text_key")).select(
        "node", "root", F.struct(F.col("doc_id").isNull(), "doc_id", "node").alias("member")
    )
    firsts = members.groupBy(F.col("root").alias("of")).agg(F.min("member").alias("first"))
    linked = members.join(firsts, F.col("root") == F.col("of")).select("node", "first")
    classes = owners.join(linked, F.col("text_key") == F.col("node"), "left").select(
        F.col("text_key").alias("key"),
        F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.coalesce("first.node", "text_key").alias("class_key"),
    )
    return signed.join(classes, F.col("text_key") == F.col("key"), "left").select(
        "doc_id", "text_key",
        F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        "class_key",
    )
