"""Find and remove passages that repeat across documents, by enhanced suffix arrays.

A repeated string of 50 bytes has the same anchor wherever it stands: its
20-byte group with the smallest hash. So only the surroundings of anchors
that several documents share have to be compared, and those of one anchor
meet in one place. There their suffixes are sorted, and a scan with a stack
walks the tree of their common prefixes. An interval of the tree is a maximal
repeat if its occurrences also differ in the byte to their left. The smallest
document of a repeat keeps it.

Anchors that very many documents share do not meet in one place. Their
strings of 50 bytes are grouped by Spark one by one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.common import map_batches, mix, utf8, whole_text, written
from tagweave.sources.tables import read_table

LENGTH, GRAM = 50, 20
#: Bytes before an anchor, and from its start, that a repeated string around it may have.
LEFT, RIGHT = LENGTH - GRAM, LENGTH
#: Fewest and most bits of the filter of shared anchors, 16 and 128 MB. A full filter lets unshared anchors pass,
#: which costs time and disk and changes no result.
LEAST_BITS, MOST_BITS = 1 << 27, 1 << 30
#: Shared anchors whose surroundings are compared together, about.
GROUP_ROWS = 10_000
#: Documents with one anchor from which on its strings are grouped one by one.
HOT = 10_000
_LAST = np.iinfo(np.int64).max


def _sliding(smaller, x: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbours."""
    out, reach = x, 1
    while 2 * reach <= width:
        out = smaller(out[:-reach], out[reach:])
        reach *= 2
    count = len(x) - width + 1
    return smaller(out[:count], out[width - reach : width - reach + count])


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all 50-byte strings that lie within one text.

    Third is the anchor's hash for the string at every place, 0 where none lies within one text.
    """
    count = len(data) - GRAM + 1
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", data.tobytes(), 0, (1,))
    hashes = mix(eight[:count])
    for at in (8, GRAM - 8):
        hashes = (hashes ^ eight[at : at + count]) * np.uint64(0x94D049BB133111EB)
        hashes ^= hashes >> np.uint64(31)
    hashes |= np.uint64(1)
    width = LENGTH - GRAM + 1
    least = _sliding(np.minimum, hashes, width)
    across = (ends[1:-1, None] - np.arange(1, LENGTH)).ravel()
    least[across[(across >= 0) & (across < len(least))]] = 0
    edge = np.zeros(width - 1, np.uint64)
    chosen = _sliding(np.maximum, np.concatenate((edge, least, edge)), width)
    places = np.flatnonzero(chosen == hashes)
    return places, hashes[places], least


def _surroundings(data: np.ndarray, places: np.ndarray, hashes: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each anchor the bytes of the strings that have it, then how many are to its left and right."""
    starts = places[:, None] - np.arange(LEFT, -1, -1)
    own = (least[np.clip(starts, 0, len(least) - 1)] == hashes[:, None]) & (starts >= 0) & (starts < len(least))
    left = LEFT - own.argmax(axis=1)
    right = LENGTH - own[:, ::-1].argmax(axis=1)
    step = np.arange(-LEFT, RIGHT)
    around = data[np.clip(places[:, None] + step, 0, len(data) - 1)]
    around[(step < -left[:, None]) | (step >= right[:, None])] = 0
    return np.hstack((around, left[:, None].astype(np.uint8), right[:, None].astype(np.uint8)))


def _key(around: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    wide = np.zeros((len(around), -(-around.shape[1] // 8) * 8), np.uint8)
    wide[:, : around.shape[1]] = around
    key = np.zeros(len(around), np.uint64)
    for column in wide.view("<u8").T:
        key = mix(key ^ column)
    return key.view(np.int64)


def _string_starts(around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The surrounding, and the bytes before its anchor, of every 50-byte string in the surroundings."""
    left, right = around[:, -2].astype(np.int64), around[:, -1].astype(np.int64)
    count = np.maximum(left + right - LENGTH + 1, 0)
    row = np.repeat(np.arange(len(around)), count)
    return row, left[row] - (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))


def _from(around: np.ndarray, row: np.ndarray, before: np.ndarray, width: int) -> np.ndarray:
    """``width`` bytes of each given surrounding from a string's start, with zeros after its end."""
    padded = np.pad(around[:, : LEFT + RIGHT], ((0, 0), (0, width)))
    return np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)[row, LEFT - before]


def scan_intervals(
    common: list[int], first: list[int], last: list[int], side: list[int]
) -> list[tuple[int, int, int, int]]:
    """(start, stop, length, first document) of the maximal repeats in a suffix array.

    ``common`` has the common prefix of each suffix with the one before, and
    a closing 0. ``first`` and ``last`` are the smallest and largest document
    with the suffix, ``side`` the byte to its left, or -1 at an edge. A
    repeat stands in several documents, and its occurrences, the suffixes
    from start to stop, do not all have the same byte to their left.
    """
    found, stack = [], []
    for i in range(1, len(common)):
        depth, start = common[i], i - 1
        low, high, left = first[start], last[start], side[start]
        while stack and stack[-1][0] > depth:
            length, start, other_low, other_high, other_left = stack.pop()
            low, high = min(low, other_low), max(high, other_high)
            left = left if left == other_left else -1
            if left < 0 and low < high:
                found.append((start, i, length, low))
        if stack and stack[-1][0] == depth:
            _, start, other_low, other_high, other_left = stack.pop()
            low, high = min(low, other_low), max(high, other_high)
            left = left if left == other_left else -1
        if depth >= LENGTH:
            stack.append((depth, start, low, high, left))
    return found


def maximal_repeats(
    around: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int, int]]]:
    """The suffix array of surroundings, as surrounding and bytes before its anchor, and the maximal repeats in it.

    ``first`` and ``last`` are the smallest and largest document with each surrounding.
    """
    row, before = _string_starts(around)
    length = before + around[row, -1]
    strings = _from(around, row, before, LEFT + RIGHT)
    # Of strings that differ only in zeros at the end, the shorter comes first.
    order = np.lexsort((length, strings.view(f"S{strings.shape[1]}").ravel()))
    row, before, length, strings = row[order], before[order], length[order], strings[order]
    differs = strings[1:] != strings[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), strings.shape[1])
    common = np.concatenate(([0], np.minimum(common, np.minimum(length[1:], length[:-1])), [0]))
    side = np.where(before < around[row, -2], around[row, np.maximum(LEFT - before - 1, 0)].astype(np.int64), -1)
    repeats = scan_intervals(common.tolist(), first[row].tolist(), last[row].tolist(), side.tolist())
    # A whole surrounding that begins no other suffix is an interval of its own.
    alone = (side < 0) & (common[:-1] < length) & (common[1:] < length) & (first[row] < last[row])
    at = np.flatnonzero(alone)
    repeats += zip(at.tolist(), (at + 1).tolist(), length[at].tolist(), first[row[at]].tolist())
    return row, before, repeats


def smallest_owners(around: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For every surrounding and every string in it, by bytes before the anchor, the first document of its repeats.

    Where no repeat covers the string, the largest number.
    """
    row, before, repeats = maximal_repeats(around, first, last)
    out = np.full(len(around) * (LEFT + 1), _LAST)
    place = row * (LEFT + 1) + before
    # Repeats with smaller documents come later and replace the others.
    for start, stop, length, owner in sorted(repeats, key=lambda r: -r[3]):
        out[place[start:stop, None] - np.arange(length - LENGTH + 1)] = owner
    return out.reshape(len(around), LEFT + 1)


def filter_bits(text_bytes: int) -> int:
    """Bits of the filter for so much text: a power of two, with a quarter of a bit for each byte if it may be so large."""
    return min(max(LEAST_BITS, 1 << (text_bytes // 4).bit_length()), MOST_BITS)


def _shared_filters(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """A bitmap of the anchors that more than one document has, the places of those of more than ``HOT``, and the number of all."""
    bits = filter_bits(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def list_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, ends = utf8(batch.column(2))
        places, hashes, _ = anchors(data, ends)
        owner = np.searchsorted(ends, places, "right") - 1
        once = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True)[1]
        return pa.RecordBatch.from_arrays([pa.array(hashes[once].view(np.int64))], names=["anchor"])

    counted = map_batches(rows, list_anchors, "anchor bigint").groupBy("anchor").agg(F.count("*").alias("times"))
    # Spark's bitmaps begin with the number 1.
    bit = F.pmod("anchor", F.lit(bits)) + 1
    position = F.bitmap_bit_position(bit)
    words = (
        counted.where("times > 1")
        .groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(
            F.bitmap_construct_agg(position).alias("shared"),
            F.bitmap_construct_agg(F.when(F.col("times") > HOT, position)).alias("hot"), F.count("*").alias("anchors"),
        )
    )
    shared, hot, total = np.zeros(bits // 8, np.uint8), [np.zeros(0, np.int64)], 0
    # At most two bits for each of the filter come to the driver, in rows of 8 KB.
    for row in words.toLocalIterator():
        start = (row["bucket"] - 1) * 4096
        shared[start : start + 4096] = np.frombuffer(row["shared"], np.uint8)
        hot.append(np.flatnonzero(np.unpackbits(np.frombuffer(row["hot"], np.uint8), bitorder="little")) + 8 * start)
        total += row["anchors"]
    return shared, np.sort(np.concatenate(hot)), total


def _distinct(key: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of each key, and the smallest first and largest last of all its rows."""
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])[: len(order)])
    if len(starts) == 0:
        return order, first, last
    return order[starts], np.minimum.reduceat(first[order], starts), np.maximum.reduceat(last[order], starts)


def _with_repeats(docs: DataFrame, pick: Callable[[np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]]) -> DataFrame:
    """(document, text_hash, start, end, owner, repeat) for what ``pick`` chooses in the surroundings of shared anchors.

    ``pick`` gets different surroundings with the first and last document of
    each. It returns columns: row, before (bytes before the anchor), length,
    owner and repeat.
    """
    number = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(int(_LAST)))
    rows = docs.select(number.alias("document"), F.hash("text").alias("text_hash"), whole_text().alias("text"))
    shared, hot, total = _shared_filters(rows)
    any_hot = len(hot) > 0
    filters = docs.sparkSession.sparkContext.broadcast((shared, hot))

    def chosen(batch: pa.RecordBatch, want_hot: bool | None = None):
        data, ends = utf8(batch.column(2))
        places, hashes, least = anchors(data, ends)
        bits, hot_bits = filters.value
        bit = hashes.view(np.int64) % (8 * len(bits))
        on = (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
        if want_hot is not None:
            on &= np.isin(bit, hot_bits) == want_hot
        places, hashes = places[on], hashes[on]
        owner = np.searchsorted(ends, places, "right") - 1
        return places - ends[owner], hashes, owner, _surroundings(data, places, hashes, least)

    def occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        places, _, owner, around = chosen(batch)
        owner = pa.array(owner)
        columns = [pa.array(_key(around)), batch.column(0).take(owner), batch.column(1).take(owner), pa.array(places)]
        return pa.RecordBatch.from_arrays(columns, names=["around_key", "document", "text_hash", "place"])

    def contexts(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, hashes, owner, around = chosen(batch, want_hot=False)
        key, document = _key(around), np.asarray(batch.column(0))[owner]
        one, first, last = _distinct(key, document, document)
        rows_of = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(around.shape[1]), len(one), [None, pa.py_buffer(np.ascontiguousarray(around[one]))]
        ).cast(pa.binary())
        columns = [pa.array(hashes[one].view(np.int64)), pa.array(first), pa.array(last - first), rows_of]
        return pa.RecordBatch.from_arrays(columns, names=["anchor", "first", "further", "around"])

    def hot_strings(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, _, owner, around = chosen(batch, want_hot=True)
        key, document = _key(around), np.asarray(batch.column(0))[owner]
        one, first, last = _distinct(key, document, document)
        row, before = _string_starts(around[one])
        columns = [key[one][row], before.astype(np.int32), _key(_from(around[one], row, before, LENGTH)), first[row], last[row]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "before", "repeat", "first", "last"])

    def compare(table: pa.Table) -> pa.Table:
        around = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
        key, first = _key(around), table["first"].to_numpy()
        one, first, last = _distinct(key, first, first + table["further"].to_numpy())
        around = around[one]
        found = pick(around, first, last)
        return pa.table({
            "key": key[one][found["row"]], "before": found["before"].astype(np.int32), "length": found["length"].astype(np.int32),
            "owner": found["owner"], "repeat": found["repeat"],
        })

    # Each batch of texts sends a surrounding once, however many of them have it.
    groups = max(1, total // GROUP_ROWS)
    result = "key bigint, before int, length int, owner bigint, repeat bigint"
    found = (
        map_batches(rows, contexts, "anchor bigint, first bigint, further bigint, around binary")
        .select("first", "further", "around", F.pmod(F.hash("anchor"), F.lit(groups)).alias("group"))
        .groupBy("group").applyInArrow(compare, result)
    )
    if any_hot:
        strings = map_batches(rows, hot_strings, "key bigint, before int, repeat bigint, first bigint, last bigint")
        strings = written(strings, "hot-strings")
        owners = strings.groupBy(F.col("repeat").alias("string")).agg(F.min("first").alias("owner"), F.max("last").alias("latest"))
        hot_found = strings.select("key", "before", "repeat").distinct().join(
            owners.where("owner < latest"), F.col("repeat") == F.col("string")
        )
        found = found.unionByName(hot_found.select("key", "before", F.lit(LENGTH).alias("length"), "owner", "repeat"))
    found = written(found, "repeats")
    places = map_batches(rows, occurrences, "around_key bigint, document bigint, text_hash int, place bigint")
    start = F.col("place") - F.col("before")
    return places.join(found, F.col("around_key") == F.col("key")).select(
        "document", "text_hash", start.alias("start"), (start + F.col("length")).alias("end"), "owner", "repeat"
    )


def repeat_groups(docs: DataFrame) -> DataFrame:
    """(repeat, doc_id, text_hash, start, end): all occurrences of every maximal repeat, in bytes.

    A repeat is a string of 50 to 80 bytes that several documents have and
    that cannot be made longer without losing occurrences, or without leaving
    the surroundings of its anchor: a longer passage is a chain of overlapping
    repeats. Strings around anchors of more than ``HOT`` documents come as
    they are, 50 bytes each. ``text_hash`` tells rows with one doc_id apart;
    a null doc_id is a document of its own.
    """

    def every(around: np.ndarray, first: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
        row, before, repeats = maximal_repeats(around, first, last)
        start, stop, length, owner = np.array(repeats, np.int64).reshape(-1, 4).T
        count = stop - start
        which = np.repeat(np.arange(len(count)), count)
        member = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + start[which]
        text = _from(around, row[start], before[start], LEFT + RIGHT)
        text[np.arange(LEFT + RIGHT) >= length[:, None]] = 0
        name = (_key(text).view(np.uint64) ^ mix(length.astype(np.uint64))).view(np.int64)
        return {"row": row[member], "before": before[member], "length": length[which], "owner": owner[which], "repeat": name[which]}

    kind = docs.schema["doc_id"].dataType
    number = F.when(F.col("document") != int(_LAST), F.col("document")).cast(kind)
    return _with_repeats(docs, every).select("repeat", number.alias("doc_id"), "text_hash", "start", "end").distinct()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(document, text_hash, start, end): bytes of repeats that a document with a smaller doc_id has too.

    Spans may overlap. ``text_hash`` tells rows with one doc_id apart. A null
    doc_id counts as larger than all others.
    """

    def owned(around: np.ndarray, first: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
        least = smallest_owners(around, first, last)
        # Neighbouring strings with one owner make one row, and the surrounding's last document needs one before it.
        new = np.ones(least.shape, bool)
        new[:, 1:] = least[:, 1:] != least[:, :-1]
        at = np.flatnonzero(new)
        nearest, farthest = at % (LEFT + 1), (np.append(at[1:], least.size) - 1) % (LEFT + 1)
        row, owner = at // (LEFT + 1), least.ravel()[at]
        columns = {"row": row, "before": farthest, "length": farthest - nearest + LENGTH, "owner": owner, "repeat": np.zeros_like(owner)}
        return {name: values[owner < last[row]] for name, values in columns.items()}

    return _with_repeats(docs, owned).where("owner < document").select("document", "text_hash", "start", "end")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row.

    Every byte of the UTF-8 text that lies in a 50-byte string which also
    starts in a document with a smaller doc_id is removed; ``kept`` is the
    rest, as bytes, and ``n_spans`` counts the removed stretches. Strings are
    compared as they were in the input. Null texts count as empty, and texts
    under 50 bytes stay whole. Rows that repeat get a result each.
    """
    span = F.struct("start", "end")
    spans = repeated_passages(docs).groupBy(F.col("document").alias("of"), F.col("text_hash").alias("of_text")).agg(
        F.collect_set(span).alias("spans")
    )
    number = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(int(_LAST)))
    rows = docs.select("doc_id", number.alias("document"), F.hash("text").alias("text_hash"), whole_text().alias("text"))
    same = (F.col("document") == F.col("of")) & (F.col("text_hash") == F.col("of_text"))
    joined = rows.join(spans, same, "left").select("doc_id", "text", "spans")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, ends = utf8(batch.column(1))
        lists = batch.column(2)
        change = np.zeros(len(data) + 1, np.int64)
        each = lists.flatten()
        owner = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
        np.add.at(change, ends[owner] + np.asarray(each.field(0)), 1)
        np.add.at(change, ends[owner] + np.asarray(each.field(1)), -1)
        gone = np.cumsum(change)[:-1] > 0
        texts = [(data[a:b], gone[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        removed = [int(g.sum()) for _, g in texts]
        stretches = [int(g[:1].sum() + (g[1:] & ~g[:-1]).sum()) for _, g in texts]
        columns = [
            batch.column(0), pa.array(np.diff(ends)), pa.array(removed, pa.int64()), pa.array(stretches, pa.int64()),
            pa.array([t[~g].tobytes() for t, g in texts], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(joined, cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of the rest."""
    found = remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
