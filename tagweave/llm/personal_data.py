"""Find and mask personal data, also of kinds that no rule describes.

E-mail and network addresses, card and phone numbers have rules. They are
the seeds of a bootstrap: the words before a seed make a pattern, the other
tokens that stand after the same words are its instances, and patterns and
instances score each other in turns. Patterns that mostly introduce personal
data then reveal identifiers that no rule knows, such as customer numbers.
These are seeds in their turn, of the patterns that they follow elsewhere.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.common import free_name, map_batches, text_key, whole_text, written
from tagweave.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
FOUND = "identifier"
#: Letters and digits from which an identifier is known again after other words.
SPECIFIC = 6

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Tokens that may be identifiers: letters, digits and joints, at least four digits.
_TOKEN = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z._/-]{0,20}[0-9])[A-Za-z0-9]++(?:[._/-][A-Za-z0-9]++)*+")
_DIGITS = re.compile(r"[0-9]")
_SPACE = re.compile(r"\s+")


def _luhn(digits: str) -> bool:
    other = "0246813579"
    return sum(int(d) if i % 2 == 0 else int(other[int(d)]) for i, d in enumerate(reversed(digits))) % 10 == 0


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(place of the kind in ``KINDS``, start, end) in order."""
    spans = []
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if domain and start < at:
            spans.append((0, start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            spans.append((1, *found.span()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 16:
            digits = found[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *found.span()))
    for found in _PHONE.finditer(text):
        if 8 <= len(_DIGITS.findall(found[0])) <= 15:
            spans.append((3, *found.span()))
    return spans


def _before(text: str, start: int, words: int) -> str | None:
    """The lower-case words in the 80 characters before a place in its line, digits as 0; None if there are fewer."""
    near = max(start - 80, 0)
    line = text[max(text.rfind("\n", near, start) + 1, near) : start]
    last = [w for w in _SPACE.split(line.lower()) if w][-words:]
    return _DIGITS.sub("0", " ".join(last)) if len(last) == words else None


def _scan(text: str, words: int) -> tuple[list, list]:
    """The spans by rule, and all seeds and tokens with the words before them."""
    spans = rule_spans(text)
    marks = []
    for _, start, end in spans:
        if pattern := _before(text, start, words):
            marks.append({"pattern": pattern, "value": text[start:end].lower(), "start": start, "end": end, "seed": True})
    taken, i = sorted((s, e) for _, s, e in spans), 0
    reach = 0
    for token in _TOKEN.finditer(text):
        while i < len(taken) and taken[i][0] < token.end():
            reach, i = max(reach, taken[i][1]), i + 1
        if token.start() >= reach and len(token[0]) <= 64 and len(_DIGITS.findall(token[0])) >= 4:
            if pattern := _before(text, token.start(), words):
                marks.append({"pattern": pattern, "value": token[0].lower(), "start": token.start(), "end": token.end(), "seed": False})
    return [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans], marks


_SPANS = "array<struct<kind: string, start: int, end: int>>"
_MARKS = "array<struct<pattern: string, value: string, start: int, end: int, seed: boolean>>"


def _learned(marks: DataFrame, rounds: int, support: int, least: float) -> tuple[DataFrame, DataFrame]:
    """(pattern) that are trusted and (value) that are sure, by turns of scoring patterns by instances and instances by patterns.

    A pattern's trust is the mean score of its distinct instances, with one
    instance of score 0 added; it needs ``support`` distinct seeds. An
    instance's score is the chance that not all its patterns are wrong. After
    a pattern with a trust of ``least`` it is sure and a seed of the next turn.
    Values with fewer than ``SPECIFIC`` letters and digits may mean something
    else elsewhere and are no seeds.
    """
    edges = marks.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    enough = edges.groupBy("pattern").agg(F.count("*").alias("instances")).where(F.col("instances") >= support)
    edges = written(edges.join(enough.select("pattern"), "pattern"), "pattern-graph")
    specific = F.length(F.regexp_replace("value", "[^a-z0-9]", "")) >= SPECIFIC
    scored = edges.withColumns({"score": F.col("seed").cast("double"), "sure": F.col("seed")})
    for _ in range(rounds):
        trust = scored.groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count_if("sure").alias("seeds")
        )
        trust = written(trust.where(F.col("seeds") >= support).select("pattern", "trust"), "pattern-trust")
        doubt = F.sum(F.log1p(-F.least("trust", F.lit(0.999))))
        instances = edges.where("NOT seed").join(trust, "pattern").groupBy("value").agg(
            (1 - F.exp(doubt)).alias("instance"), (specific & (F.max("trust") >= least)).alias("found")
        )
        instances = written(instances, "instances")
        sure = F.col("seed") | F.coalesce("found", F.lit(False))
        scored = edges.join(instances, "value", "left").select(
            "pattern", "value", F.when(sure, 1.0).otherwise(F.coalesce("instance", F.lit(0.0))).alias("score"), sure.alias("sure")
        )
    return trust.where(F.col("trust") >= least).select("pattern"), instances.where("found").select("value")


def _scanned(docs: DataFrame, words: int) -> DataFrame:
    rows = docs.select("doc_id", whole_text().alias("text"), text_key(whole_text()).alias("text_key"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    kind = docs.schema["doc_id"].dataType.simpleString()
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    mark_type = pa.list_(pa.struct([
        ("pattern", pa.string()), ("value", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_())
    ]))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [_scan(t, words) for t in batch.column(1).to_pylist()]
        columns = [
            batch.column(3), batch.column(0), batch.column(2),
            pa.array([f[0] for f in found], span_type), pa.array([f[1] for f in found], mark_type),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "text_key", "spans", "marks"])

    schema = f"row bigint, doc_id {kind}, text_key binary, spans {_SPANS}, marks {_MARKS}"
    return written(map_batches(rows, scan, schema), "personal-data")


def _discovered(scanned: DataFrame, rounds: int, support: int, least: float) -> DataFrame:
    """(row, doc_id, text_key, found) for rows with identifiers that the bootstrap found."""
    marks = scanned.select("row", "doc_id", "text_key", F.inline("marks"))
    patterns, values = (written(x, "learned") for x in _learned(marks, rounds, support, least))
    patterns, values = patterns.withColumnRenamed("pattern", "trusted"), values.withColumnRenamed("value", "sure")
    span = F.struct(F.lit(FOUND).alias("kind"), "start", "end")
    return (
        marks.where("NOT seed")
        .join(patterns, F.col("pattern") == F.col("trusted"), "left")
        .join(values, F.col("value") == F.col("sure"), "left")
        .where("trusted IS NOT NULL OR sure IS NOT NULL")
        .groupBy("row", "doc_id", "text_key").agg(F.sort_array(F.collect_list(span)).alias("found"))
    )


def find_personal_data(
    docs: DataFrame, words: int = 2, rounds: int = 3, support: int = 5, least: float = 0.8
) -> DataFrame:
    """(doc_id, rule_spans, spans) for every row; spans are arrays of (kind, start, end).

    Positions count code points, the end is exclusive. ``rule_spans`` are
    those of the rules, by kind and start; ``spans`` has after them the
    identifiers found by the bootstrap. Patterns are ``words`` words on one
    line and count from ``support`` different seeds and a trust of ``least``.
    What they reveal is found after any other words too.
    A null text counts as empty; an empty text has no spans; rows that repeat
    get a result each.
    """
    scanned = _scanned(docs, words)
    found = _discovered(scanned, rounds, support, least).select(F.col("row").alias("found_row"), "found")
    none = F.array().cast(_SPANS)
    return scanned.join(found, F.col("row") == F.col("found_row"), "left").select(
        "doc_id", F.col("spans").alias("rule_spans"), F.concat("spans", F.coalesce("found", none)).alias("spans")
    )


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, as kind:start:end."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("bigint")
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed("rule_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind, overlapping spans by one of them."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(
    docs: DataFrame, words: int = 2, rounds: int = 3, support: int = 5, least: float = 0.8
) -> DataFrame:
    """All documents, with their columns, and in the text <EMAIL>, <PHONE> and so on for personal data.

    ``n_chars``, if there is such a column, becomes the new length. Null and
    empty texts stay as they are.
    """
    found = _discovered(_scanned(docs, words), rounds, support, least).select(
        F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "found"
    )
    found = written(found.dropDuplicates(["found_id", "found_key"]), "found-identifiers")
    key, more = free_name(docs, "text_key"), free_name(docs, "found")
    found = found.withColumnRenamed("found", more)
    keyed = docs.withColumn(key, text_key(whole_text()))
    same = keyed["doc_id"].eqNullSafe(found["found_id"]) & (keyed[key] == found["found_key"])

    @F.pandas_udf("string")
    def mask(texts: pd.Series, identifiers: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, identifiers):
            if text is not None:
                known = [(KINDS[k], start, end) for k, start, end in rule_spans(text)]
                text = masked(text, known + [(x["kind"], x["start"], x["end"]) for x in (() if spans is None else spans)])
            out.append(text)
        return pd.Series(out, dtype=object)

    out = keyed.join(found, same, "left").withColumn("text", mask("text", more))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
