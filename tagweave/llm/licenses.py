"""Find licenses in texts with ordered signature rules.

Every license has four rules: a notice that grants it, its identifier in a
source header, its address and its bare name. Only texts with a name, an address or
a header are looked at, and of the rules only those whose keyword is in the
text. A detection inside another of the same or higher priority is suppressed, so
that a notice counts once and not again for the name within it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagweave.llm.common import whole_text, written
from tagweave.llm.matches import match_pieces, match_spans
from tagweave.sources.tables import read_table

#: Label, keyword, name and address of each license, as patterns.
LICENSES = r"""
apache | apache | apache(?:\s+software)?\s+licen[cs]e | apache\.org/licenses
gpl | gnu | gnu\s+general\s+public\s+licen[cs]e | gnu\.org/licenses/(?:old-licenses/)?gpl
gpl | gpl | (?:gnu\s+)?gpl | opensource\.org/licenses/gpl
lgpl | gnu | gnu\s+(?:lesser|library)\s+general\s+public\s+licen[cs]e | gnu\.org/licenses/(?:old-licenses/)?lgpl
lgpl | lgpl | (?:gnu\s+)?lgpl | opensource\.org/licenses/lgpl
agpl | gnu | gnu\s+affero\s+general\s+public\s+licen[cs]e | gnu\.org/licenses/agpl
agpl | agpl | (?:gnu\s+)?agpl | opensource\.org/licenses/agpl
gfdl | gnu | gnu\s+free\s+documentation\s+licen[cs]e | gnu\.org/licenses/fdl
mit | mit | mit(?:/x11)?\s+licen[cs]e | opensource\.org/licenses/mit
mit-0 | mit | mit\s+no\s+attribution | opensource\.org/licenses/mit-0
bsd-2-clause | bsd | (?:2-clause|simplified|freebsd)\s+bsd(?:\s+licen[cs]e)? | opensource\.org/licenses/bsd-2-clause
bsd-3-clause | bsd | (?:3-clause|new|modified|revised)\s+bsd(?:\s+licen[cs]e)? | opensource\.org/licenses/bsd-3-clause
bsd-4-clause | bsd | (?:4-clause|original)\s+bsd(?:\s+licen[cs]e)? | spdx\.org/licenses/bsd-4-clause
bsd | bsd | bsd(?:-style)?\s+licen[cs]e | opensource\.org/licenses/bsd
mpl | mozilla | mozilla\s+public\s+licen[cs]e | mozilla\.org/(?:en-us/)?mpl
epl | eclipse | eclipse\s+public\s+licen[cs]e | eclipse\.org/legal/epl
edl | eclipse | eclipse\s+distribution\s+licen[cs]e | eclipse\.org/org/documents/edl
cddl | cddl | cddl | opensource\.org/licenses/cddl
cddl | development | common\s+development\s+and\s+distribution\s+licen[cs]e | oracle\.com/cddl
cpl | common | common\s+public\s+licen[cs]e | opensource\.org/licenses/cpl
cpal | common | common\s+public\s+attribution\s+licen[cs]e | opensource\.org/licenses/cpal
isc | isc | isc\s+licen[cs]e | opensource\.org/licenses/isc
zlib | zlib | zlib(?:/libpng)?\s+licen[cs]e | opensource\.org/licenses/zlib
bsl | boost | boost\s+software\s+licen[cs]e | boost\.org/license
unlicense | unlicense | (?:the\s+)?unlicense | unlicense\.org
wtfpl | wtfpl | wtfpl | wtfpl\.net
artistic | artistic | artistic\s+licen[cs]e | opensource\.org/licenses/artistic
python | python | python(?:\s+software\s+foundation)?\s+licen[cs]e | docs\.python\.org/[0-9.]+/license
php | php | php\s+licen[cs]e | php\.net/license
ruby | ruby | ruby\s+licen[cs]e | ruby-lang\.org/[a-z]+/about/license
postgresql | postgresql | postgresql\s+licen[cs]e | postgresql\.org/about/licence
openssl | openssl | openssl\s+licen[cs]e | openssl\.org/source/license
curl | curl | curl\s+licen[cs]e | curl\.se/docs/copyright
eupl | european | european\s+union\s+public\s+licen[cs]e | joinup\.ec\.europa\.eu/[a-z/]*eupl
cecill | cecill | cecill(?:-[abc])?(?:\s+licen[cs]e)? | cecill\.info
ms-pl | microsoft | microsoft\s+public\s+licen[cs]e | opensource\.org/licenses/ms-pl
ms-rl | microsoft | microsoft\s+reciprocal\s+licen[cs]e | opensource\.org/licenses/ms-rl
ofl | font | (?:sil\s+)?open\s+font\s+licen[cs]e | scripts\.sil\.org/ofl
osl | open | open\s+software\s+licen[cs]e | opensource\.org/licenses/osl
afl | academic | academic\s+free\s+licen[cs]e | opensource\.org/licenses/afl
ecl | educational | educational\s+community\s+licen[cs]e | opensource\.org/licenses/ecl
ncsa | ncsa | (?:university\s+of\s+illinois/)?ncsa\s+open\s+source\s+licen[cs]e | opensource\.org/licenses/ncsa
odbl | database | open\s+database\s+licen[cs]e | opendatacommons\.org/licenses/odbl
odc-by | commons | open\s+data\s+commons\s+attribution\s+licen[cs]e | opendatacommons\.org/licenses/by
pddl | domain | public\s+domain\s+dedication\s+and\s+licen[cs]e | opendatacommons\.org/licenses/pddl
ogl | government | open\s+government\s+licen[cs]e | nationalarchives\.gov\.uk/doc/open-government-licence
cdla-permissive | community | community\s+data\s+licen[cs]e\s+agreement\W+permissive | cdla\.dev/permissive
cdla-sharing | community | community\s+data\s+licen[cs]e\s+agreement\W+sharing | cdla\.dev/sharing
cc-by | cc | cc[\s-]by | creativecommons\.org/licenses/by/
cc-by-sa | cc | cc[\s-]by[\s-]sa | creativecommons\.org/licenses/by-sa/
cc-by-nd | cc | cc[\s-]by[\s-]nd | creativecommons\.org/licenses/by-nd/
cc-by-nc | cc | cc[\s-]by[\s-]nc | creativecommons\.org/licenses/by-nc/
cc-by-nc-sa | cc | cc[\s-]by[\s-]nc[\s-]sa | creativecommons\.org/licenses/by-nc-sa/
cc-by-nc-nd | cc | cc[\s-]by[\s-]nc[\s-]nd | creativecommons\.org/licenses/by-nc-nd/
cc0 | cc0 | cc0 | creativecommons\.org/publicdomain/zero
cc-by | creative | creative\s+commons\s+attribution(?:\s+licen[cs]e)? | creativecommons\.org/licenses/by/
cc-by-sa | creative | creative\s+commons\s+attribution[\s-]+share\s?alike | creativecommons\.org/licenses/by-sa/
cc-by-nd | creative | creative\s+commons\s+attribution[\s-]+no\s?deriv(?:ative)?s | creativecommons\.org/licenses/by-nd/
cc-by-nc | creative | creative\s+commons\s+attribution[\s-]+non-?commercial | creativecommons\.org/licenses/by-nc/
public-domain | domain | (?:in|into|to)\s+the\s+public\s+domain | creativecommons\.org/publicdomain/mark
sspl | server | server\s+side\s+public\s+licen[cs]e | mongodb\.com/licensing/server-side-public-license
busl | business | business\s+source\s+licen[cs]e | mariadb\.com/bsl
elastic | elastic | elastic\s+licen[cs]e | elastic\.co/licensing/elastic-license
openrail | openrail | (?:creativeml\s+)?openrail(?:-m)? | huggingface\.co/spaces/bigscience/license
llama-community | llama | llama\s+[0-9.]*\s*community\s+licen[cs]e | llama\.com/[a-z0-9_]+/license
"""

#: Label, keyword and a sentence of licenses that are known by their text.
TEXTS = """
mit | permission | permission is hereby granted free of charge to any person obtaining a copy
bsl | permission | permission is hereby granted free of charge to any person or organization obtaining a copy
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | neither | neither the name of
isc | permission | permission to use copy modify and distribute this software for any purpose with or without fee
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee
apache | compliance | you may not use this file except in compliance with the license
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license
zlib | warranty | this software is provided as is without any express or implied warranty
unlicense | unencumbered | this is free and unencumbered software released into the public domain
"""

_VERSION = r"(?:[\s,(-]*+(?:(?:version|v\.?)\s*+)?([0-9]+(?:\.[0-9]+)?))?"
#: A name may run into its version, as in GPLv3, unless it ends in a digit itself.
_NAME_END = r"(?:\b|(?<![0-9])(?=v?[0-9]+(?:\.[0-9]+)*\b))"
_GRANT = (
    r"(?:licen[cs]ed|released|distributed|published|available|provided|redistribute[^.]{0,60}?)\s+under\s+"
    r"(?:the\s+)?(?:terms\s+(?:and\s+conditions\s+)?of\s+)?(?:the\s+|an?\s+)?"
)
#: What stands before a short name, as in "License: MIT" or "licensed under MIT or Apache-2.0".
_FIELD = r"""(?:licen[cs]e["']?\s*[:=]\s*["']?|licen[cs]ed\s+under\s+(?:the\s+)?)(?:[a-z0-9.-]+\s+(?:or|and)\s+)?"""
#: Form, priority, confidence, keyword (None: the license's) and pattern of each rule.
FORMS = (
    ("notice", 3, 0.99, None, lambda label, name, url: rf"\b{_GRANT}{name}{_VERSION}"),
    ("header", 3, 0.99, "spdx", lambda label, name, url: rf"spdx-license-identifier:\s*{label}\b(?:-([0-9]+(?:\.[0-9]+)?))?(?!-[a-z])"),
    ("field", 2, 0.9, None, lambda label, name, url: rf"\b{_FIELD}{label}\b(?:-([0-9]+(?:\.[0-9]+)?))?(?!-[a-z])"),
    ("address", 2, 0.95, "http", lambda label, name, url: rf"https?://(?:www\.)?{url}(?:license-)?[/-]?([0-9]+(?:\.[0-9]+)?)?"),
    ("name", 1, 0.8, None, lambda label, name, url: rf"\b{name}{_NAME_END}{_VERSION}"),
)
PRIORITIES = (1, 2, 3)

#: Words of known phrases, which punctuation and line breaks may separate, and their label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: ASCII that is neither letter nor digit; everything else belongs to words.
_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = rf"[^{_GAP}]+"


def _licenses() -> list[list[str]]:
    """Label, keyword, name and address of each license."""
    return [[x.strip() for x in line.split(" | ")] for line in LICENSES.strip().splitlines()]


def _texts() -> list[list[str]]:
    """Label, keyword and pattern of the sentences; signs and line starts may stand between words."""
    lines = [[x.strip() for x in line.split(" | ")] for line in TEXTS.strip().splitlines()]
    return [[label, keyword, rf"\b{r'\W+'.join(text.split())}\b"] for label, keyword, text in lines]


def any_rule() -> str:
    """A pattern that every text has in which one of the rules finds something."""
    names, urls = ("|".join(dict.fromkeys(x)) for x in list(zip(*_licenses()))[2:])
    # One group, so that all of these are tried at the start of words only.
    starts = "|".join([names, _FIELD, *(text for _, _, text in _texts())])
    return rf"(?i)\b(?:{starts})|spdx-license-identifier:|https?://(?:www\.)?(?:{urls})"


def license_rules(spark: SparkSession) -> DataFrame:
    """(keyword, rule, label, priority, confidence, pattern) in order of priority."""
    rows = []
    for label, keyword, name, url in _licenses():
        for form, priority, confidence, word, pattern in FORMS:
            rows.append({
                "keyword": word or keyword, "rule": f"{label} {form}", "label": label, "priority": priority,
                "confidence": confidence, "pattern": "(?i)" + pattern(label, name, url),
            })
    for number, (label, keyword, text) in enumerate(_texts()):
        rows.append({
            "keyword": keyword, "rule": f"{label} text {number}", "label": label, "priority": 2, "confidence": 0.95, "pattern": f"(?i){text}()",
        })
    rows.sort(key=lambda r: -r["priority"])
    schema = "array<struct<keyword: string, rule: string, label: string, priority: int, confidence: double, pattern: string>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema)))


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def _phrases(text: Column) -> list[Column]:
    """n_base, first_word, last_word and base_labels."""
    one = lambda phrase: rf"[{_GAP}]+".join(phrase.split())
    # No phrase begins as another ends, so none overlap.
    pattern = rf"(?i)(?<![^{_GAP}])(?:{'|'.join(map(one, PHRASES))})(?![^{_GAP}])"
    there = F.regexp_like(text, F.lit(pattern))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    first_words = F.create_map(*[F.lit(x) for phrase, label in PHRASES.items() for x in (phrase.split()[0], label)])
    label = lambda match: first_words[F.lower(F.regexp_extract(match, WORD, 0))]
    after = _count_words(F.element_at(gaps, -1)) + _count_words(F.element_at(found, -1))
    return [
        F.when(there, F.size(found)).otherwise(0).cast("bigint").alias("n_base"),
        F.when(there, _count_words(gaps[0])).alias("first_word"),
        F.when(there, _count_words(text) - after).alias("last_word"),
        F.when(there, F.array_sort(F.array_distinct(F.transform(found, label)))).alias("base_labels"),
    ]


def _detections(gated: DataFrame, rules: DataFrame) -> DataFrame:
    """(row, label, confidence) of the detections that no other suppresses."""
    keywords = [r[0] for r in rules.select("keyword").distinct().orderBy("keyword").collect()]
    found = F.regexp_extract_all("text", F.lit(rf"(?i)http|spdx|\b(?:{'|'.join(sorted(keywords, reverse=True))})"), F.lit(0))
    by_word = gated.select("row", "text", F.explode(F.array_distinct(F.transform(found, lambda k: F.lower(k)))).alias("word"))
    # The rules are a constant of a few hundred rows.
    pairs = by_word.join(F.broadcast(rules), F.col("word") == F.col("keyword"))
    version = lambda match: F.call_function("regexp_extract", match, F.col("pattern"), F.lit(1))
    pieces = match_pieces(F.col("text"), F.col("pattern"), note=version)
    keys = ["row", "rule", "pattern", "label", "priority", "confidence"]
    spans = match_spans(pairs.select(*keys, pieces.alias("pieces")).where("pieces IS NOT NULL"), keys)
    # An interval that holds this one begins earlier, or with it and ends no earlier.
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("priority"), "label").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reach = F.coalesce(*[
        F.when(F.col("priority") == p, F.coalesce(F.max(F.when(F.col("priority") >= p, F.col("end"))).over(earlier), F.lit(-1)))
        for p in PRIORITIES
    ])
    label = F.concat_ws("-", "label", F.when(F.col("note") != "", F.col("note")))
    return spans.withColumn("reach", reach).where("reach < end").select("row", label.alias("label"), "confidence")


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row.

    The labels are sorted arrays, those of the rules with the version where
    one is named. ``n_base`` counts all places of the known phrases,
    ``first_word`` and ``last_word`` are the words where the first and the
    last of them begin, from 0, or null. The score is the confidence of the
    surest detection, 0.6 where only a phrase was found and 0 where nothing
    was. A null text counts as empty; rows that repeat get a result each.
    """
    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("row", F.monotonically_increasing_id())
    scanned = written(
        rows.select(
            "row", "doc_id", _count_words(F.col("text")).alias("n_words"), *_phrases(F.col("text")),
            F.when(F.regexp_like("text", F.lit(any_rule())), F.col("text")).alias("text"),
        ),
        "license-texts",
    )
    rules = license_rules(docs.sparkSession)
    detected = (
        _detections(scanned.where("text IS NOT NULL").select("row", "text"), rules)
        .groupBy(F.col("row").alias("found_row"))
        .agg(F.collect_set("label").alias("found"), F.max("confidence").alias("confidence"))
    )
    none = F.array().cast("array<string>")
    base = F.coalesce("base_labels", none)
    return scanned.drop("text").join(detected, F.col("row") == F.col("found_row"), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        base.alias("base_labels"),
        F.array_sort(F.array_union(base, F.coalesce("found", none))).alias("labels"),
        F.coalesce("confidence", F.when(F.col("n_base") > 0, 0.6), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that every document names."""
    found = find_licenses(read_table(spark, sf_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
