"""Packing, phrases and search on small tables with odd rows, against plain Python.

Texts are made up for the tests.
"""

from __future__ import annotations

import collections
import itertools
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tagweave.llm import contamination, licenses, main_text, packing, personal_data, phrases, search
from tests.llm.test_text_operators import ODD, documents, words

LOWER = {i: i + 32 for i in range(65, 91)}
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY)
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")


@needs_vocabulary
def test_token_ids_are_those_of_the_same_vocabulary_as_merges(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    monkeypatch.setattr(packing, "PART", 5)
    merges = tokenizers.Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))
    merges.encode_special_tokens = True
    ranks = packing.read_tokenizer(VOCABULARY)
    for text in [t or "" for t in ODD] + ["a  b", "a\n \nb  ", " it's 'tis", "<|endoftext|> é漢 12", " ".join(words(1, 50))]:
        assert np.frombuffer(packing.token_ids(ranks, text), "<u4").tolist() == merges.encode(text, add_special_tokens=False).ids


@needs_vocabulary
def test_packing_is_gapless_and_whole(spark):
    texts = [*ODD, *(" ".join(words(i, n)) for i, n in enumerate([3, 5, 5, 20, 40, 300, 3000] * 3)), "same", "same"]
    docs = documents(spark, texts)
    rows = packing.pack_documents(docs.unionByName(docs.limit(1)), VOCABULARY, size=64).collect()
    tokenizer = packing.read_tokenizer(VOCABULARY)
    by_document, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = packing.token_ids(tokenizer, text or "") + np.array(1, "<u4").tobytes()
        at = 0
        for r in sorted(by_document[i], key=lambda r: r.start)[:: 2 if i == 0 else 1]:
            assert (r.start, r.doc_tokens) == (at, len(ids) // 4)
            assert r.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + r.length)])
            at += r.length
        assert at == len(ids) // 4
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [0, *itertools.accumulate(r.length for r in pieces)][:-1]
        assert sum(r.length for r in pieces) <= 64
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_best_fit_matches_placing_piece_by_piece():
    draw = np.random.default_rng(3)
    for size in (7, 32, 100):
        counts = np.append(0, draw.integers(0, 9, size))
        rooms = []
        for length in range(size, 0, -1):
            for _ in range(counts[length]):
                fitting = [room for room in rooms if room >= length]
                if fitting:
                    rooms.remove(min(fitting))
                rooms.append((min(fitting) if fitting else size) - length)
        used = collections.Counter()
        for length, first, sequence, each, offset in packing.best_fit_plan(counts):
            later = [row[1] for row in packing.best_fit_plan(counts) if row[0] == length and row[1] > first]
            for nth in range(min(later, default=counts[length]) - first):
                used[sequence + nth // each] += length
        assert sorted(size - n for n in used.values()) == sorted(rooms)


def plain_phrases(docs, least, top):
    times, size, rows = collections.defaultdict(collections.Counter), collections.Counter(), []
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            size[lang or "und"] += len(found)
            for n in range(1, 5):
                times[lang or "und"].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    for lang, count in times.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and 100 * a >= 80 * count[p[i:j]]}
        scored = []
        for p in frequent.keys() - inner:
            score, k = min((2000000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        rows += [(lang, i + 1, t.decode(), -a, l, r, size[lang], -s) for i, (s, a, t, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(rows)


def test_phrases_match_brute_force_in_shards_of_any_size(spark, monkeypatch):
    common = "the old mill by the river. The old mill, the\told  mill\0 É é x"
    texts = [*ODD, *(common if i % 3 else " ".join(words(i % 7, 12)) for i in range(60)), common * 20]
    docs = documents(spark, texts).unionByName(documents(spark, texts[::2], lang=None)).repartition(3)
    want = plain_phrases([(r.lang, r.text) for r in docs.collect()], 6, 25)
    for shard_words in (50, 2_000_000):
        monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
        assert sorted(map(tuple, phrases.mine_phrases(docs, least=6, top=25).collect())) == want
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_shards_of_phrases_stay_small():
    text = "six words of a made-up text " * 200
    batch = pa.RecordBatch.from_arrays([pa.array([1] * 2500), pa.array(["en"] * 2500), pa.array([text] * 2500)], names=["language", "lang", "text"])
    sizes = [len(shard.hashes) for shard in phrases._shards(iter([batch]))]
    assert sum(sizes) == 2500 * 1200 and max(sizes) < 1_500_000


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "LEAF_ROWS", 3)
    monkeypatch.setattr(search, "TREE_ROWS", 40)
    monkeypatch.setattr(search, "QUERY_CHARS", 300)
    texts = [*ODD, *(" ".join(words(i % 40, 5 + i)) for i in range(90)), *["copy of Copy É"] * 30, "e" * 400 + " copy"]
    items = [(1, texts[20]), (2, "COPY copy é " + "e" * 400), (3, None), (4, ""), (5, "absent"), (None, texts[50]), (1, texts[20])]
    docs, asked = documents(spark, texts), spark.createDataFrame(items, "item_id int, text string")
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    found = {i: collections.Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    length = sum(c.total() for c in found.values())
    weight = lambda t: math.floor(1000 * math.log((2 * len(found) + 2) / (2 * sum(t in c for c in found.values()) + 1)))
    want = []
    for item, text in set(items):
        scores = []
        for i, c in found.items():
            norm = 75 + 25 * c.total() * len(found) // length
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * norm)) for t in terms(text)), i))
        want += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:20])]
    assert set(map(tuple, search.search_documents(docs, asked).collect())) == set(want)
    assert search.search_documents(docs.limit(0), asked).count() == 0
    assert search.search_documents(docs, asked.limit(0)).count() == 0


def test_address_with_thousands_of_zeros():
    assert personal_data.rule_spans("1.2.3." + "0" * 5000) == [(1, 0, 5006)]


def test_short_benchmark_items_match_brute_force(spark):
    text = words(5, 60)
    items = [(n, " ".join(text[n : 2 * n])) for n in range(1, 13)] + [(13, "?"), (14, None)]
    changed = lambda n, places: [f"new{i}" if i in places else w for i, w in enumerate(text[n : 2 * n])]
    texts = [" ".join(["start", *changed(n, places), "end"]) for n in range(1, 13) for k in range(3) for places in itertools.combinations(range(n), k)]
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_benchmark_passages(docs, benchmark).collect()}
    want = set()
    for i, own in enumerate(t.split() for t in texts):
        for n, item in ((n, t.split()) for n, t in items[:12]):
            # Words of the item may lie before or after the document; they count as changed.
            padded = [None] * n + own + [None] * n
            if any(sum(a == b for a, b in zip(padded[at:], item)) >= math.ceil(n * 0.8) for at in range(n + len(own))):
                want.add((i, n))
    assert found == want


def test_licenses_are_known_by_text_and_short_forms(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person\n * obtaining a copy of": "mit",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is": "isc",
        "License: MIT": "mit", 'license = "Apache-2.0"': "apache-2.0",
        "Dual-licensed under MIT or Apache-2.0": "apache-2.0", "a permission slip": None,
    }
    rows = {r.doc_id: r.labels for r in licenses.find_licenses(documents(spark, list(texts))).collect()}
    for i, label in enumerate(texts.values()):
        assert label in rows[i] if label else rows[i] == [], rows[i]
    spaces = "MIT License" + " " * 200_000
    assert licenses.find_licenses(documents(spark, [spaces])).first().labels == ["mit"]


def test_sections_and_formulas_of_an_article_stay(spark):
    page = """<body><div class="menu">Home</div><article><h1>Title</h1><section id="side-effects"><p>Some people feel tired
    after the second dose, which passes by the next day.</p></section><section id="related-work"><p>Earlier work found that
    <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds for all of the cases in question.</p></section>
    <div id="comments"><p>I do not agree with any of this at all, sorry.</p></div></article></body>"""
    pages = spark.createDataFrame([(1, "u", page)], "page_id bigint, url string, html string")
    text = main_text.extract_main_text(pages).first().text
    assert "second dose" in text and "x=2" in text and "agree" not in text and "Home" not in text
    assert main_text.text_blocks("a<b " * 50_000)[0] == [" ".join(["a<b"] * 50_000)]
    assert main_text.text_blocks("<div>" * 20_000 + "x" + "</section>" * 20_000)[0] == ["x"]
