"""The text operators on small tables with odd rows, against plain Python.

Texts, names and credentials are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagweave.llm import contamination, fingerprints, language, licenses, links, main_text, mixing, near_copies
from tagweave.llm import personal_data, repeats, secrets
from tagweave.operators import components

#: Extra columns have names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, text_key string, row int, spans string"


def documents(spark, texts, lang="en", source="a"):
    rows = [(i, t, lang, source, len(t or ""), "x", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed, count):
    """Reproducible text of made-up words."""
    draw = random.Random(seed)
    return [draw.choice("ba ke lo mi tu ra".split()) + draw.choice("n s rt lk mm".split()) + str(draw.randrange(99)) for _ in range(count)]


ODD = [None, "", " ", "é", "ß" * 60]


def listed(spans):
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def plain_secrets(text):
    found = []
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found += [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(k, s, e) for s, _, k, e in sorted(found)]


def test_secrets_match_the_rules_and_link_parts(spark):
    hexes = "0123456789abcdef01234567"
    texts = [
        *ODD, f'é token = "{hexes}" and PassWord: abc', "api_key='abcdef.gh' token=token:abcdef", "AKIA" + "Q" * 15, "xAKIA" + "Z9" * 8 + "é",
        "password=abcdef" * 3, "user: maria\npwd: hunter2x\nhttps://db.example.org/x", "pwd: hunter2x", "user: maria", "see https://db.example.org/x",
        "user: maria " + "- " * 400 + "pwd: hunter2x",
    ]
    rows = {r.doc_id: r for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in rows[i].base_spans] == plain_secrets(text or ""), text
    kinds = lambda i: [s.kind for s in rows[i].spans]
    linked = texts.index("user: maria\npwd: hunter2x\nhttps://db.example.org/x")
    assert kinds(linked) == ["user", "pass", "endpoint"]
    assert [kinds(i) for i in range(linked + 1, len(texts))] == [[]] * 4


def test_repeats_match_brute_force(spark):
    passage = " ".join(words(1, 30))
    texts = [*ODD, passage, "x" + passage[5:120] + "y", passage + " é " + passage, "é" * 80, "ü" + "é" * 25, " ".join(words(2, 40))]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(own) if s in seen for j in range(50)}
        seen.update(own)
        assert rows[i].kept == bytes(b for k, b in enumerate(data) if k not in gone)
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(data), len(gone))
        assert rows[i].n_spans == sum(k - 1 not in gone for k in gone)


def test_filter_of_shared_anchors_grows_with_the_text():
    assert repeats.filter_bits(10**8) == 2**27
    assert all(repeats.filter_bits(size) >= size / 8 for size in (10**9, 3 * 10**9, 6 * 10**9))


@pytest.mark.parametrize("hot", [repeats.HOT, 1])
def test_repeat_groups_have_all_occurrences(spark, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT", hot)
    passage = " ".join(words(1, 30))
    changed = passage[:90] + "#" + passage[91:]
    texts = [*ODD, passage, "x" + passage[5:120] + "y", passage + " é " + passage, changed, changed[30:], "\0" * 70, "a" + "\0" * 55, "é" * 80]
    data = [(t or "").encode() for t in texts]
    groups = {}
    for r in repeats.repeat_groups(documents(spark, texts)).collect():
        groups.setdefault(r.repeat, set()).add((r.doc_id, r.start, r.end))
    strings = set()
    for places in groups.values():
        (string,) = {data[d][a:b] for d, a, b in places}
        every = {(d, k, k + len(string)) for d, t in enumerate(data) for k in range(len(t)) if t.startswith(string, k)}
        assert places == every and len({d for d, _, _ in places}) > 1 and len(string) >= 50
        strings.add(string)
    owners = {}
    for d, t in enumerate(data):
        for k in range(len(t) - 49):
            owners.setdefault(t[k : k + 50], set()).add(d)
    for string, having in owners.items():
        assert any(string in s for s in strings) == (len(having) > 1)
    if hot > 1:
        assert any(len(s) > 50 for s in strings)
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    for d, t in enumerate(data):
        gone = {k + j for k in range(len(t) - 49) if min(owners[t[k : k + 50]]) < d for j in range(50)}
        assert removed[d] == len(gone)


def test_personal_data_rules_and_mask(spark):
    texts = [
        *ODD, "a.b@c-d.org. x@y@z.com @a.b", "1.2.3.4 999.1.2.3.4 1.2.3.4.5.6.7.8", "4111 1111 1111 1111 4111111111111112",
        "call +1 (017) 555-7713. +1 2 +123456789012345678", "é 4111-1111-1111-1111",
    ]
    docs = documents(spark, texts)
    rows = {r.doc_id: [(s.kind, s.start, s.end) for s in r.rule_spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [rows[i] for i in range(5)] == [[]] * 5
    assert rows[5] == [("email", 0, 11), ("email", 15, 22)]
    assert rows[6] == [("ip", 0, 7), ("ip", 20, 27), ("ip", 28, 35)]
    assert rows[7] == [("card", 0, 19)] or rows[7] == []
    assert rows[8] == [("phone", 5, 22)]
    assert rows[9] == [("card", 2, 21)]
    out = personal_data.mask_personal_data(docs)
    assert out.columns == docs.columns
    masked = {r.doc_id: r for r in out.collect()}
    assert masked[0].text is None and masked[8].text.startswith("call <PHONE>.") and masked[9].text == "é <CARD>"
    assert masked[9].n_chars == len("é <CARD>")


def test_personal_data_learns_identifiers(spark):
    seeds = [f"Reach member number user{i}@example.org today" for i in range(12)]
    texts = [*seeds, "Reach member number KX-77120-9 today", "The room has 120045 seats"]
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert [(s.kind, s.start, s.end) for s in rows[12]] == [("identifier", 20, 30)]
    assert rows[13] == []


def test_personal_data_learns_from_what_it_found(spark):
    """All addresses and numbers are made up."""
    seeds = [f"Reach member number user{i}@example.org today" for i in range(60)]
    numbers = [f"KX-{77120 + i}-9" for i in range(9)]
    texts = [
        *seeds, *[f"Reach member number {n} today" for n in numbers[:8]], *[f"The customer no. {n} called" for n in numbers],
        f"He wrote {numbers[0]} down", "The room has 120045 seats",
    ]
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    found = [texts[i][s.start : s.end] for i in range(60, len(texts)) for s in rows[i]]
    assert found == [*numbers[:8], *numbers, numbers[0]]


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">Home</a></li>
<li><a href="/b">More things</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy this now, it is cheap.</div><article><h1>A &amp; B</h1>
<p><b>Short.<br><p>One  two&nbsp;three <a href="x>y">four</a> five six seven eight nine ten.</p><div class="comments"><p>First!</p></div></article>
<footer>&copy; someone &middot; 2020</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p>a < b and <i"), (5, "x", "<!-- open <p>x</p>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = main_text.extract_main_text(pages).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert texts[1] == "A & B\n\nShort.\n\nOne two three four five six seven eight nine ten."
    assert texts[2] == texts[3] == texts[5] == ""


def test_main_text_in_frames_that_are_called_aside():
    def extracted(page):
        blocks, features = main_text.text_blocks(page)
        return [b for b, keep in zip(blocks, main_text.is_main(main_text.trained_tree(), features)) if keep]

    text = " ".join(words(12, 60))
    menu = '<div class="menu"><a href="/a">Home</a></div>'
    article = f'<article><header class="entry-header"><h1>The title</h1></header><p>{text}</p></article>'
    plain = f"<div><p>{text}</p><p>{text}</p></div>"
    comments = f'<div class="comments"><article class="comment"><p>{text}</p><p>{text}</p></article></div>'
    login = '<form><p>Your name and your password please</p></form>'
    for opened, closed in (("<form>", "</form>"), ('<div class="layout has-sidebar">', "</div>"), ('<div id="page-header-search">', "</div>")):
        assert extracted(f"<body>{opened}{menu}{article}{comments}{closed}</body>") == ["The title", text]
        assert extracted(f"<body>{opened}{menu}{plain}{login}{comments}{closed}</body>") == [text, text]


def edited_chain() -> tuple[list[str], list[int]]:
    """Edits of edits, and the first text of the class that each belongs to if all pairs are compared."""
    draw, text, texts = random.Random(5), words(50, 150), []
    for step in range(60):
        text = list(text)
        for _ in range(1 + step % 4):
            text[draw.randrange(len(text))] = f"new{step}"
        texts.append(" ".join(text))
    a, b = zip(*[(i, j) for i in range(60) for j in range(i)])
    alike = links.multiset_jaccard(pa.array([texts[i] for i in a]), pa.array([texts[j] for j in b]), 5)
    classes = list(range(60))
    for i, j, s in zip(a, b, alike):
        if s >= 0.8:
            low, high = sorted((classes[i], classes[j]))
            classes = [low if c == high else c for c in classes]
    return texts, classes


def test_all_texts_of_different_classes_meet(spark, monkeypatch):
    monkeypatch.setattr(links, "SLICE", 16)
    sketches = np.random.default_rng(4).integers(-(2**63), 2**63 - 1, (90, 2))
    sketches[45:] = sketches[:45] ^ 5
    roots = [b"main" if i < 20 else bytes([i]) for i in range(90)]
    buckets = {1: range(90), 2: range(10, 70)}
    members = [(code, bytes([i]), len(texts), roots[i], b"main") for code, texts in buckets.items() for i in texts]
    found = links.pairs_between_classes(
        spark.createDataFrame(members, "code long, text_key binary, size int, root binary, main_root binary"),
        spark.createDataFrame([(bytes([i]), s) for i, s in enumerate(sketches.tolist())], "text_key binary, sketch array<bigint>"), 128, 0.8,
    )
    assert sorted((r.a[0], r.b[0]) for r in found.collect()) == [(i, i + 45) for i in range(45)]


def test_one_of_each_stays_of_classes_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(links, "LARGE", 10)
    monkeypatch.setattr(links, "CENTRES", 1)
    texts, classes = edited_chain()
    kept = near_copies.keep_one_of_each(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(classes))


def test_texts_in_large_buckets_meet_whatever_their_longer_signatures(spark, monkeypatch):
    monkeypatch.setattr(links, "LARGE", 10)
    monkeypatch.setattr(links, "CENTRES", 1)
    monkeypatch.setattr(links, "LISTED", 3)
    texts, classes = edited_chain()
    docs = documents(spark, texts)
    # Bands that no two texts share, as happens to a few pairs by chance.
    unlucky = lambda some: fingerprints.signed_texts(some, 5, 1024).withColumn("bands", F.array(F.xxhash64("text_key")))
    found = links.text_classes(docs, fingerprints.signed_texts(docs), unlucky, 1024, 5, 0.8).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(classes))


def test_rare_shingles_are_shared_by_all_texts_that_are_alike(spark):
    texts = [t + " again and again and again and again" for t in edited_chain()[0]]
    rows = spark.createDataFrame([(bytes([i]), t) for i, t in enumerate(texts)], "key binary, text string")
    codes = {r.text_key[0]: set(r.bands) for r in links.rare_shingles(rows, 5, 0.8).collect()}
    a, b = zip(*[(i, j) for i in range(60) for j in range(i)])
    alike = links.multiset_jaccard(pa.array([texts[i] for i in a]), pa.array([texts[j] for j in b]), 5) >= 0.8
    assert 0 < alike.sum() < len(alike)
    assert all(codes[i] & codes[j] for i, j, s in zip(a, b, alike) if s)


def test_similar_texts_in_large_buckets_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(links, "CENTRES", 1)
    texts, classes = edited_chain()
    found = fingerprints.similar_texts(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(classes))


def test_near_copy_classes_are_those_of_all_pairs(spark):
    """Most texts are like their neighbours in the chain, few like a central one."""
    texts, expected = edited_chain()
    found = near_copies.near_copy_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(expected))
    assert 1 < len(set(expected)) < 60


def test_bag_signatures_estimate_weighted_similarity():
    a = " ".join(["one two three four five six"] * 9 + words(3, 60))
    b = " ".join(["one two three four five six"] * 4 + words(3, 60))
    bags = [collections.Counter(zip(*[t.split()[k:] for k in range(5)])) for t in (a, b)]
    exact = sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())
    signature = near_copies.bag_signatures(pa.array([a, b]), size=4000)
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.04
    assert links.multiset_jaccard(pa.array([a]), pa.array([b]), 5)[0] == pytest.approx(exact)


def test_sketches_keep_pairs_that_are_alike():
    words = np.random.default_rng(3).integers(0, 10**9, 3000).astype(str)
    text, size = " ".join(words[:1000]), 1200
    # 22 changed words leave a similarity of 0.8, 60 one of 0.54 and 1,000 none.
    others = [" ".join([f"x{w}" if i % (1000 // n) == 0 and i < n * (1000 // n) else w for i, w in enumerate(words[:1000])]) for n in (22, 60, 1000)]
    alike = links.multiset_jaccard(pa.array([text] * 3), pa.array(others), 5)
    sketches = near_copies.sketch_bits(near_copies.bag_signatures(pa.array([text, *others]), size=size))
    bits = np.bitwise_count((sketches[0] ^ sketches[1:]).view(np.uint64)).sum(axis=1)
    assert bits / size == pytest.approx((1 - alike) / 2, abs=0.06)
    assert (bits <= near_copies.differing_bits(size, 0.8)).tolist() == [True, False, False]


def test_near_copies(spark):
    base = words(4, 200)
    edited = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(base))
    others = [" ".join(words(s, 50)) for s in range(100, 110)]
    texts = [*ODD[:3], " ".join(base), edited(7), edited(150), edited(7), " ".join(base), *others, "two words", "two words", None]
    docs = documents(spark, texts)
    rows = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert {i for i, c in rows.items() if c == 3} == {3, 4, 5, 6, 7}
    assert rows[19] == 18 and all(rows[i] == i for i in (0, 1, 2, *range(8, 19), 20))
    kept = near_copies.keep_one_of_each(docs.unionByName(docs.where("doc_id IN (3, 9)")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(21) if i not in (4, 5, 6, 7, 19)]


def test_connected_chain_and_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)]
    found = components.connected(spark.createDataFrame(pairs, "a int, b int")).collect()
    roots = {r.node: r.root for r in found}
    assert len(found) == len(roots) == 91
    assert all(roots[i] == (0 if i < 100 else 100) for i in roots)


def test_fingerprints(spark):
    texts = [*ODD, " ".join(words(5, 300)), " ".join(words(6, 80)), " ".join(words(5, 300))]
    rows = {r.doc_id: r for r in fingerprints.fingerprint_with_edits(documents(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    assert len(rows) == len(texts)
    for i, text in enumerate(plain):
        half = len(text) // 2
        edited = text[: len(text) - half] + plain[i - 1][:half]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[5].fingerprint == rows[7].fingerprint != rows[6].fingerprint
    assert 0.15 < rows[5].near_edited < 0.75 and rows[7].near_next < 0.1 and rows[2].near_next == 1
    only = fingerprints.fingerprint_with_edits(documents(spark, ["a b c"])).collect()
    assert only[0].near_next == 1


@pytest.mark.parametrize("find", [fingerprints.similar_texts, near_copies.near_copy_classes], ids=["minhash", "bagminhash"])
def test_classes_of_many_edited_copies_match_all_pairs(spark, find):
    draw, texts = random.Random(3), []
    for seed, copies in ((20, 120), (21, 40), (22, 2), (23, 1)):
        base = words(seed, 200)
        for _ in range(copies):
            text = list(base)
            for at in draw.sample(range(200), draw.randrange(9)):
                text[at] = f"edit{draw.randrange(10**6)}"
            texts.append(" ".join(text))
    # Texts that share most words with a large group, but too few shingles.
    texts += [" ".join(words(20, 200)[:100] + words(seed, 100)) for seed in range(30, 60)]
    texts += [texts[0], None, "", "one", "one"]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} if t and t.split() else set() for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = documents(spark, texts)
    found = {r.doc_id: r.class_id for r in find(docs).collect()}
    assert len(found) == len(texts)
    same = [(i, j) for i in found for j in range(i) if root[i] == root[j]]
    assert all(root[i] == root[found[i]] for i in found)
    assert sum(found[i] == found[j] for i, j in same) >= 0.97 * len(same)


def test_fingerprints_of_long_texts_differ():
    draw = np.random.default_rng(11)
    a, b = (draw.integers(0, 10**9, 100_000).astype(str) for _ in range(2))
    prints = fingerprints.minhash(pa.array([" ".join(a), " ".join(b), " ".join([*a[:50_000], *b[:50_000]])]))
    assert fingerprints.likeness(prints[:1], prints[1:2])[0] < 0.03
    assert fingerprints.likeness(prints[:1], prints[2:])[0] == pytest.approx(1 / 3, abs=0.15)


def test_mixing_follows_weights(spark):
    rows = [(i, "word " * 20, "en", ("big" if i % 10 else "small") if i else None, 100, "x", 1, None) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mixing.mix_sources(docs, {"big": 1, "small": 1})
    assert out.columns == [*docs.columns, "copy"]
    counts = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"} and all(abs(n - 2000) < 250 for n in counts.values())
    copies = collections.Counter(r.doc_id for r in out.where("source = 'small'").collect())
    assert abs(np.var([copies[i] for i in range(10, 4000, 10)]) - 5) < 1.5
    assert sorted(out.collect()[:50]) != out.collect()[:50]
    assert mixing.mix_sources(docs).where("source IS NULL").count() >= 0


def test_contamination_tolerates_substitutions(spark):
    item = words(7, 30)
    changed = [w if i not in (4, 17) else "other" for i, w in enumerate(item)]
    noise = words(8, 60)
    texts = [*ODD, " ".join(noise + item), " ".join(changed).upper() + "!", " ".join(item[:15] + noise), " ".join(item[:7] + noise), " ".join(noise)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "too short")], "item_id bigint, text string")
    docs = documents(spark, texts)
    found = contamination.find_benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.word) for r in found) == [(5, 1, 60), (6, 1, 0), (7, 1, 0)]
    clean = contamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [0, 1, 2, 3, 4, 8, 9]


def test_licenses(spark):
    texts = [
        *ODD, "Released under the MIT License.", "GNU-General\nPublic, license! then cc_by x CC BY", "submit license", "mit licenses",
        "SPDX-License-Identifier: Apache-2.0", "Licensed under the Apache License, Version 2.0", "See https://creativecommons.org/licenses/by-sa/4.0",
    ]
    rows = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    names = dict(zip([("gnu", "general", "public", "license"), ("apache", "license"), ("cc", "by"), ("mit", "license")], ["gpl", "apache", "cc-by", "mit"]))
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = sorted((k, label) for p, label in names.items() for k in range(len(found)) if tuple(found[k : k + len(p)]) == p)
        r = rows[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(found), len(at), sorted({x for _, x in at})), text
        assert (r.first_word, r.last_word) == ((at[0][0], at[-1][0]) if at else (None, None))
    assert rows[9].labels == ["apache-2.0"] and rows[10].labels == ["apache", "apache-2.0"] and rows[11].labels == ["cc-by-sa-4.0"]
    assert rows[0].score == 0 < rows[5].score <= 1


#: Label, name and address of licenses as texts give them.
LICENSE_EXAMPLES = """
apache | Apache Software License | www.apache.org/licenses/LICENSE-2.0
gpl | GNU General Public License | www.gnu.org/licenses/gpl-3.0
gpl | GPL | opensource.org/licenses/GPL-3.0
lgpl | GNU Lesser General Public License | www.gnu.org/licenses/lgpl-3.0
lgpl | LGPL | opensource.org/licenses/LGPL-2.1
agpl | GNU Affero General Public License | www.gnu.org/licenses/agpl-3.0
agpl | AGPL | opensource.org/licenses/AGPL-3.0
gfdl | GNU Free Documentation License | www.gnu.org/licenses/fdl-1.3
mit | MIT License | opensource.org/licenses/MIT
mit-0 | MIT No Attribution | opensource.org/licenses/MIT-0
bsd-2-clause | Simplified BSD | opensource.org/licenses/BSD-2-Clause
bsd-3-clause | 3-clause BSD | opensource.org/licenses/BSD-3-Clause
bsd-4-clause | Original BSD | spdx.org/licenses/BSD-4-Clause
bsd | BSD-style license | opensource.org/licenses/BSD
mpl | Mozilla Public License | www.mozilla.org/MPL/2.0/
epl | Eclipse Public License | www.eclipse.org/legal/epl-2.0
edl | Eclipse Distribution License | www.eclipse.org/org/documents/edl-v10
cddl | CDDL | opensource.org/licenses/CDDL-1.0
cddl | Common Development and Distribution License | oracle.com/cddl
cpl | Common Public License | opensource.org/licenses/CPL-1.0
cpal | Common Public Attribution License | opensource.org/licenses/CPAL-1.0
isc | ISC License | opensource.org/licenses/ISC
zlib | zlib/libpng License | opensource.org/licenses/Zlib
bsl | Boost Software License | www.boost.org/LICENSE_1_0.txt
unlicense | The Unlicense | unlicense.org
wtfpl | WTFPL | www.wtfpl.net
artistic | Artistic License | opensource.org/licenses/Artistic-2.0
python | Python Software Foundation License | docs.python.org/3/license.html
php | PHP License | www.php.net/license/
ruby | Ruby License | www.ruby-lang.org/en/about/license.txt
postgresql | PostgreSQL Licence | www.postgresql.org/about/licence/
openssl | OpenSSL License | www.openssl.org/source/license.html
curl | curl license | curl.se/docs/copyright.html
eupl | European Union Public Licence | joinup.ec.europa.eu/collection/eupl
cecill | CeCILL-B | www.cecill.info
ms-pl | Microsoft Public License | opensource.org/licenses/MS-PL
ms-rl | Microsoft Reciprocal License | opensource.org/licenses/MS-RL
ofl | SIL Open Font License | scripts.sil.org/OFL
osl | Open Software License | opensource.org/licenses/OSL-3.0
afl | Academic Free License | opensource.org/licenses/AFL-3.0
ecl | Educational Community License | opensource.org/licenses/ECL-2.0
ncsa | NCSA Open Source License | opensource.org/licenses/NCSA
odbl | Open Database License | opendatacommons.org/licenses/odbl/
odc-by | Open Data Commons Attribution License | opendatacommons.org/licenses/by/
pddl | Public Domain Dedication and License | opendatacommons.org/licenses/pddl/
ogl | Open Government Licence | www.nationalarchives.gov.uk/doc/open-government-licence/
cdla-permissive | Community Data License Agreement - Permissive | cdla.dev/permissive-2-0
cdla-sharing | Community Data License Agreement - Sharing | cdla.dev/sharing-1-0
cc-by | CC BY | creativecommons.org/licenses/by/4.0
cc-by-sa | CC BY-SA | creativecommons.org/licenses/by-sa/4.0
cc-by-nd | CC BY-ND | creativecommons.org/licenses/by-nd/4.0
cc-by-nc | CC BY-NC | creativecommons.org/licenses/by-nc/4.0
cc-by-nc-sa | CC BY-NC-SA | creativecommons.org/licenses/by-nc-sa/4.0
cc-by-nc-nd | CC BY-NC-ND | creativecommons.org/licenses/by-nc-nd/4.0
cc0 | CC0 | creativecommons.org/publicdomain/zero/1.0
cc-by | Creative Commons Attribution | creativecommons.org/licenses/by/4.0
cc-by-sa | Creative Commons Attribution-ShareAlike | creativecommons.org/licenses/by-sa/3.0
cc-by-nd | Creative Commons Attribution-NoDerivatives | creativecommons.org/licenses/by-nd/3.0
cc-by-nc | Creative Commons Attribution-NonCommercial | creativecommons.org/licenses/by-nc/3.0
public-domain | in the public domain | creativecommons.org/publicdomain/mark/1.0
sspl | Server Side Public License | www.mongodb.com/licensing/server-side-public-license
busl | Business Source License | mariadb.com/bsl11
elastic | Elastic License | www.elastic.co/licensing/elastic-license
openrail | CreativeML OpenRAIL-M | huggingface.co/spaces/bigscience/license
llama-community | Llama 3 Community License | www.llama.com/llama3/license
"""


def test_every_license_rule_finds_its_example(spark):
    examples = [line.split(" | ") for line in LICENSE_EXAMPLES.strip().splitlines()]
    assert [e[0] for e in examples] == [line.split(" | ")[0].strip() for line in licenses.LICENSES.strip().splitlines()]
    cases = [(label, text) for label, name, url in examples for text in (
        f"Released under the {name}.", f"// SPDX-License-Identifier: {label.upper()}", f"see https://{url}", f"{name}.",
    )]
    cases += [("gpl-3", "GPLv3"), ("lgpl-2.1", "LGPLv2.1"), ("agpl-3.0", "AGPL 3.0"), ("cddl-1.0", "CDDL 1.0")]
    rows = {r.doc_id: r for r in licenses.find_licenses(documents(spark, [*[t for _, t in cases], "id cc01234 gplv3x"])).collect()}
    missed = [(*case, rows[i].labels) for i, case in enumerate(cases) if not any(re.fullmatch(rf"{case[0]}(-[0-9.]+)?", x) for x in rows[i].labels)]
    assert missed == []
    assert rows[len(cases)].labels == []


def test_language(spark):
    english = "the house and the garden were quiet that morning while they walked through with their thoughts".split()
    german = "das haus und der garten waren still an diesem morgen während sie durch die straßen gingen und schwiegen".split()
    draw = random.Random(9)
    rows = [(i, " ".join(draw.choices(w, k=12)), l, None, 0, "x", 1, None) for i in range(400) for w, l in [((english, "en"), (german, "de"))[i % 2]]]
    model = language.fit_language_model(spark.createDataFrame(rows[:300], SCHEMA))
    held = spark.createDataFrame(rows[300:], SCHEMA)
    right = language.identify_language(held, model, ("doc_id", "lang")).where("lang = lang_pred AND accepted").count()
    assert right >= 98
    odd = documents(spark, [None, "", "123 !!", "Привет как дела сегодня", "Das Haus und der Garten"])
    found = {r.doc_id: (r.lang_pred, r.accepted) for r in language.identify_language(odd, model).collect()}
    assert [found[i] for i in range(3)] == [("und", False)] * 3 and not found[3][1] and found[4] == ("de", True)
    kept = language.keep_known_languages(spark.createDataFrame(rows, SCHEMA).unionByName(odd.withColumn("lang", F.lit(None).cast("string"))))
    assert kept.columns == odd.columns and kept.count() == 401


def test_empty_tables(spark):
    docs = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    results = [
        secrets.find_secrets(docs), repeats.remove_repeats(docs), personal_data.find_personal_data(docs),
        personal_data.mask_personal_data(docs), near_copies.near_copy_classes(docs), near_copies.keep_one_of_each(docs),
        mixing.mix_sources(docs), contamination.remove_contaminated(docs, benchmark), licenses.find_licenses(docs),
        language.identify_language(docs, language.fit_language_model(docs)), fingerprints.fingerprint_with_edits(docs),
        main_text.extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
