"""Phrases, licence notices and fill-in-the-middle on made-up texts, against plain rules."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from rookery.llm import infilling, licences, phrases

DOCS = "doc_id long, text string, lang string, rank string, output string"
ODD = [None, "", " \n\t ", "a", "\n", "\n\n", "a\nb", "a\nb\n", "x <P> y\nz", "no break <M>", "é ü\r\nß 日本\n", "<S\n>", "A  b\tc. d", "word\n" * 50_000, "w" * 300_000]


def frame(spark, texts, langs=()):
    return spark.createDataFrame([(i, t, langs[i % len(langs)] if langs else "en", "r", "o") for i, t in enumerate(texts)], DOCS)


def made_up(words, n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", "]) for _ in range(draw.randint(0, 40))) for _ in range(n)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_infilling(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_the_plain_rule_and_can_be_undone(spark):
    texts = ODD + made_up(["ab", "é", "<", "S>", "𝒳"], 300, 1)
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in infilling.infilling_digests(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n, form, prefix, middle, output = plain_infilling(i, text)
        r = rows[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256) == (n, form, prefix, middle, sha(output))
        assert r.restored_sha256 == sha(text or "")
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    kept = infilling.fill_in_middle(docs, rate=0)
    assert kept.columns == ["doc_id", "text", "lang", "rank", *infilling.ADDED]
    assert {r.form for r in kept.select("form").collect()} == {"plain"}
    assert infilling.infilling_digests(docs.limit(0)).count() == 0


def test_markers_that_can_be_confused_are_refused():
    for wrong in (("<P>", "<P>", "<M>"), ("aba", "<S>", "<M>"), ("<P", "<P>", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            infilling.Markers(*wrong)


def plain_collocations(rows, top, longest, support):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= support}
        scored = []
        for p, a in found.items():
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in found.items())
            if not inside:
                score, _, l, r = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shard", [16, 1 << 18])
def test_collocations_equal_plain_counting(spark, monkeypatch, shard):
    """With small shards every local support is 1; with large ones it is higher."""
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    texts = ODD + made_up(["New", "york", "the", "Éa", "b-c", "d", "e"], 400, 2) + ["in new york city, in new york city"] * 20
    langs = ["en", None, "und", "fr", "en"]
    got = phrases.collocations(frame(spark, texts, langs), top=40, support=6)
    want = plain_collocations([(t, langs[i % 5]) for i, t in enumerate(texts)], 40, 4, 6)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 60
    assert phrases.collocations(frame(spark, texts).limit(0)).count() == 0


def plain_phrases(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = []
    for phrase, label in (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")):
        p = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    return len(words), len(places), min((i for i, _ in places), default=None), max((i for i, _ in places), default=None), ",".join(sorted({x for _, x in places}))


def test_licence_phrases_equal_a_plain_search(spark):
    texts = ODD + made_up(["cc", "BY", "by", "General", "public", "License", "all", "rights", "reserved", "é"], 600, 3)
    texts += ["filler " * n + "All\nRights -- RESERVED" for n in range(8)] + ["all rights reserved " * 20_000]
    rows = {r.doc_id: r for r in licences.licence_summary(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_phrases(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert r.score == 1.0 if r.n_base else 0.0 <= r.score <= 1.0
    assert licences.licence_summary(frame(spark, texts).limit(0)).count() == 0


def test_notices_are_found_exactly_where_a_block_holds_enough_of_them(spark):
    notice = licences.Template("x", "a b c d e f g h i j", least_share=0.6)
    texts = [t for t in made_up(list("abcdefghijklmnopqrstuvwxyz"), 400, 4)]
    found = licences.find_licences(frame(spark, texts), [notice, licences.PHRASES[0]]).collect()
    hits = 0
    for r in found:
        words = re.findall("[a-z]+", r.text)
        blocks = {i: len(set(words[i : i + 20]) & set("abcdefghij")) / 10 for i in range(0, len(words), 10)}
        want = {i: share for i, share in blocks.items() if share >= 0.6}
        assert {m.first_word: m.share for m in r.licences} == want
        hits += len(want)
    assert 0 < hits < 800


def test_known_notices_get_their_labels(spark):
    texts = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.", "He released the birds under the old license of the town."]
    rows = licences.licence_summary(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["mit", "apache", "cc-by,cc-by-nc", ""]
