"""Corpus operators on small texts made up for these tests, against plain rules."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm import bpe, language, line_dedup, near_duplicates, packing, phrases, token_files, toxicity
from rookery.llm.components import components
from rookery.llm.jobs import tokenizer_file
from rookery.llm.word_tokens import word_tokenizer

DOCS = "doc_id long, text string, lang string, note string"
ODD = [None, "", " \n\t ", "a", "Don't I'LL x's 123 ÉTÉ straße ΣΑΣ <|endoftext|>", "日本語 x　y \x1c z", "ab" * 3000, "é" * 500 + "  \n\n  end ", "!!!'s ½ ª"]


@pytest.fixture(scope="module")
def prose():
    """Random words of two invented languages."""
    draw = random.Random(3)
    words = {"xa": ["".join(draw.choice("abcdeo") for _ in range(6)) for _ in range(400)], "yb": ["".join(draw.choice("klmnui") for _ in range(6)) for _ in range(400)]}
    return lambda lang, n, seed: " ".join(random.Random(seed).choices(words[lang], k=n))


def frame(spark, texts, langs=None):
    return spark.createDataFrame([(i, t, langs[i] if langs else None, "n") for i, t in enumerate(texts)], DOCS)


def test_merge_replay_equals_the_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice("ab \n  é'st1. 　") for _ in range(draw.randint(0, 60))) for _ in range(2000)]
    rows = {r.doc_id: r for r in bpe.encoding_digests(frame(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_word_tokens_packing_and_token_files(spark, prose):
    path = tokenizer_file("word_bpe_49k.json")
    texts = ODD + [prose("xa", n, n) for n in (1, 5, 40, 400, 2500)] + ["same text"] * 30
    docs = frame(spark, texts)
    library = word_tokenizer(path).full
    ids = [library.encode(t or "", add_special_tokens=False).ids + [packing.END_ID] for t in texts]
    rows = packing.pack_documents(docs, path, capacity=512).collect()
    want = {(i, k // 512): (k, len(own[k : k + 512]), zlib.crc32(np.array(own[k : k + 512], "<u4").tobytes())) for i, own in enumerate(ids) for k in range(0, len(own), 512)}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512 and len(ends) == -(-sum(map(len, ids)) // 512)
    counts = {r.doc_id: r.n_tokens for r in token_files.document_token_counts(docs, path).collect()}
    plain = word_tokenizer(path, special_as_text=True)
    assert counts == {i: int(np.diff(plain.encode(pa.array([t]))[1])[0]) for i, t in enumerate(texts)}


def test_token_counts_stitch_documents_across_blocks(spark, tmp_path):
    draw = np.random.default_rng(0)
    lengths = draw.integers(0, 400, 200).tolist()
    values = np.concatenate([np.append(draw.integers(2, 99, n), 1) for n in lengths]).astype("<u2")
    (tmp_path / "one.tokens").write_bytes(values.tobytes())
    rows = token_files.count_tokens(spark, str(tmp_path), end_id=1, block_bytes=100).orderBy("document").collect()
    assert [r.n_tokens for r in rows] == lengths and [r.document for r in rows] == list(range(200))


def test_fullest_combination():
    assert packing.fullest([(7, 1), (5, 2), (3, 1)], 13) == {5: 2, 3: 1}
    assert packing.fullest([(9, 5)], 8) == {}


def test_near_duplicates_equal_brute_force(spark, prose):
    draw = random.Random(5)
    texts = ODD + [prose("xa", 3, 1)] * 3
    for k in range(12):
        words = prose("xa", 120, k).split()
        for edits in (0, 0, 1, 3, 6, 12):
            copy = list(words)
            for at in draw.sample(range(120), edits):
                copy[at] = f"new{draw.random()}"
            texts.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, texts), width=4, block_rows=8).collect()}

    def shingles(text):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == list(map(len, sets))


def test_texts_that_share_half_their_words_are_no_candidates(spark, prose):
    """Made-up pages with one template: few are compared, and the copies among them are found."""
    template = prose("xa", 60, 1)
    texts = [f"{template} {prose('yb', 60, k)}" for k in range(600)]
    copies = [f"{text} again" for text in texts[:40]]
    docs = frame(spark, texts + copies).select(F.col("doc_id").alias("id"), "text")
    regions = components(near_duplicates.candidates(near_duplicates.signatures(docs, 4).checkpoint()))
    assert regions.groupBy("component").count().agg(F.max("count")).first()[0] < 20
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame(spark, texts + copies), width=4).collect()}
    assert all(groups[600 + k] == k for k in range(40)) and len(set(groups.values())) == 600


def test_words_are_common_by_their_count_in_all_documents(spark):
    """Made-up texts: one word is in exactly as many documents as make it common."""
    docs = spark.range(4000).select("id", F.when(F.col("id") % 40 == 0, "often").otherwise(F.concat(F.lit("w"), F.col("id"))).alias("text"))
    word = line_dedup.line_words(pa.array(["often"]))[0]
    assert line_dedup.common_words(docs)[line_dedup._slots(word)].all()


def test_sets_of_hashes_are_collected_packed(spark, monkeypatch):
    codes = [random.Random(4).getrandbits(63) - k for k in range(3000)] + [-1, -(1 << 63), 0]
    monkeypatch.setattr(phrases, "PACKED_SLOTS", 16)
    monkeypatch.setattr(DataFrame, "toPandas", None)
    held = phrases.Candidates.sized(100).with_codes(spark.createDataFrame([(c,) for c in codes], "code long"))
    want = {c & 64 * len(held.slots) - 1 for c in codes}
    assert np.flatnonzero(held.holds(np.arange(64 * len(held.slots), dtype=np.uint64))).tolist() == sorted(want)


def test_repeated_and_similar_lines_are_removed_once(spark, prose):
    long = prose("xa", 60, 1).split()
    near = " ".join([*long[:-1], "changed"])
    texts = [" ".join(long) + "\nonly here once again", "first words stay\n" + " ".join(long).upper() + "!", None, "", "a b\na b", "x\n\n" + near]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[1].text == "first words stay"
    assert rows[2].text is None and rows[3].text == "" and rows[4].text == "a b" and rows[0].note == "n"
    assert rows[5].text == "x\n"


def test_lines_that_differ_in_their_numbers_stay(spark):
    """Made-up rows of a table and telephone numbers; a column named like a helper is no trouble."""
    texts = ["Average temperature in March 3 5 988 1 2\nCall 555 0100 today", "Average temperature in March 12 14 15 18 21\nCall 555 0199 now", "1 2 3 4 5 6\n7 8 9 10", "1 2 3 9 9 9\n7 8 9 11"]
    docs = frame(spark, texts).withColumnRenamed("note", "id_")
    assert [r.text for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == texts
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_the_search_for_similar_lines_takes_one_python_process_on_a_core(spark, prose, monkeypatch):
    """Python steps that follow each other within a stage run in processes of their own."""
    found = []
    monkeypatch.setattr(line_dedup, "similar_hashes", lambda *given, search=line_dedup.similar_hashes: found.append(search(*given)) or found[-1])
    line_dedup.repeated_lines(frame(spark, [prose("xa", 20, n) for n in range(5)]))
    steps = [part.count("InArrow ") for part in found[0]._jdf.queryExecution().executedPlan().toString().split("Exchange")]
    assert sum(steps) == 2 and max(steps) == 1


def test_removed_lines_equal_a_comparison_of_all_pairs(spark):
    """Of every group that word edits connect, the first line stays."""
    draw = random.Random(11)
    vocabulary = ["".join(draw.choices("abcdefghij0123456789", k=5)) for _ in range(2000)]
    lines = [draw.choices(vocabulary, k=draw.randint(8, 30)) for _ in range(150)]
    for line in draw.sample(lines, 60):
        for _ in range(draw.randint(1, 3)):
            other = list(line)
            for at in draw.sample(range(len(line)), draw.randint(0, len(line) // 4)):
                other[at] = draw.choice(vocabulary)
            lines.append(other)
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j in range(i):
            longest = max(len(a), len(lines[j]))
            if 100 * (longest - line_dedup.word_edits(a, lines[j])) >= 80 * longest:
                old, new = group[i], group[j]
                group = [min(old, new) if g in (old, new) else g for g in group]
    want = {i for i, g in enumerate(group) if g != i}
    got = {r.id for r in line_dedup.repeated_lines(frame(spark, [" ".join(line) for line in lines])).collect()}
    assert got <= want and len(got) >= 0.97 * len(want) > 50


def test_similar_lines_are_not_compared_again_for_every_key_they_share():
    """Made-up lines: each of 16 keys is shared by all lines but one."""
    code = line_dedup.mix(np.arange(1, 18, dtype=np.uint64)).view(np.int64)
    key, line = (at.ravel() for at in np.indices((16, 17)))
    held = key != line
    alike = np.zeros(held.sum(), np.int64)
    table = pa.table({"key": key[held], "code": alike, "more": alike, "size": alike + 20})
    assert line_dedup._similar_groups(table, 80).num_rows == 0
    near = code[0] ^ (np.int64(1) << line[held])
    groups = line_dedup._similar_groups(table.set_column(1, "code", pa.array(near)), 80)
    assert len(np.unique(groups["component"])) <= 2 and set(groups["code"].to_pylist()) == set(near.tolist())


def test_most_edits_are_no_fewer_than_the_edits():
    draw = random.Random(3)
    for _ in range(300):
        a = [draw.randint(0, 5) for _ in range(draw.randint(0, 12))]
        b, at = list(a), draw.randint(0, len(a))
        b[at:at] = range(10, 10 + draw.randint(0, 3))
        assert line_dedup.most_edits(np.array(a), np.array(b)) == len(b) - len(a) == line_dedup.word_edits(a, b)
        draw.shuffle(b)
        assert line_dedup.most_edits(np.array(a), np.array(b)) >= line_dedup.word_edits(a, b)


def test_short_lines_and_lines_without_blanks(spark):
    texts = ["Menu\n12\n---\n\n今日は天気がいいから散歩します。", " Menu\r\n13\n---\n\n今日は天気がいいから散歩しよう。", "menu\n12\n今日は天気がいいから散歩します。\n東京"]
    rows = [r.text for r in line_dedup.drop_repeated_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert rows == [texts[0], "13\n", "menu\n東京"]


def test_lines_with_up_to_a_fifth_of_their_words_changed_are_found(spark):
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefghij", k=7))
    first, edited = [], []
    for n in (5, 10, 20, 40, 100):
        for share in (0.05, 0.1, 0.2):
            for _ in range(40 if int(n * share) else 0):
                line = [word() for _ in range(n)]
                first.append(" ".join(line))
                for at in draw.sample(range(n), int(n * share)):
                    line[at] = word()
                edited.append(" ".join(line))
    rows = {r.doc_id: r.n_removed for r in line_dedup.drop_repeated_lines(frame(spark, first + edited)).collect()}
    assert not any(rows[i] for i in range(len(first)))
    assert sum(rows[len(first) + i] for i in range(len(edited))) >= 0.97 * len(edited)


def test_word_edits_equal_the_table_method():
    draw = random.Random(2)
    for _ in range(300):
        a, b = ([draw.randint(0, 4) for _ in range(draw.randint(0, 9))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        assert line_dedup.word_edits(a, b) == row[-1]


def test_languages_of_held_out_texts(spark, prose):
    langs = [("xa", "yb")[i % 2] for i in range(200)] + [None] * len(ODD)
    docs = frame(spark, [prose(lang, 30, i) for i, lang in enumerate(langs[:200])] + ODD, langs)
    rows = {r.doc_id: r for r in language.predict_languages(docs).collect()}
    assert len(rows) == len(langs) and all(rows[i].lang_pred == langs[i] for i in range(200))
    assert [rows[200 + i].lang_pred for i in range(3)] == ["und"] * 3
    assert {rows[i].held_out for i in rows} == {True, False} and all(0 <= r.score <= 1 for r in rows.values())
    assert language.predict_languages(docs.limit(0)).count() == 0


def test_toxicity_of_held_out_texts(spark, prose):
    # The marking word is made up.
    texts = [prose("xa", 40, i) + (" zzgrumpf" if i % 4 == 0 else "") for i in range(400)] + ODD
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.toxicity_predictions(frame(spark, texts), labels).collect()}
    assert all(rows[i].predicted == (i % 4 == 0) for i in range(400)) and len(rows) == len(texts)
    assert all(rows[400 + i].predicted == 0 for i in range(4)) and rows[0].evidence[0].cosine > 0.5
    assert toxicity.toxicity_predictions(frame(spark, texts[:3]), labels.limit(0)).count() == 3


def test_terms_that_tell_for_either_label_count(spark, prose):
    # The marking words are made up; each of the toxic ones is rare, and clean texts have their own.
    texts = [prose("xa", 40, i) + (f" zzgrumpf{'klmnuiprst'[i // 4 % 10] * 5}" if i % 4 == 0 else " wwfriend") for i in range(400)]
    index = toxicity.fit_examples(spark.createDataFrame([(i, t, int(i % 4 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int"))
    friend = toxicity.gram_codes(pa.array(["wwfriend"]))[0]
    assert set(friend[friend >= 0].tolist()) & set(index.grams.tolist())


def test_examples_are_read_in_one_piece_where_skipping_does_not_pay(monkeypatch):
    """Both ways of reading give the same examples; with equal peaks no block can be skipped."""
    draw = np.random.default_rng(4)
    rows, terms = 128 * 40, 5
    slots, weights = np.tile(np.arange(rows), terms), draw.random(rows * terms)
    cuts = np.arange(terms)[:, None] * rows + np.arange(41) * 128
    index = toxicity.ExampleIndex(np.arange(terms), np.ones(terms), np.arange(rows), np.zeros(rows), slots, weights, cuts, np.ones((terms, 40)), 0.0, 0.0)
    read = []
    whole = toxicity.ExampleIndex._all_scores
    monkeypatch.setattr(toxicity.ExampleIndex, "_all_scores", lambda *a: read.append(1) or whole(*a))
    found = index.nearest(np.arange(terms), np.full(terms, 0.4), 15)
    monkeypatch.setattr(toxicity, "_FEW", 0)
    for one, other in zip(found, index.nearest(np.arange(terms), np.full(terms, 0.4), 15)):
        assert one.tolist() == other.tolist() and len(one) == 15
    assert len(read) == 1


def test_block_maxima_find_the_exact_nearest():
    draw = np.random.default_rng(4)
    dense = draw.random((700, 30)) * (draw.random((700, 30)) < 0.15)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-12)
    import pandas as pd

    found = pd.DataFrame({"id": range(700), "label": draw.integers(0, 2, 700), "terms": [np.flatnonzero(r) for r in dense], "weights": [r[r > 0] for r in dense]})
    index = toxicity._index(found, np.arange(30), np.ones(30), 0.5)
    for row in dense[:40]:
        terms = np.flatnonzero(row)
        _, cosine = index.nearest(terms, row[terms], 15)
        best = np.sort(dense @ row)[::-1][:15]
        assert np.allclose(cosine, best[best > 0])
