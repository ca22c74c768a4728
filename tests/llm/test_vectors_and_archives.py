"""Embedding and archive operators on small rows made up for these tests."""

from __future__ import annotations

import base64
import gzip
import hashlib

import numpy as np
import pytest

from rookery.llm.components import components
from rookery.llm.embedding_links import embedding_links
from rookery.llm.jobs import tokenizer_file
from rookery.llm.token_files import document_token_counts
from rookery.llm.top_k import top_inner_products
from rookery.llm.warc import archive_pages, read_warc, write_warc

KIND = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(0)
    base = draw.normal(size=(60, 16))
    rows = np.concatenate([base, base[:30] + 0.05 * draw.normal(size=(30, 16)), base[:1].repeat(40, 0)]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15]]
    every = [*rows.tolist(), *odd]
    return rows.astype(float), spark.createDataFrame([(i, v, None) for i, v in enumerate(every)], KIND)


def test_links_equal_brute_force(vectors):
    rows, frame = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in embedding_links(frame, leaf_rows=30, block_rows=16).collect()}
    assert len(found) == frame.count()
    reach = near
    for _ in range(6):
        reach = reach @ reach
    for i in range(len(rows)):
        assert found[i].n_links == near[i].sum() - 1 and found[i].component_id == np.flatnonzero(reach[i])[0]
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(rows), len(found)))
    assert embedding_links(frame.limit(0)).count() == 0


@pytest.mark.parametrize("finish", [0, 10, 10_000])
def test_components_of_chains_stars_and_rings(spark, finish):
    draw = np.random.default_rng(1)
    ids = draw.permutation(200)
    links = [*zip(ids[:60], ids[1:60]), *((ids[60], i) for i in ids[61:120]), *zip(ids[120:150], np.roll(ids[120:150], 1)), (ids[199], ids[199])]
    frame = spark.createDataFrame([(int(a), int(b)) for a, b in links], "a long, b long")
    want = {int(i): int(part.min()) for part in (ids[:60], ids[60:120], ids[120:150]) for i in part}
    assert {r.id: r.component for r in components(frame, finish).collect()} == want


def test_top_k_equals_brute_force(vectors):
    rows, frame = vectors
    whole = np.append(np.floor(256 * rows), np.zeros((1, 16)), 0).astype(int)
    ids = [*range(len(rows)), len(rows) + 2]  # the zero vector takes part
    got = top_inner_products(frame.where("vec_id % 10 = 0"), frame, block_rows=50, query_rows=4).collect()
    best = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        best.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in range(0, len(rows), 10):
        score = whole @ whole[query]
        order = sorted((-s, i) for s, i in zip(score.tolist(), ids) if i != query)[:5]
        assert best[query] == [(i, -s) for s, i in order]


def test_archives_hold_repeated_payloads_once(spark, tmp_path):
    html = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "x" * 200_000, "\x1f\x8b\x08 WARC/", "ü\r\n\r\n"] * 3
    pages = spark.createDataFrame([(i, None if i % 5 == 0 else f"http://a.example/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    digest = [base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for h in html]
    rows = {r.page_id: r for r in archive_pages(pages).collect()}
    for i, h in enumerate(html):
        first = digest.index(digest[i])
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len((h or "").encode()), digest[i])
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if first == i else ("revisit", first))
    folder = str(tmp_path / "archive")
    assert write_warc(pages, folder, least_revisit_bytes=100) == len(html)
    small = read_warc(spark, folder, range_bytes=97).collect()  # nearly every record crosses a border
    assert len(small) == len(html) and sum(r.record_type == "revisit" for r in small) == 2
    assert {bytes(r.payload).decode() for r in small if r.payload is not None} == {h or "" for h in html}
    assert sum(gzip.open(p).read().count(b"WARC-Type:") for p in (tmp_path / "archive").iterdir()) == len(html)


def test_tables_without_rows_have_no_results(spark):
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert document_token_counts(docs, tokenizer_file("word_bpe_49k.json")).count() == 0
