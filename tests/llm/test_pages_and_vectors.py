"""URL filter, archives and vector index.  Pages, addresses and vectors are made up."""

import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.llm import urls, vectors, warc
from vitrina.llm.common import components

RULES = [urls.site("allow", "example.net/en/"), urls.site("block", "net/"), urls.fragment("block", "-pills."), urls.fragment("block", "casino")]
URLS = {
    "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "https://EXAMPLE.net/de?x=/en/": ("example.net", "/de", "net/", "block"),
    "http://net": ("net", "", None, "allow"),
    "http://planet/x": ("planet", "/x", None, "allow"),
    "http://cheap-PILLS.org/#a": ("cheap-pills.org", "/", "-pills.", "block"),
    "http://mycasinos.org/": ("mycasinos.org", "/", "casino", "block"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_urls_are_judged_by_the_first_rule_that_fits(spark):
    pages = spark.createDataFrame([(u, "x", "y") for u in [*URLS, *URLS]], "url string, own string, token string")
    out = urls.judge_urls(pages, RULES)
    assert out.count() == 2 * len(URLS) and set(pages.columns) < set(out.columns)
    assert {r.url: tuple(r.judged) for r in out.collect()} == URLS
    assert urls.judge_urls(pages.limit(0), RULES).isEmpty()


def test_archives_round_trip(spark, scratch_dir):
    page = "<p>é WARC/1.1\r\n\r\nWARC/1.1\r\n</p>" * 9
    rows = [(3, "http://a/3", page), (1, "http://a/1", page), (2, None, "short"), (4, "http://a/4", "short"), (5, "http://a/5", None), (None, "http://a/6", page)]
    captures = spark.createDataFrame(rows, "capture_id bigint, url string, payload string").select(
        "*", F.lit("2024-01-01").cast("timestamp").alias("fetched"), F.concat(F.lit("GET "), "url").alias("request"))
    warc.write_archives(captures, f"{scratch_dir}/archives")
    found = warc.resolve_revisits(warc.assemble_captures(warc.read_archives(spark, f"{scratch_dir}/archives"))).collect()
    name = lambda record: record.body.strip().removeprefix("capture-id:").strip()
    assert sorted(name(r.metadata) for r in found) == ["", "1", "2", "3", "4", "5"]
    stored = {name(r.metadata): r for r in found}
    for key, _, payload in rows:
        r = stored[str(key or "")]
        assert r.payload_digest == hashlib.sha256((payload or "").encode()).hexdigest()
        if r.type == "response":
            assert bytes(r.payload) == (payload or "").encode()
        else:
            assert r.original.payload_bytes == len(page.encode())
    assert [stored[k].type for k in ("2", "4", "5")] == ["response"] * 3
    assert sorted(stored[k].type for k in ("", "1", "3")) == ["response", "revisit", "revisit"]


def test_archives_give_dates_in_utc(spark, scratch_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        one = spark.sql("select 1L as capture_id, 'http://a/' as url, timestamp'2024-01-01 20:00:00' as fetched, '' as request, 'x' as payload")
        warc.write_archives(one, f"{scratch_dir}/dated")
        assert {r.date for r in warc.read_archives(spark, f"{scratch_dir}/dated").collect()} == {"2024-01-02T02:00:00Z"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_broken_archives_raise_an_error():
    with pytest.raises(EOFError):
        list(warc.parse_archive(io.BytesIO(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nabc")))


def test_vector_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(300, 16))
    near = base[:60].repeat(3, axis=0) + 0.1 * rng.normal(size=(180, 16))
    plain = np.concatenate([base, near, base[:20], 3 * base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(plain)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None, *[1.0] * 15]), (9004, [1.0]), (9005, [])]
    monkeypatch.setattr(vectors, "BLOCK", 16)
    monkeypatch.setattr(vectors, "CELL", 20)
    out = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")).collect()}
    assert len(out) == len(rows) + len(odd)
    assert all((out[i].n_links, out[i].component, out[i].kept) == (0, i, True) for i, _ in odd)
    unit = plain / np.linalg.norm(plain, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    links = np.array([out[i].n_links for i, _ in rows])
    assert (links <= true).all() and links.sum() >= 0.95 * true.sum()


def test_vectors_link_within_their_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [5.0, 0.0, 0.0]), (5, [1.0]), (6, [0.0, 1.0])]
    out = vectors.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component) for r in out} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6)}


def test_no_vectors_no_links(spark):
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).isEmpty()


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (500, 400)]
    found = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100), 400: 400, 500: 400}
