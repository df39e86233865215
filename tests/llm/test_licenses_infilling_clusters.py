"""License scan, infilling and clustering against brute force on small made-up rows."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.llm import clusters, infilling, license_rules, licenses, queries

TEXTS = [
    None, "", " \n\t ", "one", "  leading and trailing \n", "a\nb\n\nc d\n", "x" * 5000, "word " * 3000,
    "Licensed under CC BY-NC 4.0. CC-BY cc by! All rights\nreserved", "cc by" * 3 + " cc by cc by ñcc by",
    "This is under the GNU General Public License, version 3. See the general public license.",
    "MIT License, not the permit licenses; Apache License, Version 2.0", "has <P> a mark", "日本語 text 😀 with\x0bsigns\x1c here",
    ("all rights reserved gnu general public license version 2 " * 400).strip(),
]
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "taken", "taken") for i, t in enumerate(TEXTS)]
    rows += [(None, "a text without a key", None, None), rows[4], rows[4]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, own_words string, license string").withColumn("infill", F.lit(1))


def rule_places(words, pattern):
    """Word places of a pattern, found by trying it on every run of words."""
    return [(i, i + n) for i in range(len(words)) for n in range(license_rules.LONGEST, 0, -1)
            if i + n <= len(words) and re.fullmatch(pattern, " ".join(words[i:i + n]))]


def test_phrases_stand_where_their_words_do(docs):
    found = licenses.find_licenses(docs)
    assert sorted(found.columns) == sorted(docs.columns) and found.count() == docs.count()
    fixed = license_rules.parse_rules(license_rules.PHRASES)
    for text, result in found.select("text", "license").collect():
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        expected = sorted((*place, label) for label, _, phrase in fixed for place in rule_places(words, phrase))
        assert result.n_words == len(words) and 0 <= result.score <= 1
        assert [(x.start, x.end, x.label) for x in result.found if x.fixed] == expected


def test_a_place_inside_one_of_higher_priority_is_dropped(docs):
    labels = {r.doc_id: [x.label for x in r.license.found if not x.fixed] for r in licenses.find_licenses(docs).collect()}
    assert labels[8] == ["cc-by-nc-4.0"] and labels[10] == ["gpl-3.0"] and labels[11] == ["mit", "apache-2.0"]
    assert labels[14] == ["gpl-2.0"] * 400  # also far beyond the places looked at for each one


def test_every_rule_can_be_fetched_and_is_short_enough():
    rules = license_rules.parse_rules(license_rules.PHRASES + license_rules.SIGNATURES)
    assert len({(label, pattern) for label, _, pattern in rules}) == len(rules) > 200
    for _, keyword, pattern in rules:
        assert re.search(rf"\b{keyword}\b", pattern) and not re.search(r"[*+{]", pattern.replace("[0-9]{2}", ""))
        assert len(re.sub(r"\(\?:[^()]*\)\??", "x", pattern).split()) <= license_rules.LONGEST


@pytest.mark.parametrize("unit, pattern", [("word", r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"), ("line", r"[^\n]*\n|[^\n]+$"), ("character", r"(?s).")])
def test_units_end_where_a_plain_scan_ends_them(unit, pattern):
    for text in TEXTS:
        units, ends = infilling.Units(text or "", unit), [m.end() for m in re.finditer(pattern, text or "")]
        assert units.count == len(ends)
        assert [units.end_of(i) for i in range(0, len(ends) + 1, 7)] == [0, *ends][::7]


def test_ranks_equal_plain_counts():
    symbols = np.random.default_rng(3).integers(0, 4, 5000).astype(np.uint8)
    matrix = infilling.WaveletMatrix(symbols)
    assert all(matrix.rank(s, i) == (symbols[:i] == s).sum() for s in range(4) for i in (0, 1, 1023, 1024, 1025, 4999, 5000))


def test_infilled_texts_can_be_restored(docs):
    made = infilling.infilled(docs, share=1.0, suffix_first=0.5)
    assert sorted(made.columns) == sorted(docs.columns) and made.count() == docs.count()
    forms = set()
    for text, r, back in made.select("text", "infill", infilling.restored(F.col("infill.output"), F.col("infill.form"))).collect():
        assert back == (text or "")
        forms.add(r.form)
        if r.form == "plain":
            assert r.output == back and r.prefix_chars is None
        else:
            middle = back[r.prefix_chars:r.prefix_chars + r.middle_chars]
            assert r.output.endswith(f"<M>{middle}") and len(r.output) == len(back) + 9
    assert forms == {"plain", "psm", "spm"}


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for bits, width in ((3, 2), (2, 3), (2, 4)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * width), -1).reshape(-1, width)
        ranks = [r.tobytes() for r in clusters.hilbert_ranks(cells, bits)]
        path = cells[sorted(range(len(cells)), key=ranks.__getitem__)]
        assert len(set(ranks)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def plain_clusters(rows, k, rounds, scale):
    points = np.array([[int(np.floor(scale * x)) for x in v] for _, v in rows])
    drawn = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest())
    centroids = points[drawn[:k]].copy()
    far = lambda: ((points[:, None] - centroids) ** 2).sum(2)
    for _ in range(rounds):
        own = far().argmin(1)
        for c in set(own):
            centroids[c] = points[own == c].sum(0) // (own == c).sum()
    own, least = far().argmin(1), far().min(1)
    return {i: (c, d, least[own == c].sum(), least.sum(), centroids[c].tolist()) for (i, _), c, d in zip(rows, own, least)}


@pytest.mark.parametrize("size", [1.0, 30000.0])
def test_clusters_equal_plain_ones(spark, monkeypatch, size):
    monkeypatch.setattr(clusters, "BLOCK", 8)
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 8)) * size
    rows = [(i, (centres[i % 6] + 0.05 * size * rng.normal(size=8)).tolist()) for i in range(200)]
    rows += [(200 + i, rows[0][1]) for i in range(50)]  # ties
    odd = [(900, None), (901, []), (902, [1.0] * 7), (903, [None, *[1.0] * 7]), (904, [float("nan")] * 8), (905, [1e30] * 8)]
    table = spark.createDataFrame([(*r, "taken") for r in rows + odd], "vec_id bigint, embedding array<double>, cluster string")
    found = clusters.cluster_vectors(table, width=8, k=9, rounds=3)
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == plain_clusters(rows, 9, 3, 256)


def test_boxes_rule_out_far_centroids_only():
    centroids = np.array([[0, 0], [10, 0], [100, 100]])
    assert clusters.candidates(np.array([0, 0]), np.array([6, 1]), centroids).tolist() == [0, 1]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0]), (2**60 + 1, [5.0, 5.0])], "vec_id bigint, embedding array<float>")
    found = clusters.cluster_vectors(table, width=2)
    assert {r.vec_id for r in found.collect()} == {None, 2**60 + 1} and found.where("distance > 0").isEmpty()
    none = clusters.cluster_vectors(table.limit(0), width=2)
    assert none.isEmpty() and none.dtypes == found.dtypes


def test_jobs_return_one_row_for_each_document(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, [0.5] * 64)], "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.doc_id: r for r in queries.licenses(spark, str(tmp_path)).collect()}
    assert tuple(found[8])[2:7] == (4, 2, 11, "cc-by,reserved", "cc-by,cc-by-nc-4.0,reserved")
    assert tuple(found[0]) == (0, 0, 0, None, None, "", "", 0.0)
    for r in queries.infilling_digests(spark, str(tmp_path)).where("doc_id is not null").collect():
        assert r.restored_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()
    only = queries.vector_clusters(spark, str(tmp_path)).first()
    assert only.centroid_sha256 == hashlib.sha256(",".join(["128"] * 64).encode()).hexdigest()
    for job in (licenses.find_licenses, infilling.infilled):
        assert job(docs.limit(0)).isEmpty()
