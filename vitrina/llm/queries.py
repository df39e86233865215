"""The corpus operators as jobs over a folder of tables, each with the settings meant for production."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.bpe import transcode
from vitrina.llm.clusters import cluster_vectors
from vitrina.llm.infilling import infilled, restored
from vitrina.llm.languages import identify_languages, learn_dictionaries
from vitrina.llm.licenses import find_licenses
from vitrina.llm.packing import pack_documents
from vitrina.llm.quality import judge_documents
from vitrina.llm.secrets import SHAPES, find_secrets
from vitrina.llm.simhash import near_duplicates
from vitrina.llm.urls import fragment, judge_urls, site
from vitrina.llm.vectors import link_vectors

#: Hosts with their subdomains, the longest first, so that the most exact rule decides.
SITES = (site("allow", "example.net/en/"), site("block", "example.com/de/"), site("allow", "org/fr/"), site("block", "net/"))
#: Parts of URLs that seldom lead to text worth keeping.
FRAGMENTS = tuple(fragment("block", part) for part in (
    "-pills.", "-casino.", ".casino.", "/ads/", "/cart/", "/checkout/", "/login/", "/search?q=", "/wp-admin/", "/wp-login.php?",
))
#: The token that ends a document in packed sequences.
END_OF_DOCUMENT = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder``, or else in the folder ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials: counts by kind and all spans as ``kind:start:end``."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("secrets", lambda s: s["kind"].isin(*SHAPES))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in SHAPES), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the three quarters that are not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    known = learn_dictionaries(docs.where(~F.col("held_out")))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), known)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.sure")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their URL alone.  ``rule`` names a host rule, ``part`` any other."""
    judged = judge_urls(table(spark, folder, "pages").select("page_id", "url"), [*SITES, *FRAGMENTS]).select("page_id", "judged.*")
    hosts = F.col("rule").isin(*(r.name for r in SITES))
    return judged.select("page_id", "host", "path", F.when(hosts, F.col("rule")).alias("rule"), "verdict", F.when(~hosts, F.col("rule")).alias("part"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the first document of its group of near copies."""
    found = near_duplicates(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    config = vocabulary("word_bpe_49k.json")
    texts = transcode(table(spark, folder, "documents").select("doc_id", "text"), config)
    return texts.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies each embedding has, and which of them stays."""
    return link_vectors(table(spark, folder, "embeddings")).withColumnRenamed("component", "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"), END_OF_DOCUMENT, with_ids=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules for each document."""
    judged = judge_documents(table(spark, folder, "documents").select("doc_id", "text"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")
    return judged.select("doc_id", *(f"quality.{f}" for f in fields))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document mentions, and where the three plainest phrases stand."""
    found = find_licenses(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "license.*")
    phrases = F.filter("found", lambda x: x["fixed"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    starts = F.transform(phrases, lambda x: x["start"].cast("bigint"))
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"), "score",
    )


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for infilling, with digests of the result and of the text made from it again."""
    made = infilled(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "infill.*")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, with digests of the centroids."""
    found = cluster_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
