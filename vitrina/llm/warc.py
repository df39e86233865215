"""Web archives: write captures as WARC files, read them back and reassemble each transaction."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads shorter than this are stored every time; a reference to them would save nothing.
LEAST_SHARED = 100
#: Captures in an archive file at most, so that one task can hold a compressed file in memory.
FILE_ROWS = 1000
NEWLINE = "\r\n"
RECORD = (
    "type string, record_id string, target_uri string, date string, concurrent_to array<string>, refers_to string, "
    "http string, payload binary, payload_bytes bigint, payload_digest string"
)


def _record(kind: Column, record_id: Column, body: Column, **fields: Column) -> Column:
    """A record as text: version, named fields without those that are null, and the body."""
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, **{k.replace("_", "-"): v for k, v in fields.items()}, "Content-Length": F.octet_length(body).cast("string")}
    head = F.concat_ws(NEWLINE, F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in named.items()))
    return F.concat(head, F.lit(NEWLINE * 2), body)


def _record_id(*parts: Column | str) -> Column:
    """A record id that follows from ``parts``, so that a task that runs again writes the same."""
    return F.regexp_replace(F.md5(F.to_json(F.struct(*parts))), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def write_archives(captures: DataFrame, folder: str) -> None:
    """Writes ``captures (capture_id, url, fetched, request, payload)`` as gzipped WARC files.

    Each capture becomes a response, the request for it, and a metadata record with its id; both
    name the response in ``WARC-Concurrent-To``.  Of captures with equal payloads of
    ``LEAST_SHARED`` bytes or more, the smallest by id and URL holds the payload and the others are
    revisits that refer to it.  A null payload or request counts as empty; a null URL is left out.
    Spark's text writer lays the files down, on any store it knows, and redoes lost tasks.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = captures.select(
        F.col("capture_id").cast("string").alias("capture_id"), F.regexp_replace("url", r"[\r\n]", "").alias("url"), F.struct("capture_id", "url").alias("own"),
        F.date_format(F.to_utc_timestamp("fetched", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), text("request").alias("request"), text("payload").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
        .agg(F.min("own").alias("first"), F.count("*").alias("times")).where("times > 1").select("digest", "first")
    )
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("own").eqNullSafe(F.col("first"))
    rows = rows.withColumn("revisit", revisit).withColumn("response", _record_id("own", "digest"))
    common = {"WARC_Target_URI": F.col("url"), "WARC_Date": F.col("date")}
    head = F.lit(f"HTTP/1.1 200 OK{NEWLINE}Content-Type: text/html; charset=utf-8{NEWLINE * 2}")
    http = lambda kind: F.lit(f"application/http; msgtype={kind}")
    records = F.concat_ws(
        NEWLINE * 2,
        _record(
            F.when(F.col("revisit"), "revisit").otherwise("response"), F.col("response"), F.when(F.col("revisit"), head).otherwise(F.concat(head, "payload")), **common,
            WARC_Payload_Digest=F.concat(F.lit("sha256:"), "digest"),
            WARC_Refers_To=F.when(F.col("revisit"), _record_id(F.col("first").alias("own"), "digest")),
            WARC_Profile=F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            Content_Type=http("response"),
        ),
        _record(F.lit("request"), _record_id("response", F.lit("request")), F.col("request"), **common, WARC_Concurrent_To=F.col("response"), Content_Type=http("request")),
        _record(
            F.lit("metadata"), _record_id("response", F.lit("metadata")), F.concat(F.lit("capture-id: "), F.coalesce("capture_id", F.lit("")), F.lit(NEWLINE)),
            **common, WARC_Concurrent_To=F.col("response"), Content_Type=F.lit("application/warc-fields"),
        ),
    )
    rows.select(records.alias("value")).write.option("maxRecordsPerFile", FILE_ROWS).text(folder, compression="gzip", lineSep=NEWLINE * 2)


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an uncompressed archive, as ``RECORD`` has them.  Lengths rule, not marks in the text."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        fields: dict[str, list[str]] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        body = stream.read(length := int(fields["content-length"][0]))
        if len(body) < length:
            raise EOFError("the archive ends inside a record")
        one = lambda name: fields.get(name, [None])[0]
        http, payload, kind = None, body, one("warc-type")
        if (one("content-type") or "").startswith("application/http"):
            head, _, payload = body.partition(b"\r\n\r\n")
            http = head.decode("utf-8", "replace")
        whole = kind != "revisit"
        digest = hashlib.sha256(payload).hexdigest() if whole else (one("warc-payload-digest") or "").removeprefix("sha256:")
        yield (
            kind, one("warc-record-id"), one("warc-target-uri"), one("warc-date"), fields.get("warc-concurrent-to", []), one("warc-refers-to"),
            http, payload if whole else None, len(payload) if whole else None, digest,
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archive files in ``folder``, gzipped or not, one row each.

    ``payload`` is what follows the HTTP header, or the whole body of other records; a revisit has
    none, and its ``payload_digest`` is the one it states.  A file that breaks off raises an error.
    """
    names = [f.split()[0] for f in RECORD.split(", ")]

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                raw = io.BytesIO(content)
                stream = gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw
                rows: list[tuple] = []
                for record in parse_archive(stream):
                    rows.append(record)
                    if len(rows) == 200:
                        yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(parsed, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: a response or revisit with its ``request`` and ``metadata``.

    Records belong together if either names the other in ``WARC-Concurrent-To``.  Where several
    requests or metadata records belong to one capture, the one with the smallest record id is
    taken; where none does, the field is null.  Requests without a response are left out.
    """
    main = F.col("type").isin("response", "revisit")
    others = records.where(F.col("type").isin("request", "metadata")).select(
        "type", "concurrent_to", F.struct("record_id", "http", F.col("payload").cast("string").alias("body")).alias("record"))
    named = others.select("type", "record", F.explode("concurrent_to").alias("record_id"))
    naming = records.where(main).select("record_id", F.explode("concurrent_to").alias("other"))
    named = named.unionByName(others.join(naming, F.col("record.record_id") == F.col("other")).select("type", "record", "record_id"))
    pick = lambda kind: F.min(F.when(F.col("type") == kind, F.col("record"))).alias(kind)
    sides = named.groupBy("record_id").agg(pick("request"), pick("metadata"))
    return records.where(main).drop("concurrent_to").join(sides, "record_id", "left")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """``captures`` with ``original``: for a revisit, the ``metadata`` and ``payload_bytes`` of the response it refers to."""
    held = captures.where("type = 'response'").groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min(F.struct("metadata", "payload_bytes")).alias("original"))
    revisits = captures.where("refers_to is not null").join(held, "refers_to", "left")
    return revisits.unionByName(captures.where("refers_to is null"), allowMissingColumns=True)
