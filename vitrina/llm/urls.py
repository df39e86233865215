"""URL filter: pattern rules indexed by their rarest token, so that few of them run on a URL."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import unused_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = r"[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` runs on the URL from its host on.  Every URL it fits holds each of ``tokens``."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]


def site(verdict: str, address: str) -> Rule:
    """A rule for a host with all its subdomains, from a path on: ``example.org/shop/``."""
    whole = address[: address.rfind("/") + 1]  # a last word without an end may go on in the URL
    return Rule(address, verdict, rf"^(?:[^/?#]*\.)?\Q{address}\E", tuple(re.findall(TOKEN, whole.lower())))


def fragment(verdict: str, text: str) -> Rule:
    """A rule for URLs that hold ``text`` anywhere, in either case; ``*`` stands for anything."""
    tokens = re.findall(rf"(?<=[^a-z0-9*]){TOKEN}(?=[^a-z0-9*])", text.lower())
    return Rule(text, verdict, "(?is)" + ".*".join(rf"\Q{p}\E" for p in text.split("*")), tuple(tokens))


def host_and_path(url: Column) -> tuple[Column, Column, Column]:
    """Host, path, and all from the host on.  A URL that is null or has no ``://`` gives empty ones."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    after = F.substring(rest, F.length(host) + 1, F.length(rest))
    return host, F.regexp_extract(after, r"^[^?#]*", 0), F.concat(host, after)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with a struct column ``judged``: ``host``, ``path``, ``rule`` and ``verdict``.

    The first rule of ``rules`` that fits a URL decides; without one, ``rule`` is null and
    ``verdict`` is ``default``.  Each rule waits under the one of its tokens that is rarest among
    the URLs.  A URL's tokens fetch the rules that wait there, and only those run their patterns;
    rules without a sure token run on every URL.  Distinct URLs are judged once.  An existing
    column ``judged`` is replaced.
    """
    spark = pages.sparkSession
    host, path, address = host_and_path(F.col(url))
    known = pages.select(address.alias("address")).distinct()
    tokens = known.select("address", F.explode(F.array_append(F.array_distinct(F.regexp_extract_all(F.lower("address"), F.lit(TOKEN), F.lit(0))), "")).alias("token"))

    wanted = sorted({t for r in rules for t in r.tokens})
    counts = {}
    if wanted:
        of_rules = spark.createDataFrame([(t,) for t in wanted], "token string")
        counts = dict(tokens.join(F.broadcast(of_rules), "token").groupBy("token").count().collect())  # at most one row for each token of the rules
    index = [(min(r.tokens, key=lambda t: (counts.get(t, 0), t), default=""), i, r.pattern) for i, r in enumerate(rules)]
    waiting = spark.createDataFrame(index, "token string, rank int, pattern string")
    fits = tokens.join(F.broadcast(waiting), "token").where(F.expr("address rlike pattern")).groupBy("address").agg(F.min("rank").alias("rank"))
    listed = spark.createDataFrame([(i, r.name, r.verdict) for i, r in enumerate(rules)], "rank int, rule string, verdict string")
    decided = fits.join(F.broadcast(listed), "rank")

    own = unused_name(pages, "own")
    rows = pages.select(*(c for c in pages.columns if c.lower() != "judged"), F.struct(host.alias("host"), path.alias("path"), address.alias("address")).alias(own))
    return rows.join(decided, rows[own]["address"] == decided["address"], "left").select(
        *(rows[c] for c in rows.columns if c != own),
        F.struct(rows[own]["host"].alias("host"), rows[own]["path"].alias("path"), decided["rule"].alias("rule"), F.coalesce(decided["verdict"], F.lit(default)).alias("verdict")).alias("judged"),
    )
