"""License scan: ordered signatures that run only on texts with their keyword."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import made_once, unused_name
from vitrina.llm.license_rules import LONGEST, PHRASES, SIGNATURES, parse_rules
from vitrina.llm.urls import LOWER, UPPER

#: All ASCII characters but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Marks the place before a match.  It separates words, so no text holds it any more.
MARK = "\x01"
RULE = "struct<rank:int,label:string,fixed:boolean,pattern:string>"


def spaced_words(text: Column) -> Column:
    """The text's words, A-Z in lower case, each with one space before it, and a last space."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), BETWEEN_WORDS, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """Where ``rule`` fits: structs that sort by first word, the longest of equal ones before."""
    starts = F.filter(
        F.transform(F.split(F.regexp_replace(words, rule["pattern"], F.lit(f"{MARK}$0")), " "), lambda w, i: F.when(F.endswith(w, F.lit(MARK)), i)),
        lambda i: i.isNotNull(),
    )
    widths = F.transform(F.regexp_extract_all(words, rule["pattern"], F.lit(0)), _spaces)
    return F.zip_with(starts, widths, lambda start, n: F.struct(
        start.alias("start"), (-n).alias("shorter"), rule["rank"].alias("rank"), (start + n).alias("end"), rule["label"].alias("label"), rule["fixed"].alias("fixed")))


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``license``; no row is added or removed.

    Fields: ``n_words``; ``found``, an array of ``(start, end, label, fixed)`` in words from 0, ends
    exclusive, by start; and ``score``, the share of the text's words that stand in one of them.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII.  The
    keywords in a text fetch the rules that wait for them, and only those run.  A place inside that
    of a rule with priority is dropped, unless it is ``fixed``: those are the phrases of
    ``PHRASES``.  Null and empty texts have no word and score 0.  Each row is judged by itself, so
    repeated rows get equal results.  An existing column ``license`` is replaced.
    """
    by_keyword: dict[str, list[dict]] = {}
    fixed, others = parse_rules(PHRASES), parse_rules(SIGNATURES)
    for rank, (label, keyword, pattern) in enumerate([*fixed, *others]):
        by_keyword.setdefault(keyword, []).append({"rank": rank, "label": label, "fixed": rank < len(fixed), "pattern": f" (?:{pattern})(?= )"})
    rules = F.from_json(F.lit(json.dumps(by_keyword)), f"map<string,array<{RULE}>>")

    own = {name: unused_name(docs, f"own_{name}") for name in ("words", "rules", "places", "kept")}
    c = {name: F.col(column) for name, column in own.items()}
    keywords = F.array_distinct(F.regexp_extract_all(c["words"], F.lit(f" ({'|'.join(sorted(by_keyword))})(?= )"), F.lit(1)))
    waiting = F.flatten(F.transform(keywords, lambda k: F.element_at(rules, k)))
    step = docs.select(*(x for x in docs.columns if x.lower() != "license"), spaced_words(F.coalesce(F.col(text), F.lit(""))).alias(own["words"]))
    step = step.withColumn(own["rules"], F.filter(waiting, lambda r: F.rlike(c["words"], r["pattern"])))
    step = step.withColumn(own["places"], F.sort_array(F.flatten(F.transform(c["rules"], lambda r: _places(c["words"], r)))))

    # What contains a place starts no more than LONGEST words before it, and a rule fits at most once
    # at each word; so it is one of the last LONGEST places of each rule.
    reach = F.size(c["rules"]) * LONGEST
    before = lambda i: F.slice(c["places"], F.greatest(i - reach, F.lit(0)) + 1, F.least(reach, i))
    covered = lambda x, i: F.exists(before(i), lambda y: (y["rank"] < x["rank"]) & ~y["fixed"] & (y["end"] >= x["end"]))
    step = step.withColumn(own["kept"], F.filter(c["places"], lambda x, i: x["fixed"] | ~covered(x, i)))

    n_words = F.when(F.length(c["words"]) > 2, _spaces(c["words"]) - 1).otherwise(0)
    read = F.aggregate(
        c["kept"], F.struct(F.lit(0).alias("at"), F.lit(0).alias("n")),
        lambda a, x: F.struct(F.greatest(a["at"], x["end"]).alias("at"), (a["n"] + F.greatest(x["end"] - F.greatest(a["at"], x["start"]), F.lit(0))).alias("n")),
    )["n"]
    found = F.transform(c["kept"], lambda x: F.struct(*(x[f].alias(f) for f in ("start", "end", "label", "fixed"))))
    return step.select(
        *(x for x in step.columns if x not in own.values()),
        made_once(F.struct(n_words.cast("long").alias("n_words"), found.alias("found"), F.coalesce(F.try_divide(read, n_words), F.lit(0.0)).alias("score"))).alias("license"),
    )
