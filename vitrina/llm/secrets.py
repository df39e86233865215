"""Secret scan: known credential shapes, and strings whose characters pass for random."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import made_once, unused_name

#: Known shapes in the order in which spans at one place are listed: pattern, the group whose
#: length counts, and the least length.
SHAPES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}


def _candidate(signs: str) -> str:
    """Pattern of long unbroken strings of letters, digits and ``signs`` that hold a digit and a letter."""
    return rf"(?<![A-Za-z0-9{signs}])(?=[A-Za-z{signs}]*[0-9])(?=[0-9{signs}]*[A-Za-z])[A-Za-z0-9{signs}]{{24,}}+"


#: The candidates of the randomness tests.
CANDIDATE = _candidate("+/_-")
#: No encoding has signs of both kinds.  A candidate that does, such as a path, is taken apart at the
#: signs of either kind, so that a token in it is tested whole whichever kind it uses.
PARTS = (_candidate("_-"), _candidate("+/"))
#: Encodings from the smallest alphabet to the largest; a string has the first that spells it.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "hex_upper": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64_url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: Kinds of characters; a string is taken apart into runs of one kind.
KINDS = ("0-9", "a-z", "A-Z", "+/_-")
#: Steps of the scale of p-values: a step is a tenth of a power of ten; the last holds all smaller.
STEPS = 21
#: Strings below this step always pass, so that at most one random string in sixteen is dismissed.
SURE = 12


def _spans(text: Column, pattern: str, kind: str, group: int, least: int) -> Column:
    """Matches of ``pattern`` in ``text`` as an array of (start, end, kind, value).

    Splitting at the pattern gives the pieces between its matches, so a match starts where the
    pieces and matches before it end.  Places count code points.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    walked = F.aggregate(
        F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("value"), counted.alias("counted")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>").alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
            F.when(
                F.length(x["counted"]) >= least,
                F.concat(acc["spans"], F.array(F.struct(
                    (acc["at"] + F.length(x["gap"])).alias("start"),
                    (acc["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"),
                    F.lit(kind).alias("kind"), x["value"].alias("value"),
                ))),
            ).otherwise(acc["spans"]).alias("spans"),
        ),
    )
    return F.when(text.rlike(pattern), walked["spans"]).otherwise(F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>"))


def _run_moments(letters: str) -> tuple[float, float]:
    """How often neighbours drawn from ``letters`` differ in kind, and the covariance of two such changes in a row."""
    shares = [len(re.findall(f"[{kind}]", letters)) / len(letters) for kind in KINDS]
    change = 1 - sum(p * p for p in shares)
    return change, sum(p * (1 - p) ** 2 for p in shares) - change**2


def _tested(text: Column) -> Column:
    """Candidates in ``text`` with their ``group`` (encoding and length class) and ``step``.

    Three tests ask whether the characters can be random draws from the encoding's alphabet:
    chi-squared for uniform counts (through the number of equal pairs, which is nearly normal after a
    square root even in short strings), the number of runs of digits, small letters, capitals and
    signs, and the correlation of neighbours.  Their squared scores add up to one chi-squared value
    with three degrees of freedom; its p-value is rounded up to the scale of ``STEPS``.
    """
    mixed = lambda s: s["value"].rlike("[+/]") & s["value"].rlike("[_-]")
    parts = lambda s: F.transform(
        F.concat(*(_spans(s["value"], p, "random", 0, 24) for p in PARTS)),
        lambda x: F.struct((s["start"] + x["start"]).alias("start"), (s["start"] + x["end"]).alias("end"), x["kind"].alias("kind"), x["value"].alias("value")),
    )
    whole = _spans(text, CANDIDATE, "random", 0, 24)
    found = F.array_distinct(F.flatten(F.transform(whole, lambda s: F.when(mixed(s), parts(s)).otherwise(F.array(s)))))

    def alphabet(value: Column) -> Column:
        known = []
        for name, letters in ALPHABETS.items():
            change, repeat = _run_moments(letters)
            traits = F.struct(F.lit(name).alias("encoding"), F.lit(letters).alias("letters"), F.lit(change).alias("change"), F.lit(repeat).alias("repeat"))
            known.append(F.when(value.rlike(f"^[{letters.replace('-', r'\-')}]+$"), traits))
        return F.coalesce(*known)

    spelled = F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), F.length(s["value"]).cast("double").alias("n"), alphabet(s["value"]).alias("of")))
    coded = F.transform(F.filter(spelled, lambda s: s["of"].isNotNull()), lambda s: F.struct(
        *(s[f].alias(f) for f in ("start", "end", "n", "of")),
        F.transform(F.regexp_extract_all(s["value"], F.lit("."), F.lit(0)), lambda c: F.instr(s["of"]["letters"], c).cast("double")).alias("codes"),
        F.aggregate(
            F.regexp_extract_all(s["of"]["letters"], F.lit("."), F.lit(0)), F.lit(0.0),
            lambda a, c: a + F.pow(s["n"] - F.length(F.replace(s["value"], c, F.lit(""))), F.lit(2)),
        ).alias("squares"),
        F.size(F.regexp_extract_all(s["value"], F.lit("|".join(f"[{kind}]+" for kind in KINDS)), F.lit(0))).alias("runs"),
    ))
    summed = F.transform(coded, lambda s: F.struct(
        *(s[f].alias(f) for f in ("start", "end", "n", "of", "codes", "squares", "runs")),
        (F.aggregate(s["codes"], F.lit(0.0), lambda a, x: a + x) / s["n"]).alias("mean"),
    ))

    def scores(s: Column) -> list[Column]:
        n, k, change = s["n"], F.length(s["of"]["letters"]), s["of"]["change"]
        pairs, chance = (s["squares"] - n) / 2, n * (n - 1) / 2 / k
        uniform = 2 * (F.sqrt(pairs + 0.375) - F.sqrt(chance + 0.125)) / F.sqrt(1 - 1 / k)
        runs = (s["runs"] - 1 - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change) + 2 * (n - 2) * s["of"]["repeat"])
        spread = F.aggregate(s["codes"], F.lit(0.0), lambda a, x: a + (x - s["mean"]) * (x - s["mean"]))
        serial = F.aggregate(
            F.transform(s["codes"], lambda x, i: (x - s["mean"]) * (F.get(s["codes"], i + 1) - s["mean"])),
            F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0)),
        )
        return [uniform, runs, (serial / F.greatest(spread, F.lit(0.01)) + 1 / (n - 1)) * F.sqrt(n)]

    def step(squares: Column) -> Column:
        # The upper tail of chi-squared is two normal tails, here by a logistic curve, and a density.
        x = F.least(squares, F.lit(100.0))
        tails = 2 / (1 + F.exp(1.5976 * F.sqrt(x) + 0.070566 * F.pow(x, F.lit(1.5))))
        p = tails + F.sqrt(x * (2 / math.pi)) * F.exp(-x / 2)
        return F.least(F.lit(STEPS - 1), F.floor(-10 * F.log10(F.least(p, F.lit(1.0)))).cast("int"))

    return F.transform(summed, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.concat_ws(":", s["of"]["encoding"], F.floor(F.log2(s["n"]))).alias("group"),
        step(sum((z * z for z in scores(s)), F.lit(0.0))).alias("step"),
    ))


def dismissal_steps(docs: DataFrame, text: str, rate: float) -> dict[str, int]:
    """For each group of candidates, the step from which on they are dismissed as not random.

    False discoveries are ordinary strings reported as random.  The p-values of random strings are
    spread evenly, so the strings before step ``SURE``, which few ordinary ones reach, tell how many
    random ones there are.  The bar is the last step up to which at most ``rate`` of the reported
    strings exceed that number.  Each group has its own, as tests can hardly tell short ordinary
    strings from random ones.  Only counts come to the driver: at most ``STEPS`` for each encoding
    and power of two in length.
    """
    counts: dict[str, list[int]] = {}
    tested = docs.select(F.explode(_tested(F.col(text))).alias("t")).groupBy("t.group", "t.step").count()
    for group, step, n in tested.collect():
        counts.setdefault(group, [0] * STEPS)[step] = n
    random_before = lambda step: 1 - 10 ** (-step / 10)

    def bar(by_step: list[int]) -> int:
        random = sum(by_step[:SURE]) / random_before(SURE)
        return max((s for s in range(SURE + 1, STEPS) if (1 - rate) * sum(by_step[:s]) <= random * random_before(s)), default=SURE)

    return {group: bar(by_step) for group, by_step in counts.items()}


def find_secrets(docs: DataFrame, text: str = "text", rate: float = 0.05) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``(start, end, kind)`` by start, then kind.

    Kinds are those of ``SHAPES``, then ``random``: long strings with digits and letters whose
    characters pass three tests of randomness together and that overlap no known shape.  Places count code
    points; ends are exclusive.  Null and empty texts hold no secret.  Each row is scanned by
    itself, whole; only the bar for ``random`` depends on the other rows, through counts.  An
    existing column ``secrets`` is replaced.
    """
    steps = dismissal_steps(docs, text, rate)
    bar = F.lit(STEPS)
    if steps:
        bar_of = F.create_map(*(F.lit(x) for pair in sorted(steps.items()) for x in pair))
    own_shaped, own_tested = unused_name(docs, "own_shaped"), unused_name(docs, "own_tested")
    whole = F.coalesce(F.col(text), F.lit(""))
    shaped = F.concat(*(_spans(whole, p, kind, group, least) for kind, (p, group, least) in SHAPES.items()))
    out = docs.select(
        *(c for c in docs.columns if c.lower() != "secrets"),
        shaped.alias(own_shaped), _tested(whole).alias(own_tested),
    )
    passed = F.filter(F.col(own_tested), lambda t: (
        (t["step"] < (F.coalesce(F.element_at(bar_of, t["group"]), bar) if steps else bar))
        & ~F.exists(F.col(own_shaped), lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    ))
    kinds = [*SHAPES, "random"]
    ranked = F.array_sort(F.concat(
        F.transform(F.col(own_shaped), lambda s: F.struct(
            s["start"].alias("start"), F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))),
        F.transform(passed, lambda t: F.struct(
            t["start"].alias("start"), F.lit(len(kinds)).cast("long").alias("rank"), t["end"].alias("end"), F.lit("random").alias("kind"))),
    ))
    plain = F.transform(ranked, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return out.select(*(c for c in out.columns if c not in (own_shaped, own_tested)), made_once(plain).alias("secrets"))


def redacted(text: Column, secrets: Column, mark: str = "<secret>") -> Column:
    """``text`` with every span of ``secrets`` replaced by ``mark``; overlapping spans share one."""
    walked = F.aggregate(
        secrets,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when((s["start"] >= acc["at"]), F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark)))
            .otherwise(acc["out"]).alias("out"),
        ),
    )
    return F.when(F.size(secrets) > 0, F.concat(walked["out"], F.substring(text, walked["at"] + 1, F.length(text)))).otherwise(text)
