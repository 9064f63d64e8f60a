"""Secrets in text: known forms, and unknown ones by a battery of randomness tests.

Known forms are found by their patterns. Every other long token gets an
encoding from the characters it uses (hexadecimal, base 32, letters and digits,
base 64), its characters become numbers in that alphabet, and tests ask
whether those look drawn at random: chi-squared uniformity over equal parts of
the alphabet, runs above and below its middle, runs of one class of characters
(digits, capitals, small letters, signs), and the correlation of neighbours.
Their p-values are joined by Fisher's method.

Words, paths and names have small p-values, while those of random strings
spread evenly over 0 to 1. So the strings above one half tell how many random
ones there are in all, and what exceeds their even share above any limit are
false alarms. The lowest limit that keeps these under ``rate`` of the reported
tokens is used, for tokens of each length apart, since short ones leave the
tests less power. Tokens whose value is under ``doubt`` are never reported.

All steps are column expressions. Positions count code points, ends are
exclusive. Defined results: a null text is an empty one; each row of a repeated
document is scanned on its own; a random token that overlaps a known form is
not reported twice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from povista.llm.tables import written

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of known secrets, in order of report: pattern and the least length of a group of the match.
KNOWN = {"assign": (ASSIGN, 2, 6), "access": (r"AKIA[A-Z0-9]{16,}", 0, 20), "hex": (r"[0-9a-f]{24,}", 0, 24)}
#: A long token that mixes letters with digits.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"
_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets in order of choice; the first that holds all characters of a token is its encoding.
ALPHABETS = [_DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + "234567", _DIGITS + _UPPER, _DIGITS + _UPPER.lower(),
             _DIGITS + _UPPER + _UPPER.lower(), _DIGITS + _UPPER + _UPPER.lower() + "+/-_"]
_STEPS = 50


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, kind, match)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    none = F.expr("CAST(array() AS array<struct<start: int, end: int, kind: string, match: string>>)")

    span = lambda start, end, match: F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), match.alias("match"))
    end_of = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0))

    def add(done: Column, pair: Column) -> Column:
        start = end_of(done) + pair["gap"]
        return F.concat(done, F.array(span(start, start + F.length(pair["match"]), pair["match"])))

    def append(done: Column, group: Column) -> Column:
        return F.concat(done, F.transform(group, lambda s: span(s["start"] + end_of(done), s["end"] + end_of(done), s["match"])))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))

    def placed(pairs: Column) -> Column:
        # Each step copies the array, so many matches are placed in groups of about the square root of their number.
        size = F.ceil(F.sqrt(F.size(pairs))).cast("int")
        groups = F.transform(F.sequence(F.lit(1), F.size(pairs), size), lambda at: F.aggregate(F.slice(pairs, at, size), none, add))
        return F.aggregate(groups, none, append)

    # A one-element array names the pairs, so they are not worked out again in each group.
    return F.when(text.rlike(pattern), F.transform(F.array(pairs), placed)[0]).otherwise(none)


def _long_enough(spans: Column, pattern: str, group: int, least: int) -> Column:
    """The matches whose ``group`` has at least ``least`` characters."""
    return F.filter(spans, lambda m: F.length(F.regexp_extract(m["match"], pattern, group)) >= least)


def upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z`` (a rational approximation, off by under 1e-7)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(token: Column) -> Column:
    """The joint p-value of the test battery for one token: small if it does not look random."""
    body = F.rtrim(token, F.lit("="))
    chars = F.filter(F.split(body, ""), lambda c: c != "")
    n = F.size(chars).cast("double")
    letters = F.lit(ALPHABETS[-1])
    for alphabet in reversed(ALPHABETS[:-1]):
        letters = F.when(F.translate(body, alphabet, "") == "", F.lit(alphabet)).otherwise(letters)
    classes = F.translate(body, _DIGITS + _UPPER + _UPPER.lower() + "+/-_", "0" * 10 + "1" * 26 + "2" * 26 + "3" * 4)
    # The chance that two characters drawn from the alphabet are of one class.
    letters_in = lambda some: F.length(letters) - F.length(F.translate(letters, some, ""))
    alike = sum((F.pow(letters_in(some) / F.length(letters), F.lit(2)) for some in (_DIGITS, _UPPER, _UPPER.lower(), "+/-_")), F.lit(0.0))
    # Each step names its values in a struct, so none is worked out twice.
    start = F.struct(n.alias("n"), F.split(classes, "").alias("classes"), alike.alias("alike"), F.length(letters).cast("double").alias("size"), F.transform(chars, lambda c: (F.instr(letters, c) - 1).cast("double")).alias("v"))

    def tests(s: Column) -> Column:
        n, v, half = s["n"], s["v"], (s["size"] - 1) / 2
        cells = F.least(F.lit(8.0), F.floor(n / 5).cast("double"))
        counted = F.transform(F.sequence(F.lit(0), (cells - 1).cast("int")), lambda k: F.size(F.filter(v, lambda x: F.floor(x * cells / s["size"]) == k)).cast("double"))
        spread = F.aggregate(counted, F.lit(0.0), lambda a, c: a + (c - n / cells) * (c - n / cells)) / (n / cells)
        free = cells - 1
        # Wilson and Hilferty: the cube root of chi-squared is nearly normal.
        uniform = upper_tail((F.pow(spread / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
        pairs = F.zip_with(F.slice(v, F.lit(1), F.size(v) - 1), F.slice(v, F.lit(2), F.size(v) - 1), lambda a, b: F.struct((a - half).alias("a"), (b - half).alias("b")))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0))).cast("double")
        runs = 2 * upper_tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        product = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + p["a"] * p["b"])
        serial = 2 * upper_tail(F.abs(product) / (F.sqrt(n - 1) * (s["size"] * s["size"] - 1) / 12))
        kinds = F.filter(s["classes"], lambda c: c != "")
        turns = F.size(F.filter(F.zip_with(F.slice(kinds, F.lit(1), F.size(kinds) - 1), F.slice(kinds, F.lit(2), F.size(kinds) - 1), lambda a, b: a != b), lambda x: x)).cast("double")
        # Only few turns speak for words; joined ones have no more than a turn a word.
        mixed = upper_tail(((n - 1) * (1 - s["alike"]) - turns) / F.sqrt((n - 1) * s["alike"] * (1 - s["alike"])))
        return F.array(uniform, runs, serial, mixed)

    def joined(p: Column) -> Column:
        # Half of Fisher's statistic; its tail with eight degrees of freedom has a closed form.
        x = F.aggregate(p, F.lit(0.0), lambda a, b: a - F.log(F.greatest(b, F.lit(1e-30))))
        return F.exp(-x) * (1 + x + x * x / 2 + x * x * x / 6)

    return F.transform(F.transform(F.array(start), tests), joined)[0]


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", rate: float = 0.05, doubt: float = 0.02) -> DataFrame:
    """(id, spans) for every row of ``docs``: the (start, end, kind) of each secret, known kinds first where they start alike."""
    body = F.coalesce(F.col(text), F.lit(""))
    known = []
    for kind, (pattern, group, least) in KNOWN.items():
        spans = matches(body, pattern, kind)
        known.append(_long_enough(spans, pattern, group, least) if group else spans)
    found = docs.select(F.col(key), F.concat(*known).alias("known"), matches(body, TOKEN, "random").alias("tokens"))
    fresh = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    length = lambda t: F.floor(F.log2((t["end"] - t["start"]).cast("double")) * 2).cast("int")
    step = lambda t: F.floor(-F.log10(F.greatest(randomness(t["match"]), F.lit(1e-12))) * _STEPS).cast("int")
    bare = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    found = written(found.withColumn("tokens", fresh).select(
        key, F.transform("known", bare).alias("known"),
        F.transform("tokens", lambda t: F.struct(bare(t).alias("span"), length(t).alias("length"), step(t).alias("step"))).alias("tokens")), "secret-spans")

    # False alarms in each class of lengths, on counts per step of the p-value's logarithm.
    steps = found.select(F.explode("tokens").alias("t")).groupBy("t.length", "t.step").agg(F.count("*").alias("n"))
    half = math.floor(math.log10(2) * _STEPS)
    above = F.sum("n").over(Window.partitionBy("length").orderBy("step"))
    upper = F.coalesce(F.sum(F.when(F.col("step") < half, F.col("n"))).over(Window.partitionBy("length")), F.lit(0))
    # The most random tokens that fit those seen above one half, so that chance dismisses none where there are few.
    steps = steps.withColumns({"above": above, "random": 2 * (upper + 1 + 2 * F.sqrt(upper))})
    even = F.col("random") * (1 - F.pow(F.lit(10.0), -(F.col("step") + 1) / _STEPS))
    fine = (F.col("step") < half) | ((F.col("above") - even <= rate * F.col("above")) & (F.col("step") < -math.log10(doubt) * _STEPS))
    limits = steps.where(fine).groupBy("length").agg(F.max("step").alias("step"))
    # One limit for each doubling of length or half of it: a few dozen at most.
    limits = {r.length: r.step for r in limits.collect()}
    likely = lambda t: F.greatest(F.lit(False), F.lit(False), *[(t["length"] == n) & (t["step"] <= s) for n, s in sorted(limits.items())])
    random = F.transform(F.filter("tokens", likely), lambda t: t["span"])
    place = {kind: i for i, kind in enumerate([*KNOWN, "random"])}

    def order(a: Column, b: Column) -> Column:
        rank = lambda s: s["start"] * len(place) + F.element_at(F.create_map(*[F.lit(x) for p in place.items() for x in p]), s["kind"])
        return F.signum((rank(a) - rank(b)).cast("double")).cast("int")

    return found.select(key, F.array_sort(F.concat("known", random), order).alias("spans"))
