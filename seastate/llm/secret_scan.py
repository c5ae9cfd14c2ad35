"""Secrets in text: known forms, and tokens that look random.

Three forms are matched by pattern: assignments to names such as ``password``,
cloud access keys and long hexadecimal strings. Any other long token goes through
a battery of randomness tests in its inferred encoding.
It counts as a secret if its characters are as even, as unordered and as
uncorrelated as those of a random string, and far more even than ordinary text of
that length could be. How far is settled for the whole corpus at once, so that no
more than a given share of these findings is expected to be false. Tokens with both
letters and digits are settled apart from the others: most of the others are
ordinary words, whose number would hide secrets among the former.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of known forms in the order in which they are listed: pattern, the group
#: that has to be long enough, and its least length.
FORMS = {"assign": (ASSIGNED, 2, 12), "access": (r"AKIA[A-Z0-9]{14,}", 0, 18), "hex": (r"[0-9a-f]{16,}", 0, 16)}
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
#: Matches whose positions are added up together.
BLOCK = 500

#: Encodings, the narrowest first: letters in order, and how often two characters
#: of ordinary text are equal if it is written with these letters only.
ENCODINGS = {
    "hex": ("0123456789ABCDEFabcdef", 16, 0.26),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 32, 0.066),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=", 64, 0.066),
}


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches with their start and end in code points.

    What lies between matches comes from splitting at them, so lengths add up to
    positions. They are added up in blocks, since an array is copied whenever it
    grows.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    match = "struct<start: int, end: int, value: string>"

    def empty(kind: str) -> Column:
        return F.array().cast(f"array<{kind}>")

    def after_one(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))
        return F.struct(end.alias("at"), F.concat(state["found"], one).alias("found")).cast(f"struct<at: int, found: array<{match}>>")

    def positions(pairs: Column) -> Column:
        def after_block(state: Column, first: Column) -> Column:
            start = F.struct(state["at"].alias("at"), empty(match).alias("found")).cast(f"struct<at: int, found: array<{match}>>")
            return F.aggregate(
                F.slice(pairs, first, BLOCK), start, after_one,
                lambda own: F.struct(own["at"].alias("at"), F.concat(state["found"], F.array(own["found"])).alias("found")).cast(blocks),
            )

        blocks = f"struct<at: int, found: array<array<{match}>>>"
        start = F.struct(F.lit(0).alias("at"), empty(f"array<{match}>").alias("found")).cast(blocks)
        return F.aggregate(F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), start, after_block, lambda s: F.flatten(s["found"]))

    found = F.filter(F.flatten(_bound(pairs, positions)), lambda m: m["value"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(empty(match))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """An array with ``use(value)``, for which ``value`` is worked out only once."""
    return F.transform(F.array(value), use)


def _known(text: Column, rank: int) -> Column:
    """The matches of one known form that are long enough."""
    kind, (pattern, group, least) = list(FORMS.items())[rank]
    long_enough = F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)
    return F.transform(long_enough, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def _normal_tail(z: Column) -> Column:
    """Chance that a normal value exceeds z, within 0.0002."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z)))


def _tested(tokens: Column) -> Column:
    """Each token's place, whether it is ``mixed``, and its ``chance`` in the narrowest
    encoding that has all its characters: ``text``, that ordinary text is spread as
    evenly over the letters, and ``random``, that a random string fails one of the
    tests as clearly. Every step builds on values that the one before has settled."""
    place = ("start", "end")

    def by_encoding(token: Column, value: Callable[[str, int, float], Column]) -> Column:
        result = F.lit(None)
        for name, encoding in reversed(ENCODINGS.items()):
            result = F.when(token["encoding"] == name, value(*encoding)).otherwise(result)
        return result

    def encoded(token: Column) -> Column:
        name = F.lit(None)
        for encoding, (letters, _, _) in reversed(ENCODINGS.items()):
            name = F.when(F.translate(token["value"], letters, "") == "", encoding).otherwise(name)
        return F.struct(*[token[c].alias(c) for c in (*place, "value")], name.alias("encoding"))

    def counted(token: Column) -> Column:
        # In sorted order equal letters are next to each other.
        letters = F.regexp_extract_all(F.array_join(F.sort_array(F.split(token["value"], "")), ""), F.lit(r"(.)\1*"), F.lit(0))
        squares = F.aggregate(letters, F.lit(0.0), lambda total, same: total + F.length(same).cast("double") * F.length(same))
        sides = by_encoding(token, lambda own, *_: F.translate(token["value"], own, "0" * (len(own) // 2) + "1" * (len(own) - len(own) // 2)))
        return F.struct(
            *[token[c].alias(c) for c in place], _mixed(token["value"]).alias("mixed"), F.length(token["value"]).cast("double").alias("n"), squares.alias("squares"),
            sides.alias("sides"), F.regexp_count(token["value"], F.lit(r"(.)(?=\1)")).alias("same"),
            by_encoding(token, lambda _, size, __: F.lit(size)).alias("size"), by_encoding(token, lambda *e: F.lit(e[2])).alias("coincidence"),
        )

    def measured(token: Column) -> Column:
        n, size = token["n"], token["size"]
        return F.struct(
            *[token[c].alias(c) for c in (*place, "mixed", "n", "size", "same")],
            (token["squares"] * size / n - n).alias("chi_squared"), ((n - 1) * (size * token["coincidence"] - 1)).alias("excess"),
            (n - F.length(F.replace(token["sides"], F.lit("0")))).alias("low"), F.regexp_count(token["sides"], F.lit("0+|1+")).alias("runs"),
        )

    def judged(token: Column) -> Column:
        n, size, chi_squared, excess, low = (token[c] for c in ("n", "size", "chi_squared", "excess", "low"))
        even = (chi_squared - (size - 1)) / F.sqrt(2.0 * (size - 1))
        text_like = (size - 1 + excess - chi_squared) / F.sqrt(2 * (size - 1 + 2 * excess))
        product = 2 * low * (n - low)
        spread = product * (product - n) / (n * n * (n - 1))
        runs = (token["runs"] - 1 - product / n) / F.sqrt(F.greatest(spread, F.lit(1e-9)))
        serial = (token["same"] / (n - 1) - 1 / size) * F.sqrt((n - 1) * size)
        return F.struct(*[token[c].alias(c) for c in (*place, "mixed")], text_like.alias("text_like"), F.greatest(even, F.abs(runs), serial).alias("worst"))

    def with_chance(token: Column) -> Column:
        chance = F.struct(_normal_tail(token["text_like"]).alias("text"), F.least(F.lit(1.0), 4 * _normal_tail(token["worst"])).alias("random"))
        return F.struct(*[token[c].alias(c) for c in (*place, "mixed")], chance.alias("chance"))

    for step in (encoded, counted, measured, judged, with_chance):
        tokens = F.transform(tokens, step)
    return tokens


def _mixed(token: Column) -> Column:
    return token.rlike("[0-9]") & token.rlike("[A-Za-z]")


def scan_secrets(docs: DataFrame, false_share: float = 0.01, least_random: float = 0.001) -> DataFrame:
    """Document id and ``secrets`` of each document of ``docs`` (doc_id, text).

    ``secrets`` lists kind, start and end (code points, end exclusive) by start,
    then in the order assign, access, hex, random. Random tokens that overlap a
    known form are left out. ``false_share`` bounds the expected share of false ones
    among the random tokens, and ``least_random`` is the chance below which a token
    fails the battery. A null text is empty. Repeated rows are scanned each for
    itself; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    assigned, *others = [_known(text, rank) for rank in range(len(FORMS))]
    found = docs.select("doc_id", assigned.alias("assigned"), F.concat(*others).alias("others"), matches(text, TOKEN).alias("tokens"))
    # The other forms have only characters of tokens, so one never reaches out of a token.
    holds_other = "|".join(pattern for pattern, _, _ in list(FORMS.values())[1:])
    free = F.filter("tokens", lambda t: ~t["value"].rlike(holds_other) & ~F.exists("assigned", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    # Small next to the texts, and read twice: for the threshold and for the result.
    found = cut_lineage(found.select("doc_id", F.array_sort(F.concat("assigned", "others")).alias("known"), _tested(free).alias("tokens")))

    bounds = _thresholds(found, false_share)
    passed = F.filter("tokens", lambda t: (t["chance"]["random"] >= least_random) & (t["chance"]["text"] <= F.when(t["mixed"], bounds[True]).otherwise(bounds[False])))
    extra = F.transform(passed, lambda t: F.struct(t["start"].alias("start"), F.lit(len(FORMS)).alias("rank"), t["end"].alias("end"), F.lit("random").alias("kind")))
    secrets = F.transform(F.array_sort(F.concat("known", extra)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", secrets.alias("secrets"))


def _thresholds(found: DataFrame, false_share: float) -> dict[bool, float]:
    """For tokens with both letters and digits (True) and for the others the largest
    chance at which, among all of them up to it, no more than ``false_share`` are
    expected to be ordinary text (Benjamini-Hochberg), to a tenth of a power of ten."""
    tokens = found.select(F.explode("tokens").alias("token")).select("token.mixed", F.col("token.chance.text").alias("chance"))
    level = F.greatest(F.lit(-3000), F.ceil(10 * F.log10(F.greatest("chance", F.lit(1e-300)))))
    steps = sorted(tokens.groupBy("mixed", level.alias("level")).count().collect())
    bounds = {}
    for mixed in (False, True):
        own = [r for r in steps if r["mixed"] == mixed]
        total, seen, bounds[mixed] = sum(r["count"] for r in own), 0, 0.0
        for row in own:
            seen += row["count"]
            if total * 10 ** (row["level"] / 10) <= false_share * seen:
                bounds[mixed] = 10 ** (row["level"] / 10)
    return bounds
