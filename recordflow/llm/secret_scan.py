"""Secrets in texts: known credential forms, and opaque tokens that look random.

Known forms are matched by pattern. Any other long token of letters and digits is compared with
random strings over the alphabet of its inferred encoding, by four counts: repeated symbols,
neighbours of one kind (capitals, small letters, digits), likeness of neighbours in the alphabet, and
letter pairs that are common in words. Ordinary strings have more of each. As the counts of random
strings are known, one limit misses the same small share of them in every corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.frames import read_table

#: Kind to the pattern of its matches, and the shortest value (the pattern's last group) that counts.
KNOWN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings from the narrowest: name, pattern of the whole token, alphabet in the order of its values.
ENCODINGS = (
    ("hex", r"^[0-9a-f]+$", DIGITS + "abcdef"),
    ("HEX", r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("base32", r"^[A-Z2-7]+$", UPPER + "234567"),
    ("upper", r"^[A-Z0-9]+$", UPPER + DIGITS),
    ("lower", r"^[a-z0-9]+$", LOWER + DIGITS),
    ("base64", r"^[A-Za-z0-9+/]+=*$", UPPER + LOWER + DIGITS + "+/"),
    ("base64url", r"^[A-Za-z0-9_-]+=*$", UPPER + LOWER + DIGITS + "-_"),
)
OTHER_ALPHABET = UPPER + LOWER + DIGITS + "+/_-"
KINDS = (UPPER, LOWER, DIGITS, "+/_-")
#: Letter pairs that are common in English, German, French and Spanish words.
COMMON_PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne "
    "ea ra ce li ch ll be ma si om ur la el us un ue ei ie ge sc ta ca pr tr ec em et il im no so di po su ai qu ac ct ad").split()
#: Summed standard deviations above random strings from which a token is ordinary. Between 1 and 2 in
#: 100 random strings reach it, whatever their encoding and length.
ORDINARY = 6.0
SPAN_TYPE = "array<struct<start:bigint,kind:int,end:bigint,hit:string>>"


def matches(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches in a text: start, kind, end (exclusive) and the string.

    Positions count code points. They follow from the lengths of the matches and of the pieces
    between them.
    """
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, hit: F.struct(F.length(gap).cast("long").alias("gap"), hit.alias("hit")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN_TYPE).alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.coalesce(F.length(piece["hit"]), F.lit(0)).cast("long")
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(SPAN_TYPE).alias("spans"))

    found = F.filter(F.aggregate(pieces, start, step, lambda done: done["spans"]), lambda s: s["hit"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN_TYPE))


def known_secrets(text: Column) -> Column:
    """The spans of the known forms, each kind matched by itself, ordered by start and kind."""
    def long_enough(kind: int, pattern: str, group: int, shortest: int) -> Column:
        return F.filter(matches(text, pattern, kind),
                        lambda s: F.length(F.regexp_extract(s["hit"], pattern, group)) >= shortest)

    return F.array_sort(F.concat(*(long_enough(kind, *form) for kind, form in enumerate(KNOWN.values()))))


def opaque_tokens(text: Column) -> Column:
    """Long tokens that hold both letters and digits, with their spans."""
    return F.filter(matches(text, TOKEN, len(KNOWN)),
                    lambda s: s["hit"].rlike("[0-9]") & s["hit"].rlike("[A-Za-z]"))


def expected(alphabet: str) -> Column:
    """An alphabet with the shares of neighbours of one kind and of common pairs in its random strings."""
    same = sum((sum(c in kind for c in alphabet) / len(alphabet)) ** 2 for kind in KINDS)
    common = sum((a + b).lower() in COMMON_PAIRS for a in alphabet for b in alphabet) / len(alphabet) ** 2
    return F.struct(F.lit(alphabet).alias("alphabet"), F.lit(same).alias("same"), F.lit(common).alias("common"))


def random_tokens(tokens: Column) -> Column:
    """Those of an array of spans whose strings look random."""
    def inferred(span: Column) -> Column:
        token = span["hit"]
        encoding = F.coalesce(*(F.when(token.rlike(p), expected(a)) for _, p, a in ENCODINGS), expected(OTHER_ALPHABET))
        return F.struct(span.alias("span"), encoding.alias("of"), F.split(F.rtrim(token, F.lit("=")), "").alias("symbols"))

    scored = F.transform(F.transform(tokens, inferred), lambda t: F.struct(
        t["span"].alias("span"), ordinariness(t["span"]["hit"], t["symbols"], t["of"]).alias("score")))
    return F.transform(F.filter(scored, lambda t: t["score"] < ORDINARY), lambda t: t["span"])


def ordinariness(token: Column, symbols: Column, of: Column) -> Column:
    """How far the four counts of a token lie above those of random strings, in standard deviations."""
    def total(array: Column) -> Column:
        return F.aggregate(array, F.lit(0.0), lambda a, x: a + x)

    def above(count: Column, tries: Column, share: Column) -> Column:
        return (count - tries * share) / F.sqrt(tries * share * (1 - share))

    n, size = F.size(symbols).cast("double"), F.length(of["alphabet"])
    uses = F.transform(F.array_distinct(symbols), lambda c: F.size(F.filter(symbols, lambda x: x == c)).cast("double"))
    repeats = total(F.transform(uses, lambda k: k * (k - 1) / 2))
    places = F.transform(symbols, lambda c: (F.instr(of["alphabet"], c) - 0.5) / size - 0.5)
    likeness = total(F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1),
                                lambda a, b: a * b))
    same = F.regexp_count(token, F.lit("(?=" + "|".join(f"[{kind}]{{2}}" for kind in KINDS) + ")"))
    common = F.regexp_count(token, F.lit(f"(?i)(?={'|'.join(COMMON_PAIRS)})"))
    return (above(repeats, n * (n - 1) / 2, 1 / size) + above(same, n - 1, of["same"])
            + above(common, n - 1, of["common"]) + likeness * 12 / F.sqrt(n - 1))


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``known_spans`` and ``spans``: arrays of (start, kind, end, hit).

    ``known_spans`` has the known forms; ``spans`` adds the random tokens that overlap none of
    them (kind 3), ordered by start. A null text has no spans; repeated rows stay repeated.
    Columns of ``docs`` with these two names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.withColumns({"known_spans": known_secrets(text), "spans": opaque_tokens(text)})
    free = F.filter("spans", lambda t: ~F.exists(
        "known_spans", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    return found.withColumn("spans", F.array_sort(F.concat("known_spans", random_tokens(free))))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans share one mark."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(
            span["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"]).alias("out"))

    whole = F.aggregate(spans, start, step, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def labels(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in (*KNOWN, RANDOM)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts of the known forms, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = [F.size(F.filter("known_spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KNOWN)]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(labels(F.col("known_spans")), 256).alias("base_sha256"),
        labels(F.col("spans")).alias("spans"))
