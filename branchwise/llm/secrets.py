"""Secrets in documents, found with DataFrame functions alone.

Assignments to secret names, access keys and long hexadecimal strings have
fixed forms.  Other secrets are random strings: a character Markov model of
random strings and one of ordinary identifiers are compared, and a word whose
characters follow each other much more like those of the random strings is
reported as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Only a whole run of such characters can be long enough, so shorter runs need not be listed first.
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Words that the models judge.
WORD = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
ORDINARY = r"[A-Za-z_]{8,}"
SHORTEST_VALUE = 6
BASE_KINDS = ("assign", "access", "hex")
#: A text is searched in pieces of about 4096 characters.  They end before a character that no secret
#: holds, or before a space that does not belong to the gap around the sign of an assignment.
PIECE = r"""(?s).{4096,}?(?=[^A-Za-z0-9+/_.=:"'\x20-]|(?<![:=\x20])\x20(?![:=\x20])|\z)|.+"""
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"

#: The characters of a word lie between these codes, and the models hold a value for each pair.
LOWEST, CODES = ord("+"), ord("z") - ord("+") + 1
#: Mean log-likelihood ratio per character pair from which a word counts as random.
LEAST_RATIO = 0.7


def matches(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """Spans of all leftmost matches in code points, with the text of one group.

    The gaps between the matches and the matches themselves alternate, so
    their lengths add up to the places of the matches.
    """
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        F.split(text, pattern, -1).alias("gap"),
    )
    rank = F.lit((*BASE_KINDS, kind).index(kind))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(SPANS).alias("spans"))

    nothing = F.array().cast(SPANS)
    walked = F.aggregate(F.filter(parts, lambda part: part["found"].isNotNull()), F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step)
    return F.when(text.rlike(pattern), walked["spans"]).otherwise(nothing)


def pieces(text: Column) -> Column:
    """A text's pieces with their places, so that time grows with the length of a text and not with its square."""
    found = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    starts = F.aggregate(found, F.array(F.lit(0)), lambda at, piece: F.concat(at, F.array(F.element_at(at, -1) + F.length(piece))))
    return F.zip_with(found, starts, lambda piece, at: F.struct(F.coalesce(piece, F.lit("")).alias("text"), at.alias("at")))


def moved(spans: Column, by: Column) -> Column:
    """The spans further on in the text."""
    return F.transform(spans, lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by))


def pairs(word: Column) -> Column:
    """The number of each pair of neighbouring characters, counted from 1."""
    codes = F.transform(F.split(word, ""), lambda c: F.ascii(c) - LOWEST)
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: a * CODES + b + 1)


def train(samples: DataFrame) -> list[float]:
    """For each character pair, how much likelier it is in secrets than in ordinary words (log ratio).

    ``samples`` has a word and whether it is a secret.  Both Markov models
    count each pair once more than it occurs, so unseen pairs stay possible
    and a table without samples gives models that find nothing.
    """
    counts = samples.select("secret", F.explode(pairs(F.col("word"))).alias("pair")).groupBy("secret", "pair").count()
    seen = {(secret, pair): count for secret, pair, count in counts.collect()}
    ratios = []
    for first in range(CODES):
        row = range(first * CODES + 1, (first + 1) * CODES + 1)
        total = {secret: sum(seen.get((secret, pair), 0) for pair in row) + CODES for secret in (True, False)}
        for pair in row:
            likely = {secret: (seen.get((secret, pair), 0) + 1) / total[secret] for secret in (True, False)}
            ratios.append(math.log(likely[True] / likely[False]))
    return ratios


def randomness(word: Column, ratios: list[float]) -> Column:
    """The mean log-likelihood ratio of a word's character pairs."""
    model = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in ratios)), ",").cast("array<double>")
    total = F.aggregate(pairs(word), F.lit(0.0), lambda sum_, pair: sum_ + F.element_at(model, pair))
    return total / (F.length(word) - 1)


def base_spans(text: Column) -> Column:
    """Secrets of fixed forms; matches whose value is too short are dropped."""
    assigned = F.filter(matches(text, ASSIGN, "assign", 1), lambda span: F.length(span["value"]) >= SHORTEST_VALUE)
    return F.array_sort(F.concat(assigned, matches(text, ACCESS, "access"), matches(text, HEX, "hex")))


def labelled_words(documents: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """Words with whether they are secrets, from about ``most_rows`` documents drawn by a hash of their text.

    The values of fixed forms are the secrets; words of letters are ordinary.
    """
    share = most_rows / max(documents.count(), 1)
    drawn = documents.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003).select("text", base_spans(F.col("text")).alias("spans"))
    secret = drawn.select(F.explode("spans.value").alias("word"), F.lit(True).alias("secret"))
    ordinary = drawn.select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("word"), F.lit(False).alias("secret"))
    return secret.where(~F.col("word").rlike(r"[^A-Za-z0-9+/_.=-]")).union(ordinary)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """Count and place the secrets in every document.

    Returns doc_id, the number of secrets of each fixed form (n_assign,
    n_access, n_hex), the SHA-256 digest of their spans, and all spans: those
    and the ``random`` words outside them.  Places are code points, the end is
    exclusive, and spans are ordered by start.

    A missing or empty text has no spans and an empty table no rows.  Repeated rows get equal results and
    other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))

    def searched(piece: Column) -> Column:
        words = matches(piece["text"], WORD, "random")
        return F.struct(piece["at"].alias("at"), base_spans(piece["text"]).alias("base"), words.alias("words"))

    def all_spans(piece: Column) -> Column:
        def stands_out(word: Column) -> Column:
            apart = ~F.exists(piece["base"], lambda span: (span["start"] < word["end"]) & (word["start"] < span["end"]))
            return apart & word["value"].rlike("[A-Za-z]") & (randomness(word["value"], ratios) >= LEAST_RATIO)

        return moved(F.array_sort(F.concat(piece["base"], F.filter(piece["words"], stands_out))), piece["at"])

    found = documents.select("doc_id", F.transform(pieces(text), searched).alias("pieces"))
    spans = found.select("doc_id", F.flatten(F.transform("pieces", all_spans)).alias("spans"))
    base = F.filter("spans", lambda span: span["kind"] != "random")
    counts = [F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return spans.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
