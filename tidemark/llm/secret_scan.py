"""Find credentials in texts: known formats plus strings that look random.

Three formats are matched directly: assignments to a password-like name,
access key ids and long hexadecimal strings. Every other long run of key
characters is scored by the Shannon entropy of a sliding window. The window's
sum of ``c * log2(c)`` over its character counts is updated by the one character
that enters and the one that leaves, so a string is read once. Runs of
hexadecimal digits and mixed runs have different alphabets and so different
thresholds. Strings on the allow list are never reported by entropy.

Everything is one projection over the texts: no shuffle, and no row depends on
another. A null text has no secrets; repeated rows give repeated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import join_spans, label_spans, let, mask_spans, match_all, match_spans, without_overlaps
from tidemark.sources.tables import read_table

ASSIGNMENT = (
    r"(?i)(?:password|passwd|secret|token|api_?key)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}+"
LONG_HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
MIN_ASSIGNED = 8

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
MIN_BITS = {"hex": 3.0, "mixed": 3.7}
# Long strings that identify things and open nothing: UUIDs, dated names, alphabets and counted-up digits.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[a-z_/-]+[0-9]{4}-?[0-9]{2}-?[0-9]{2}$"
    r"|abcdefghij|0123456789|^[a-z]+([_/=-][a-z]+)*[_/=-]?[0-9]{1,4}$"
)


def _times_log(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of the text (0 if shorter)."""

    def step(chars: Column, state: Column, i: Column) -> Column:
        # i counts from 1; the previous window holds the characters before it
        held = F.array_join(F.slice(chars, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window))), "")
        entering = F.get(chars, i - 1)
        leaving = F.coalesce(F.get(chars, i - window - 1), F.lit(""))

        def count(c: Column, where: Column) -> Column:
            return F.length(where) - F.length(F.replace(where, c, F.lit("")))

        def update(w: Column) -> Column:
            entered, left = count(w["entering"], w["held"]), count(w["leaving"], w["held"])
            moved = F.when(w["entering"] == w["leaving"], F.lit(0.0)).otherwise(
                _times_log(entered + 1)
                - _times_log(entered)
                + F.when(w["leaving"] == "", F.lit(0.0)).otherwise(_times_log(left - 1) - _times_log(left))
            )
            return let(
                state["sum"] + moved,
                lambda total: F.struct(
                    total.alias("sum"),
                    F.when(i >= window, F.greatest(state["bits"], F.log2(F.lit(float(window))) - total / window))
                    .otherwise(state["bits"])
                    .alias("bits"),
                ),
            )

        return let(F.struct(held.alias("held"), entering.alias("entering"), leaving.alias("leaving")), update)

    zero = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("bits"))
    steps = F.sequence(F.lit(1), F.length(text))
    # Characters are looked up in an array: finding one in a string means reading all before it.
    bits = let(
        match_all(text, "(?s)."),
        lambda chars: F.aggregate(steps, zero, lambda state, i: step(chars, state, i), lambda s: s["bits"]),
    )
    return F.when(F.length(text) >= window, bits).otherwise(F.lit(0.0))


def looks_random(text: Column, allowed: str = ALLOWED) -> Column:
    """Whether a candidate string's entropy passes the threshold of its characters' class."""
    least = F.when(text.rlike("^[0-9a-fA-F]+$"), F.lit(MIN_BITS["hex"])).otherwise(F.lit(MIN_BITS["mixed"]))
    return ~text.rlike(allowed) & (window_entropy(text) >= least)


def find_secrets(texts: DataFrame, text: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """Add ``known_secrets`` (the formats) and ``random_secrets`` (by entropy) to each row.

    Both are arrays of (start, place, end, kind). A random string that overlaps
    a known secret is not repeated. Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # The value's length decides; a match with a shorter value is dropped and not tried again.
    assigned = F.filter(
        match_spans(body, ASSIGNMENT),
        lambda s: F.length(F.regexp_extract(s["found"], ASSIGNMENT, 1)) >= MIN_ASSIGNED,
    )
    known = F.concat(
        label_spans(assigned, "assign", 0),
        label_spans(match_spans(body, ACCESS_KEY), "access", 1),
        label_spans(match_spans(body, LONG_HEX), "hex", 2),
    )
    candidates = F.filter(match_spans(body, CANDIDATE), lambda s: looks_random(s["found"], allowed))
    apart = let(label_spans(candidates, "entropy", 3), lambda spans: without_overlaps(spans, F.col("known_secrets")))
    return texts.withColumn("known_secrets", known).withColumn("random_secrets", apart)


def mask_secrets(texts: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by a mask such as ``[HEX]``."""
    found = find_secrets(texts, text)
    spans = F.concat("known_secrets", "random_secrets")
    return found.withColumn(text, mask_spans(F.col(text), spans)).select(*texts.columns)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts and digest of the known formats, and all spans."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    known = F.col("known_secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(join_spans(known), 256).alias("base_sha256"),
        join_spans(F.concat("known_secrets", "random_secrets")).alias("spans"),
    )
