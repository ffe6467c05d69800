"""Find personal data in texts: exact formats plus look-alikes chosen by boosted trees.

E-mail addresses, IP addresses, payment cards and phone numbers with a plus
sign are matched by format and check rules. Generators with high recall then
propose further, overlapping spans: numbers written like phone, card, account
or identity numbers, and addresses with a spelled-out "at" or "dot". Boosted
trees score every proposal by its format and the words before it, calibrated to
a probability, and those above a threshold are added. The trees learn from
labelled templates whose digits are drawn anew for each training row.

Everything on the texts is one projection of built-in expressions: no shuffle,
and no row depends on another. A null text holds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.boosting import BoostedTrees, fit_boosted_trees
from tidemark.llm.text import (
    cut,
    in_blocks,
    join_spans,
    label_spans,
    let,
    mask_spans,
    match_all,
    match_spans,
    without_overlaps,
)
from tidemark.sources.tables import read_table

# Possessive quantifiers and run starts keep each scan linear; \G continues right after the previous match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone")

NUMBER_LIKE = r"(?<![A-Za-z0-9.,])(?:[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}|[(+]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,24})(?![A-Za-z0-9])"
SPELLED_DOT = r"\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?"
# After a spelled-out "at" the dots may be plain ones.
ADDRESS_LIKE = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:"
    rf"(?:\(at\)|\[at\]|\x20at\x20)\x20?[A-Za-z0-9-]{{1,63}}+(?:(?:\.|{SPELLED_DOT})[A-Za-z0-9-]{{2,63}}+)+"
    rf"|@\x20?[A-Za-z0-9-]{{1,63}}+(?:{SPELLED_DOT}[A-Za-z0-9-]{{2,63}}+)+)"
)
CONTEXT = 40
PERSONAL_WORDS = r"(?i)phone|call|tel|mobil|fax|card|account|iban|konto|compte|cuenta|ssn|social|passport|mail|contact|reach|write"
OTHER_WORDS = r"(?i)order|invoice|version|isbn|issn|page|serial|model|item|ticket|date|year|price|total|batch|build|doi"
MIN_PROBABILITY = 0.8
FEATURES = ("digits", "letters", "separators", "groups", "longest_group", "personal", "other", "spelled", "brackets", "dashes", "slashes")

# Training templates; each # is a digit. The marked part is the proposed span.
PERSONAL_TEMPLATES = (
    "call me at <###-###-####>", "phone: <(###) ###-####>", "tel <0## ### ## ##>", "mobile <0###-#######>",
    "fax <##/###-####>", "my card is <#### #### #### ####>", "card number <####-####-####-####>",
    "SSN <###-##-####>", "social security no <### ## ####>", "IBAN <DE## #### #### #### ####>",
    "account <FR## #### #### #### ####>", "passport <#########>", "contact <###.###.####>", "<###-###-####>",
    "<#### #### #### ####>", "write to <ann at mail dot com>", "mail <bob(at)mail(dot)org>", "<eve [at] host [dot] net>",
    "<ann(at)example.com>", "<bob [at] mail.example.org>", "write to <eve at example.net>",
)
OTHER_TEMPLATES = (
    "order <##########>", "invoice <####-######>", "version <#.##.####.##>", "ISBN <978-#-##-######-#>",
    "ISSN <####-####>", "pages <####-####>", "date <20##-0#-1#>", "on <1#/0#/20##>", "serial <##############>",
    "ticket <########>", "years <1###-20##>", "total <### ### ###>", "batch <#######>", "build <20##0#1#.#>",
    "<20##-0#-1#>", "<########>", "<################>", "item <###-####-##>",
    "<look at example.com>", "now <available at shop.example.org>", "see the page <is at example.net>",
)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def format_spans(text: Column) -> Column:
    """Labelled spans of the four exact formats. A match that fails its check is dropped, not retried."""
    cards = F.filter(
        match_spans(text, CARD),
        lambda s: let(_digits(s["found"]), lambda d: F.length(d).between(14, 19) & passes_luhn(d)),
    )
    return F.concat(
        label_spans(match_spans(text, EMAIL), "email", 0),
        label_spans(F.filter(match_spans(text, IP), lambda s: s["found"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")), "ip", 1),
        label_spans(F.when(text.rlike(r"(?:[0-9][\x20-]?){14}"), cards).otherwise(match_spans(text, "(?!)")), "card", 2),
        label_spans(F.filter(match_spans(text, PHONE), lambda s: F.length(_digits(s["found"])).between(10, 15)), "phone", 3),
    )


def proposal_features(found: Column, before: Column) -> Column:
    """Numbers that describe a proposed span and the text before it, as a struct of ``FEATURES``."""

    def count(pattern: str) -> Column:
        return F.size(match_all(found, pattern)).cast("double")

    groups = match_all(found, "[0-9A-Za-z]+")
    return F.struct(
        count("[0-9]").alias("digits"),
        count("[A-Za-z]").alias("letters"),
        count("[^0-9A-Za-z]").alias("separators"),
        F.size(groups).cast("double").alias("groups"),
        F.array_max(F.transform(groups, F.length)).cast("double").alias("longest_group"),
        before.rlike(PERSONAL_WORDS).cast("double").alias("personal"),
        before.rlike(OTHER_WORDS).cast("double").alias("other"),
        found.rlike(r"(?i)\bat\b").cast("double").alias("spelled"),
        count(r"[(\[]").alias("brackets"),
        count("-").alias("dashes"),
        count("/").alias("slashes"),
    )


def fit_proposals(spark: SparkSession, rows: int = 3_600) -> BoostedTrees:
    """Trees that tell personal proposals from other numbers, learned from ``rows`` filled templates."""
    templates = F.array(*[F.lit(t) for t in PERSONAL_TEMPLATES + OTHER_TEMPLATES])
    n = len(PERSONAL_TEMPLATES) + len(OTHER_TEMPLATES)
    drawn = spark.range(0, rows, 1, 2).select(
        (F.col("id") % n < len(PERSONAL_TEMPLATES)).cast("int").alias("label"),
        F.get(templates, (F.col("id") % n).cast("int")).alias("template"),
        F.conv(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 12), 16, 10).alias("seed"),
    )
    filled = drawn.select(
        "label",
        F.array_join(
            F.transform(
                F.split("template", ""),
                lambda c, i: F.when(c == "#", F.substring(F.col("seed"), i % F.length("seed") + 1, F.lit(1))).otherwise(c),
            ),
            "",
        ).alias("text"),
    )
    features = proposal_features(F.regexp_extract("text", "<(.*)>", 1), F.regexp_extract("text", "^([^<]*)<", 1))
    return fit_boosted_trees(filled.select("label", features.alias("f")).select("label", "f.*"), FEATURES, "label")


def find_personal_data(
    texts: DataFrame, model: BoostedTrees, text: str = "text", min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add ``format_data`` (exact formats) and ``likely_data`` (chosen proposals) to each row.

    Both are arrays of (start, place, end, kind). Proposals that overlap an
    exact format are dropped. Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def likely(blocks: Column, span: Column) -> Column:
        before = cut(blocks, F.greatest(span["start"] - CONTEXT, F.lit(0)), span["start"])
        features = proposal_features(cut(blocks, span["start"], span["end"]), before)
        return let(features, lambda f: model.probability([f[name] for name in FEATURES])) >= min_probability

    def chosen(pattern: str, kind: str, order: int) -> Column:
        def select(free: Column) -> Column:
            picked = let(in_blocks(body), lambda blocks: F.filter(free, lambda s: likely(blocks, s)))
            return F.when(F.size(free) > 0, picked).otherwise(free)

        proposed = label_spans(match_spans(body, pattern), kind, order)
        return let(let(proposed, lambda p: without_overlaps(p, F.col("format_data"))), select)

    return texts.withColumn("format_data", format_spans(body)).withColumn(
        "likely_data", F.concat(chosen(NUMBER_LIKE, "number", 4), chosen(ADDRESS_LIKE, "address", 5))
    )


def mask_personal_data(texts: DataFrame, model: BoostedTrees, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by masks such as ``[EMAIL]``."""
    found = find_personal_data(texts, model, text)
    return found.withColumn(text, mask_spans(F.col(text), F.concat("format_data", "likely_data"))).select(*texts.columns)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts and digest of the exact formats, and all spans."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    exact = F.col("format_data")

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs, fit_proposals(spark)).select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(join_spans(exact), 256).alias("base_sha256"),
        join_spans(F.concat("format_data", "likely_data")).alias("spans"),
    )
