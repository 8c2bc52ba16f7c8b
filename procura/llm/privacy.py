"""Personal data in texts: patterns propose spans, checksums confirm them, words before them adjust a score.

Everything runs as Spark SQL functions.  A pattern's matches and the pieces
between them come from ``regexp_extract_all`` and ``split``; running lengths
of the pieces give each match its place, in code points.  Both are evaluated
only for texts that hold a character the kind can't do without.

The patterns are possessive and may start only where a run of their first
characters starts, or where the last match ended.  That finds the same
matches as trying every character would, in time linear in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Countries by the length of their account numbers (ISO 13616).
COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_NUMBERS = "|".join(rf"(?:{c})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in COUNTRIES.items())
#: Patterns by kind, in the order in which spans that start together are listed.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Group 1 is the number.  The match is its first four characters, so another number may start right behind them.
    "iban": rf"(?<![A-Za-z0-9])(?=({_NUMBERS}|(?!{'|'.join(COUNTRIES.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}(?![A-Za-z0-9])))[A-Z0-9]{{4}}",
    "secret": r"(?i)\b(?:token|secret|password|passwd|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"'][^\"'\s]{8,200}[\"']",
}
#: A pattern that any text with a match of the kind matches too, and that is quick to test.
NEEDS = {
    "email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]",
    "iban": "[A-Z]{2}[0-9]{2}", "secret": "[=:]",
}
#: Words before a span that make its kind likelier, by kind.
CONTEXT = {
    "email": "mail|contact|write|address", "ip": "ip|host|server|address", "card": "card|visa|credit|pay",
    "phone": "phone|call|tel|mobile|fax", "iban": "iban|bank|account|konto", "secret": "key|login|auth",
}
#: Score of a confirmed span by kind, before its context is looked at.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.9, "phone": 0.6, "iban": 0.95, "secret": 0.8}
#: What a word of ``CONTEXT`` adds to the score, and how many characters before a span are searched for it.
CONTEXT_SCORE, CONTEXT_CHARS = 0.1, 40

_SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the digits of ``text`` pass the Luhn checksum."""
    digits = F.split(F.reverse(_digits(text)), "")

    def worth(d: Column, i: Column) -> Column:
        value = F.when(d == "", 0).otherwise(F.ascii(d) - 48)
        # Every second digit counts twice, as the sum of the product's digits.
        return F.when(i % 2 == 0, value).when(value > 4, 2 * value - 9).otherwise(2 * value)

    return F.aggregate(F.transform(digits, worth), F.lit(0), lambda a, x: a + x) % 10 == 0


def _mod_97(text: Column) -> Column:
    """Whether an account number passes ISO 7064: rotated by four, letters as 10 to 35, the remainder by 97 is 1."""
    plain = F.replace(text, F.lit(" "))
    marks = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")

    def step(a: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(c == "", a).when(code >= 65, (a * 100 + code - 55) % 97).otherwise((a * 10 + code - 48) % 97)

    return F.aggregate(marks, F.lit(0), step) == 1


def _confirmed(kind: str, text: Column) -> Column:
    if kind == "ip":
        # At most 255: three digits up to 255 after any zeros.
        return text.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.length(_digits(text)).between(14, 19) & _luhn(text)
    if kind == "phone":
        return F.length(_digits(text)).between(10, 15)
    return _mod_97(text) if kind == "iban" else F.lit(True)


def _hinted(kind: str, before: Column) -> Column:
    """The score of a ``kind`` span after the text ``before``."""
    hint = F.lower(F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS)).rlike(CONTEXT[kind])
    return F.when(hint, min(1.0, SCORES[kind] + CONTEXT_SCORE)).otherwise(SCORES[kind])


def _spans(kind: str, rank: int, text: Column) -> Column:
    """The confirmed matches of one kind, with their places and scores."""
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(1 if kind == "iban" else 0))
    pairs = F.zip_with(F.split(text, PATTERNS[kind], -1), found,
                       lambda before, word: F.struct(before.alias("before"), word.alias("word")))
    none = F.array().cast(_SPANS)

    def state(at: Column, blocks: Column, last: Column) -> Column:
        # Spans collect in blocks, since appending copies what is there.
        full = F.size(last) >= 200
        return F.struct(at.alias("at"), F.when(full, F.concat(blocks, F.array(last))).otherwise(blocks).alias("blocks"),
                        F.when(full, none).otherwise(last).alias("last"))

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + F.length(x["before"])
        end = begin + F.length(x["word"])
        after = begin + 4 if kind == "iban" else end
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        _hinted(kind, x["before"]).alias("score"))
        return (F.when(x["word"].isNull(), a)
                .when(_confirmed(kind, x["word"]), state(after, a["blocks"], F.concat(a["last"], F.array(span).cast(_SPANS))))
                .otherwise(F.struct(after.alias("at"), a["blocks"].alias("blocks"), a["last"].alias("last"))))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{_SPANS}>").alias("blocks"), none.alias("last"))
    spans = F.aggregate(pairs, start, step, lambda a: F.concat(F.flatten(a["blocks"]), a["last"]))
    return F.when(text.rlike(NEEDS[kind]), spans).otherwise(none)


def personal_spans(text: Column) -> Column:
    """All spans of personal data in ``text`` as an array of structs, by start, then kind; null counts as empty.

    ``start`` and ``end`` (exclusive) are code points from 0, ``rank`` numbers
    the kinds in the order of ``PATTERNS``, ``score`` is between 0 and 1.
    Spans of different kinds may overlap.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_spans(kind, rank, text) for rank, kind in enumerate(PATTERNS))))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(a: Column, x: Column) -> Column:
        parts = F.concat(a["parts"], F.array(F.substring(text, a["at"] + 1, x["start"] - a["at"]),
                                             F.concat(F.lit("<"), x["kind"], F.lit(">"))))
        return F.struct(F.greatest(a["at"], x["end"]).alias("at"), F.when(x["start"] >= a["at"], parts).otherwise(a["parts"]).alias("parts"))

    whole = F.aggregate(spans, start, step, lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def without_personal_data(documents: DataFrame, min_score: float = 0.6) -> DataFrame:
    """``documents`` with personal data that scores ``min_score`` or more replaced in ``text``.

    All rows and columns stay; a null text stays null.
    """
    name = "_spans"
    while name in documents.columns:
        name = "_" + name
    return (documents.withColumn(name, F.filter(personal_spans(F.col("text")), lambda x: x["score"] >= min_score))
            .withColumn("text", redacted(F.col("text"), F.col(name))).drop(name))


def personal_data(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id`` and ``found``, its spans (see ``personal_spans``)."""
    return documents.select("doc_id", personal_spans(F.col("text")).alias("found"))


def personal_data_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of the personal data in each of the folder's ``documents``.

    ``spans`` lists all spans as kind:start:end, comma-joined; ``base_sha256``
    is the digest of that list for e-mail, IP, card and phone spans only.
    """
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [F.size(F.filter(kinds, lambda x: x == F.lit(k))).cast("long").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("found", lambda x: x["rank"] < 4)), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
