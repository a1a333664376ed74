"""Personal data in texts: patterns propose spans, checksums confirm them, and
words nearby raise their score.

Everything is a DataFrame expression.  The patterns use possessive repeats and
start only where a run of their characters starts, so a text of any length and
content is read in linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsentinel.sources.tables import read_table

#: Characters before and after a span in which context words count.
CONTEXT_CHARS = 48
#: What a context word adds to the score of a span, and the score a span needs.
CONTEXT_BONUS = 0.4
MIN_SCORE = 0.5
#: Spans gathered in one array before they are put together.
SPANS_AT_ONCE = 128


def _digits(value: Column) -> Column:
    return F.translate(value, " ().-+", "")


def _valid_ip(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _valid_card(value: Column) -> Column:
    number = _digits(value)
    return F.length(number).between(16, 19) & F.call_function("luhn_check", number)


def _valid_iban(value: Column) -> Column:
    """The remainder by 97 is 1 once the first four characters stand last and A is 10, B is 11, ..."""
    code = F.translate(value, " ", "")
    moved = F.split(F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4))), "")

    def step(rest: Column, char: Column) -> Column:
        number = F.position(char, F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")) - 1
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.length(code).between(15, 34) & (F.aggregate(moved, F.lit(0), step) == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` proposes spans, leftmost first and without overlap; ``hint`` is
    a cheap pattern found in every text that has one.  A proposal that
    ``valid`` rejects is dropped.  ``score`` is what a valid span starts from.
    """

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = Kind("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             lambda v: F.lit(True), 0.9, "e-?mail|mail|contact|courriel|correo|kontakt")
IP = Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
          _valid_ip, 0.6, "ip|address|host|server|adresse|dirección")
CARD = Kind("card", "[0-9][ -]?[0-9][ -]?[0-9]", "[0-9](?:[ -]?[0-9])++",
            _valid_card, 0.6, "card|visa|mastercard|credit|debit|carte|karte|tarjeta")
PHONE = Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]",
             lambda v: F.length(_digits(v)).between(8, 15), 0.6, "phone|tel|call|mobile|fax|telefon|teléfono|téléphone")
IBAN = Kind("iban", "[A-Z]{2}[0-9]{2}",
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
            _valid_iban, 0.8, "iban|account|bank|konto|compte|cuenta")
#: Nothing confirms a social security number, so it needs a context word.
SSN = Kind("ssn", "[0-9]-[0-9]{2}-[0-9]", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
           lambda v: F.lit(True), 0.2, "ssn|social security|tax id")
KINDS = (EMAIL, IP, CARD, PHONE, IBAN, SSN)
#: Kinds of fixed format; their spans stay whatever stands around them.
BASE_KINDS = (EMAIL, IP, CARD, PHONE)


def _parts(text: Column, kind: Kind, values: Column) -> Column:
    """``values``, the matches in ``text``, each with the text before and after it; null if there are none."""
    gaps = F.split(text, kind.pattern)
    near = F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("before"),
                        F.slice(gaps, 2, F.size(values)).alias("after"))
    return F.when(F.size(values) > 0, near)


def _in_blocks(near: Column) -> Column:
    """The array cut into arrays of ``SPANS_AT_ONCE``; null stays null."""
    starts = F.sequence(F.lit(1), F.size(near), F.lit(SPANS_AT_ONCE))
    return F.when(near.isNotNull(), F.transform(starts, lambda i: F.slice(near, i, SPANS_AT_ONCE)))


def _located(kind: Kind, blocks: Column) -> Column:
    """Spans of the matches in ``blocks``, with positions in code points.

    Each step of an aggregation copies what it has gathered, so spans are gathered
    by block, from the place where the block starts.
    """
    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, x: n + F.length(x["before"]) + F.length(x["value"]))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["before"])
        end = start + F.length(x["value"])
        around = F.lower(F.concat(F.right(x["before"], F.lit(CONTEXT_CHARS)), F.lit(" "),
                                  F.left(x["after"], F.lit(CONTEXT_CHARS))))
        bonus = F.when(around.rlike(rf"(?U)\b(?:{kind.context})\b"), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        F.least(F.lit(1.0), F.lit(kind.score) + bonus).alias("score"))
        keep = kind.valid(x["value"]) & (span["score"] >= MIN_SCORE)
        return F.struct(end.alias("at"), F.when(keep, F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    starts = F.aggregate(F.transform(blocks, length), F.array(F.lit(0)),
                         lambda done, n: F.array_append(done, F.element_at(done, -1) + n))
    spans = F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda block, at: F.aggregate(
        block, F.struct(at.alias("at"), none.alias("spans")), step)["spans"])
    return F.when(blocks.isNotNull(), F.flatten(spans)).otherwise(none)


def find_personal_data(df: DataFrame, key: str = "doc_id", text: str = "text",
                       kinds: Sequence[Kind] = KINDS) -> DataFrame:
    """Personal data of every text, as ``spans``: an array of (kind, start, end, score).

    Spans come in the order of ``kinds``, then of their start; positions are in
    code points and ``end`` is exclusive.  Spans of different kinds may overlap.
    A null text is read as empty.  Rows stay one to one, repeated keys too;
    columns other than the key and the text are not read.
    """
    matches = df.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text")).select("*", *[
        F.when(F.col("_text").rlike(k.hint), F.regexp_extract_all("_text", F.lit(k.pattern), F.lit(0)))
        .otherwise(F.array().cast("array<string>")).alias(f"_{k.name}") for k in kinds])
    near = matches.select(key, *[_parts(F.col("_text"), k, F.col(f"_{k.name}")).alias(f"_{k.name}") for k in kinds])
    blocks = near.select(key, *[_in_blocks(F.col(f"_{k.name}")).alias(f"_{k.name}") for k in kinds])
    return blocks.select(key, F.concat(*[_located(k, F.col(f"_{k.name}")) for k in kinds]).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the spans of fixed
    format, the list of all spans, and their scores."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind.name)).cast("long")
    base = F.filter(spans, lambda s: s["kind"].isin([k.name for k in BASE_KINDS]))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k.name}") for k in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"),
        F.transform(spans, lambda s: s["score"]).alias("scores"))
