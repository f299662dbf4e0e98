"""Personal data in texts: spans proposed by patterns, confirmed by checksums, scored by context.

Patterns are written so that Java's matcher reads a text in linear time: runs are
matched possessively, and a match may only begin where a run begins or where the
last match ended, which leaves the leftmost non-overlapping matches unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodflow.llm.columns import let

# Characters of an account number, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, countries in IBAN_LENGTHS.items())
_OCTET = "0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a text of digits has a right Luhn check digit."""
    def checksum(text: Column) -> Column:
        size = F.length(text)
        value = lambda k: F.substr(text, size - k, F.lit(1)).cast("int")  # k-th digit from the right
        doubled = lambda k: F.when(k % 2 == 1, value(k) * 2 - F.when(value(k) > 4, 9).otherwise(0)).otherwise(value(k))
        return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda total, k: total + doubled(k)) % 10 == 0
    return let(digits, checksum)


def iban_valid(match: Column) -> Column:
    """Whether an account number has the remainder 1 modulo 97 (letters count 10 to 35)."""
    def checksum(text: Column) -> Column:
        moved = F.split(F.concat(F.substr(text, F.lit(5)), F.substr(text, F.lit(1), F.lit(4))), "")
        value = lambda c: F.ascii(c) - F.when(c >= "A", 55).otherwise(48)
        step = lambda rest, c: F.when(c == "", rest).when(c >= "A", (rest * 100 + value(c)) % 97).otherwise((rest * 10 + value(c)) % 97)
        return F.aggregate(moved, F.lit(0), step) == 1
    return let(F.replace(match, F.lit(" "), F.lit("")), checksum)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes a span, what confirms it, which words nearby support it."""

    name: str
    hint: str            # a cheap pattern that every text with a match has
    pattern: str
    confirm: object      # match -> boolean column
    score: float         # of a confirmed match
    context: str         # words nearby that raise the score by 0.3
    needed: float = 0.0  # least score of a span that is kept


def _between(low: int, high: int):
    return lambda match: F.length(_digits(match)).between(low, high)


KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda match: F.lit(True), 0.7, "mail|contact|kontakt|correo|write to"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda match: match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), 0.5, "ip|host|server|address|login"),
    Kind("card", r"[0-9][ -]?[0-9]", r"(?:\G|(?<![0-9]))[0-9](?:[ -]?+[0-9])++",
         lambda match: _between(14, 19)(match) & luhn_valid(_digits(match)), 0.7, "card|visa|credit|karte|carte|tarjeta|paid"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _between(10, 15), 0.6, "phone|call|tel|mobile|fax|anruf"),
    Kind("iban", r"[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])",
         iban_valid, 0.8, "iban|account|konto|compte|cuenta|bank"),
    # A plain group of digits is an identity number only where the words around it say so.
    Kind("id_number", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda match: ~match.rlike("^(000|666|9)|-00-|-0000$"), 0.3, "ssn|social security|identity|tax id", 0.5),
)
BASE = 4  # the first kinds are kept on pattern and checksum alone
NEARBY = 40


def pii_spans(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """An array of ``(start, rank, end, kind, score)``, sorted by start and then by the order of ``kinds``.

    Offsets are code points, the end exclusive.  Kinds are searched independently,
    so spans of different kinds may overlap.  A null text has no spans.
    """
    found = F.flatten(F.array(*[_spans(text, rank, kind) for rank, kind in enumerate(kinds)]))
    return F.sort_array(F.coalesce(found, F.array().cast(_SPANS)))


_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    def located(parts: Column) -> Column:
        """Lengths of gaps and matches give the offsets."""
        gaps, matches = parts["gaps"], parts["matches"]
        steps = F.transform(matches, lambda m, k: F.length(gaps[k]) + F.when(k > 0, F.length(matches[k - 1])).otherwise(0))
        starts = F.aggregate(steps, F.array().cast("array<int>"),
                             lambda all_, step: F.concat(all_, F.array(F.coalesce(F.try_element_at(all_, F.lit(-1)), F.lit(0)) + step)))
        return let(starts, lambda at: F.filter(
            F.transform(matches, lambda m, k: F.when(kind.confirm(m), _scored(at[k], at[k] + F.length(m)))),
            lambda span: span.isNotNull() & (span["score"] >= kind.needed)))

    def _scored(start: Column, end: Column) -> Column:
        first = F.greatest(start - NEARBY, F.lit(0))
        near = F.lower(F.concat(F.substr(text, first + 1, start - first), F.lit(" "), F.substr(text, end + 1, F.lit(NEARBY))))
        score = F.lit(kind.score) + F.when(near.rlike(rf"\b(?:{kind.context})"), 0.3).otherwise(0.0)
        return F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"), end.cast("int").alias("end"),
                        F.lit(kind.name).alias("kind"), F.least(score, F.lit(1.0)).alias("score"))

    parts = F.struct(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("matches"), F.split(text, kind.pattern, -1).alias("gaps"))
    return F.when(text.rlike(kind.hint), let(parts, located)).otherwise(F.array().cast(_SPANS))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans share the first one's."""
    def step(done: Column, s: Column) -> Column:
        before = F.concat(done["out"], F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], before).otherwise(done["out"]).alias("out"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
