"""Spans of personal data in text.

Patterns propose spans, validators (digit counts, number ranges, the Luhn and
mod-97 checksums) confirm them, and words nearby raise the score of kinds whose
form alone proves little.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds whose form and validator suffice, in output order.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that also need a checksum or a telling word nearby.
CONTEXT_KINDS = ("iban", "local_phone", "national_id")
KINDS = BASE_KINDS + CONTEXT_KINDS
#: A span is reported from this score on.
MIN_SCORE = 0.5
#: What a weak form alone scores, and what a telling word nearby adds.
FORM_SCORE, WORD_SCORE = 0.3, 0.4
#: Characters on either side of a span that are searched for telling words.
CONTEXT_CHARS = 40

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
_LOCAL_PHONE = re.compile(r"(?<![0-9+().-])\(?[0-9]{2,5}\)?[ .-][0-9]{2,4}[ .-]?[0-9]{2,5}(?:[ .-][0-9]{2,4})?(?![0-9-])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_PHONE_WORDS = re.compile(r"\b(?:phone|tel|telephone|call|mobile|fax|telefon|téléphone|teléfono|handy)\b", re.I)
_ID_WORDS = re.compile(r"\b(?:ssn|social security|national id|tax id|passport)\b", re.I)

#: Countries by the number of characters in their bank account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_form(size: int) -> re.Pattern:
    """What follows the first four characters: groups of four, with or without spaces, and the rest."""
    groups, rest = divmod(size - 4, 4)
    return re.compile(rf"(?: ?[A-Z0-9]{{4}}){{{groups}}}" + rf" ?[A-Z0-9]{{{rest}}}" * (rest > 0) + "(?![A-Za-z0-9])")


_IBAN_REST = {country: _iban_form(size) for size, countries in IBAN_COUNTRIES.items() for country in countries.split()}

#: What stands between the numbers of a list, and between a word and the number that it introduces.
_LISTED = re.compile(r"[\s,;/&|]*(?:\b(?:and|or|und|oder|et|ou|y|o)\b)?\s*")
_INTRODUCED = re.compile(r"[\s:=#.(]*")


class Span(NamedTuple):
    kind: str
    start: int
    end: int

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(char for char in text if "0" <= char <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Walks from each @ outwards, so that long runs without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for match in _IBAN_START.finditer(text):
        form = _IBAN_REST.get(match[1])
        rest = form.match(text, match.end()) if form and match.start() >= end else None
        if rest and passes_mod97(text[match.start() : rest.end()].replace(" ", "")):
            end = rest.end()
            yield match.start(), end


def _told(words: re.Pattern, form: re.Pattern, text: str) -> Iterator[tuple[int, int, bool]]:
    """All matches of a form, and whether a telling word is near or introduces the list that they stand in."""
    spans = [match.span() for match in form.finditer(text)]
    found = [word.span() for word in words.finditer(text)] if spans else []
    starts, ends = [start for start, _ in found], [end for _, end in found]
    told, last = False, 0
    for place, (start, end) in enumerate(spans):
        told = told and _LISTED.fullmatch(text, last, start) is not None
        before, after = bisect_right(ends, start) - 1, bisect_left(starts, end)
        told |= before >= 0 and start - ends[before] <= CONTEXT_CHARS
        near = told
        if not near and after < len(found) and starts[after] - end <= CONTEXT_CHARS:
            # A word right before the next number speaks of that one.
            following = spans[place + 1][0] if place + 1 < len(spans) else -1
            near = following < ends[after] or _INTRODUCED.fullmatch(text, ends[after], following) is None
        yield start, end, near
        last = end


def _scored(text: str) -> Iterator[tuple[Span, float]]:
    for start, end in _emails(text):
        yield Span("email", start, end), 1.0
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            yield Span("ip", *match.span()), 1.0
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span()), 1.0
    for match in _PHONE.finditer(text):
        if 8 <= len(_digits(match[0])) <= 15:
            yield Span("phone", *match.span()), 1.0
    for start, end in _ibans(text):
        yield Span("iban", start, end), 0.9
    national = {(start, end): None for start, end, near in _told(_ID_WORDS, _NATIONAL_ID, text) if near}
    for start, end, near in _told(_PHONE_WORDS, _LOCAL_PHONE, text):
        if (start, end) not in national:
            yield Span("local_phone", start, end), FORM_SCORE + WORD_SCORE * (near and 7 <= len(_digits(text[start:end])) <= 12)
    for start, end in national:
        yield Span("national_id", start, end), FORM_SCORE + WORD_SCORE


def find_spans(text: str | None) -> list[Span]:
    """The confirmed spans by kind and start; ends are exclusive and count characters.

    Spans of one kind do not overlap. A span of a context kind goes when it
    overlaps one of a base kind.
    """
    spans = [span for span, score in _scored(text or "") if score >= MIN_SCORE]
    base = [s for s in spans if s.kind in BASE_KINDS]
    by_start = sorted((s.start, s.end) for s in base)
    starts = [start for start, _ in by_start]
    # How far the base spans reach that start before a place.
    reach = [0, *accumulate((end for _, end in by_start), max)]
    return base + [s for s in spans if s.kind not in BASE_KINDS and reach[bisect_left(starts, s.end)] <= s.start]


_SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))


@F.pandas_udf(_SPANS)
def _spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[span._asdict() for span in find_spans(text)] for text in texts])


def personal_data(text: str | Column) -> Column:
    """An array of ``kind``, ``start`` and ``end`` for each span found; empty for null and clean texts."""
    return _spans(text)
