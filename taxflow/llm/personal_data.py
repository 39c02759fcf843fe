"""Find personal data by anchors: one automaton pass, then small parsers at the places it reports.

An Aho-Corasick automaton finds characters and words that every piece of personal data has: at-signs,
plus signs, digits, URL schemes and cues such as "password" or "iban". At each anchor a deterministic
parser expands to the boundaries of an e-mail address, IP address, card or phone number, login or
account value, and checks it. Text without anchors costs only the automaton pass.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.llm.common import read_table, slices

#: Kinds in the order in which spans with the same start are listed. Logins (user and password in a
#: URL) and accounts (bank accounts and values named by a cue) go beyond the four basic kinds.
BASIC_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASIC_KINDS, "login", "account")

SCHEMES = ("http://", "https://", "ftp://", "ssh://")
CUES = ("password", "passwd", "pwd", "token", "secret", "api_key", "api key", "apikey", "account", "iban", "akia")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s:@/?#]+:[^\s@/?#]+(?=@)")
_NAMED_VALUE = re.compile(r"(?: (?:number|no\.?|key))?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9+/_-]{8,})(?![A-Za-z0-9+/_-])", re.IGNORECASE)
_BANK_ACCOUNT = re.compile(r"\s{0,3}[:=]?\s{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCESS_KEY = re.compile(r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")

Span = tuple[int, int]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _bank_checksum(account: str) -> bool:
    """The international check digits: letters count from 10, the first four characters go last."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


# A parser takes the text, the anchor's start and end, and where its kind is free again. It returns
# the span, or None, and the new place from which its kind is free.
Parser = Callable[[str, int, int, int], tuple[Span | None, int]]


def _email(text: str, at: int, _: int, free: int) -> tuple[Span | None, int]:
    start = at
    while start > free and text[start - 1] in _LOCAL_PART:
        start -= 1
    domain = _DOMAIN.match(text, at + 1)
    return ((start, domain.end()), domain.end()) if domain and start < at else (None, free)


def _ip(text: str, at: int, _: int, free: int) -> tuple[Span | None, int]:
    found = _IP.match(text, at)
    if not found:  # No later digit of the same run can do better.
        return None, _DIGITS.match(text, at).end()
    small = all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.groups())
    return (found.span() if small else None), found.end()


def _card(text: str, at: int, _: int, free: int) -> tuple[Span | None, int]:
    found = _CARD.match(text, at)
    if not found:
        return None, free
    digits = found[0].replace(" ", "").replace("-", "")
    return (found.span() if 14 <= len(digits) <= 19 and _luhn(digits) else None), found.end()


def _phone(text: str, at: int, _: int, free: int) -> tuple[Span | None, int]:
    found = _PHONE.match(text, at)
    if not found:
        return None, free
    return (found.span() if 10 <= sum(c in "0123456789" for c in found[0]) <= 15 else None), found.end()


def _login(text: str, _: int, end: int, free: int) -> tuple[Span | None, int]:
    found = _LOGIN.match(text, end)
    return (found.span(), found.end()) if found else (None, free)


def _account(text: str, at: int, end: int, free: int) -> tuple[Span | None, int]:
    key = _ACCESS_KEY.match(text, at)
    if key:
        return key.span(), key.end()
    bank = _BANK_ACCOUNT.match(text, end)
    if bank and len(bank[1].replace(" ", "")) <= 34 and _bank_checksum(bank[1]):
        return bank.span(1), bank.end()
    value = _NAMED_VALUE.match(text, end)
    if value and any(c in "0123456789" for c in value[1]):
        return value.span(1), value.end()
    return None, free


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    """Anchors with their length and the parsers to try there."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", (1, (("email", _email),)))
    automaton.add_word("+", (1, (("phone", _phone),)))
    for digit in "0123456789":
        automaton.add_word(digit, (1, (("ip", _ip), ("card", _card))))
    for words, parser in ((SCHEMES, ("login", _login)), (CUES, ("account", _account))):
        for word in words:
            for written in {word, word.upper(), word.capitalize()}:
                automaton.add_word(written, (len(written), (parser,)))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by start and then kind; spans of one kind never overlap."""
    spans, free = [], dict.fromkeys(KINDS, 0)
    for last, (length, parsers) in _anchors().iter(text):
        start = last - length + 1
        for kind, parse in parsers:
            if start >= free[kind]:
                span, free[kind] = parse(text, start, last + 1, free[kind])
                if span:
                    spans.append((kind, *span))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(text: Column) -> Column:
    """Struct with the number of spans per basic kind, a digest of those spans, and all spans as text.

    A span is written kind:start:end in code points, end exclusive. A null text counts as empty.
    """
    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for group in slices(texts):
                for spans in map(personal_spans, group):
                    basic = [s for s in spans if s[0] in BASIC_KINDS]
                    kinds = [s[0] for s in basic]
                    rows.append((*map(kinds.count, BASIC_KINDS), hashlib.sha256(_listed(basic).encode()).hexdigest(),
                                 _listed(spans)))
            yield pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in BASIC_KINDS), "base_sha256", "spans"])

    return find(text)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Personal data per document; every row of `docs` gives one row, and only doc_id and text are read."""
    return docs.select("doc_id", find_personal_data(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data_report(read_table(spark, folder, "documents"))
