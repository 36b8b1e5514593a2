"""Personal data in text, found by anchor expansion.

An Aho-Corasick automaton finds the anchors in one pass over a text: at-signs,
plus signs, digits, URL schemes and identifier cues such as ``IBAN``.  At each
anchor a small deterministic parser expands left and right to the boundaries of
the address, number or account and validates it.

Kinds, in the order in which spans at the same place are listed:

- ``email``: local part, at-sign, domain with at least one dot
- ``ip``: four dotted numbers of at most 255
- ``card``: 14 to 19 digits, single spaces or hyphens between, valid Luhn sum
- ``phone``: plus sign and 10 to 15 digits with usual separators
- ``iban``: an account number after the cue ``IBAN``, valid checksum
- ``ssn``: a 3-2-4 digit number after the cue ``SSN``
- ``login``: a URL that carries a user name before its host

Matches of one kind are leftmost and do not overlap; one that fails its
validation is dropped together with the text it covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.common import map_batches, text_of

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "login")

#: Anchor texts and the parser each one starts.
ANCHORS = {
    "@": "email",
    "+": "phone",
    "://": "login",
    **dict.fromkeys(("IBAN", "iban", "Iban"), "iban"),
    **dict.fromkeys(("SSN", "ssn", "Ssn"), "ssn"),
    **dict.fromkeys("0123456789", "number"),
}

# Runs of characters that the parsers step over; each is anchored where it is used.
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED_DIGITS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
PHONE_BODY = re.compile(r"[0-9][ ().0-9-]+")
ACCOUNT = re.compile(r"[\s:#]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
SOCIAL = re.compile(r"[\s:#]{0,4}([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])")
USER_AND_HOST = re.compile(r"[^\s/@:?#]+(?::[^\s/@?#]*)?@[A-Za-z0-9.-]+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for text, parser in ANCHORS.items():
        automaton.add_word(text, (parser, len(text)))
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _iban(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _octet(part: str) -> bool:
    significant = part.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, in code points, by start then kind."""
    found = []
    done = dict.fromkeys((*KINDS, "scheme"), 0)
    for last, (parser, length) in _automaton().iter(text):
        at = last - length + 1
        if parser == "number":
            if at >= done["ip"]:
                chain = DOTTED_DIGITS.match(text, at)
                done["ip"] = chain.end()
                if text.count(".", at, chain.end()) >= 3:
                    parts, start = chain.group().split("."), at
                    for i in range(0, len(parts) - 3, 4):
                        end = start + sum(map(len, parts[i : i + 4])) + 3
                        if all(map(_octet, parts[i : i + 4])):
                            found.append(("ip", start, end))
                        start = end + 1
            if at >= done["card"]:
                chain = SPACED_DIGITS.match(text, at)
                done["card"] = chain.end()
                if chain.end() - at >= 14:
                    digits = chain.group().replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and _luhn(digits):
                        found.append(("card", at, chain.end()))
        elif parser == "email":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_CHARS:
                start -= 1
            domain = DOMAIN.match(text, at + 1) if start < at else None
            if domain:
                done["email"] = domain.end()
                found.append(("email", start, domain.end()))
        elif parser == "phone":
            body = PHONE_BODY.match(text, at + 1)
            if body:
                number = body.group().rstrip(" ().-")
                if len(number) >= 3 and 10 <= sum(map(str.isdigit, number)) <= 15:
                    found.append(("phone", at, at + 1 + len(number)))
        elif parser == "login":
            place = USER_AND_HOST.match(text, last + 1)
            start = at
            while start > done["scheme"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if place and start < at:
                found.append(("login", start, place.end()))
            done["scheme"] = last + 1
        else:
            account = (ACCOUNT if parser == "iban" else SOCIAL).match(text, last + 1)
            if account and at >= done[parser]:
                done[parser] = account.end()
                if parser == "ssn" or _iban(account.group(1)):
                    found.append((parser, *account.span(1)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end, value).

    Positions count code points, the end is exclusive.  NULL and empty texts
    have no spans; repeated rows and rows without an id each give a row; other
    columns of ``docs`` are not read.
    """
    source = docs.select(docs[id_col].alias("doc_id"), text_of(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b, "value": text[a:b]} for k, a, b in personal_spans(text)]
                for text in map(pa.StringScalar.as_py, batch.column("text"))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"]
            )

    kind = "struct<kind: string, start: bigint, end: bigint, value: string>"
    return map_batches(source, scan, f"doc_id {id_type}, spans array<{kind}>")
