"""Licence wording in texts, matched against templates with optional and replaceable regions.

A template is the wording of a licence or of the usual notice of it.  Words in
``[square brackets]`` may be absent, ``{n}`` stands for up to n words of any
kind, such as names and dates, and ``a|b`` for one word of several; all other
words are mandatory, in that order.
Each template is compiled to a small automaton over words.  A text is accepted
from a place on when the automaton reaches its end there, so the mandatory
wording matches exactly, whatever the case, punctuation and line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.common import map_batches, utf8_of
from cohortlens.llm.license_texts import LICENSE_TEXTS

#: Short names that state a licence by themselves: phrase and label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Conditions of the Creative Commons licences, by short name: their wording in full.
CREATIVE_COMMONS = {
    "by": "attribution",
    "by nc": "attribution [non] noncommercial|commercial",
    "by sa": "attribution [share] sharealike|alike",
    "by nd": "attribution [no] noderivatives|noderivs|derivatives|derivs|derivative [works]",
    "by nc sa": "attribution [non] noncommercial|commercial [share] sharealike|alike",
    "by nc nd": "attribution [non] noncommercial|commercial "
                "[no] noderivatives|noderivs|derivatives|derivs|derivative [works]",
}


def _creative_commons() -> Iterator[tuple[str, str]]:
    """A version or the word "license" must follow the conditions at once, so that none is passed over."""
    for short, full in CREATIVE_COMMONS.items():
        for name in (f"cc {short}", f"creative commons {full} [cc {short}]"):
            notice = f"licensed under [a] [the] {name} [international] [public]"
            yield f"cc-{short.replace(' ', '-')}", f"{notice} [version] [v] 1|2|3|4 0|5 [{{3}} license]"
            yield f"cc-{short.replace(' ', '-')}", f"{notice} license [version] [v] [1|2|3|4 0|5]"


#: Label and wording of whole licence texts, and of the short notices that name a licence.
TEMPLATES = [
    *((label, phrase) for phrase, label in PHRASES.items()),
    *LICENSE_TEXTS,
    ("apache", "licensed under the apache [software] license version 2 0"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license [v] [version] 2 0"),
    ("mpl", "mozilla public license [version] 2 0"),
    ("lgpl", "gnu lesser general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
            "gnu general public license as published by the free software foundation"),
    ("agpl", "gnu affero general public license"),
    *_creative_commons(),
    ("cc0", "cc0 1 0 universal"),
    ("proprietary", "[copyright {8}] all rights reserved"),
]

#: Maps bytes to lower case and everything but letters, digits and non-ASCII characters to a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Template:
    """An automaton over words, compiled from a template's markup.

    Its states are places in ``items``: a mandatory word, as the set of words
    that may stand there, or a number of words of any kind that may still come.  ``skips`` says where an optional region
    that begins at a place ends.
    """

    def __init__(self, label: str, wording: str):
        self.label = label
        self.items: list[frozenset[bytes] | int] = []
        self.skips: dict[int, int] = {}
        for region, part in re.findall(r"\[([^\]]*)\]|([^\s\[\]]+)", wording):
            start = len(self.items)
            for gap, word in re.findall(r"\{(\d+)\}|([^\s{}]+)", region or part):
                self.items.append(int(gap) if gap else frozenset(words_of(word.encode())))
            if region:
                self.skips[start] = len(self.items)
        self.starts = {word for place, _ in self._reach(0) if place < len(self.items) for word in self.items[place]}

    def _reach(self, place: int) -> Iterator[tuple[int, int]]:
        """States that hold at ``place`` before any word is read: (place, words of a gap used)."""
        yield place, 0
        if place in self.skips:
            yield from self._reach(self.skips[place])
        if place < len(self.items) and isinstance(self.items[place], int):
            yield from self._reach(place + 1)

    def end(self, words: list[bytes], at: int) -> int | None:
        """End of the longest accepted wording that begins at word ``at``, if any."""
        states, accepted = set(self._reach(0)), None
        while states:
            if any(place == len(self.items) for place, _ in states):
                accepted = at
            if at == len(words):
                break
            after = set()
            for place, used in states:
                item = self.items[place] if place < len(self.items) else None
                if isinstance(item, int):
                    if used < item:
                        after.add((place, used + 1))
                        after.update(self._reach(place + 1))
                elif item and words[at] in item:
                    after.update(self._reach(place + 1))
            states, at = after, at + 1
        return accepted


@lru_cache(maxsize=1)
def _by_first_word() -> dict[bytes, list[tuple[int, Template]]]:
    starts: dict[bytes, list[tuple[int, Template]]] = {}
    for number, (label, wording) in enumerate(TEMPLATES):
        template = Template(label, wording)
        for word in template.starts:
            starts.setdefault(word, []).append((number, template))
    return starts


def license_matches(words: list[bytes]) -> list[tuple[str, int, int, bool]]:
    """(label, first word, end, whether it is a phrase of ``PHRASES``) of all accepted wording."""
    starts = _by_first_word()
    found = []
    for at in [i for i, word in enumerate(words) if word in starts]:
        for number, template in starts[words[at]]:
            end = template.end(words, at)
            if end is not None:
                found.append((template.label, at, end, number < len(PHRASES)))
    return found


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, ``matches`` and ``score``.

    ``matches`` is an array of (label, start, end, phrase) with places counted
    in words, from 0, the end exclusive; ``score`` is the share of the text's
    words that belong to licence wording.  NULL and empty texts have no words,
    no matches and score 0; repeated rows and rows without an id each give a
    row; other columns of ``docs`` are not read.
    """
    source = docs.select(docs[id_col].alias("doc_id"), utf8_of(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    match = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("phrase", pa.bool_())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, matches, scores = [], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                found = license_matches(words)
                covered = {i for _, start, end, _ in found for i in range(start, end)}
                counts.append(len(words))
                matches.append([dict(zip(match.names, m, strict=True)) for m in found])
                scores.append(len(covered) / max(1, len(words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(matches, pa.list_(match)),
                 pa.array(scores, pa.float64())],
                names=["doc_id", "n_words", "matches", "score"],
            )

    found = "array<struct<label: string, start: bigint, end: bigint, phrase: boolean>>"
    return map_batches(source, scan, f"doc_id {id_type}, n_words bigint, matches {found}, score double")
