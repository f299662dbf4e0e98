"""Licences in texts: short phrases that name one, and passages that word one.

A template is a licence's wording with regions that may be missing and regions that
may hold anything, such as the name of the copyright holder.  It is compiled into
an automaton over words, which accepts a passage if everything outside those
regions is there, word by word.  Templates are in ``license_templates.txt``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
MARKUP = re.compile(rb"\[\[|\]\]|\{\{(\d+)\}\}|([0-9a-z\x80-\xff]+)")

# Everything but letters, digits and characters beyond ASCII parts words.
_WORDS = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256))
_GAPS = re.compile(rb"  +")
_WORD = re.compile(rb"[^ ]+")

FOUND = "doc_id long, n_words long, phrases array<struct<label: string, first: long>>, passages array<struct<label: string, first: long, last: long>>"
_PHRASES = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))
_PASSAGES = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))


def spaced_words(text: bytes) -> bytes:
    """The words of a UTF-8 text, A to Z in lower case, with one space around each."""
    return _GAPS.sub(b" ", b" " + text.lower().translate(_WORDS) + b" ")


def places(words: bytes, phrase: bytes) -> Iterator[tuple[int, int]]:
    """``(number of the first word, offset)`` wherever ``phrase`` stands in spaced words."""
    number, counted, at = 0, 0, words.find(phrase)
    while at >= 0:
        number, counted = number + words.count(b" ", counted, at), at
        yield number, at
        at = words.find(phrase, at + 1)


class Template:
    """An automaton whose states are the places of a template, from its first word to behind its last."""

    def __init__(self, label: str, markup: str):
        self.label, self._wanted = label, []  # the word that each place wants; None for any
        skips: dict[int, set[int]] = {}       # places that can be gone on from without a word
        open_regions = []
        for token in MARKUP.finditer(markup.encode().lower()):
            at = len(self._wanted)
            if token[2]:
                self._wanted.append(token[2])
            elif token[1]:
                self._wanted += [None] * int(token[1])
                for k in range(at, len(self._wanted)):
                    skips.setdefault(k, set()).add(len(self._wanted))
            elif token[0] == b"[[":
                open_regions.append(at)
            else:
                skips.setdefault(open_regions.pop(), set()).add(at)
        self._reach = [{at} for at in range(len(self._wanted) + 1)]
        for at in reversed(range(len(self._wanted))):
            self._reach[at] |= {further for skip in skips.get(at, ()) if skip > at for further in self._reach[skip]}
        fixed = min([at for at in skips], default=len(self._wanted))
        if not fixed or open_regions:
            raise ValueError(f"the template of {label} must start with a fixed word and close its regions")
        self._opening = b" " + b" ".join(self._wanted[:fixed]) + b" "

    def passages(self, words: bytes) -> Iterator[tuple[int, int]]:
        """Numbers of the first and last word of each passage of spaced words that the template accepts, as long as possible."""
        for number, at in places(words, self._opening):
            last = self._accepted(words, at)
            if last:
                yield number, number + last - 1

    def _accepted(self, words: bytes, at: int) -> int:
        """How many words from an offset the template accepts."""
        end, accepted, reached = len(self._wanted), 0, self._reach[0]
        for count, word in enumerate(_WORD.finditer(words, at), 1):
            steps = [place + 1 for place in reached if place < end and self._wanted[place] in (None, word[0])]
            if not steps:
                break
            reached = set().union(*(self._reach[place] for place in steps))
            if end in reached:
                accepted = count
        return accepted


def templates(content: str | None = None) -> list[Template]:
    """The templates of a file's content, by default those that come with this module."""
    content = content or Path(__file__).with_name("license_templates.txt").read_text(encoding="utf-8")
    return [Template(*part.split("\n", 1)) for part in re.split(r"^= ", content, flags=re.MULTILINE)[1:]]


def find_licenses(docs: DataFrame, known: list[Template] | None = None, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``(doc_id, n_words, phrases, passages)`` for each row of ``docs (doc_id, text, ...)``.

    ``phrases`` lists where a phrase's words stand one after another, ``passages``
    where a template's wording stands; places count words from 0.  A passage inside
    a longer one is left out, as the longer licence repeats its wording.  A null text
    counts as empty and has neither.  Other columns are ignored.
    """
    known = templates() if known is None else known
    named = [(label, spaced_words(phrase.encode())) for label, phrase in phrases.items()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, mentions, wordings = [], [], []
            for text in batch.column(1):
                words = spaced_words(text.as_buffer().to_pybytes() if text.is_valid else b"")
                counts.append(words.count(b" ") - 1)
                mentions.append([{"label": label, "first": first} for label, phrase in named for first, _ in places(words, phrase)])
                own = sorted(((first, -last, t.label) for t in known for first, last in t.passages(words)))
                outer, end = [], -1
                for first, last, label in own:
                    if -last > end:
                        outer.append({"label": label, "first": first, "last": -last})
                        end = -last
                wordings.append(outer)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(mentions, _PHRASES), pa.array(wordings, _PASSAGES)],
                                             ["doc_id", "n_words", "phrases", "passages"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(find, FOUND)
