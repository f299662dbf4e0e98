"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

Lines are paragraphs, and blank lines part sections.  The leaves are runs of
five words of a paragraph, so that an edit of a long paragraph is located too.
The hash of a paragraph covers its leaves, that of a section its paragraphs, and
the root (SHA-256) the section hashes and the exact text's length and checksum.
Equal roots mean equal texts; where roots differ, the branches that differ hold
the edit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodflow.llm.columns import let

LEAF = r"[^\x20\x09-\x0D]++(?:[\x20\x09-\x0D]++[^\x20\x09-\x0D]++){0,4}"
SECTION_BREAK = r"\n[\x20\x09\x0B-\x0D]*+\n\s*+"


def merkle_tree(text: Column) -> Column:
    """``(root, sections)``: the root hash, and per section ``(hash, paragraphs)``, where each paragraph
    has its hash and leaf hashes.  A null text counts as empty; an empty text has no leaves."""
    text = F.coalesce(text, F.lit(""))
    leaves = lambda paragraph: F.transform(F.regexp_extract_all(paragraph, F.lit(LEAF), F.lit(0)), lambda run: F.xxhash64(run))
    paragraph = lambda p: let(leaves(p), lambda hashes: F.struct(F.xxhash64(hashes).alias("hash"), hashes.alias("leaves")))
    section = lambda s: let(F.transform(F.split(s, "\n"), paragraph), lambda inner: F.struct(
        F.xxhash64(inner["hash"]).alias("hash"), inner.alias("paragraphs")))
    root = lambda inner: F.struct(
        F.sha2(F.concat_ws(",", F.sha2(text, 256), inner["hash"].cast("array<string>")), 256).alias("root"), inner.alias("sections"))
    return let(F.transform(F.split(text, SECTION_BREAK), section), root)


def leaf_set(tree: Column) -> Column:
    """The distinct leaf hashes of a tree."""
    return F.array_distinct(F.flatten(F.flatten(tree["sections"]["paragraphs"])["leaves"]))


def fingerprint(tree: Column) -> Column:
    """The tree as text: the root, then a hash per section and paragraph (``root/section:paragraph,paragraph/...``)."""
    section = lambda s: F.concat_ws(":", F.hex(s["hash"]), F.array_join(F.transform(s["paragraphs"], lambda p: F.hex(p["hash"])), ","))
    return F.lower(F.concat_ws("/", tree["root"], F.array_join(F.transform(tree["sections"], section), "/")))


def likeness(a: Column, b: Column) -> Column:
    """The share of leaves that two leaf sets have in common, from 0 to 1 (Dice); 1 if neither has any."""
    size = F.size(a) + F.size(b)
    return F.when(size == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / size)


def changed_paragraphs(old: Column, new: Column) -> Column:
    """``(section, paragraph)`` numbers, from 0, of the paragraphs of ``new`` that ``old`` does not hold.

    Sections whose hash ``old`` holds are skipped whole.
    """
    def inside(known: Column) -> Column:
        changed = lambda s, i: F.when(~F.array_contains(known["sections"], s["hash"]), F.filter(
            F.transform(s["paragraphs"], lambda p, j: F.when(
                ~F.array_contains(known["paragraphs"], p["hash"]), F.struct(i.alias("section"), j.alias("paragraph")))),
            lambda place: place.isNotNull()))
        return F.flatten(F.filter(F.transform(new["sections"], changed), lambda places: places.isNotNull()))
    return let(F.struct(old["sections"]["hash"].alias("sections"), F.flatten(old["sections"]["paragraphs"])["hash"].alias("paragraphs")), inside)
