"""Words, shared by the text operators: maximal runs of characters other than ASCII blanks and line breaks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank, tab, line feed, vertical tab, form feed, carriage return.
GAP = r"[ \t-\r]+"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def byte_words(text: str | None) -> list[bytes]:
    """The same words as UTF-8 bytes with A-Z lower-cased (``bytes`` methods touch ASCII only)."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def part_of(doc_id: Column, parts: int = 5) -> Column:
    """One of ``parts`` fixed random parts, from 0, that a document belongs to; 0 without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts, F.lit(0))


LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, as UTF-8 with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
