"""Text as people compare it: without case and accents."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def _accented() -> tuple[str, str]:
    """All characters of Unicode that decompose into one letter and combining marks, and those letters."""
    found = {}
    for code in range(0xA0, sys.maxunicode + 1):
        letter = chr(code)
        parts = unicodedata.normalize("NFD", letter)
        base = "".join(c for c in parts if not unicodedata.category(c).startswith("M"))
        if base != letter and len(base) == 1:
            found[letter] = base
    return "".join(found), "".join(found.values())


def without_accents(text: Column) -> Column:
    """``text`` in lower case with accents and other combining marks dropped, in every script.

    Syllables of Hangul, which decompose into several letters, stay whole.
    """
    return F.regexp_replace(F.translate(F.lower(text), *_accented()), r"\p{M}+", "")
