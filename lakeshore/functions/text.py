"""String helpers built from Spark's own expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes by default: ASCII white space, the
# separators U+001C to U+001F, and the Unicode space and line separators.
_STRIP_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# \A and \z anchor at the very start and end, unlike ^ and $ near a final newline.
STRIP_PATTERN = rf"\A{_STRIP_CLASS}+|{_STRIP_CLASS}+\z"


def strip_ws(col: Column | str) -> Column:
    """Remove white space at both ends, including \\r, \\n and Unicode spaces (Python's strip)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, STRIP_PATTERN, "")


def first_word(col: Column) -> Column:
    """Text before the first single space; the whole text when there is none."""
    return F.substring_index(col, " ", 1)


def last_word(col: Column) -> Column:
    """Text after the last single space; the whole text when there is none."""
    return F.substring_index(col, " ", -1)


def utf8_text(col: Column | str) -> Column:
    """Bytes as text, with invalid UTF-8 sequences replaced rather than raising."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


_ACRONYM = re.compile(r"([A-Z]+)([A-Z][a-z])")
_WORD = re.compile(r"([a-z0-9])([A-Z])")


def snake_case(name: str) -> str:
    """CamelCase to snake_case, keeping acronyms whole: DPUSeconds -> dpu_seconds."""
    s = _ACRONYM.sub(r"\1_\2", name)
    s = _WORD.sub(r"\1_\2", s)
    return re.sub(r"[\s\-]+", "_", s).lower()
