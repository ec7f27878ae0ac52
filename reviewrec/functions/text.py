"""Text normalisation as JVM expressions.

Cleaning keeps ASCII letters and white space, lower-cases, and trims white
space from both ends while keeping inner runs as they are. White space is
the Unicode set below. Java's ``\\s`` and Spark's plain ``trim`` cover only
part of it, hence the explicit characters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters, first and last of each run.
_WHITESPACE_RUNS = (
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
    (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
)
WHITESPACE = "".join(chr(c) for first, last in _WHITESPACE_RUNS for c in range(first, last + 1))
_LETTERS = "".join(chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B)))


def _listed(characters: Iterable[str]) -> str:
    return "".join(f"\\x{{{ord(c):X}}}" for c in characters)


# Java looks up characters below U+0100 that a class lists one by one in a table, but tries ranges and higher
# characters in turn. Nearly all characters are letters or blanks, so the table comes first and settles them.
_KEPT = _LETTERS + WHITESPACE
_NOT_LETTER_OR_SPACE = f"[[^{_listed(c for c in _KEPT if c < chr(0x100))}]&&[^{_listed(c for c in _KEPT if c >= chr(0x100))}]]+"


def clean_text(text: Column) -> Column:
    """Letters and white space only, lower-cased, ends trimmed; null gives ''."""
    kept = F.regexp_replace(F.coalesce(text, F.lit("")), _NOT_LETTER_OR_SPACE, "")
    return F.lower(F.btrim(kept, F.lit(WHITESPACE)))


def text_length(text: Column) -> Column:
    """Length in Unicode code points; null counts as 0."""
    return F.coalesce(F.char_length(text), F.lit(0))
