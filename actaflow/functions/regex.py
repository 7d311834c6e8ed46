"""Regex dialect helpers.

The text rules are written for Python's ``re`` semantics on Unicode text:
``\\s`` and ``\\d`` are Unicode classes, ``.`` stops only at ``\\n``, case
folding covers accented letters and ``$`` also matches before a final
newline.  Spark evaluates patterns with ``java.util.regex``, so every rule
pattern is compiled with the flags below, which give the same behaviour:

* ``U`` (UNICODE_CHARACTER_CLASS): Unicode ``\\s``, ``\\d`` and case folding;
* ``d`` (UNIX_LINES): only ``\\n`` ends a line for ``.``, ``^`` and ``$``;
* ``i`` (CASE_INSENSITIVE) where the rule ignores case.

Java's ``\\W`` under ``U`` also treats combining marks as word characters,
which Python does not, so rules spell the class out as :data:`NON_WORD`.
"""

from __future__ import annotations

# A character that Python's ``\W`` matches: neither a letter, a digit nor "_".
NON_WORD = r"[^\p{L}\p{N}_]"

# Python's str.isspace() set: Unicode white space plus the separators U+001C..U+001F.
PY_SPACE = r"[\s\x{1C}-\x{1F}]"

# Python's ``\S``: anything str.isspace() rejects.
PY_NON_SPACE = r"[^\s\x{1C}-\x{1F}]"


def ci(pattern: str) -> str:
    """Pattern matched case-insensitively with Python-like classes."""
    return "(?iUd)" + pattern


def cs(pattern: str) -> str:
    """Pattern matched case-sensitively with Python-like classes."""
    return "(?Ud)" + pattern


def is_literal(pattern: str) -> bool:
    """True when ``pattern`` holds no regex metacharacter, so that a plain
    substring search gives the same answer as a regex search."""
    return not any(ch in pattern for ch in "\\^$.|?*+()[]{}")
