"""Text functions over Columns: accent stripping, comparison keys, header names.

All of them are built-in Spark expressions (``translate``, ``regexp_replace``,
``lower``, ``trim``), so they run inside whole-stage code generation.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from sinopse.functions._cols import as_col


@functools.lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Map every precomposed character whose canonical decomposition is one
    base character plus combining marks (Unicode category Mn) to that base.

    The table is derived from the Unicode database on first use rather than
    written out. Hangul syllables, which decompose into several letters, are
    left to :func:`_spell_hangul`.
    """
    source, target = [], []
    for code in range(0x00C0, 0x30000):
        ch = chr(code)
        if unicodedata.category(ch) in ("Cs", "Co", "Cn"):
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch:
            source.append(ch)
            target.append(base)
    return "".join(source), "".join(target)


def strip_accents(col: Column | str) -> Column:
    """NFD followed by dropping combining marks: ``São`` gives ``Sao``.

    Precomposed letters are mapped to their base letter; marks already
    decomposed in the input are removed, so NFC and NFD text give the same
    result. Korean syllables become their letters, as in decomposed text.
    """
    source, target = _accent_table()
    text = F.regexp_replace(F.translate(as_col(col), source, target), r"\p{Mn}+", "")
    return F.when(text.rlike("[가-힣]"), _spell_hangul(text)).otherwise(text)


def _spell_hangul(text: Column) -> Column:
    """Hangul syllables as letters: their codes count through all leading consonants,
    vowels and final consonants (the first of which is none)."""

    def letters(character: Column) -> Column:
        code = F.ascii(character) - 0xAC00
        parts = ((0x1100, 19, F.floor(code / 588)), (0x1161, 21, F.floor(code % 588 / 28)), (0x11A7, 28, code % 28))
        spelled = [F.substring(F.lit("".join(map(chr, range(first, first + n)))), (at + 1).cast("int"), F.lit(1)) for first, n, at in parts]
        spelled[2] = F.when(code % 28 > 0, spelled[2]).otherwise("")
        return F.when(character.between("가", "힣"), F.concat(*spelled)).otherwise(character)

    return F.array_join(F.transform(F.split(text, ""), letters), "")


def name_key(col: Column | str) -> Column:
    """Comparison key for place names: outer spaces trimmed, accents removed,
    lower case. Inner spaces, hyphens and apostrophes stay."""
    return F.lower(strip_accents(F.trim(as_col(col))))


def normalize_header(col: Column | str) -> Column:
    """Header name as the loader uses it: trimmed, lower-cased, no accents."""
    return strip_accents(F.lower(F.trim(as_col(col))))


def strip_bom_and_cr(col: Column | str) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(as_col(col), "^\ufeff", ""), "\r$", "")


def is_all_digits(col: Column | str) -> Column:
    """True for a non-empty string made only of ASCII digits."""
    return as_col(col).rlike("^[0-9]+$")


def python_name_key(text: str) -> str:
    """Plain-Python form of :func:`name_key`, for tests and small lookups."""
    stripped = text.strip(" ")
    decomposed = unicodedata.normalize("NFD", stripped)
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn").lower()


__all__ = [
    "strip_accents",
    "name_key",
    "normalize_header",
    "strip_bom_and_cr",
    "is_all_digits",
    "python_name_key",
]

