"""Helpers for case- and accent-insensitive text comparison."""

import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim, when

from tallyhouse.functions.columns import ColumnOrName, as_column, lookup

# Unicode's blocks of combining diacritical marks, as (first, last) code points.
_ACCENT_BLOCKS = (
    (0x0300, 0x036F),
    (0x1AB0, 0x1AFF),
    (0x1DC0, 0x1DFF),
    (0xFE20, 0xFE2F),
)
_ACCENTS = "".join(
    chr(code_point)
    for first, last in _ACCENT_BLOCKS
    for code_point in range(first, last + 1)
)
_END_OF_CASED_LETTERS = 0x1F000


def fold_case_and_accents(text: ColumnOrName) -> Column:
    """Lowercase ``text`` and strip its accents, whether composed or decomposed. Other characters are unchanged.

    An accent-insensitive collation would also equate ß with ss and ignore control characters, and it does not
    expose a folded string to sort by or compute edit distances on.
    """
    return translate(text, *_build_translation_table())


def normalize_text(text: ColumnOrName) -> Column:
    """Fold case and accents, trim ``text`` and collapse consecutive spaces."""
    return regexp_replace(trim(fold_case_and_accents(text)), "  +", " ")


def normalize_code(text: ColumnOrName, codes: Sequence[str]) -> Column:
    """Return the entry in ``codes`` that matches ``text`` ignoring case and accents, or null if none does.

    Exact matches skip the cost of folding.
    """
    text = as_column(text)
    return when(text.isin(list(codes)), text).otherwise(
        lookup(
            fold_case_and_accents(text), {_fold_string(code): code for code in codes}
        )
    )


def _fold_string(text: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text.lower())
        if char not in _ACCENTS
    )


@cache
def _build_translation_table() -> tuple[str, str]:
    """Build the match and replacement strings for ``translate``. Combining marks are unmapped, which deletes them."""
    cased_chars = (
        char
        for char in map(chr, range(_END_OF_CASED_LETTERS))
        if char.lower() != char.upper()
    )
    replacements = {
        char: folded
        for char in cased_chars
        if (folded := _fold_string(char)) != char and len(folded) == 1
    }
    return "".join(replacements) + _ACCENTS, "".join(replacements.values())
