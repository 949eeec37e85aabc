"""Column expressions for text normalization."""

import re
import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim, upper, when

from kickabout.functions import ColumnOrName, column

# Unicode's blocks of combining diacritical marks.
_ACCENTS = "[\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff\u20d0-\u20ff\ufe20-\ufe2f]"


def normalize_filename(name: ColumnOrName) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)


def blank_as_null(text: ColumnOrName) -> Column:
    """Convert an empty or space-only string to null."""
    return when(trim(text) != "", column(text))


def fold_case_and_accents(text: ColumnOrName) -> Column:
    """Return a case- and accent-insensitive comparison key.

    Spark's ``UNICODE_CI_AI`` collation is more permissive: it also ignores invisible characters
    and treats different kinds of space as equal.
    """
    unaccented = regexp_replace(
        translate(text, *_build_accent_translation()), _ACCENTS, ""
    )
    return upper(lower(unaccented))


@cache
def _build_accent_translation() -> tuple[str, str]:
    letters = filter(str.isalpha, map(chr, range(0x80, 0x10000)))
    stripped = {
        char: re.sub(_ACCENTS, "", unicodedata.normalize("NFD", char))
        for char in letters
    }
    mapping = {
        char: base for char, base in stripped.items() if base != char and len(base) == 1
    }
    return "".join(mapping), "".join(mapping.values())
