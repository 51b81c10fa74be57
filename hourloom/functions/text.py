"""String normalization for keys."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
)

from hourloom.functions.columns import as_column

# All Unicode whitespace characters; the highest is the ideographic space, U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Maps non-ASCII Latin letters to their unaccented base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
}


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim, so that comparisons ignore case and surrounding whitespace."""
    return strip(lower(text))


def unaccent(text: Column | str) -> Column:
    """Remove the accents from Latin letters."""
    translated = translate(
        text, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return regexp_replace(translated, r"[\u0300-\u036F]", "")


def is_blank(text: Column | str) -> Column:
    """Return whether the string is null or empty. Whitespace-only strings are not blank."""
    return coalesce(text, lit("")) == ""


def blank_to_null(text: Column | str) -> Column:
    return nullif(as_column(text), lit(""))
