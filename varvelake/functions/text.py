"""Text normalisation that behaves like Python's ``str.strip`` and ``str.title``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F; the highest code point is U+3000.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

_UNCASED_PATTERN = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# Inserted after every uncased character, including underscores, so it cannot collide with input.
_WORD_BREAK = "_ "


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(WHITESPACE))


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters: ``d'água 4k`` becomes ``D'Água 4K``.

    ``initcap`` splits words only on spaces, so other word boundaries get a temporary marker.
    """
    marked = F.regexp_replace(text, _UNCASED_PATTERN, f"$0{_WORD_BREAK}")
    return F.replace(F.initcap(marked), F.lit(_WORD_BREAK), F.lit(""))
