"""Text functions for place names and raw registry fields.

All functions return native Spark ``Column`` expressions, so they stay in
the JVM and inside whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from place names before comparison.
STRIPPED_CHARACTERS = "%>&!'#?*"
# Accented vowels folded to plain vowels; other letters (such as ñ and ü) stay.
ACCENTED_VOWELS = "áéíóú"
PLAIN_VOWELS = "aeiou"

# A character that is neither a letter, a decimal digit nor a space.
_NON_WORD = r"([^\p{L}\p{Nd} ])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_latin1(c: Column | str) -> Column:
    """Decode bytes as ISO-8859-1: one byte is one character, whatever the source."""
    return F.decode(_col(c), "ISO-8859-1")


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that does not follow a letter or digit, lower-case the rest.

    ``initcap`` only starts words after spaces, so a space is inserted after
    each other non-word character, ``initcap`` runs, and the inserted spaces
    are removed again.  Input must already have single spaces only.
    """
    spaced = F.regexp_replace(F.lower(_col(c)), _NON_WORD, "$1 ")
    return F.regexp_replace(F.initcap(spaced), _NON_WORD + " ", "$1")


def normalize_name(c: Column | str) -> Column:
    """Canonical form of a place name, used as a join key.

    Steps, in order: lower-case; delete ``% > & ! ' # ? *``; collapse every
    whitespace run to one space; fold ``á é í ó ú`` to plain vowels; trim;
    title-case (see :func:`title_case`).
    """
    s = F.lower(_col(c))
    s = F.regexp_replace(s, "[%>&!'#?*]", "")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    s = F.translate(s, ACCENTED_VOWELS, PLAIN_VOWELS)
    s = F.trim(s)
    return title_case(s)


def blank_to_null(c: Column | str) -> Column:
    """The empty string becomes null; every other value, including ``' '``, stays."""
    return F.nullif(_col(c), F.lit(""))


def recode_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values listed in ``mapping``; other values pass through."""
    if not mapping:
        return _col(c)
    pairs = []
    for old, new in mapping.items():
        pairs += [F.lit(old), F.lit(new)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c)), _col(c))


def char_set(c: Column | str) -> Column:
    """Distinct characters (code points) of a string, in first-seen order."""
    return F.array_distinct(F.regexp_extract_all(_col(c), F.lit("(?s)."), 0))


def jaccard_distance(a: Column, b: Column) -> Column:
    """``1 - |A∩B| / |A∪B|`` of two character-set arrays; two empty sets give 0."""
    union = F.size(F.array_union(a, b))
    inter = F.size(F.array_intersect(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(1.0 - inter / union)
