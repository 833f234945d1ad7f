"""Normalisation and hashing functions for place name matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, regexp_replace, translate, trim

# Country names and abbreviations that commonly appear as place name suffixes.
_COUNTRIES = (
    "england",
    "wales",
    "cymru",
    "scotland",
    "great britain",
    "united kingdom",
    "gb",
    "uk",
)

_ASCII_FOLDING_MAP = {
    letter: plain
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}


def normalise_case(name: str | Column) -> Column:
    """Trim leading and trailing spaces and lowercase the name."""
    return lower(trim(name))


def normalise_name(name: str | Column) -> Column:
    """Lowercase the name, strip accents and apostrophes, collapse other punctuation to single spaces, and trim."""
    unaccented = translate(
        lower(name), "".join(_ASCII_FOLDING_MAP), "".join(_ASCII_FOLDING_MAP.values())
    )
    return trim(
        regexp_replace(
            regexp_replace(unaccented, r"[\p{M}'’]", ""), r"[^\p{L}\p{N}]+", " "
        )
    )


def strip_country_suffix(normalised_name: Column) -> Column:
    return regexp_replace(normalised_name, f"( ({'|'.join(_COUNTRIES)}))+$", "")


def segment_hash(
    name: str, length: str, max_edits: str, segment_index: str, offset: str = "0"
) -> Column:
    """Hash the substring of ``name`` at the given segment's position, shifted by ``offset`` characters.

    All arguments are SQL expressions. Segment boundaries come from splitting a name of ``length`` characters
    into ``max_edits + 1`` near-equal segments. ``segment_index`` is zero-based.
    """
    start, end = (
        f"(({length}) * ({index}) DIV ({max_edits} + 1))"
        for index in (segment_index, f"{segment_index} + 1")
    )
    segment_expr = f"substr({name}, {start} + {offset} + 1, {end} - {start})"
    return expr(
        f"xxhash64(int({length}), int({max_edits}), int({segment_index}), {segment_expr})"
    )
