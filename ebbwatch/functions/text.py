"""Helpers for cleaning manually entered text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, nullif, upper

# The characters with Unicode's White_Space property. Spark's `trim` removes only plain spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return nullif(trim_whitespace(text), lit(""))


def is_filled(text: Column | str) -> Column:
    """Return whether the text is neither null nor blank. Never returns null."""
    return coalesce(trim_whitespace(text) != "", lit(False))


def is_any_of(text: Column | str, values: Iterable[str]) -> Column:
    """Return whether the text is in `values`, ignoring case and surrounding whitespace. Propagates nulls."""
    return upper(trim_whitespace(text)).isin(
        [value.strip().upper() for value in values]
    )


def is_blank_or_placeholder(text: Column | str, placeholders: Iterable[str]) -> Column:
    """Return whether the text is null, blank or a placeholder such as UNASSIGNED. Never returns null."""
    return coalesce(is_any_of(text, ["", *placeholders]), lit(True))
