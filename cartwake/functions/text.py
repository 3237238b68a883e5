"""Column expressions for cleaning text from spreadsheets and manual entry."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    col,
    lit,
    lower,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    translate,
    trim,
    when,
)

ColumnOrName = Column | str

# All characters with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches anything except whitespace-only text and the null placeholders found in exports.
_NON_BLANK_PATTERN = r"(?iU)\A(?!\s*+(?:nan|none|null)?\s*+\z)"


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Trim `text` and replace each run of whitespace with a single space."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def fold(text: ColumnOrName) -> Column:
    """Normalize `text` for name comparison by collapsing whitespace and lowercasing."""
    return lower(collapse_whitespace(text))


def is_filled(text: ColumnOrName) -> Column:
    """Return false for blank text (empty, whitespace, or case-insensitive `nan`, `none`, `null`). Nulls propagate."""
    return to_column(text).rlike(_NON_BLANK_PATTERN)


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank text with null, leaving other values unchanged."""
    text = to_column(text)
    return when(is_filled(text), text)


def empty_to_null(text: ColumnOrName) -> Column:
    text = to_column(text)
    return when(text != "", text)


def tidy(text: ColumnOrName) -> Column:
    """Trim whitespace, returning null for blank text."""
    return strip(blank_to_null(text))


def tidy_collapsed(text: ColumnOrName) -> Column:
    """Trim and collapse whitespace, returning null for blank text."""
    return collapse_whitespace(blank_to_null(text))


def remove_substrings(text: ColumnOrName, *substrings: str) -> Column:
    """Remove all occurrences of each substring from `text`, in the order given."""
    text = to_column(text)
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def header_text(cell: ColumnOrName) -> Column:
    """Normalize a header cell for matching by replacing non-breaking spaces with spaces and trimming."""
    return strip(translate(cell, "\xa0", " "))


def split_comma_list(text: ColumnOrName) -> Column:
    """Split a comma-separated string into trimmed elements, keeping empty ones."""
    return transform(split(text, ","), strip)


def list_members(text: ColumnOrName) -> Column:
    """Return the sorted, distinct, non-blank elements of a comma-separated string."""
    return sort_array(array_distinct(F.filter(split_comma_list(text), is_filled)))
