"""Parse numbers and detect missing values in manually entered and machine-generated text."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cyclelens.functions.sql_text import finite_sql, quoted

_MISSING_PATTERN = r"\A\s*+(?i:nan)?+\s*+\z"
_ASCII_SPACE = " \t\n\v\f\r"
# The characters with the Unicode White_Space property.
_UNICODE_SPACE = (
    _ASCII_SPACE
    + "\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _number_sql(text: str) -> str:
    """Build SQL to parse a decimal, rejecting the hexadecimal (0x1p3) and suffixed (1d, 1f) forms a cast accepts.

    Words sort after ":" and are filtered out first because a failing cast is slow. A regex would be 4x slower.
    """
    has_invalid_char = " or ".join(
        f"contains({text}, '{letter}')" for letter in "xXdDfF"
    )
    return f"if({text} > '' and {text} < ':' and not ({has_invalid_char}), {finite_sql(f'try_cast({text} as double)')}, null)"


def parse_number(text: str) -> Column:
    """Parse a string column as a double; null unless it trims to a finite decimal with optional sign and exponent."""
    return F.expr(_number_sql(quoted(text)))


def parse_numbers(array_col: str) -> Column:
    """Apply ``parse_number`` to each element of an array column."""
    return F.expr(f"transform({quoted(array_col)}, _text -> {_number_sql('_text')})")


def is_missing(text: Column) -> Column:
    """Check whether a sensor value is missing: null, blank or NaN."""
    return text.isNull() | text.rlike(_MISSING_PATTERN)


def blank_to_null(text: Column) -> Column:
    """Trim the text, returning null if the result is empty."""
    trimmed = F.btrim(text, F.lit(_ASCII_SPACE))
    return F.when(trimmed != "", trimmed)


def trim_unicode(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including no-break spaces."""
    return F.btrim(text, F.lit(_UNICODE_SPACE))


def contains_all(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains every substring (case-sensitive)."""
    return reduce(operator.and_, map(text.contains, substrings))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains at least one of the substrings (case-sensitive)."""
    return reduce(operator.or_, map(text.contains, substrings))


def normalize_column_names(
    headers: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Convert headers to lowercase identifiers, adding a numeric suffix if they clash with each other or ``taken``."""
    used_names = {name.lower() for name in taken}
    names = []
    for header in headers:
        base_name = re.sub(r"\W+", "_", header.lower()).strip("_") or "unnamed"
        name, suffix = base_name, 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        names.append(name)
    return names
