"""Column expressions for the comma-separated text lines the jobs read and write.

Every function here builds a JVM-side Spark expression; nothing evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character counts as blank when its code point is U+0020 or below (space, tab, CR, ...).
_NON_BLANK = r"[^\x00-\x20]"
# Leading or trailing runs of characters U+0020 or below.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# One CSV field after its leading comma: a double-quoted text (doubled quotes inside) or anything
# up to the next comma. The record gets a leading comma so that no match is empty. Possessive
# repetition keeps the matcher's stack flat however long a quoted field is.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'

# As above, but a closing quote may be missing or be followed by plain text.
_QUOTED_FIELD = r',("(?:[^"]++|"")*+(?:"[^,]*+)?+|[^,]*+)'
_QUOTED_TEXT = r'^"((?:[^"]++|"")*+)'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: str | Column) -> Column:
    """Split a line at every comma after removing all trailing commas; quotes protect nothing.

    Only commas at the very end are removed: a line ending in a carriage return keeps them.
    """
    return F.split(F.rtrim(_col(value), F.lit(",")), ",")


def split_all_fields(value: str | Column) -> Column:
    """Split a line at every comma, keeping trailing empty fields."""
    return F.split(_col(value), ",", -1)


def field(fields: str | Column, i: int) -> Column:
    """The 0-based field `i` of a split array, null when the array is shorter (never an error)."""
    return F.get(_col(fields), i)


def is_blank(c: str | Column) -> Column:
    """True when every character is U+0020 or below; an empty text is blank, a no-break space is not."""
    return ~_col(c).rlike(_NON_BLANK)


def strip_controls(c: str | Column) -> Column:
    """Remove leading and trailing characters of U+0020 or below; inner text is untouched."""
    return F.regexp_replace(_col(c), _EDGE_CONTROLS, "")


def join_fields(cols: list[str | Column], sep: str = ",") -> Column:
    """Join texts with `sep`, verbatim and unquoted; a null joins as empty text."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def csv_fields(value: str | Column) -> Column:
    """Quote-aware split of one CSV record into raw field texts (quotes still on).

    A record without a double quote is split with a plain comma split; only quoted records go
    through the field pattern.
    """
    v = _col(value)
    return F.when(v.contains('"'), F.regexp_extract_all(F.concat(F.lit(","), v), F.lit(_CSV_FIELD), 1)) \
        .otherwise(F.split(v, ",", -1))


def unquote(c: str | Column) -> Column:
    """Remove enclosing double quotes and turn doubled quotes inside into one."""
    c = _col(c)
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    body = c.substr(F.lit(2), F.length(c) - 2)
    return F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(c)


def csv_field(fields: str | Column, i: int) -> Column:
    """Field `i` (0-based) of a `csv_fields` array, unquoted; null when missing."""
    return unquote(field(fields, i))


def quoted_fields(value: str | Column) -> Column:
    """Fields of a CSV record (quotes still on) whose quoted texts may go on after the closing quote or lack one."""
    v = _col(value)
    return F.when(v.contains('"'), F.regexp_extract_all(F.concat(F.lit(","), v), F.lit(_QUOTED_FIELD), 1)) \
        .otherwise(F.split(v, ",", -1))


def quoted_field(fields: str | Column, i: int) -> Column:
    """Field `i` (0-based) of a `quoted_fields` array: its quoted text, then what follows as it stands."""
    text = field(fields, i)
    inner = F.regexp_extract(text, _QUOTED_TEXT, 1)
    after = F.substring(text, F.length(inner) + 3, F.length(text))
    return F.when(text.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(text)


def ignore_case(c: str | Column) -> Column:
    """A case-free label: Unicode lower-casing, spaces kept."""
    return F.lower(_col(c))


def case_insensitive(c: str | Column) -> Column:
    """The same text under a case-insensitive collation: comparisons, grouping and joins on it
    ignore letter case while the text keeps its spelling."""
    return F.collate(_col(c), "UTF8_LCASE")
