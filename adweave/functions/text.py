"""Column expressions for raw text: stripping, splitting, file-name tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a raw log line: blank, tab, CR, LF.
LINE_BLANKS = " \t\r\n"
_STRIP_PATTERN = r"^[ \t\r\n]+|[ \t\r\n]+\z"
BAR = "|"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(c) -> Column:
    """Remove blanks, tabs, CR and LF at both ends (Spark's trim removes blanks only)."""
    return F.regexp_replace(col_of(c), _STRIP_PATTERN, "")


def strip_chars(c, chars: str) -> Column:
    """Remove any of ``chars`` at both ends of the text."""
    cls = "".join("\\" + ch if ch in "\\^-[]" else ch for ch in chars)
    cls = cls.replace("\r", "\\r").replace("\n", "\\n").replace("\t", "\\t")
    return F.regexp_replace(col_of(c), rf"^[{cls}]+|[{cls}]+\z", "")


def split_keep_empty(c, sep: str) -> Column:
    """Split at every literal ``sep`` keeping empty parts; '' gives ['']."""
    import re
    return F.split(col_of(c), re.escape(sep), -1)


def split_bar(c) -> Column:
    """Words of a multi-valued field; a null field counts as the empty string."""
    return split_keep_empty(F.coalesce(col_of(c), F.lit("")), BAR)


def split_blanks(c) -> Column:
    """Split a stripped line on runs of blanks and tabs."""
    return F.split(col_of(c), r"[ \t]+", -1)


def first_token(c) -> Column:
    """Text before the first blank or tab (the whole text when there is none)."""
    return F.regexp_extract(col_of(c), r"^[^ \t]*", 0)


def base_name(c) -> Column:
    """Last path element of a file name."""
    return F.regexp_extract(col_of(c), r"[^/]*$", 0)


def has_prefix(c, prefix: str) -> Column:
    """True when the base name of a file starts with ``prefix`` (case-sensitive)."""
    return base_name(c).startswith(prefix)


def is_signed_integer(c) -> Column:
    """Decimal integer text with an optional sign."""
    return col_of(c).rlike(r"^[+-]?[0-9]+\z")


def is_decimal_number(c) -> Column:
    """Decimal number text such as ``0.5``, ``1``, ``.25`` or ``-2e-1``."""
    return col_of(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z")


def day_from_file_name(c) -> Column:
    """Date written as YYYYMMDD right after the first underscore of a file name."""
    digits = F.regexp_extract(base_name(c), r"^[^_]*_([0-9]{8})", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def brace_items(c) -> Column:
    """Items of a brace list ``{a,b,c}``: first and last character dropped, split at commas."""
    s = col_of(c)
    inner = F.substring(s, F.lit(2), F.greatest(F.length(s) - 2, F.lit(0)))
    return split_keep_empty(inner, ",")
