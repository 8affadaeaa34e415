"""Clean legacy text and build normalized keys for matching spelling variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    encode,
    expr,
    lit,
    octet_length,
    regexp_replace,
    trim,
    upper,
    when,
)

from carryover.functions.literals import sql_literal

CRLF = "\r\n"
NO_BREAK_SPACE = "\u00a0"
NOT_IN_KEYS = "[^A-Z0-9]+"

# The characters that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# UTF-8 en and em dashes mis-decoded as cp1252, the correctly decoded dashes, and U+FFFD.
_DASHES = "\u00e2\u20ac[\u201c\u201d]|[\u2013\u2014\ufffd]"
# Whitespace, plus the U+00C2 left when a UTF-8 no-break space is mis-decoded as cp1252.
_SPACES = f"[{WHITE_SPACE}\u00c2]+"


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or slashes."""
    return "`" + name.replace("`", "``") + "`"


def strip_sql(text: str) -> str:
    """Return SQL that trims Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def clean_text_sql(column: str) -> str:
    """Return the SQL for :func:`clean_text`, to clean a wide table in a single ``selectExpr``.

    Most values start and end with printable ASCII and need no cleaning. Checking for that first
    is about three times faster than trimming every value.
    """
    last_byte = f"substring(binary({column}), -1)"
    stripped = strip_sql(f"replace({column}, '{NO_BREAK_SPACE}', ' ')")
    return (
        f"IF({column} < '!' OR {column} >= '~' OR {last_byte} < X'21' OR {last_byte} > X'7E'"
        f" OR contains({column}, '{NO_BREAK_SPACE}'), nullif({stripped}, ''), {column})"
    )


def clean_text(column: str) -> Column:
    """Replace no-break spaces with spaces, trim whitespace and convert blank strings to null."""
    return expr(clean_text_sql(column))


def normalize_label(text: Column | str) -> Column:
    """Uppercase a label, repair mis-decoded dashes and collapse whitespace."""
    repaired = regexp_replace(coalesce(text, lit("")), _DASHES, "-")
    return trim(regexp_replace(upper(repaired), _SPACES, " "))


def match_key(text: Column | str) -> Column:
    """Normalize text to A-Z and 0-9, so that ``Direct Debit`` matches ``DIRECT-DEBIT``."""
    return coalesce(regexp_replace(upper(text), NOT_IN_KEYS, ""), lit(""))


def clean_reference(text: Column | str) -> Column:
    """Remove the spaces and line breaks that line wrapping left in an invoice number."""
    return regexp_replace(text, "[\r\n ]+", "")


def isin_ignore_case(column: str, *values: str) -> Column:
    """Check whether a column equals any of the values, ignoring case. Return false for null."""
    in_list = ", ".join(sql_literal(value.upper()) for value in values)
    return expr(f"coalesce(upper({column}) IN ({in_list}), false)")


def classify_by_keyword(text: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Return the label of the first (keyword, label) rule found in the text, ignoring case."""
    upper_text = upper(text)
    matches = [
        when(upper_text.contains(keyword.upper()), label) for keyword, label in rules
    ]
    return coalesce(*matches, lit(None).cast("string"))


def join_fields(separator: str, *fields: str) -> Column:
    """Concatenate columns as strings. Unlike ``concat_ws``, keep the separator for nulls."""
    string_cols = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    return concat_ws(separator, *string_cols)


def utf16_bytes(text: Column | str) -> Column:
    """Return a string's UTF-16 byte length, which is its size in the target database."""
    return octet_length(encode(text, "UTF-16LE"))
