"""SQL expressions that split CSV text into records and cells.

Spark's CSV source applies one header and one encoding to every file in a scan, and silently swaps
reordered columns. These expressions let one scan read files with different headers and encodings.
They take and return SQL strings, so they can be used in the lambda of a higher-order function.
"""

from __future__ import annotations

# Null markers written by spreadsheet and DataFrame exports.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers avoid backtracking and recursion on long cells. An unterminated quoted
# cell extends to the end of the text.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n])"{_INSIDE_QUOTES}"?+|"|\r(?!\n))++'
# Text within a record, up to an unquoted line feed or an unterminated quote.
_COMPLETE_TOKEN = rf'[^"\n]++|(?<![^,\n])"{_INSIDE_QUOTES}"|(?<=[^,\n])"'
_LINE = r"(?:[^\r\n]++|\r(?!\n))++"
_CELL = rf'(?s)((?:"{_INSIDE_QUOTES}"|".*(?=,))?+[^,]*+),'
_QUOTED_CELL = rf'(?s)\A(?:"({_INSIDE_QUOTES})"?+)?+(.*)'


def has_unbalanced_quotes(text: str) -> str:
    """Check whether the text has an odd number of double quotes, making its quoting unreliable."""
    return f"""(octet_length({text}) - octet_length(replace({text}, '"'))) % 2 = 1"""


def split_records(text: str, ignore_quotes: str) -> str:
    """Split text into records. If quotes are ignored, split into lines, including empty ones."""
    lines = rf"split(replace({text}, '\r\n', '\n'), '\n')"
    return f"""IF({ignore_quotes} OR NOT contains({text}, '"'), {lines},
        regexp_extract_all({text}, r'{_RECORD}', 0))"""


def first_record(text: str, ignore_quotes: str) -> str:
    """Extract the first non-empty record, or an empty string if there is none."""
    line, record = (
        f"regexp_extract({text}, r'{pattern}', 0)" for pattern in (_LINE, _RECORD)
    )
    return f"IF({ignore_quotes}, {line}, {record})"


def ends_in_quotes(text: str, starts_in_quotes: bool) -> str:
    """Check whether a chunk of complete lines ends inside a quoted cell."""
    prefix_pattern = f'{_INSIDE_QUOTES}"' if starts_in_quotes else ""
    return rf"{text} NOT RLIKE r'\A{prefix_pattern}(?:{_COMPLETE_TOKEN}|\n)*+\z'"


def find_quoted_record_end(text: str) -> str:
    """Find the record's end offset in characters for text starting in a quoted cell; 0 if none."""
    remainder_pattern = rf'\A{_INSIDE_QUOTES}"(?:{_COMPLETE_TOKEN})*+\n'
    return f"length(regexp_extract({text}, r'{remainder_pattern}', 0))"


def split_raw_cells(record: str, ignore_quotes: str) -> str:
    """Split a record into cells, preserving their quotes."""
    return f"""IF({ignore_quotes} OR NOT contains({record}, '"'), split({record}, ','),
        regexp_extract_all({record} || ',', r'{_CELL}', 1))"""


def unquote(cell: str, ignore_quotes: str) -> str:
    """Unquote and unescape a cell. Any text after the closing quote is kept unchanged."""
    quoted_text, trailing_text = (
        f"regexp_extract({cell}, r'{_QUOTED_CELL}', {group})" for group in (1, 2)
    )
    return f"""IF({ignore_quotes} OR NOT startswith({cell}, '"'), {cell},
        replace({quoted_text}, '""', '"') || {trailing_text})"""


def split_cells(record: str, ignore_quotes: str) -> str:
    """Split a record into cells and unquote each one."""
    cells = split_raw_cells(record, ignore_quotes)
    return f"transform({cells}, raw_cell -> {unquote('raw_cell', ignore_quotes)})"


def nullify_missing(cell: str, use_null_tokens: bool = True) -> str:
    """Convert a cell to null if it is empty or, with ``use_null_tokens``, a null token."""
    tokens = ", ".join(
        f"'{token}'" for token in ("", *(NULL_TOKENS if use_null_tokens else ()))
    )
    return f"IF({cell} IN ({tokens}), NULL, {cell})"
