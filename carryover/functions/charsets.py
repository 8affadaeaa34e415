"""Detect a file's encoding from its head (leading bytes) and decode it, tolerating bad bytes."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import expr

from carryover.functions.literals import sql_literal

HEAD_BYTES = 262_144

# One of these suffixes completes any UTF-8 sequence truncated at the end of the head.
_UTF8_PADDING_SUFFIXES = ("80", "8080", "A080", "808080", "A08080")

# cp1252 differs from ISO-8859-1, which Spark decodes natively, only in these bytes.
_CP1252_SPECIFIC_BYTES = bytes(range(0x80, 0xA0))


def _has_utf8_bom(content: str) -> str:
    return f"substring({content}, 1, 3) = X'EFBBBF'"


def _has_utf16_bom(content: str) -> str:
    return f"substring({content}, 1, 2) IN (X'FFFE', X'FEFF')"


def _is_utf8(data: str) -> str:
    return f"is_valid_utf8(string({data}))"


def is_ascii(data: str) -> str:
    """Return a SQL predicate that checks whether all bytes are ASCII."""
    return f"(length(string({data})) = length({data}) AND {_is_utf8(data)})"


def _head(content: str) -> str:
    return f"substring({content}, 1, {HEAD_BYTES})"


def has_byte_order_mark(content: str) -> Column:
    """Check whether the content starts with a UTF-8, UTF-16LE or UTF-16BE byte order mark."""
    return expr(f"{_has_utf8_bom(content)} OR {_has_utf16_bom(content)}")


def detect_encoding(content: str) -> Column:
    """Detect the encoding as ``utf-8``, ``utf-16`` or ``cp1252``.

    An ASCII-only head is inconclusive, so it falls back to cp1252, which is the default for
    Windows exports and can decode any bytes that follow.
    """
    head = _head(content)
    is_padded_utf8 = " OR ".join(
        _is_utf8(f"concat({head}, X'{suffix}')") for suffix in _UTF8_PADDING_SUFFIXES
    )
    return expr(
        f"""CASE WHEN length({content}) = 0 OR {_has_utf8_bom(content)} THEN 'utf-8'
            WHEN {_has_utf16_bom(content)} THEN 'utf-16'
            WHEN {is_ascii(head)} THEN 'cp1252'
            WHEN {_is_utf8(head)} THEN 'utf-8'
            WHEN length({content}) >= {HEAD_BYTES} AND ({is_padded_utf8}) THEN 'utf-8'
            ELSE 'cp1252' END"""
    )


def detect_head_encoding(head: bytes) -> str:
    """Apply the :func:`detect_encoding` rules in Python, also reporting the UTF-16 byte order."""
    if head[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
        return "utf-16-le" if head.startswith(codecs.BOM_UTF16_LE) else "utf-16-be"
    if head.startswith(codecs.BOM_UTF8) or not head:
        return "utf-8"
    try:
        codecs.getincrementaldecoder("utf-8")().decode(
            head, final=len(head) < HEAD_BYTES
        )
    except UnicodeDecodeError:
        return "cp1252"
    return "cp1252" if head.isascii() else "utf-8"


def has_non_ascii_after_head(content: str) -> Column:
    """Check whether non-ASCII bytes occur only after the head, so the encoding may be wrong."""
    exceeds_head = f"length({content}) > {HEAD_BYTES}"
    return expr(
        f"{exceeds_head} AND {is_ascii(_head(content))} AND NOT {is_ascii(content)}"
    )


def decode_content(content: str, encoding: str) -> Column:
    """Decode bytes to text, stripping the byte order mark. Invalid bytes become U+FFFD."""
    return expr(f"""CASE WHEN {encoding} = 'utf-8'
            THEN make_valid_utf8(string(substring({content}, IF({_has_utf8_bom(content)}, 4, 1))))
            WHEN {encoding} = 'cp1252' THEN {_decode_cp1252(content)}
            WHEN substring({content}, 1, 2) = X'FFFE' THEN {_decode_utf16(content, "LE", ".{}")}
            ELSE {_decode_utf16(content, "BE", "{}.")} END""")


def _decode_cp1252(content: str) -> str:
    """Decode as ISO-8859-1, then replace the cp1252-specific characters that occur.

    This is much cheaper than translating every character.
    """
    latin1_text = f"decode({content}, 'ISO-8859-1')"
    latin1_chars = sql_literal(_CP1252_SPECIFIC_BYTES.decode("iso-8859-1"))
    cp1252_chars = sql_literal(
        _CP1252_SPECIFIC_BYTES.decode("cp1252", errors="replace")
    )
    return rf"""IF({is_ascii(content)}, string({content}), aggregate(
        array_distinct(regexp_extract_all({latin1_text}, r'[\x80-\x9F]', 0)), {latin1_text},
        (mended, odd) -> replace(mended, odd, translate(odd, {latin1_chars}, {cp1252_chars}))))"""


def _decode_utf16(content: str, byte_order: str, unit_template: str) -> str:
    """Decode UTF-16; ``unit_template`` positions the high-byte pattern within a code unit.

    Spark's ``decode`` fails the job on an unpaired surrogate or a truncated code unit, so those
    are replaced first, while each byte is still represented as one ISO-8859-1 character.
    """
    charset = f"UTF-16{byte_order}"
    non_surrogate, high, low = map(
        unit_template.format, (r"[^\xD8-\xDF]", r"[\xD8-\xDB]", r"[\xDC-\xDF]")
    )
    invalid_unit_pattern = (
        rf"(?s)\G((?:{non_surrogate}|{high}{low})*+)(?:{high}.\z|..?)"
    )
    replacement = sql_literal("$1" + "\ufffd".encode(charset).decode("iso-8859-1"))
    without_bom = f"decode(substring({content}, 3), 'ISO-8859-1')"
    valid_units = (
        f"regexp_replace({without_bom}, r'{invalid_unit_pattern}', {replacement})"
    )
    return f"decode(encode({valid_units}, 'ISO-8859-1'), '{charset}')"
