"""Text decoding and pattern matching."""

from __future__ import annotations

import string
from codecs import BOM_UTF8

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "utf-8"
WINDOWS_1252 = "windows-1252"

# The only bytes where Windows-1252 differs from ISO-8859-1 (euro sign, dashes, curly quotes, etc.).
_WINDOWS_CHARACTERS = {
    chr(byte): character
    for byte in range(0x80, 0xA0)
    if (character := bytes([byte]).decode(WINDOWS_1252, errors="ignore"))
}


def matches(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches the Java regular expression `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so the German sharp s does not become the code `SS`."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def decode_text(payload: Column, encoding: str) -> Column:
    """Decode file contents as UTF-8 or Windows-1252, tolerating malformed input.

    For UTF-8, the byte order mark is stripped and invalid sequences, such as those at the end of a
    truncated file, are replaced with U+FFFD.
    """
    if encoding == UTF_8:
        after_bom = F.substr(payload, F.lit(len(BOM_UTF8) + 1))
        content = F.when(F.startswith(payload, F.lit(BOM_UTF8)), after_bom).otherwise(
            payload
        )
        return F.make_valid_utf8(content.cast("string"))
    if encoding == WINDOWS_1252:
        return F.translate(
            F.decode(payload, "ISO-8859-1"),
            "".join(_WINDOWS_CHARACTERS),
            "".join(_WINDOWS_CHARACTERS.values()),
        )
    raise ValueError(
        f"Unsupported encoding {encoding!r}; use {UTF_8} or {WINDOWS_1252}."
    )
