"""Turning message bytes into text.

Two decodings exist and they differ on bad bytes:

* `as_text` is a SQL cast: the bytes are taken as they are, and invalid
  UTF-8 stays in the string. Equality then compares the raw bytes.
* `utf8_text` decodes like a consumer's string deserializer: every byte
  that is not part of a valid UTF-8 sequence becomes U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    """Bytes as a string, unchanged; null stays null."""
    return _col(c).cast("string")


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8, each invalid byte replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_utf8(c: Column | str) -> Column:
    """True when the bytes are valid UTF-8, null for null."""
    return F.is_valid_utf8(_col(c).cast("string"))


def text_or_null_word(c: Column | str) -> Column:
    """Text as string concatenation prints it: the word 'null' for a null."""
    return F.coalesce(_col(c), F.lit("null"))
