"""Row fingerprints and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*fields: Column, separator: str = "|", hex_digits: int = 32) -> Column:
    """First ``hex_digits`` lower-case hex digits of the SHA-256 of the fields'
    UTF-8 text joined with ``separator``.  Fields must already be non-null text."""
    return F.substring(F.sha2(F.concat_ws(separator, *fields), 256), 1, hex_digits)


def weather_key(main: Column, description: Column) -> Column:
    """MD5 of ``lower(main) | lower(description)``; case variants share a key.

    The separator is not escaped, so label pairs whose joined text is equal
    share a key; the weather dimension's uniqueness test reports them.
    """
    return F.md5(F.concat(F.lower(main), F.lit("|"), F.lower(description)))
