"""Device fingerprints: a text key from seven frame fields and its short SHA-256 hash.

A fingerprint is meant to follow a device across MAC randomisation, so it is built from
frame fields rather than the sender address. The key joins the non-NULL fields with '_'
after stripping white space from both ends of each, and the fingerprint is the first 16
lower-case hex digits of the SHA-256 of the key's UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelens.schema import FINGERPRINT_FIELDS

# Characters stripped from both ends of every key field: the characters Python's
# str.isspace() accepts, U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(c: Column) -> Column:
    """``c`` without leading and trailing :data:`WHITESPACE` characters."""
    return F.btrim(c, F.lit(WHITESPACE))


def render_text(c: Column, dtype: T.DataType) -> Column:
    """A value written as Python's ``str()`` writes it, for the types probe tables use.

    Integers print in plain decimal and booleans as ``True``/``False``; strings pass
    through. NULL stays NULL.
    """
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")


def _stripped(c: Column, dtype: T.DataType) -> Column:
    """The stripped text of a value; integers and booleans never carry white space."""
    text = render_text(c, dtype)
    if isinstance(dtype, (T.IntegralType, T.BooleanType)):
        return text
    return strip_whitespace(text)


def fingerprint_key(df: DataFrame, fields: Sequence[str] = FINGERPRINT_FIELDS) -> Column:
    """The key of each row: stripped non-NULL ``fields`` joined with '_'.

    Fields absent from ``df`` are skipped, like NULL values; all-missing gives ''.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [_stripped(F.col(n), types[n]) for n in fields if n in types]
    if not parts:
        return F.lit("")
    return F.concat_ws("_", *parts)


def fingerprint_hash(key: Column) -> Column:
    """First 16 lower-case hex digits of SHA-256 over the key's UTF-8 bytes."""
    return F.substring(F.sha2(key, 256), 1, 16)


def fingerprint_of(df: DataFrame, fields: Sequence[str] = FINGERPRINT_FIELDS) -> Column:
    """The fingerprint column of ``df`` (hash of :func:`fingerprint_key`)."""
    return fingerprint_hash(fingerprint_key(df, fields))
