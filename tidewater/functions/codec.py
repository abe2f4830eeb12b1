"""Byte codecs for keyed cell values: UTF-8 text and big-endian two's-complement
integers of 4 and 8 bytes, to bytes and back, all as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions._cols import as_col


def utf8_bytes(text) -> Column:
    """A string as its UTF-8 bytes; null stays null."""
    return F.encode(as_col(text), "UTF-8")


def utf8_text(data) -> Column:
    """Bytes decoded as UTF-8, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(as_col(data).cast("string"))


def long_bytes(value) -> Column:
    """A long as 8 big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(as_col(value).cast("bigint")), 16, "0"))


def int_bytes(value) -> Column:
    """An int as 4 big-endian two's-complement bytes."""
    # hex() of a negative int renders 16 digits of its sign-extended long form
    return F.unhex(F.right(F.lpad(F.hex(as_col(value).cast("int")), 16, "0"), F.lit(8)))


def low_bytes(data, width: int) -> Column:
    """The last ``width`` bytes of a big-endian value."""
    return F.substring(as_col(data), -width, width)


def bytes_long(data) -> Column:
    """8 big-endian bytes as a signed long; null for any other length."""
    c = as_col(data)
    return F.when(F.length(c) == 8, F.conv(F.hex(c), 16, -10).cast("bigint"))


def bytes_int(data) -> Column:
    """4 big-endian bytes as a signed int (sign-extended); null for any other length."""
    c = as_col(data)
    unsigned = F.conv(F.hex(c), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned)
    return F.when(F.length(c) == 4, signed.cast("int"))


def upper_hex(data) -> Column:
    """Bytes as upper-case hexadecimal, two digits per byte; empty bytes give ''."""
    return F.hex(as_col(data))
