"""Integer keys as Kafka's integer serializer writes them: 4 big-endian bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_31 = 2**31
_TWO_POW_32 = 2**32


def int_to_be_bytes(col: Column) -> Column:
    """A 32-bit signed integer as 4 big-endian two's-complement bytes (12 -> 00 00 00 0C)."""
    # hex() of a bigint is its 64-bit two's complement; the last 8 digits are the int's.
    return F.unhex(F.substring(F.lpad(F.hex(col.cast("bigint")), 16, "0"), 9, 8))


def be_bytes_to_int(col: Column) -> Column:
    """4 big-endian bytes back to a signed 32-bit integer (FF FF FF FF -> -1).

    Callers route keys of any other length away first; for them this is null.
    """
    unsigned = F.conv(F.hex(col), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(_TWO_POW_31), unsigned - F.lit(_TWO_POW_32)).otherwise(unsigned)
    return F.when(F.octet_length(col) == 4, signed.cast("int"))
