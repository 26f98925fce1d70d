"""Exact decoding of JSON-RPC hex quantities into Spark integers and decimals.

Spark has no 256-bit integer and ``conv`` is 64-bit, so a quantity is validated with a
regular expression, stripped of leading zeros, left-padded to 32 digits and converted as
two unsigned 64-bit limbs combined in ``decimal(38,0)`` arithmetic. Anything above
10^38 - 1 overflows to NULL. Scaling to a unit is done by casting the digit string with
an ``E-n`` exponent, which keeps every digit (dividing a decimal would round to 6 places).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_BODY = r"^[0-9a-fA-F]+$"
_TWO_POW_64 = 2 ** 64


def _digits(col: Column) -> Column:
    """The digits after the 0x prefix."""
    return F.regexp_replace(col, r"^0[xX]", "")


def hex_to_long(col: Column) -> Column:
    """A hex quantity as bigint; NULL when malformed or above 15 significant digits."""
    body = _digits(col)
    significant = F.regexp_replace(body, "^0+", "")
    ok = body.rlike(_HEX_BODY) & (F.length(significant) <= 15)
    return F.when(ok, F.conv(F.lower(body), 16, 10).try_cast("bigint"))


def hex_to_uint(col: Column) -> Column:
    """A hex quantity as exact ``decimal(38,0)``; NULL when missing, malformed or > 10^38 - 1."""
    body = _digits(col)
    significant = F.regexp_replace(body, "^0+", "")
    ok = body.rlike(_HEX_BODY) & (F.length(significant) <= 32)
    padded = F.lpad(F.lower(significant), 32, "0")
    hi = F.conv(F.substring(padded, 1, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(padded, 17, 16), 16, 10).cast("decimal(20,0)")
    value = F.try_add(F.try_multiply(hi, F.lit(Decimal(_TWO_POW_64)).cast("decimal(20,0)")), lo).cast("decimal(38,0)")
    return F.when(ok, value)


def scale_down(raw: Column, decimals: int) -> Column:
    """raw / 10^decimals exactly, as ``decimal(38, decimals)``."""
    return F.concat(raw.cast("string"), F.lit(f"E-{decimals}")).cast(f"decimal(38,{decimals})")


def hex_quantity_defect(col: Column, name: str) -> Column:
    """A short text naming what is wrong with a hex quantity, or NULL when it decodes."""
    body = _digits(col)
    return (
        F.when(col.isNull(), F.lit(f"{name} is missing"))
        .when(F.length(body) == 0, F.lit(f"{name} has no digits"))
        .when(~body.rlike(_HEX_BODY), F.lit(f"{name} holds a non-hex digit"))
        .when(hex_to_uint(col).isNull(), F.lit(f"{name} exceeds 10^38-1"))
    )
