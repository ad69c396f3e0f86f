"""Key expressions: lenient integer casts and repeatable tie-breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction; surrounding spaces are trimmed first.
_NUMERIC_KEY = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"


def lenient_int_key(value: Column | str) -> Column:
    """The integer part of a numeric key written as text, else null.

    ``'007'``, ``'7'``, ``' 7 '`` and ``'7.0'`` all give 7; ``'N/A'``, ``''``,
    ``'12,5'`` and null give null. Values too long for a bigint give null.
    """
    v = F.trim(F.col(value) if isinstance(value, str) else value)
    digits = F.regexp_extract(v, _NUMERIC_KEY, 1)
    return F.when(v.rlike(_NUMERIC_KEY), digits.try_cast("bigint"))


def hex_tiebreak(seed: int | str, *cols: Column | str) -> Column:
    """Lower-case hex MD5 of ``seed|c1|c2|...``: an order that ignores data layout.

    Numbers are written in plain decimal, so the same text can be built in
    any SQL engine. Replaces ``rand(seed)``, whose order depends on partitioning.
    """
    parts = [F.lit(str(seed))] + [
        (F.col(c) if isinstance(c, str) else c).cast("string") for c in cols
    ]
    return F.md5(F.concat_ws("|", *parts))


def md5_unit_below(fraction_of_2_32: int, *cols: Column | str) -> Column:
    """True when the first 8 hex digits of ``md5(c1|c2|...)`` are below a bound.

    The bound is out of 16^8, so ``429496730`` keeps one row in ten.
    """
    text = F.concat_ws("|", *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return head < F.lit(fraction_of_2_32)
