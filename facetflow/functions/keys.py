"""Hashed surrogate keys.

A key is the first 15 hex digits (60 bits) of the MD5 of its parts
concatenated without a separator, read as a bigint.  It is deterministic on
every engine that has MD5, it is never negative (so never the unknown member
-1), and it is NULL as soon as any part is NULL.  At 10^9 distinct inputs
the expected number of colliding pairs is about 0.4.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column) -> Column:
    text = F.concat(*[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
