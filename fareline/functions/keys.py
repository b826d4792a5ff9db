"""Surrogate keys: a stable text hash of key columns.

Each value is rendered as text (a null as the token ``\\N``, which no
rendered integer or timestamp can equal), the texts are joined with ``|``
and hashed with MD5.  Timestamp text keeps fractional seconds, so records
whose times differ by a millisecond get different keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "\\N"
SEPARATOR = "|"


def surrogate_key(cols: Sequence[str | Column]) -> Column:
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_TOKEN))
        for c in cols
    ]
    return F.md5(F.concat_ws(SEPARATOR, *parts))
