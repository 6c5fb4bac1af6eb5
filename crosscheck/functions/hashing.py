"""Repeatable pseudo-random numbers derived from row keys.

``unit_hash(key, salt, seed)`` is a number in [0, 1) taken from the first eight
hex digits of ``md5(seed || ':' || salt || ':' || key)``, read as an unsigned
32-bit integer over 2^32. It depends only on the key, so the same rows are
chosen on every run and under any partitioning, unlike ``rand(seed)``.
A NULL key hashes as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_TWO_32 = float(2**32)


def unit_hash(key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Column of doubles in [0, 1), fixed by ``key``, ``salt`` and ``seed``."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{salt}:"), F.coalesce(key.cast("string"), F.lit("")))
    head = F.substring(F.md5(F.encode(text, "UTF-8")), 1, 8)
    return F.conv(head, 16, 10).cast("long").cast("double") / F.lit(_TWO_32)
