"""A portable, seedable hash used wherever the jobs need repeatable draws.

``stable_hash(a, b, ...)`` is the integer value of the first 15 hexadecimal
digits (60 bits) of the MD5 of the decimal values joined by ``':'``. It is the
same in any engine with MD5, so a split or a sample can be reproduced in plain
SQL, and it does not depend on row order or partitioning.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_text(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def stable_hash(*values) -> Column:
    """60-bit MD5 hash of the values joined by ':' (columns or literals)."""
    joined = F.concat_ws(":", *[_as_text(v) for v in values])
    return F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("long")


def stable_hash_py(*values) -> int:
    """The same hash in plain Python, for small checks."""
    text = ":".join(str(v) for v in values)
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)


def stable_hashes_py(value: int, first: int, last: int) -> np.ndarray:
    """``stable_hash(value, j)`` for j from ``first`` to ``last`` - 1, inside a task."""
    digests = b"".join([hashlib.md5(b"%d:%d" % (value, j)).digest() for j in range(first, last)])
    return (np.frombuffer(digests, ">u8")[::2] >> 4).astype(np.int64)
