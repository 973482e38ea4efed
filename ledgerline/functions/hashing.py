"""Seeded hashing for randomness that does not depend on partitioning.

A draw is the first eight hex digits of ``md5('<seed>:<key>')`` divided by
2^32: the same key always gets the same draw on any cluster layout, and the
value can be recomputed in other engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN_SHARE = 0.75


def uniform_draw(key, seed: int | str) -> Column:
    """A uniform number in [0, 1) from ``seed`` and ``key``."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(2.0 ** 32)


def hash_split_is_train(key, seed: int | str = 42, share: float = TRAIN_SHARE) -> Column:
    """True for rows in the training share of a seeded 75/25 split."""
    return uniform_draw(key, seed) < F.lit(share)
