"""Repeatable hash buckets for keyed splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(key: Column, seed: int, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 of a key: the first 8 hex digits of md5('<seed>:<key>') mod buckets.

    The bucket depends only on the key and the seed, never on row order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")
