"""Exact distinct counts of whole-number keys that can be stored and combined.

A distinct count can't be added up over days or stores, as a key may stand in several.
Bitmaps can be united: each row holds one bit for each of 32,768 neighbouring keys, so
periods, places and later deliveries combine without reading the keys again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "key_block"


def key_bitmaps(df: DataFrame, by: list[str], key: str) -> DataFrame:
    """``keys``, a bitmap of the different values of ``key``, per group and block of keys."""
    return df.where(F.col(key).isNotNull()).groupBy(*by, F.bitmap_bucket_number(key).alias(BLOCK)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("keys"))


def united(bitmaps: DataFrame, by: list[str]) -> DataFrame:
    """The bitmaps of coarser groups, or of the same groups from several deliveries."""
    return bitmaps.groupBy(*by, BLOCK).agg(F.bitmap_or_agg("keys").alias("keys"))


def key_counts(bitmaps: DataFrame, by: list[str], name: str) -> DataFrame:
    """Number of different keys per group, from one bitmap per group and block."""
    return bitmaps.groupBy(*by).agg(F.sum(F.bitmap_count("keys")).alias(name))
