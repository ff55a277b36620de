"""Bitmaps of fixed size that tell tasks which hashed keys to care about."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap, which takes 16 MB.
BITS = 1 << 27


def collect_bitmap(places: DataFrame) -> np.ndarray:
    """A bitmap with a bit set for each row of the one column, which holds numbers from 0 to ``BITS`` - 1."""
    place = F.col(places.columns[0]) + 1
    blocks = places.groupBy(F.bitmap_bucket_number(place).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(BITS // 8, np.uint8)
    for k, bits in blocks.collect():  # at most as many bytes as the bitmap
        bitmap[(k - 1) * len(bits) : k * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def is_set(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
