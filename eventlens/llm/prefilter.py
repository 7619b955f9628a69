"""Sort out rows that surely have no partner before a join shuffles them.

The keys of the smaller side set bits in a bitmap of fixed size, which every task gets. A row whose bit
isn't set has no partner. Of the others a few have none either, so a join must follow. The bitmap doesn't
grow with the data: with far more keys than bits it fills up and only loses its effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 8 MB. With five million distinct keys, 7% of the rows without a partner pass.
BITMAP_BITS = 1 << 26


def with_possible_match(rows: DataFrame, value: Column, keys: DataFrame, key: Column,
                        name: str = "_match") -> DataFrame:
    """`rows` with a boolean column `name`, false only where no row of `keys` has a `key` equal to
    `value`. A null never matches. The two columns must have the same type."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(BITMAP_BITS)) + 1
    bucket, bits = f"{name}_bucket", f"{name}_bits"
    bitmap = (keys.filter(key.isNotNull()).select(place(key).alias("place"))
              .select(F.bitmap_bucket_number("place").alias(bucket),
                      F.bitmap_bit_position("place").alias("bit"))
              .repartition(bucket).groupBy(bucket).agg(F.bitmap_construct_agg("bit").alias(bits)))
    at = F.bitmap_bit_position(place(value))
    byte = F.conv(F.hex(F.substring(F.col(bits), (at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    found = F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1
    return (rows.withColumn(bucket, F.when(value.isNotNull(), F.bitmap_bucket_number(place(value))))
            .join(F.broadcast(bitmap), bucket, "left")
            .withColumn(name, F.coalesce(found, F.lit(False))).drop(bucket, bits))
