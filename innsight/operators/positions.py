"""Picking rows of a file source by their place in it.

A set of places is kept as bitmaps, one bit per row of a file. They take a hundredth
of the rows' own size, so they can be sent to the tasks that read the files again,
and the rows need no shuffle to be picked. Beyond ``SENT_BLOCKS`` bitmaps, which is
two billion rows, the places are joined instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.sources.raw import ORDER

SENT_BLOCKS = 1 << 16
"""Most bitmaps of 4 KB that are broadcast."""


def at_places(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose ``_order`` occurs in ``places``."""
    index = F.col(f"{ORDER}.row_index") + 1  # the bitmap functions count from one
    file, block = F.col(f"{ORDER}.file_name").alias("_file"), F.bitmap_bucket_number(index).alias("_block")
    bits = places.groupBy(file, block).agg(F.bitmap_construct_agg(F.bitmap_bit_position(index)).alias("_bits"))
    if bits.count() > SENT_BLOCKS:
        return rows.join(places.select(ORDER), ORDER, "left_semi")
    bit = F.bitmap_bit_position(index)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumns({"_file": file, "_block": block}).join(F.broadcast(bits), ["_file", "_block"])
    return found.filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)
