"""Record key serialization: item ids as 8-byte signed big-endian integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_BYTES = 8


def encode_key(item_id: Column | str) -> Column:
    """Encode an item id as a binary key, preserving nulls."""
    return F.unhex(F.lpad(F.hex(item_id), 2 * KEY_BYTES, "0"))


def decode_key(key: Column | str) -> Column:
    """Decode a binary key to an item id, or return null if it is not exactly eight bytes."""
    return F.when(
        F.length(key) == KEY_BYTES, F.conv(F.hex(key), 16, -10).cast("bigint")
    )
