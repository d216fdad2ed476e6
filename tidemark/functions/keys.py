"""Key expressions: index document ids and reproducible salt buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The keyed sink joins key parts with this delimiter and writes a null part as this text.
KEY_DELIMITER = "$"
KEY_NULL_LITERAL = "n/a"


def document_id(*parts: Column | str) -> Column:
    """Index document id: key parts as text joined by '$', a null part written 'n/a'."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws(KEY_DELIMITER,
                       *[F.coalesce(c.cast("string"), F.lit(KEY_NULL_LITERAL)) for c in cols])


def md5_prefix_hash(text: Column | str) -> Column:
    """The non-negative integer whose hex digits are the first 8 of md5(text)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.conv(F.substring(F.md5(col), 1, 8), 16, 10).cast("bigint")


def salt_bucket(text: Column | str, buckets: int = 256) -> Column:
    """Reproducible salt bucket in 0..buckets-1 from a row key.

    It depends only on the key text, never on partitioning, run or time, so a partial
    aggregate per (key, bucket) is the same on every run.
    """
    return F.pmod(md5_prefix_hash(text), F.lit(buckets)).cast("int")


def java_double_hash_bucket(draw: Column, buckets: int = 256) -> Column:
    """``mod(hash_code(FLOOR(r * 1000)), buckets)`` for a random draw ``r`` in [0, 1).

    ``draw`` must be a column reference, not a random expression: it is used in several
    branches below.

    The hash of a whole double below 2**20 is the high word of its IEEE-754 bits (the low
    word is zero): ((1023 + e) << 20) | (mantissa bits), where e = floor(log2(x)). Zero
    hashes to zero.
    """
    x = F.floor(draw * 1000).cast("double")
    e = F.floor(F.log2(x)).cast("bigint")
    high = (e + 1023) * F.lit(1 << 20) + ((x - F.pow(F.lit(2.0), e)) *
                                         F.pow(F.lit(2.0), 20 - e)).cast("bigint")
    return F.pmod(F.when(x == 0, F.lit(0)).otherwise(high), F.lit(buckets)).cast("int")
