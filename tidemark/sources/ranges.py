"""Even ranges of a text key, so that a table can be read in parallel, each row exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# About so many keys come to the driver to find the cuts, whatever the size of the table. Ranges
# of a fifth of the rows then differ from each other by about two in a hundred.
SAMPLE_KEYS = 50_000

Range = tuple[str | None, str | None]


def even_ranges(keys: list[str], n: int) -> list[Range]:
    """Up to ``n`` ranges (first key in it, first key beyond it) over sorted ``keys``, open at both ends.

    Each begins where the one before ends, so they hold every possible key once.
    """
    cuts = [keys[len(keys) * i // n] for i in range(1, n)] if keys else []
    cuts = [cut for i, cut in enumerate(cuts) if cut != keys[0] and cut not in cuts[:i]]
    return list(zip([None, *cuts], [*cuts, None]))


def table_ranges(table: DataFrame, key: str, n: int, sample_keys: int = SAMPLE_KEYS) -> list[Range]:
    """Ranges of ``key`` with about as many rows each, from a sample that the keys' hashes choose.

    Keys compare as text by code point. Small tables are not sampled, so their ranges are even to
    the row. A table with fewer than ``n`` keys has fewer ranges.
    """
    rows = table.count()
    chosen = F.pmod(F.xxhash64(key), F.lit(1_000_000)) < 1_000_000 * sample_keys / max(rows, 1)
    return even_ranges(sorted(row[0] for row in table.where(chosen).select(key).dropna().collect()), n)


def in_range(key: str, bounds: Range) -> Column:
    """Whether the raw ``key`` lies in the range; sources answer it from an index or file statistics.

    Rows without a key are in the first range.
    """
    first, beyond = bounds
    inside = F.lit(True) if first is None else F.col(key) >= first
    inside = inside if beyond is None else inside & (F.col(key) < beyond)
    return inside | F.col(key).isNull() if first is None else inside


def read_in_ranges(table: DataFrame, key: str, ranges: list[Range]) -> DataFrame:
    """The rows of ``table`` read range by range, with ``range_no`` from 1."""
    parts = [table.where(in_range(key, bounds)).withColumn("range_no", F.lit(i))
             for i, bounds in enumerate(ranges, 1)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
