"""Join strategies that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from scenevault.operators.frames import aggregate_by

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SLICE = 2_000


def size_checked_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join to a narrow, usually small table, broadcasting it if it has at most `max_rows` rows."""
    table = table.checkpoint()
    return counted_join(rows, table, table.count(), keys, how, max_rows)


def counted_join(
    rows: DataFrame,
    table: DataFrame,
    n_rows: int,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join like `size_checked_join`, using `n_rows` as a known upper bound on the table size."""
    if n_rows <= max_rows:
        return rows.join(broadcast(table), list(keys), how)
    return lookup_join(rows, table, keys, how)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a table with few rows per key, allowing Spark to split skewed partitions.

    A hash of the keys is added as an extra join key. This forces a dedicated shuffle on both
    sides, which AQE skew handling requires and which would be skipped if the table was just
    aggregated by these keys. It also avoids sort comparisons of URLs and ids with long common
    prefixes.

    The table is never broadcast: Spark's size estimate for parsed JSON is far too low.
    """
    key_hash = xxhash64(*keys)
    left, right = (df.withColumn("_key_hash", key_hash) for df in (rows, table))
    return left.join(right.hint("merge"), ["_key_hash", *keys], how).drop("_key_hash")


def sliced_join(
    rows: DataFrame,
    probes: DataFrame,
    key: str,
    most_per_key: int,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Perform a salted inner join on a key that is skewed on both sides.

    `most_per_key` is an upper bound on the row count per key in `rows`.

    AQE detects skew from input bytes, not join output size. Hot keys in `rows` are therefore
    salted into slices, and only the `probes` with those keys are replicated for each slice.
    `rows` may be read twice. The join is a sort-merge join, which can spill: neither side is
    broadcast or held in a hash table.
    """
    if most_per_key <= rows_per_slice:
        return rows.hint("merge").join(probes, key)
    slice_counts = aggregate_by(
        rows, [key], _slices=f"int(ceil(count(*) / {rows_per_slice}))"
    )
    hot_keys = slice_counts.filter("_slices > 1").checkpoint()
    n_slices = coalesce("_slices", lit(1))
    salted = size_checked_join(rows, hot_keys, [key], "left").withColumn(
        "_slice", pmod(F.hash(*rows.columns), n_slices)
    )
    replicated = size_checked_join(probes, hot_keys, [key], "left").withColumn(
        "_slice", explode(sequence(lit(0), n_slices - 1))
    )
    return (
        salted.hint("merge").join(replicated, [key, "_slice"]).drop("_slice", "_slices")
    )
