"""Distributed row numbering for groups that are too large for one task.

`row_number` over a month would shuffle the whole month to one task. Instead, rows stay
distributed in consecutive runs (a sorted partition, a file, a block of a file). Only the runs
are sorted, and each is assigned an offset based on the number of preceding rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scenevault.operators.frames import aggregate_by, with_columns
from scenevault.operators.joins import size_checked_join

ROWS_PER_CHECK = 100_000


def with_position(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `pos`, the 1-based row number per group by `order_by`. Group keys must not be null."""
    keys = [*group_keys, *order_by]
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Range bounds are sampled, so checkpoint to keep the partitions stable across both reads.
    runs = with_columns(
        sorted_df, _run="spark_partition_id()", _index="monotonically_increasing_id()"
    ).checkpoint()
    return number_runs(runs, ["_run"], "_index", pos=group_keys).drop("_run", "_index")


def number_runs(
    df: DataFrame,
    run_keys: Sequence[str],
    index_column: str,
    **positions: Sequence[str],
) -> DataFrame:
    """Add a 1-based row number column for each name and its group keys in `positions`.

    `run_keys` identify and order the runs; `index_column` must increase without gaps in each run.
    """
    keys = list(
        dict.fromkeys(
            [
                *(key for group_keys in positions.values() for key in group_keys),
                *run_keys,
            ]
        )
    )
    run_sizes = aggregate_by(df, keys, _size="count(*)", _last=f"max({index_column})")
    offsets = run_sizes.selectExpr(
        *keys,
        *(
            f"sum(_size) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {', '.join(run_keys)}) - _last"
            f" AS {name}"
            for name, group_keys in positions.items()
        ),
    )
    with_offsets = size_checked_join(df, offsets, keys)
    return with_columns(
        with_offsets, **{name: f"{name} + {index_column}" for name in positions}
    )


def find_out_of_order_rows(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_key: str,
    rows_per_check: int = ROWS_PER_CHECK,
) -> DataFrame:
    """Return the group keys and `pos` of rows whose `sort_key` is less than the previous row's.

    Rows are compared in overlapping chunks: the last row of each is also the first of the next.
    """
    chunk_ids = f"sequence((pos - 1) div {rows_per_check}, pos div {rows_per_check})"
    previous_key = (
        f"lag(_key) OVER (PARTITION BY {', '.join(group_keys)}, _stretch ORDER BY pos)"
    )
    return (
        df.selectExpr(
            *group_keys,
            "pos",
            f"{sort_key} AS _key",
            f"explode({chunk_ids}) AS _stretch",
        )
        .selectExpr("*", f"{previous_key} AS _previous")
        .filter("_key < _previous")
        .select(*group_keys, "pos")
    )


def nulls_last_sort_key(*columns: str) -> str:
    """Return a struct expression that sorts by the given columns, ascending with nulls last."""
    return f"struct({', '.join(f'{name} IS NULL, {name}' for name in columns)})"
