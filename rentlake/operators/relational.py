"""Join, window and per-group selection helpers shared across jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on same-named keys, keeping one copy of each key column.

    Also use this to join rows to aggregates of their own groups. A regular join would reuse the aggregate's
    partitioning, which prevents adaptive query execution from splitting a hot key across tasks.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def filter_unseen_rows(
    rows: DataFrame, existing_df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per ID not in `existing_df`. The deduplication and anti join share one shuffle."""
    join_keys = list(id_columns)
    return (
        rows.dropDuplicates(join_keys)
        .join(existing_df.select(join_keys), join_keys, "left_anti")
        .select(rows.columns)
    )


def filter_newer_rows(
    rows: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the rows that sort after all existing rows with the same keys, according to `order_by`."""
    existing_versions = existing_df.select(
        *(F.col(key).alias(f"_held_{key}") for key in keys),
        F.struct(*order_by).alias("_held"),
    )
    key_conditions = [F.col(key) == F.col(f"_held_{key}") for key in keys]
    return rows.join(
        existing_versions,
        [*key_conditions, F.col("_held") >= F.struct(*order_by)],
        "left_anti",
    )


def hashed_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys`. A leading hash lets the sort compare one number, not several strings."""
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def aggregate_sorted(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Aggregate with a leading key hash, as in `hashed_window`, for sort-based aggregates over structs or arrays."""
    return (
        rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*alias_columns(aggregates))
        .drop("_hash")
    )


def consecutive_run_id(continues_run: Column, window: WindowSpec) -> Column:
    """Return a run ID that starts at 1 and increments at each row in `window` where `continues_run` is not true."""
    return F.count_if(~continues_run.eqNullSafe(True)).over(window).cast("int")


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per group by `order_by` (nulls first), with partial aggregation before the shuffle."""
    value_struct = F.struct(*(column for column in rows.columns if column not in keys))
    latest_df = aggregate_sorted(
        rows, keys, kept=F.max_by(value_struct, F.struct(*order_by))
    )
    return latest_df.select(*keys, "kept.*").select(rows.columns)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit in each task before the shuffle, so a hot group shuffles only `n` rows per task.
    """
    ranked_df = rows.withColumn(
        rank_column, F.row_number().over(hashed_window(keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_column) <= n)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*alias_columns(fields))
