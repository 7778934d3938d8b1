"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    No join hints are used: Spark broadcasts ``lookup`` if it is small enough, and otherwise shuffles both sides
    and splits the skewed partitions of ``rows``. However, adaptive query execution (AQE) only splits joins that
    have their own shuffles, and a plain equi-join shares them with any adjacent aggregation on the same keys.
    Null-safe equality partitions by different expressions, so the join keeps its own shuffles and can be split.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    if not nulls_match:
        # Spark infers these not-null filters from plain equality, but not from null-safe equality.
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        lookup = lookup.filter(keys_not_null)
        rows = rows.filter(keys_not_null) if how in ("inner", "left_semi") else rows
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a salted inner join for keys with few input rows but high fan-out.

    AQE detects skew by input size and would miss these keys. Both sides must have a ``salts`` column that is
    constant per key: each key's ``left`` rows are distributed across that many salt values, and its ``right``
    rows are replicated to all of them. The planner cannot estimate the replication, so it must not broadcast.
    The partition count is explicit to stop AQE from coalescing these small inputs back into one task.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = left.selectExpr("*", "pmod(xxhash64(*), salts) AS _salt")
    replicated = right.selectExpr(
        "* EXCEPT (salts)", "explode(sequence(0L, salts - 1)) AS _salt"
    )
    salted, replicated = (
        df.repartition(num_partitions, *keys, "_salt") for df in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"]).drop("_salt")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
