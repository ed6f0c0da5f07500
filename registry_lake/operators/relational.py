"""Table operators the models are composed of, free of domain column names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.functions.columns import END_OF_TIME, ts_lit


def computed_once(df: DataFrame) -> DataFrame:
    """Keep later filters from re-evaluating expensive columns such as a JSON parse.

    Catalyst pushes a filter below the projection that defines its columns by
    copying their expressions, which would parse every document twice. A
    filter is never pushed below a generator's output, so the rows pass
    through a one-element ``inline``.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def require(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any listed column is NULL."""
    return df.dropna(subset=list(cols))


def stamp_current(df: DataFrame, run_ts: str) -> DataFrame:
    """Add ``valid_from`` = run time, an open ``valid_to`` and ``is_current``."""
    return df.withColumns({
        "valid_from": ts_lit(run_ts),
        "valid_to": F.lit(None).cast("timestamp_ntz"),
        "is_current": F.lit(True),
    })


def classify(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """First matching rule gives the label; a NULL condition falls through."""
    out = None
    for cond, label in rules:
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(F.lit(default))


def pivot_max(
    df: DataFrame, key: Sequence[str], category: str, values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Long to wide: per key, ``{cat}_{col}`` is the max of ``col`` over rows of ``cat``."""
    aggs = [
        F.max(F.when(F.col(category) == cat, F.col(c))).alias(f"{cat}_{c}")
        for cat, cols in values.items()
        for c in cols
    ]
    return df.groupBy(*key).agg(*aggs)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``; Spark plans this as a group limit."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def tie_break(cols: Sequence[str]) -> list[Column]:
    """Ascending, NULLs last: the order used to settle ties deterministically."""
    return [F.col(c).asc_nulls_last() for c in cols]


def number_versions(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], ts: str, name: str = "version_sequence"
) -> DataFrame:
    """Type-2 history: number each key's versions and give each a validity interval.

    ``valid_to`` is the next version's ``ts`` (or the end of time) and only the
    last version is current. ``order`` must order a key's rows completely and
    begin with ``ts`` ascending.

    A plain window per key would put a very large key in one task. Instead a key's
    rows are numbered separately for each value of ``ts``, and each of these slices
    then gets the row count of the key's earlier ones as an offset and the time of
    its next one. That small table has one row per key and time. A row's slice
    depends on the row alone, so recomputed or reread rows always meet.
    """
    sliced = df.withColumn("_slice", F.col(ts))
    w = Window.partitionBy(*keys, "_slice").orderBy(*order)
    local = sliced.withColumns({
        "_rn": F.row_number().over(w),
        "_next": F.lead(F.col(ts)).over(w),
        "_has_next": F.lead(F.lit(1)).over(w).isNotNull(),
    })
    parts = local.groupBy(*keys, "_slice").agg(
        F.count(F.lit(1)).alias("_size"),
        F.min_by(F.col(ts), F.col("_rn")).alias("_first_ts"),
    )
    ws = Window.partitionBy(*keys).orderBy("_slice")
    parts = parts.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_slice").alias("_k_slice"),
        F.coalesce(F.sum("_size").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first_ts").over(ws).alias("_next_first"),
        F.lead(F.lit(1)).over(ws).isNotNull().alias("_later"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.col("_slice").eqNullSafe(F.col("_k_slice"))]
    j = local.join(parts, cond)
    has_next = F.col("_has_next") | F.col("_later")
    out = j.withColumns({
        name: (F.col("_offset") + F.col("_rn")).cast("bigint"),
        "valid_from": F.col(ts),
        "valid_to": F.when(F.col("_has_next"), F.col("_next"))
        .when(F.col("_later"), F.col("_next_first"))
        .otherwise(ts_lit(END_OF_TIME)),
        "is_current": ~has_next,
    })
    helpers = ["_slice", "_rn", "_next", "_has_next", "_offset", "_next_first", "_later", "_k_slice"]
    return out.drop(*helpers, *[f"_k_{k}" for k in keys])


def with_totals(df: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
    """Put whole-result counts on every row.

    The counts are one global aggregate (exactly one row), broadcast to all tasks,
    so no window funnels the table into one partition.
    """
    agg = df.agg(*[c.alias(n) for n, c in totals.items()])
    return df.join(F.broadcast(agg), how="cross")


def dedup_by_position(
    df: DataFrame, keys: Sequence[str], pos: str, keep: str = "first"
) -> DataFrame:
    """One row per key: the one with the lowest (or highest) position."""
    order = F.col(pos).asc() if keep == "first" else F.col(pos).desc()
    return latest_per_key(df, keys, [order])


def explode_array(df: DataFrame, arr: Column, alias: str = "element") -> DataFrame:
    """Lateral unnest; a NULL or missing array gives no rows."""
    return df.select("*", F.explode(arr).alias(alias))


def repeated_groups(df: DataFrame, cols: Sequence[str], skip_all_null: bool = False) -> DataFrame:
    """Tuples of ``cols`` that occur in more than one row, with their row count.

    NULLs compare equal for grouping; with ``skip_all_null`` tuples whose values
    are all NULL are not reported.
    """
    out = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")
    if skip_all_null:
        out = out.filter(F.greatest(*[F.col(c).isNotNull() for c in cols]))
    return out


def orphans(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows whose non-NULL ``col`` has no match in ``parent``."""
    keys = parent.select(F.col(parent_col).alias(col)).filter(F.col(col).isNotNull()).distinct()
    return df.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
