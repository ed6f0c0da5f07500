"""Declarative data-quality checks over DataFrames.

A check either finds offending rows (a violation DataFrame) or, inside a
suite, counts them. :func:`run_checks` evaluates every row-level check of a
table in a single aggregate, so a table is scanned once however many columns
are checked. Only key checks (unique, references) need their own aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.operators.relational import orphans, repeated_groups


def whole(pattern: str) -> str:
    """Anchor a regular expression to the whole string (``\\z`` rejects a final newline)."""
    return rf"\A(?:{pattern})\z"


# -- violation finders --------------------------------------------------------

def not_null(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    rows = df if where is None else df.filter(F.coalesce(where, F.lit(False)))
    return rows.filter(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    return repeated_groups(df.filter(F.col(col).isNotNull()), [col])


def unique_together(df: DataFrame, cols: Sequence[str], skip_all_null: bool = False) -> DataFrame:
    return repeated_groups(df, cols, skip_all_null)


def references(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    return orphans(df, col, parent, parent_col)


def in_set(df: DataFrame, col: str, values: Iterable, allow_null: bool = True) -> DataFrame:
    return df.filter(in_set_failure(col, values, allow_null))


def matches(df: DataFrame, col: str, pattern: str) -> DataFrame:
    return df.filter(regex_failure(col, pattern))


def between(df: DataFrame, col: str, lo=None, hi=None, strict: bool = False) -> DataFrame:
    return df.filter(range_failure(F.col(col), lo, hi, strict))


def length_between(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    return df.filter(range_failure(F.length(col), lo, hi))


def has_type(df: DataFrame, col: str, type_: str) -> bool:
    """True when the column exists with the declared type; no data is read."""
    if col not in df.columns:
        return False
    return df.schema[col].dataType.simpleString() == type_


# -- failure conditions (TRUE marks a failing row; NULL values pass) ---------

def in_set_failure(col: str, values: Iterable, allow_null: bool = True) -> Column:
    c = F.col(col)
    outside = c.isNotNull() & ~c.isin(list(values))
    return outside if allow_null else (c.isNull() | outside)


def regex_failure(col: str, pattern: str) -> Column:
    c = F.col(col)
    return c.isNotNull() & ~c.rlike(whole(pattern))


def range_failure(c: Column, lo=None, hi=None, strict: bool = False) -> Column:
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((c <= F.lit(lo)) if strict else (c < F.lit(lo)))
    if hi is not None:
        bad = bad | ((c >= F.lit(hi)) if strict else (c > F.lit(hi)))
    return c.isNotNull() & bad


# -- suites ------------------------------------------------------------------

@dataclass
class Check:
    """One declared check on one table.

    ``kind`` is ``not_null``, ``accepted_values``, ``regex``, ``between``,
    ``length``, ``unique``, ``unique_together``, ``references``, ``row_count``,
    ``equal_rowcount`` or ``column_type``.
    """

    kind: str
    column: str | None = None
    params: dict = field(default_factory=dict)
    where: str | None = None

    @property
    def name(self) -> str:
        return self.params.get("name") or (f"{self.kind}_{self.column}" if self.column else self.kind)

    def failure(self) -> Column | None:
        """Row-level failure condition, or None for checks that group or compare tables."""
        p = self.params
        if self.kind == "not_null":
            cond = F.col(self.column).isNull()
        elif self.kind == "accepted_values":
            cond = in_set_failure(self.column, p["values"], p.get("allow_null", True))
        elif self.kind == "regex":
            cond = regex_failure(self.column, p["pattern"])
        elif self.kind == "between":
            cond = range_failure(F.col(self.column), p.get("lo"), p.get("hi"), p.get("strict", False))
        elif self.kind == "length":
            cond = range_failure(F.length(self.column), p.get("lo"), p.get("hi"))
        else:
            return None
        if self.where:
            cond = F.coalesce(F.expr(self.where), F.lit(False)) & cond
        return F.coalesce(cond, F.lit(False))


def run_checks(tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]) -> DataFrame:
    """Evaluate declared checks; one result row per check.

    All row-level checks of a table (and its row-count checks) share one
    aggregate pass, unpivoted into one row per check. Key checks (unique,
    references) add one aggregation each; type checks read only the schema.
    """
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    schema_rows: list[tuple] = []
    for table, specs in checks.items():
        df = tables[table]
        row_level = [c for c in specs if c.failure() is not None]
        counts = [c for c in specs if c.kind == "row_count"]
        if row_level or counts:
            aggs = [F.count_if(c.failure()).alias(f"c{i}") for i, c in enumerate(row_level)]
            aggs.append(F.count(F.lit(1)).alias("rows"))
            results = [
                F.struct(F.lit(c.name).alias("check_name"), F.lit(c.column).alias("column_name"),
                         F.col(f"c{i}").cast("bigint").alias("failing_rows"))
                for i, c in enumerate(row_level)
            ]
            for c in counts:
                bad = range_failure(F.col("rows"), c.params.get("lo"), c.params.get("hi"))
                results.append(F.struct(
                    F.lit(c.name).alias("check_name"), F.lit(None).cast("string").alias("column_name"),
                    F.when(bad, F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("failing_rows"),
                ))
            parts.append(df.agg(*aggs).select(F.lit(table).alias("table_name"), F.inline(F.array(*results))))
        for c in specs:
            if c.kind in ("unique", "unique_together"):
                cols = [c.column] if c.kind == "unique" else c.params["columns"]
                src = df.filter(F.expr(c.where)) if c.where else df
                found = (unique(src, c.column) if c.kind == "unique"
                         else unique_together(src, cols, c.params.get("skip_all_null", False)))
                parts.append(_one_count(found.agg(F.sum("occurrences").alias("n")), table, c.name, ", ".join(cols)))
            elif c.kind == "references":
                parent = tables[c.params["parent"]]
                found = references(df, c.column, parent, c.params.get("parent_column", c.column))
                parts.append(_one_count(found.agg(F.count(F.lit(1)).alias("n")), table, c.name, c.column))
            elif c.kind == "equal_rowcount":
                other = tables[c.params["other"]]
                a = df.agg(F.count(F.lit(1)).alias("a"))
                b = other.agg(F.count(F.lit(1)).alias("b"))
                # Both sides are single-row global counts.
                diff_rows = a.join(b, how="cross").select(F.abs(F.col("a") - F.col("b")).alias("n"))
                parts.append(_one_count(diff_rows, table, c.name, None))
            elif c.kind == "column_type":
                ok = has_type(df, c.column, c.params["type"])
                schema_rows.append((table, c.name, c.column, 0 if ok else 1))
    if schema_rows:
        parts.append(spark.createDataFrame(
            schema_rows, "table_name string, check_name string, column_name string, failing_rows bigint"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failing_rows") == 0)


def _one_count(agg: DataFrame, table: str, name: str, column: str | None) -> DataFrame:
    return agg.select(
        F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("failing_rows"),
    )
