"""Declarative data-quality rules and their violation counts.

Four kinds of rule, each counting violations (zero passes):

* ``not_null``: rows where the column is null;
* ``unique``: distinct non-null values held by more than one row;
* ``accepted_values``: distinct non-null values outside the list (exact match);
* ``relationships``: rows whose non-null key has no row in the parent table.

Nulls never violate the last three.  All not-null rules of a table share one
aggregation (one scan); every other rule reads only its own column, which on
columnar storage costs no more than a shared scan.  Rules should run on stored
tables, so that no rule recomputes a table's lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "table_name string, column_name string, rule string, violations bigint, passed boolean"


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    kind: str
    values: tuple = ()
    parent: str | None = None
    field: str | None = None
    where: str | None = None


def not_null(table: str, *columns: str) -> list[Rule]:
    return [Rule(table, c, "not_null") for c in columns]


def unique(table: str, *columns: str) -> list[Rule]:
    return [Rule(table, c, "unique") for c in columns]


def accepted_values(table: str, column: str, values: Sequence, where: str | None = None) -> Rule:
    return Rule(table, column, "accepted_values", tuple(values), where=where)


def relationship(table: str, column: str, parent: str, field: str, where: str | None = None) -> Rule:
    return Rule(table, column, "relationships", parent=parent, field=field, where=where)


def check_not_null(df: DataFrame, col: str, where: str | None = None) -> DataFrame:
    """The violating rows of a not-null rule."""
    base = df.where(where) if where else df
    return base.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, where: str | None = None) -> DataFrame:
    """Non-null values held by more than one row, with their row counts."""
    base = df.where(where) if where else df
    return (
        base.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence, where: str | None = None) -> DataFrame:
    """Distinct non-null values outside the list."""
    base = df.where(where) if where else df
    return base.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).select(col).distinct()


def check_relationships(df: DataFrame, col: str, parent: DataFrame, field: str,
                        where: str | None = None) -> DataFrame:
    """Rows whose non-null ``col`` matches no ``field`` of ``parent``."""
    base = df.where(where) if where else df
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return base.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def orphan_keys(df: DataFrame, col: str, parent: DataFrame, field: str, where: str | None = None) -> DataFrame:
    """The distinct non-null ``col`` values that match no ``field`` of ``parent``, with their
    ``n_records``.  Rows are counted per value first, so a value that many rows hold meets
    the parent once."""
    base = df.where(where) if where else df
    counted = base.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_key")).agg(F.count("*").alias("n_records"))
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return counted.join(keys, F.col("_key") == F.col("_parent_key"), "left_anti")


def _row(rule: Rule, count: Column) -> list[Column]:
    return [
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.kind).alias("rule"),
        count.cast("long").alias("violations"),
    ]


def _tagged_values(df: DataFrame, rules: Sequence[Rule], cond) -> DataFrame:
    """One row (rule index, value as text) per row and rule whose value meets ``cond``."""
    tagged = [
        F.struct(F.lit(i).alias("_rule"), F.when(cond(r), F.col(r.column).cast("string")).alias("_value"))
        for i, r in enumerate(rules)
    ]
    return df.select(F.explode(F.array(*tagged)).alias("_t")).select("_t._rule", "_t._value").where(
        F.col("_value").isNotNull()
    )


def _with_where(r: Rule, cond: Column) -> Column:
    return cond & F.expr(r.where) if r.where else cond


def _one_row_per_rule(rules: Sequence[Rule], counts: DataFrame) -> DataFrame:
    """Turns a one-row frame of counts ``_c0, _c1 ...`` into one report row per rule."""
    rows = F.explode(F.array(*[F.struct(*_row(r, F.col(f"_c{i}"))) for i, r in enumerate(rules)]))
    return counts.select(rows.alias("_r")).select("_r.*")


def evaluate(spark: SparkSession, tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: table_name, column_name, rule, violations, passed.

    Per table: every not-null rule in one aggregation; every accepted-values rule
    in one shuffle of the distinct (rule, value) pairs that break a list; every
    unique rule in one shuffle of (rule, value) pairs.  Each group ends in a single
    row of per-rule counts, so rules with no violation report 0 without a join.
    Relationship rules are one anti join of distinct values each.
    """
    pieces: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)

    def per_rule_counts(group: list[Rule], keyed: DataFrame) -> DataFrame:
        counts = keyed.agg(*[F.count_if(F.col("_rule") == F.lit(i)).alias(f"_c{i}") for i in range(len(group))])
        return _one_row_per_rule(group, counts)

    for table, trules in by_table.items():
        df = tables[table]
        nn = [r for r in trules if r.kind == "not_null"]
        if nn:
            counts = df.agg(*[
                F.count_if(_with_where(r, F.col(r.column).isNull())).alias(f"_c{i}") for i, r in enumerate(nn)
            ])
            pieces.append(_one_row_per_rule(nn, counts))
        av = [r for r in trules if r.kind == "accepted_values"]
        if av:
            bad = _tagged_values(df, av, lambda r: _with_where(r, ~F.col(r.column).isin(list(r.values))))
            pieces.append(per_rule_counts(av, bad.distinct()))
        uq = [r for r in trules if r.kind == "unique"]
        if uq:
            vals = _tagged_values(df, uq, lambda r: _with_where(r, F.col(r.column).isNotNull()))
            repeated = vals.groupBy("_rule", "_value").count().where(F.col("count") > 1)
            pieces.append(per_rule_counts(uq, repeated))
        for r in trules:
            if r.kind == "relationships":
                bad = orphan_keys(df, r.column, tables[r.parent], r.field, r.where)
                pieces.append(bad.agg(*_row(r, F.coalesce(F.sum("n_records"), F.lit(0)))))
            elif r.kind not in ("not_null", "accepted_values", "unique"):
                raise ValueError(f"unknown rule kind {r.kind!r}")
    if not pieces:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == F.lit(0))
