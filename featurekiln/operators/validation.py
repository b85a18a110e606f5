"""Expectation suites evaluated as one aggregation pass.

A suite is a list of :class:`Rule` values.  All row rules and aggregate rules
of a suite become conditional aggregates of a single ``agg`` over the table;
uniqueness rules need a ``groupBy`` on their column and run as one extra
aggregation each.  Results are one row per rule, built with ``inline`` from
the one-row aggregate, so nothing but the final report is ever small enough to
collect.  Every rule is reported even when others fail.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_KINDS = {"not_null", "between", "regex", "in_set", "a_ge_b", "unique"}
AGG_KINDS = {"max_between", "mean_between", "stdev_between", "min_between", "row_count_between"}


@dataclass(frozen=True)
class Rule:
    """One data rule.  Bounds are inclusive and optional; row rules skip nulls."""

    name: str
    kind: str
    column: str | None = None
    other: str | None = None
    low: object = None
    high: object = None
    values: tuple = ()
    pattern: str | None = None
    or_equal: bool = True
    severity: str = "error"
    group: str = ""
    meta: dict = field(default_factory=dict, hash=False, compare=False)


def _clean(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
    return c


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _in_bounds(c: Column, low, high) -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & (c >= _lit(low))
    if high is not None:
        cond = cond & (c <= _lit(high))
    return cond


def row_condition(df: DataFrame, rule: Rule) -> tuple[Column, Column]:
    """For a rule on single rows: whether a row is considered, and whether a considered row breaks the rule."""
    c = _clean(df, rule.column)
    if rule.kind == "not_null":
        return F.lit(True), c.isNull()
    if rule.kind == "between":
        return c.isNotNull(), ~_in_bounds(c, rule.low, rule.high)
    if rule.kind == "regex":
        return c.isNotNull(), ~c.rlike(rule.pattern)
    if rule.kind == "in_set":
        return c.isNotNull(), ~c.isin(list(rule.values))
    if rule.kind == "a_ge_b":  # skip a row only when both sides are null
        b = _clean(df, rule.other)
        cmp = (c >= b) if rule.or_equal else (c > b)
        return ~(c.isNull() & b.isNull()), ~F.coalesce(cmp, F.lit(False))
    raise ValueError(f"{rule.kind!r} is no rule on single rows")


def broken_rules(df: DataFrame, rules: list[Rule]) -> Column:
    """The rules on single rows that a row breaks, each as ``"kind column"``."""
    named = []
    for rule in rules:
        considered, bad = row_condition(df, rule)
        named.append(F.when(considered & bad, F.lit(f"{rule.kind} {rule.column}")))
    return F.array_compact(F.array(*named))


def run_suite(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Evaluate ``rules`` over ``df``; one report row per rule.

    Report columns: rule, kind, column_name, group, severity, position,
    checked_rows, unexpected_rows (row rules), observed_value (aggregate
    rules), success.
    """
    present = set(df.columns)
    exprs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    structs: list[Column] = []
    extra: list[DataFrame] = []

    def report(i, rule, checked, unexpected, observed, success):
        return F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.kind).alias("kind"),
            F.lit(rule.column).cast("string").alias("column_name"), F.lit(rule.group).alias("group"),
            F.lit(rule.severity).alias("severity"), F.lit(i).alias("position"),
            checked.cast("long").alias("checked_rows"), unexpected.cast("long").alias("unexpected_rows"),
            observed.cast("double").alias("observed_value"), success.alias("success"))

    for i, rule in enumerate(rules):
        needed = [c for c in (rule.column, rule.other) if c]
        missing = [c for c in needed if c not in present]
        if rule.kind == "exists":
            ok = not missing
            structs.append(report(i, rule, F.lit(0), F.lit(0 if ok else 1), F.lit(None), F.lit(ok)))
            continue
        if missing:
            structs.append(report(i, rule, F.lit(0), F.lit(None), F.lit(None), F.lit(False)))
            continue
        if rule.kind == "unique":
            c = _clean(df, rule.column)
            dup = (df.where(c.isNotNull()).groupBy(c.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
                   .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_checked"),
                        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("_bad")))
            extra.append(dup.select(F.inline(F.array(report(
                i, rule, F.col("_checked"), F.col("_bad"), F.lit(None), F.col("_bad") == 0)))))
            continue
        if rule.kind in ROW_KINDS:
            considered, bad = row_condition(df, rule)
            exprs += [F.count_if(considered).alias(f"_c{i}"), F.count_if(considered & bad).alias(f"_u{i}")]
            structs.append(report(i, rule, F.col(f"_c{i}"), F.col(f"_u{i}"), F.lit(None),
                                  F.col(f"_u{i}") == 0))
            continue
        if rule.kind in AGG_KINDS:
            if rule.kind == "row_count_between":
                value = F.count(F.lit(1)).cast("double")
            else:
                c = _clean(df, rule.column)
                dtype = df.schema[rule.column].dataType
                if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
                    c = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                         c.cast("timestamp_ntz")) / F.lit(1e6)
                fn = {"max_between": F.max, "min_between": F.min, "mean_between": F.avg,
                      "stdev_between": F.stddev_samp}[rule.kind]
                value = fn(c).cast("double")
            exprs.append(value.alias(f"_o{i}"))
            ok = F.coalesce(_in_bounds(F.col(f"_o{i}"), rule.low, rule.high) & F.col(f"_o{i}").isNotNull(),
                            F.lit(False))
            structs.append(report(i, rule, F.col("_rows"), F.lit(None), F.col(f"_o{i}"), ok))
            continue
        raise ValueError(f"unknown rule kind {rule.kind!r}")

    out = df.agg(*exprs).select(F.inline(F.array(*structs))) if structs else None
    for e in extra:
        out = e if out is None else out.unionByName(e)
    return out


def suite_success(report: DataFrame) -> DataFrame:
    """One row: ``success`` when every rule succeeded."""
    return report.agg(F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"))
