"""Comparison of two versions of a feature table before a changed job is released."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.plans.customer import CUSTOMER_FEATURE_COLUMNS, DEFAULT_AS_OF, customer_features

# Features are rounded to 4 places, so values this close can be one value rounded two ways.
TOLERANCE = 0.00015


def compare_features(live: DataFrame, staged: DataFrame, features: Sequence[str], keys: Sequence[str] = ("customer_id",),
                     tolerance: float = TOLERANCE) -> DataFrame:
    """One row for each of ``features``: how many rows of two tables differ in it, and by how much at most.

    Rows are matched by ``keys``, which must be unique in each table.  ``only_live`` and ``only_staged`` count rows
    without a match.  Null equals null and nothing else; numbers within ``tolerance`` are equal.
    """
    keys = list(keys)

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*keys, F.struct(*features).alias(name))

    both = side(live, "live").join(side(staged, "staged"), keys, "full")
    matched = F.col("live").isNotNull() & F.col("staged").isNotNull()
    numbers = {f.name for f in live.schema if isinstance(f.dataType, T.NumericType)}

    def differ(name: str) -> tuple[Column, Column]:
        old, new = F.col("live")[name], F.col("staged")[name]
        if name not in numbers:
            return ~old.eqNullSafe(new), F.lit(None).cast("double")
        gap = F.abs(new.cast("double") - old.cast("double"))
        return ~old.eqNullSafe(new) & F.coalesce(gap > tolerance, F.lit(True)), gap

    judged = {name: differ(name) for name in features}
    totals = both.agg(
        F.count_if(matched).alias("compared"), F.count_if(F.col("staged").isNull()).alias("only_live"),
        F.count_if(F.col("live").isNull()).alias("only_staged"),
        *[F.struct(F.lit(name).alias("feature"), F.count_if(matched & changed).alias("changed"),
                   F.max(F.when(matched & changed, gap)).alias("largest_change")).alias(f"_{i}")
          for i, (name, (changed, gap)) in enumerate(judged.items())])
    rows = totals.select("compared", "only_live", "only_staged",
                         F.explode(F.array(*[f"_{i}" for i in range(len(judged))])).alias("of"))
    return rows.select("of.feature", "compared", "only_live", "only_staged", "of.changed", "of.largest_change")


def run_staged_feature_comparison(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Compare customer features from the clean purchase log, written to a staging table, with those from the raw log."""
    from featurekiln.plans.cleaning import split_transactions
    from featurekiln.session import scratch_path
    from featurekiln.sources import read_table, write_table

    raw, shoppers = read_table(spark, root, "transactions"), read_table(spark, root, "shoppers")
    staged = write_table(customer_features(split_transactions(raw)[0], shoppers, as_of),
                         f"{store or scratch_path(spark, 'customer_features')}/staging")
    return compare_features(customer_features(raw, shoppers, as_of), staged, CUSTOMER_FEATURE_COLUMNS[3:])
