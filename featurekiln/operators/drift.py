"""Population stability index between a baseline and a current sample.

Both sides are unpivoted to (feature, value) rows.  Bin edges come from a tiny
per-feature table of baseline minimum and maximum (one row per feature, so its
broadcast is bounded by the feature list), every value is assigned a bin with
arithmetic, and counts per (feature, side, bin) are joined onto a full grid of
bins so empty bins count as zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.functions.scalar import nan_to_null, round_half_even, status_band

FLOOR = 1e-6
BINS = 10


def _long(df: DataFrame, columns: Sequence[str], side: int) -> DataFrame:
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), nan_to_null(F.col(c).cast("double")).alias("value"))
        for c in columns])).alias("_r")).select("_r.*")
    return stacked.where(F.col("value").isNotNull()).withColumn("side", F.lit(side))


def population_stability(baseline: DataFrame, current: DataFrame, columns: Sequence[str],
                         method: str = "density", bins: int = BINS) -> DataFrame:
    """PSI per column: ``sum((c - b) * ln(c / b))`` over ``bins`` equal-width bins.

    ``density`` divides each bin count by (in-range count * bin width) and drops
    values outside the baseline range (the last bin includes the maximum);
    ``proportion`` divides by the side's non-null count and stretches the outer
    bins to infinity.  Values are floored at 1e-6.  PSI is null when a side has
    no usable value.
    """
    if method not in ("density", "proportion"):
        raise ValueError("method must be 'density' or 'proportion'")
    values = _long(baseline, columns, 0).unionByName(_long(current, columns, 1))
    ranges = (values.where(F.col("side") == 0).groupBy("feature")
              .agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0")))
    ranges = ranges.select(
        "feature",
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("value") - F.col("_lo")) * F.lit(float(bins)) / (F.col("_hi") - F.col("_lo")))
    placed = values.join(F.broadcast(ranges), "feature")
    if method == "density":
        placed = placed.where((F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi")))
        binned = placed.withColumn("bin", F.least(raw_bin, F.lit(bins - 1)).cast("int"))
    else:
        binned = placed.withColumn("bin", F.least(F.greatest(raw_bin, F.lit(0)), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy("feature", "side", "bin").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("feature", "side").agg(F.sum("n").alias("total"))
    grid = (ranges.select("feature", width.alias("width"),
                          F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
            .select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side")))
    filled = (grid.join(counts, ["feature", "side", "bin"], "left")
              .join(totals, ["feature", "side"], "left")
              .withColumn("n", F.coalesce(F.col("n"), F.lit(0))))
    if method == "density":
        share = F.col("n") / (F.col("total") * F.col("width"))
    else:
        share = F.col("n") / F.col("total")
    filled = filled.withColumn("p", F.when(share < FLOOR, F.lit(FLOOR)).otherwise(share))
    paired = (filled.groupBy("feature", "bin")
              .agg(F.max(F.when(F.col("side") == 0, F.col("p"))).alias("b"),
                   F.max(F.when(F.col("side") == 1, F.col("p"))).alias("c"),
                   F.max(F.when(F.col("side") == 0, F.col("total"))).alias("tb"),
                   F.max(F.when(F.col("side") == 1, F.col("total"))).alias("tc")))
    psi = (paired.groupBy("feature")
           .agg(F.sum((F.col("c") - F.col("b")) * F.log(F.col("c") / F.col("b"))).alias("_psi"),
                F.max("tb").alias("tb"), F.max("tc").alias("tc")))
    psi = psi.withColumn("_psi", F.when(F.col("tb").isNotNull() & F.col("tc").isNotNull(),
                                        round_half_even(F.col("_psi"))))
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("feature"))
    names = F.array(*[F.lit(c) for c in columns])
    everything = counts.sparkSession.range(1).select(F.explode(names).alias("feature"))
    return (everything.join(psi, "feature", "left")
            .select("feature", F.col("_psi").alias("psi"),
                    status_band(F.col("_psi"), [(0.1, "OK"), (0.25, "MONITOR")], "ALERT").alias("status"),
                    F.coalesce(F.col("_psi") > F.lit(0.3), F.lit(False)).alias("drift_alert"),
                    order.alias("_order")))
