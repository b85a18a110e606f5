"""Product recommendations: matrix factorisation over purchase counts, and ten products for every customer.

A customer's purchases before the cutoff are implicit feedback: how often they bought a product says how sure it
is that they like it, and nothing is rated.  Alternating least squares gives customers and products factors whose
product is the score.

Customers without purchases get the list of their segment.  For that, each segment takes part in the training as
if it were one customer who made all its purchases, and so does the whole shop, which also knows the products that
nobody bought yet.  It stands in for segments without purchases.

Every buyer's best products are found exactly, but not by scoring each buyer with each product: products with like
factors form groups, and a group is left out for buyers whose list it can't enter.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.functions.scalar import ntz
from featurekiln.operators.ranking import prefix_weights
from featurekiln.sources import write_table

DEFAULT_CUTOFF = "2026-03-25 00:00:00"
LIST_SIZE = 10
RANK = 8
ROUNDS = 8
CONFIDENCE = 3.0
PENALTY = 0.5
SEED = 42
# Purchase counts in a block of the factorisation, which has ten blocks at least.
BLOCK_COUNTS = 1_000_000
# Most buyers and most products that one search brings together, and products in a group.
SEARCH_ROWS = 50_000
GROUP_SIZE = 256
# Confidence in a product that is in the catalog but was never bought.
UNSOLD = 1e-3

SHOP = "shop"
RECOMMENDATION_SCHEMA = "customer_id string, rank long, product_id string, score double"


def _customer(key: Column) -> Column:
    return F.concat(F.lit("customer "), key)


def _segment(name: Column) -> Column:
    return F.concat(F.lit("segment "), F.coalesce(F.lower(F.trim(name)), F.lit("")))


def purchase_counts(transactions: DataFrame, shoppers: DataFrame, products: DataFrame,
                    cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """``buyer``, ``product_id`` and ``weight`` for every customer, segment and the whole shop before ``cutoff``."""
    bought = (transactions.where(F.col("event_timestamp") < ntz(cutoff)).groupBy("customer_id", "product_id")
              .agg(F.count(F.lit(1)).alias("n"))
              .join(shoppers.select("customer_id", _segment(F.col("segment")).alias("segment")), "customer_id")
              .join(products.select("product_id"), "product_id"))
    segments = bought.groupBy(F.col("segment").alias("buyer"), "product_id").agg(F.sum("n").alias("n"))
    totals = segments.groupBy("product_id").agg(F.sum("n").alias("n"))
    shop = products.select("product_id").join(totals, "product_id", "left").select(
        F.lit(SHOP).alias("buyer"), "product_id", "n")
    return (bought.select(_customer(F.col("customer_id")).alias("buyer"), "product_id", "n")
            .unionByName(segments).unionByName(shop)
            .select("buyer", "product_id", F.coalesce(F.log1p("n"), F.lit(UNSOLD)).alias("weight")))


def numbered(keys: DataFrame, key: str, number: str) -> DataFrame:
    """Each distinct ``key`` with a number from 0 on, as the factorisation needs them."""
    places = prefix_weights(keys.select(key).distinct(), [key], out=number)
    return places.select(key, F.col(number).cast("int").alias(number))


def train(counts: DataFrame, path: str, seed: int = SEED) -> None:
    """Factorise ``counts`` and save the model with its numbers for buyers and products under ``path``."""
    spark = counts.sparkSession
    counts.write.mode("overwrite").parquet(f"{path}/purchase_counts")
    counts = spark.read.parquet(f"{path}/purchase_counts")
    for key in ("buyer", "product_id"):
        numbered(counts, key, f"{key}_number").write.mode("overwrite").parquet(f"{path}/{key}_numbers")
    buyers, products = (spark.read.parquet(f"{path}/{key}_numbers") for key in ("buyer", "product_id"))
    als = ALS(userCol="buyer_number", itemCol="product_id_number", ratingCol="weight", implicitPrefs=True, rank=RANK,
              maxIter=ROUNDS, alpha=CONFIDENCE, regParam=PENALTY, seed=seed)
    als.setNumBlocks(max(10, counts.count() // BLOCK_COUNTS))
    # Ordered within partitions, so blocks and factors don't depend on how earlier stages dealt the rows.
    rows = (counts.join(buyers, "buyer").join(products, "product_id")
            .select("buyer_number", "product_id_number", "weight")
            .repartition("buyer_number").sortWithinPartitions("buyer_number", "product_id_number"))
    als.fit(rows).write().overwrite().save(f"{path}/factors")


def _groups(factors: np.ndarray) -> list[np.ndarray]:
    """Row numbers in groups of like factors, made by halving along the widest dimension."""
    waiting, done = [np.arange(len(factors))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= GROUP_SIZE:
            done.append(rows)
            continue
        held, half = factors[rows], len(rows) // 2
        order = np.argpartition(held[:, np.argmax(np.ptp(held, axis=0))], half)
        waiting += [rows[order[:half]], rows[order[half:]]]
    return done


def search(buyers: np.ndarray, products: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each buyer's ``size`` greatest scores, in any order, and the row numbers of their products.

    No score in a group exceeds the buyer's score of its centre by more than the buyer's length times its radius.
    """
    groups = _groups(products)
    centres = np.stack([products[g].mean(axis=0) for g in groups])
    radii = np.array([np.linalg.norm(products[g] - c, axis=1).max() for g, c in zip(groups, centres)])
    # A little more, for rounding.
    most = buyers @ centres.T + np.linalg.norm(buyers, axis=1)[:, None] * (radii * 1.0001 + 1e-6)
    scores = np.full((len(buyers), size), -np.inf, products.dtype)
    found = np.zeros((len(buyers), size), np.int64)
    for g in np.argsort(-most.mean(axis=0)):
        who = np.flatnonzero(most[:, g] > scores.min(axis=1))
        new = buyers[who] @ products[groups[g]].T
        better = new.max(axis=1) > scores[who].min(axis=1)
        who, new = who[better], new[better]
        both = np.hstack([scores[who], new])
        rows = np.hstack([found[who], np.broadcast_to(groups[g], new.shape)])
        best = np.argpartition(-both, size - 1, axis=1)[:, :size]
        scores[who], found[who] = np.take_along_axis(both, best, 1), np.take_along_axis(rows, best, 1)
    return scores, found


def best_products(model: ALSModel, size: int) -> DataFrame:
    """``buyer_number`` and ``list``: the ``size`` products of greatest score, best first.

    Buyers and products are dealt in parts of bounded size.  Each part of the buyers meets each of the products.
    """
    buyers, products = model.userFactors, model.itemFactors
    tasks = buyers.sparkSession.sparkContext.defaultParallelism
    crowds, shelves = max(tasks, -(-buyers.count() // SEARCH_ROWS)), max(1, -(-products.count() // SEARCH_ROWS))

    def part(number: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    def met(asking: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or offered.empty:
            return pd.DataFrame({"buyer_number": [], "product_id_number": [], "rating": []})
        n = min(size, len(offered))
        scores, rows = search(np.stack(asking["features"]), np.stack(offered["features"]), n)
        return pd.DataFrame({"buyer_number": np.repeat(asking["id"].to_numpy(), n),
                             "product_id_number": offered["id"].to_numpy()[rows.ravel()], "rating": scores.ravel()})

    asking = buyers.select("id", "features", part(crowds).alias("crowd"), every(shelves).alias("shelf"))
    offered = products.select("id", "features", every(crowds).alias("crowd"), part(shelves).alias("shelf"))
    found = (asking.groupBy("crowd", "shelf").cogroup(offered.groupBy("crowd", "shelf"))
             .applyInPandas(met, "buyer_number int, product_id_number int, rating float"))
    ranked = F.sort_array(F.collect_list(F.struct("rating", "product_id_number")), asc=False)
    return found.groupBy("buyer_number").agg(F.slice(ranked, 1, size).alias("list"))


def recommend(spark: SparkSession, path: str, shoppers: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """The ``size`` best products of every customer in ``shoppers``, with the model saved under ``path``."""
    buyers, products = (spark.read.parquet(f"{path}/{key}_numbers") for key in ("buyer", "product_id"))
    lists = best_products(ALSModel.load(f"{path}/factors"), size).join(buyers, "buyer_number").select("buyer", "list")
    # Read three times below, and searched for once.
    lists = write_table(lists, f"{path}/buyer_lists")

    def of(kind: str, name: str) -> DataFrame:
        return lists.where(F.col("buyer").startswith(kind)).select(F.col("buyer").alias(f"{name}_key"), F.col("list").alias(name))

    people = shoppers.select("customer_id", _customer(F.col("customer_id")).alias("own_key"),
                             _segment(F.col("segment")).alias("similar_key"), F.lit(SHOP).alias("common_key"))
    chosen = (people.join(of("customer ", "own"), "own_key", "left").join(of("segment ", "similar"), "similar_key", "left")
              .join(of(SHOP, "common"), "common_key", "left")
              .select("customer_id", F.posexplode(F.coalesce("own", "similar", "common")).alias("place", "item")))
    return chosen.select("customer_id", (F.col("place") + 1).cast("long").alias("rank"),
                         F.col("item.product_id_number"), F.col("item.rating").cast("double").alias("score")).join(
        products, "product_id_number").select("customer_id", "rank", "product_id", "score")


def hit_share(lists: DataFrame, purchases: DataFrame) -> float:
    """Share of ``purchases`` whose product is in the customer's list."""
    hits = purchases.join(lists.select("customer_id", "product_id", F.lit(1).alias("hit")),
                          ["customer_id", "product_id"], "left")
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(0.0))).first()[0]


def run_product_recommendations(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF,
                                store: str | None = None) -> DataFrame:
    """Train on purchases before ``cutoff``, save the model, and return every customer's list."""
    from featurekiln.session import scratch_path
    from featurekiln.sources import read_table

    path = store or scratch_path(spark, "recommendation_model")
    shoppers, products = read_table(spark, root, "shoppers"), read_table(spark, root, "products")
    if products.isEmpty():
        return spark.createDataFrame([], RECOMMENDATION_SCHEMA)
    train(purchase_counts(read_table(spark, root, "transactions"), shoppers, products, cutoff), path)
    return write_table(recommend(spark, path, shoppers), f"{path}/lists")
