"""Product recommendations: whole, personal lists that find later purchases and know nothing of them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurekiln.functions.scalar import ntz
from featurekiln.plans import recommendation as R
from featurekiln.sources import SCHEMAS, read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lists_find_later_purchases(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    lists = R.run_product_recommendations(spark, root).cache()
    people, products = read_table(spark, root, "shoppers"), read_table(spark, root, "products").select("product_id")
    sizes = lists.groupBy("customer_id").agg(F.sort_array(F.collect_list("rank")).alias("ranks"),
                                             F.count_distinct("product_id").alias("products"))
    assert sizes.count() == people.select("customer_id").distinct().count()
    assert [tuple(r) for r in sizes.select("ranks", "products").distinct().collect()] == [(list(range(1, 11)), 10)]
    assert lists.join(products, "product_id", "left_anti").count() == 0

    known = read_table(spark, root, "transactions").join(people, "customer_id", "left_semi").join(products, "product_id")
    early, late = (known.where(c) for c in (F.col("event_timestamp") < ntz(R.DEFAULT_CUTOFF),
                                            F.col("event_timestamp") >= ntz(R.DEFAULT_CUTOFF)))
    popular = early.groupBy("product_id").count().orderBy(F.desc("count")).limit(10)
    everyone = people.select("customer_id").crossJoin(popular.select("product_id"))
    assert R.hit_share(lists, late) >= 0.6 * R.hit_share(everyone, late)
    assert lists.groupBy("customer_id").agg(F.sort_array(F.collect_list("product_id")).alias("l")).select(
        "l").distinct().count() > 100


def test_purchases_shape_lists_and_later_ones_dont_count(spark, tmp_path):
    # made-up shop: readers buy books b0 to b5, cooks buy pans p0 to p5
    day = dt.datetime(2026, 1, 1)
    shoppers = spark.createDataFrame([(f"{kind}{i}", day, kind) for kind in ("b", "p") for i in range(30)]
                                     + [("new b", day, " B"), ("new p", day, "p"), ("new", day, None)], SCHEMAS["shoppers"])
    products = spark.createDataFrame([(f"{kind}{i}",) for kind in ("b", "p") for i in range(6)] + [("unsold",)],
                                     "product_id string")
    bought = [("T", f"{kind}{i}", f"{kind}{(i + j) % 6}", 1.0, day, day, None)
              for kind in ("b", "p") for i in range(30) for j in range(4)]
    later = [("T", f"b{i}", "unsold", 1.0, day + dt.timedelta(days=9), day, None) for i in range(30)]
    counts = R.purchase_counts(spark.createDataFrame(bought + later, SCHEMAS["transactions"]), shoppers, products,
                               day + dt.timedelta(days=9))
    assert counts.where("product_id = 'unsold' AND buyer <> 'shop'").count() == 0
    R.train(counts, str(tmp_path))
    lists = R.recommend(spark, str(tmp_path), shoppers, 4).groupBy("customer_id").agg(
        F.collect_set(F.substring("product_id", 1, 1)).alias("kinds"), F.count("*").alias("n")).collect()
    assert {r.n for r in lists} == {4} and len(lists) == 63
    kinds = {r.customer_id: r.kinds for r in lists}
    assert all(k == [c.removeprefix("new ")[0]] for c, k in kinds.items() if c != "new")


def test_empty_catalog(spark, data_root, tmp_path):
    for name in ("shoppers", "products", "transactions"):
        rows = read_table(spark, f"{data_root}/sf0.001", name)
        (rows.limit(0) if name == "products" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert R.run_product_recommendations(spark, str(tmp_path)).count() == 0


def test_lists_are_exact_without_scoring_every_pair(spark, monkeypatch):
    class Model:
        pass

    rng = np.random.default_rng(5)
    buyers, products = rng.normal(size=(300, 8)).astype("f4"), rng.normal(size=(4000, 8)).astype("f4")
    products[:40] *= 3
    model = Model()
    model.userFactors, model.itemFactors = (
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id int, features array<float>")
        for x in (buyers, products))
    monkeypatch.setattr(R, "SEARCH_ROWS", 1500, raising=False)
    got = {r.buyer_number: [x.product_id_number for x in r.list] for r in R.best_products(model, 10).collect()}
    want = np.argsort(-(buyers.astype("f8") @ products.T.astype("f8")), axis=1)[:, :10]
    assert got == {i: row.tolist() for i, row in enumerate(want)}
