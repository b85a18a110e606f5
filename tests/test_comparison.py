"""Staged features against live ones."""

from __future__ import annotations

import pytest

from featurekiln.plans.cleaning import split_transactions
from featurekiln.plans.comparison import compare_features, run_staged_feature_comparison
from featurekiln.plans.customer import CUSTOMER_FEATURE_COLUMNS, customer_features
from featurekiln.sources import read_table

FEATURES = CUSTOMER_FEATURE_COLUMNS[3:]


def test_hand_made_differences(spark):
    schema = "customer_id string, n long, x double, name string"
    live = spark.createDataFrame([("A", 1, 1.0, "a"), ("B", 2, None, None), ("C", 3, 3.0, "c"), ("D", 4, 4.0, "d")], schema)
    staged = spark.createDataFrame([("A", 1, 1.0001, "A"), ("B", 4, 2.0, None), ("C", 2, 8.5, "c"), ("E", 0, 0.0, "e"),
                                    ("F", 0, 0.0, "f")], schema)
    rows = {tuple(r) for r in compare_features(live, staged, ["n", "x", "name"]).collect()}
    assert rows == {("n", 3, 1, 2, 2, 2.0), ("x", 3, 1, 2, 2, 5.5), ("name", 3, 1, 2, 1, None)}
    turned = {tuple(r) for r in compare_features(staged, live, ["n", "x", "name"]).collect()}
    assert turned == {(f, n, b, a, c, d) for f, n, a, b, c, d in rows}
    assert {(r.changed, r.largest_change) for r in compare_features(live, live, ["n", "x", "name"]).collect()} == {(0, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_against_raw_log(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    raw, shoppers = read_table(spark, root, "transactions"), read_table(spark, root, "shoppers")
    live, staged = ({r.customer_id: r for r in customer_features(t, shoppers).collect()} for t in (raw, split_transactions(raw)[0]))
    found = {r.feature: r for r in run_staged_feature_comparison(spark, root).collect()}
    assert tuple(found) == FEATURES
    both = live.keys() & staged.keys()
    for name, row in found.items():
        assert (row.compared, row.only_live, row.only_staged) == (len(both), len(live.keys() - both), len(staged.keys() - both))
        pairs = [(live[c][name], staged[c][name]) for c in both]
        changed = [(a, b) for a, b in pairs if (a is None) != (b is None)
                   or (a != b and (isinstance(a, str) or abs(a - b) > 0.00015))]
        gaps = [abs(a - b) for a, b in changed if a is not None and b is not None and not isinstance(a, str)]
        assert (row.changed, row.largest_change) == (len(changed), pytest.approx(max(gaps)) if gaps else None)
