"""Feature references, generic retrieval and lookup, and user on-demand functions."""

from __future__ import annotations

import pytest

from featurekiln.plans.definitions import SERVICES, resolve_references


def test_references_group_by_view_and_reject_unknowns():
    refs = ["customer_transaction_features:total_spend_30d", "customer_profile_features:lifetime_value",
            "customer_transaction_features:total_transactions_30d"]
    assert resolve_references(refs) == {
        "customer_transaction_features": ["total_spend_30d", "total_transactions_30d"],
        "customer_profile_features": ["lifetime_value"]}
    assert len(resolve_references(SERVICES["churn_prediction"])) == 2
    with pytest.raises(ValueError, match="no feature"):
        resolve_references(["customer_profile_features:nope"])
