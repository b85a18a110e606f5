"""Feature views and services: which features, keyed how, valid for how long.

A view is a typed subset of one source table with a time to live; a service
bundles the views (and on-demand features) one model consumes.  They are plain
frozen values passed to retrieval and lookup jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from featurekiln.plans.customer import PROFILE_FEATURES
from featurekiln.sources.tables import TRANSACTION_FEATURES


@dataclass(frozen=True)
class FeatureView:
    name: str
    keys: tuple[str, ...]
    features: tuple[str, ...]
    ttl: dt.timedelta | None
    time_col: str = "event_timestamp"
    created_col: str | None = "created_timestamp"
    online: bool = True


@dataclass(frozen=True)
class FeatureService:
    name: str
    views: tuple[FeatureView, ...]
    on_demand: tuple[str, ...] = ()


CUSTOMER_TRANSACTION_VIEW = FeatureView(
    "customer_transaction_features", ("customer_id",), TRANSACTION_FEATURES, dt.timedelta(days=1))
CUSTOMER_PROFILE_VIEW = FeatureView(
    "customer_profile_features", ("customer_id",), PROFILE_FEATURES, dt.timedelta(days=7))
PRODUCT_CATALOG_VIEW = FeatureView(
    "product_catalog_features", ("product_id",),
    ("product_name", "category", "price", "avg_rating", "total_reviews", "days_since_launch",
     "stock_level", "price_percentile"),
    dt.timedelta(days=1))

# Risk features computed from the request and stored statistics at lookup time.
RISK_FEATURES: tuple[str, ...] = (
    "transaction_amount_zscore", "is_high_value_transaction", "amount_to_avg_ratio",
    "is_above_spend_pattern",
)
# Columns the caller must supply with every request that needs risk features.
REQUEST_FIELDS: tuple[str, ...] = ("transaction_amount", "merchant_category")

SERVICES: dict[str, FeatureService] = {
    "fraud_detection": FeatureService(
        "fraud_detection", (CUSTOMER_TRANSACTION_VIEW, CUSTOMER_PROFILE_VIEW), RISK_FEATURES),
    "recommendation_engine": FeatureService(
        "recommendation_engine", (CUSTOMER_PROFILE_VIEW, PRODUCT_CATALOG_VIEW)),
    "churn_prediction": FeatureService(
        "churn_prediction", (CUSTOMER_TRANSACTION_VIEW, CUSTOMER_PROFILE_VIEW)),
}


VIEWS: dict[str, FeatureView] = {v.name: v for v in (CUSTOMER_TRANSACTION_VIEW, CUSTOMER_PROFILE_VIEW,
                                                      PRODUCT_CATALOG_VIEW)}


def resolve_references(references, views: dict[str, FeatureView] = VIEWS) -> dict[str, list[str]]:
    """Group ``"view:feature"`` references by view, keeping their order.

    A service name resolves to all features of its stored views.  Unknown views
    or features raise an error naming them.
    """
    if isinstance(references, FeatureService):
        return {v.name: list(v.features) for v in references.views}
    out: dict[str, list[str]] = {}
    for ref in references:
        view_name, sep, feature = ref.partition(":")
        if not sep or view_name not in views:
            raise ValueError(f"unknown feature view in reference {ref!r}")
        if feature not in views[view_name].features:
            raise ValueError(f"view {view_name} has no feature {feature!r}")
        out.setdefault(view_name, []).append(feature)
    return out


def project_view(df, view: FeatureView):
    """Select a view's keys, times and features from a source, failing early on missing columns."""
    from featurekiln.sources.tables import require_columns

    cols = [*view.keys, view.time_col, *([view.created_col] if view.created_col else []), *view.features]
    require_columns(df, cols, f"source of {view.name}")
    return df.select(*cols)
