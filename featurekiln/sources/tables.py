"""Declared schemas of the raw feature-store inputs and a checked reader.

Every job reads its inputs through :func:`read_table`, which compares the
files' own columns (from a Parquet footer) with the declared ones, applies the
declared schema at scan time and lets Catalyst prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The ten stored 30-day/7-day customer transaction features, in output order.
TRANSACTION_FEATURES: tuple[str, ...] = (
    "total_transactions_30d",
    "total_spend_30d",
    "avg_transaction_amount_30d",
    "max_transaction_amount_30d",
    "min_transaction_amount_30d",
    "std_transaction_amount_30d",
    "unique_merchants_30d",
    "days_since_last_transaction",
    "transaction_frequency_7d",
    "spend_trend_7d_vs_30d",
)

_TX_FEATURE_TYPES = {
    "total_transactions_30d": _L,
    "total_spend_30d": _D,
    "avg_transaction_amount_30d": _D,
    "max_transaction_amount_30d": _D,
    "min_transaction_amount_30d": _D,
    "std_transaction_amount_30d": _D,
    "unique_merchants_30d": _L,
    "days_since_last_transaction": _L,
    "transaction_frequency_7d": _D,
    "spend_trend_7d_vs_30d": _D,
}

SCHEMAS: dict[str, T.StructType] = {
    "shoppers": _schema(("customer_id", _S), ("signup_date", _TS), ("segment", _S)),
    "products": _schema(
        ("product_id", _S), ("product_name", _S), ("category", _S), ("base_price", _D),
        ("launch_date", _TS), ("avg_rating", _D), ("total_reviews", _L), ("stock_level", _L),
    ),
    "transactions": _schema(
        ("transaction_id", _S), ("customer_id", _S), ("product_id", _S), ("amount", _D),
        ("event_timestamp", _TS), ("created_timestamp", _TS), ("merchant_category", _S),
    ),
    "pushed_features": _schema(
        ("customer_id", _S), ("event_timestamp", _TS), ("created_timestamp", _TS),
        *[(n, _TX_FEATURE_TYPES[n]) for n in TRANSACTION_FEATURES],
    ),
    "fraud_spine": _schema(
        ("request_id", _L), ("customer_id", _S), ("event_timestamp", _TS),
        ("transaction_amount", _D), ("merchant_category", _S), ("is_fraud", _L),
    ),
    "lookup_requests": _schema(
        ("request_id", _L), ("service", _S), ("customer_id", _S), ("product_id", _S),
        ("transaction_amount", _D), ("merchant_category", _S), ("requested_at", _TS),
    ),
    "request_log": _schema(
        ("log_id", _L), ("logged_at", _TS), ("method", _S), ("endpoint", _S), ("status", _I),
        ("feature_view", _S), ("error_type", _S), ("duration_seconds", _D),
    ),
    "churn_spine": _schema(("spine_id", _L), ("customer_id", _S), ("event_timestamp", _TS), ("churned", _L)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def no_files(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def stored_schema(spark: SparkSession, path: str, name: str, partial: bool = False) -> T.StructType:
    """The declared schema of table ``name``, checked against the columns that the files at ``path`` hold.

    A declared column that the files lack would otherwise be read as nulls.  It
    raises an error naming it or, with ``partial``, is left out of the schema.
    """
    found = spark.read.parquet(path)
    if partial:
        return T.StructType([f for f in SCHEMAS[name].fields if f.name in found.columns])
    require_columns(found, SCHEMAS[name].fieldNames(), name)
    return SCHEMAS[name]


def read_table(spark: SparkSession, root: str, name: str, partial: bool = False) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema; see :func:`stored_schema` for missing columns."""
    path = table_path(root, name)
    return spark.read.schema(stored_schema(spark, path, name, partial)).parquet(path)


def require_columns(df: DataFrame, columns: list[str] | tuple[str, ...], what: str = "input") -> None:
    """Fail early, naming every required column that is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def check_schema(df: DataFrame, schema: T.StructType, what: str = "input") -> None:
    """Check that ``df`` carries every field of ``schema`` with the declared type."""
    require_columns(df, schema.fieldNames(), what)
    actual = {f.name: f.dataType for f in df.schema.fields}
    wrong = [f"{f.name} ({actual[f.name].simpleString()} != {f.dataType.simpleString()})"
             for f in schema.fields if actual[f.name] != f.dataType]
    if wrong:
        raise TypeError(f"{what} has mistyped column(s): {', '.join(wrong)}")
