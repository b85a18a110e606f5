"""A purchase log that counts each purchase once.

The raw log holds malformed rows, replays of rows already sent, and
corrections that repeat a transaction id later.  Malformed rows go to a
quarantine table with the rules they break; of the others the newest row of
each transaction stays, unchanged.  A malformed correction therefore leaves
the earlier good row in place, and cleaning a clean log changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.operators.latest import latest_per_key
from featurekiln.operators.validation import broken_rules
from featurekiln.plans.quality import raw_transaction_rules


def split_transactions(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean log, and every malformed row with its ``broken_rules``."""
    rules = [r for r in raw_transaction_rules() if r.kind not in ("exists", "unique")]
    judged = transactions.withColumn("broken_rules", broken_rules(transactions, rules))
    good = judged.where(F.size("broken_rules") == 0).drop("broken_rules")
    return (latest_per_key(good, ["transaction_id"], ["created_timestamp"]),
            judged.where(F.size("broken_rules") > 0))


def run_clean_transactions(spark, root: str, store: str | None = None) -> DataFrame:
    """Write the clean log and the quarantine table; returns the clean log."""
    from featurekiln.session import scratch_path
    from featurekiln.sources import read_table, write_table

    base = store or scratch_path(spark, "transactions")
    clean, malformed = split_transactions(read_table(spark, root, "transactions"))
    write_table(malformed, f"{base}/quarantine")
    return write_table(clean, f"{base}/clean")


# Reference SQL (DuckDB): the newest well-formed row of each transaction.
CLEAN_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY created_timestamp DESC NULLS LAST,
    customer_id DESC, product_id DESC NULLS LAST, amount DESC, event_timestamp DESC NULLS LAST,
    merchant_category DESC NULLS LAST) AS rn
  FROM transactions
  WHERE transaction_id IS NOT NULL AND amount BETWEEN 0.01 AND 100000
    AND regexp_full_match(customer_id, 'C[0-9]{10}')
    AND (merchant_category IS NULL
         OR merchant_category IN ('electronics', 'clothing', 'food', 'home', 'sports', 'books'))
) WHERE rn = 1
"""
