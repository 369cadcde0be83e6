"""Identifiers for the ledger network this deployment reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The value of the `blockchain` column in the label, price and asset tables.
CHAIN = "quorvane"

# Keys in `exercise_result.meta.values`.
TX_KIND_KEY = "ledger.example/tx-kind"
REASON_KEY = "ledger.example/reason"
BURNED_KEY = "ledger.example/burned"
VALIDATOR_REWARDS_KEY = "amulet.ledger.example/validator-rewards"


def on_chain(rows: DataFrame) -> DataFrame:
    """Filter a multi-chain label, price or asset table to this chain."""
    return rows.filter(F.col("blockchain") == CHAIN)
