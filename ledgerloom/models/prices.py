"""Prices and metadata for the chain's native token."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.times import format_timestamp
from ledgerloom.network import on_chain
from ledgerloom.operators.keyed import latest_per_key


def _native_token_columns() -> dict[str, Column]:
    return {
        "token_address": F.lit(None).cast("string"),
        "is_native": F.lit(True),
        "token_is_verified": F.lit(True),
    }


def _latest_native_token_records(
    df: DataFrame, key: str, tiebreaker_col: str
) -> DataFrame:
    latest = latest_per_key(on_chain(df), [key], ["modified_timestamp", tiebreaker_col])
    return latest.withColumns(_native_token_columns())


def hourly_prices(native_prices: DataFrame) -> DataFrame:
    """Return the latest price record for each hour, even if that record retracts the price."""
    price_id = surrogate_key("token_address", format_timestamp(F.col("price_hour"), 3))
    return _latest_native_token_records(native_prices, "price_hour", "price_id").select(
        "price_hour",
        "token_address",
        "symbol",
        "asset_name",
        "decimals",
        "price",
        "blockchain",
        "is_native",
        "is_deprecated",
        "is_imputed",
        "token_is_verified",
        price_id.alias("ez_prices_hourly_id"),
    )


def asset_metadata(native_assets: DataFrame) -> DataFrame:
    """Return the latest metadata for each native asset, including deprecated assets."""
    return _latest_native_token_records(
        native_assets, "asset_id", "asset_row_id"
    ).select(
        "asset_id",
        "token_address",
        "symbol",
        "asset_name",
        "decimals",
        "blockchain",
        "is_native",
        "is_deprecated",
        "token_is_verified",
        surrogate_key("asset_id").alias("ez_asset_metadata_id"),
    )
