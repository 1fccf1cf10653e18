"""The ETH/USD price series and the single latest price used for conversions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def load_prices(raw: DataFrame) -> DataFrame:
    """Select the series by column name with its types; other columns are ignored.

    Works for any source column order (Parquet, or CSV read with a header).
    """
    return raw.select(
        F.col("snapped_at").cast("timestamp_ntz").alias("snapped_at"),
        F.col("price").cast("double").alias("price"),
    )


def latest_price(prices: DataFrame) -> DataFrame:
    """Zero or one row: the latest snapshot (a NULL time counts as latest), highest price on ties.

    Runs as a distributed top-1, so the series may be of any length.
    """
    return (
        prices.select("snapped_at", "price")
        .orderBy(F.col("snapped_at").desc_nulls_first(), F.col("price").desc_nulls_last())
        .limit(1)
    )


def latest_price_value(prices: DataFrame) -> Column:
    """The latest price as a scalar subquery; NULL for an empty series, so no row is lost."""
    return latest_price(prices).select("price").scalar()


def convert_to_usd(eth: Column, price: Column) -> Column:
    """ETH amount times the USD price."""
    return eth * price


# Reference SQL: the series selected by name, and the latest price.
LOAD_PRICES_SQL = (
    "SELECT CAST(snapped_at AS TIMESTAMP) AS snapped_at, CAST(price AS DOUBLE) AS price FROM eth_usd_prices"
)
LATEST_PRICE_SQL = (
    "SELECT snapped_at, price FROM eth_usd_prices ORDER BY snapped_at DESC NULLS FIRST, price DESC LIMIT 1"
)
