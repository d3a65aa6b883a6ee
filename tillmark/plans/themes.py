"""Jobs that learn product themes for category preference and customer acquisition analysis."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillmark.models.themes import (
    product_themes,
    theme_preferences,
    with_theme_preferences,
)
from tillmark.operators import gateways
from tillmark.sources.tables import TableFolder


class ThemeTables(NamedTuple):
    """Saved theme tables at product, customer-theme and customer grain."""

    products: DataFrame
    preferences: DataFrame
    customers: DataFrame


def write_themes(
    transactions: DataFrame,
    customers: DataFrame,
    store: TableFolder,
    num_themes: int = 8,
) -> ThemeTables:
    """Write ``product_themes``, ``theme_preferences`` and ``customer_theme_features``."""
    products = store.write("product_themes", product_themes(transactions, num_themes))
    preferences = store.write(
        "theme_preferences", theme_preferences(transactions, products)
    )
    enriched_customers = store.write(
        "customer_theme_features", with_theme_preferences(customers, preferences)
    )
    return ThemeTables(products, preferences, enriched_customers)


def write_gateways(
    transactions: DataFrame, store: TableFolder, num_themes: int = 8
) -> DataFrame:
    """Write ``product_themes``, ``gateway_themes`` and ``gateway_products``; return ``gateway_products``."""
    products = store.write("product_themes", product_themes(transactions, num_themes))
    first_purchases = gateways.first_purchases(transactions)
    store.write("gateway_themes", gateways.gateway_themes(first_purchases, products))
    return store.write("gateway_products", gateways.gateway_products(first_purchases))
