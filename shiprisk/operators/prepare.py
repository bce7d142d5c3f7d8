"""Column pruning and feature selection ahead of enrichment and training."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Second column of each pair that repeats another column.
REDUNDANT_COLUMNS = ["order_customer_id", "order_item_cardprod_id", "product_category_id",
                     "order_item_product_price"]
# Customer personal data.
PERSONAL_COLUMNS = ["customer_fname", "customer_lname", "customer_email", "customer_password",
                    "customer_street"]
# Row and entity identifiers.
IDENTIFIER_COLUMNS = ["customer_id", "order_id", "order_item_id", "product_card_id"]
# Product text and status.
PRODUCT_TEXT_COLUMNS = ["product_name", "product_image", "product_description", "product_status"]
# Names that repeat an id.
NAME_COLUMNS = ["category_name", "department_name"]
# Sparse or derived amounts.
DERIVED_COLUMNS = ["order_zipcode", "sales_per_customer", "order_item_total", "order_profit_per_order"]
# Known only once the order has been delivered.
AFTER_DELIVERY_COLUMNS = ["days_for_shipping_real", "delivery_status", "order_status", "shipping_date"]

PRUNED_COLUMNS = (REDUNDANT_COLUMNS + PERSONAL_COLUMNS + IDENTIFIER_COLUMNS + PRODUCT_TEXT_COLUMNS
                  + NAME_COLUMNS + DERIVED_COLUMNS + AFTER_DELIVERY_COLUMNS)


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop ``names``; names the table does not have are ignored. The kept
    columns stay in table order."""
    present = set(df.columns)
    return df.drop(*[n for n in names if n in present])


def select_features(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Keep the model inputs and the label, by allow-list."""
    return df.select(*features, label)
