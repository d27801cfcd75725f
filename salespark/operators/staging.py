"""Staging views and conformed order lines: column selection and light derivation only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespark import schemas
from salespark.functions import unit_price


def stg_customers(customers: DataFrame) -> DataFrame:
    """Customers as the models see them: id, ``name`` as ``customer_name``, segment."""
    return customers.select("customer_id", F.col("name").alias("customer_name"), "segment")


def stg_products(products: DataFrame) -> DataFrame:
    """Products as the models see them: id, name and category (the list price is not used)."""
    return products.select("product_id", "product_name", "category")


def stg_orders(landing: DataFrame) -> DataFrame:
    """The landing table without its load bookkeeping; nothing is cleaned or filtered."""
    return landing.select("order_id", "customer_id", "product_id", "unit_price", "quantity",
                          "amount", "order_date")


def conform_orders(lines: DataFrame, *carried: str) -> DataFrame:
    """Order lines cast to the landing layout, ``unit_price`` derived from amount and quantity.

    The file's own ``unit_price`` and order time are discarded: the amount is the trusted figure.
    ``source_file`` is the file the line came from. Nothing is filtered. ``carried`` columns come along.
    """
    return lines.select(
        F.col("order_id").cast("string"),
        F.col("customer_id").cast("bigint"),
        F.col("product_id").cast("bigint"),
        unit_price("amount", "quantity").alias("unit_price"),
        F.col("quantity").cast("int"),
        F.col("amount").cast(schemas.MONEY),
        F.col("order_date").cast("date"),
        F.col("file_name").alias("source_file"),
        *carried,
    )


def sales_enriched(fact: DataFrame) -> DataFrame:
    """The sales fact plus ``computed_unit_price`` (null when quantity is 0 or null)."""
    return fact.select(*schemas.SALES_FACT_COLUMNS,
                       unit_price("amount", "quantity").alias("computed_unit_price"))


# Reference SQL (DuckDB, over the export tables registered as views) stating each result.
STAGED_CUSTOMERS_SQL = "SELECT customer_id, name AS customer_name, segment FROM customer_rows"
STAGED_PRODUCTS_SQL = "SELECT product_id, product_name, category FROM product_rows"
STAGED_ORDERS_SQL = """
SELECT order_id, customer_id, product_id, unit_price, quantity, amount, order_date
FROM landed_orders"""
CONFORMED_ORDER_LINES_SQL = """
SELECT order_id, customer_id, product_id,
       CASE WHEN quantity <> 0 THEN CAST(amount AS DOUBLE) / CAST(quantity AS DOUBLE) END AS unit_price,
       quantity, amount, order_date, file_name AS source_file
FROM order_files"""
FACT_WITH_UNIT_PRICE_SQL = """
SELECT order_id, order_date, customer_id, product_id, quantity, amount, customer_name, segment,
       product_name, category,
       CASE WHEN quantity <> 0 THEN CAST(amount AS DOUBLE) / CAST(quantity AS DOUBLE) END
         AS computed_unit_price
FROM sales_fact"""
