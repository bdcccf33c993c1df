"""Product reports, built from consolidated order lines because the star schema omits products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, year

from starmart.execution import materialize
from starmart.functions.measures import sum_amounts, percent
from starmart.functions.text import normalize_key
from starmart.operators.aggregates import scalar_aggregate, sum_columns
from starmart.operators.joins import lookup
from starmart.operators.pairs import frequent_pairs
from starmart.warehouse.consolidation import with_line_amount
from starmart.warehouse.entities import UNKNOWN
from starmart.warehouse.lines import OrderLines

MIN_PAIR_ORDERS = 3


def products_bought_together(
    lines: OrderLines, orders: DataFrame, min_orders: int = MIN_PAIR_ORDERS
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` known orders, and compute their lift."""
    matched_lines = (
        lines.with_orders(orders.select("orderid").distinct())
        .select("orderid", "productid")
        .dropna()
    )
    basket_items = materialize(matched_lines.toDF("basket", "item"))
    basket_count = scalar_aggregate(basket_items, count_distinct("basket")).cast(
        "double"
    )
    return frequent_pairs(basket_items, min_orders).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (basket_count * col("shared") / col("baskets_a") / col("baskets_b")).alias(
            "lift"
        ),
    )


def revenue_by_category(
    lines: OrderLines, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return line count, quantity, revenue and value at list price per year and product category.

    Category matching ignores case and padding, and products with no category are grouped under ``Unknown``.
    ``realized_pct`` is revenue as a percentage of list value, for the lines that have both.
    """
    order_years = orders.select("orderid", year("order_ts").alias("year"))
    dated_lines = with_line_amount(lines.with_orders(order_years)).filter(
        "year IS NOT NULL"
    )
    per_product = dated_lines.groupBy("year", "productid").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum(when(col("total_amount").isNotNull(), col("quantity"))).alias(
            "priced_quantity"
        ),
        sum_amounts("total_amount").alias("revenue"),
    )
    product_lookup = products.select(
        "productid", "listprice", normalize_key("category").alias("category")
    )
    enriched = lookup(per_product, product_lookup, ["productid"]).fillna(
        {"category": UNKNOWN}
    )
    list_value = col("priced_quantity") * col("listprice")
    return enriched.groupBy("year", "category").agg(
        *sum_columns("line_count"),
        sum_amounts("quantity").alias("quantity"),
        *sum_columns("revenue"),
        sum_amounts(list_value).alias("list_value"),
        percent(
            F.sum(when(list_value.isNotNull(), col("revenue"))), F.sum(list_value)
        ).alias("realized_pct"),
    )
