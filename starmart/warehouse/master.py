"""Denormalized table of source values for tracing the lineage of fact rows."""

from pyspark.sql import DataFrame

from starmart.execution import materialize
from starmart.operators.columns import column
from starmart.operators.joins import lookup
from starmart.operators.skew import skew_aware_lookup, is_broadcast_size
from starmart.sources.datasets import ROW_NO
from starmart.warehouse.consolidation import ORIGIN
from starmart.warehouse.lines import OrderLines


def master_table(
    lines: OrderLines,
    orders: DataFrame,
    customers: DataFrame | None = None,
    employees: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Return each consolidated line that has an order, with all order, customer, employee and product columns.

    Conflicting column names get the suffix ``_order``, ``_cust``, ``_emp`` or ``_prod``. Customers and employees
    are looked up per order, before the join fans out to lines. A product table too large to broadcast is joined
    while the lines are still narrow, to avoid shuffling the wide rows.
    """
    used_names = set(lines.rows.columns)

    def disambiguate_columns(table: DataFrame, key: str, suffix: str) -> DataFrame:
        df = table.drop(*ORIGIN)
        result = df.withColumnsRenamed(
            {name: name + suffix for name in df.columns if name in used_names - {key}}
        )
        used_names.update(result.columns)
        return result

    headers = base_headers = materialize(
        disambiguate_columns(orders, "orderid", "_order")
    )
    for table, key, suffix in (
        (customers, "customerid", "_cust"),
        (employees, "employeeid", "_emp"),
    ):
        if table is not None:
            headers = skew_aware_lookup(
                headers,
                disambiguate_columns(table, key, suffix),
                [key],
                ["orderid"],
                counted_in=base_headers,
            )
    if products is None:
        return lines.with_orders(headers)
    product_lookup = disambiguate_columns(products, "productid", "_prod")
    if (
        is_broadcast_size(product_lookup)
        or "productid" not in lines.with_repeats.columns
    ):
        return lookup(lines.with_orders(headers), product_lookup, ["productid"])
    master = lines.extended(
        lambda df: skew_aware_lookup(df, product_lookup, ["productid"], [ROW_NO])
    ).with_orders(headers)
    product_columns = product_lookup.drop("productid").columns
    return master.select(
        *(column(name) for name in master.columns if name not in product_columns),
        *map(column, product_columns)
    )
