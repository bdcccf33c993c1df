"""Order line audits: load reconciliation and outlier detection for likely data entry errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    map_from_entries,
    struct,
)

from starmart.execution import materialize
from starmart.functions.measures import sum_amounts
from starmart.operators.aggregates import sum_columns
from starmart.operators.joins import never_broadcast, drop_null_keys
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.skew import skew_aware_lookup
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import (
    conform,
    consolidate_lines,
    with_line_amount,
)
from starmart.warehouse.entities import ORDER_LINES, ORDERS

_RECONCILIATION_METRICS = ("line_count", "null_amounts", "amount")


def reconcile_lines(raw: RawZone) -> DataFrame:
    """Aggregate raw line counts and amounts by source and outcome: ``loaded``, ``repeated`` or ``no_order``.

    Duplicates are computed by subtracting each source's retained lines from its totals. Ranking every row within
    its key would instead send all duplicates of a hot key to one task.
    """
    order_ids = (
        conform(raw, ORDERS)
        .select("orderid")
        .distinct()
        .withColumn("outcome", lit("loaded"))
    )
    order_totals = _aggregate_lines(consolidate_lines(raw), "source", "orderid")
    outcomes = order_totals.join(never_broadcast(order_ids), "orderid", "left").fillna(
        {"outcome": "no_order"}
    )
    metrics = struct("outcome", *_RECONCILIATION_METRICS)
    offsets = struct(
        lit("repeated").alias("outcome"),
        *((-col(name)).alias(name) for name in _RECONCILIATION_METRICS)
    )
    retained_totals = outcomes.groupBy("source", "outcome").agg(
        *sum_columns(*_RECONCILIATION_METRICS)
    )
    raw_totals = _aggregate_lines(
        with_line_amount(conform(raw, ORDER_LINES)), "source"
    ).withColumn("outcome", lit("repeated"))
    entries = retained_totals.select(
        "source", inline(array(metrics, offsets))
    ).unionByName(raw_totals)
    return (
        entries.groupBy("source", "outcome")
        .agg(*sum_columns(*_RECONCILIATION_METRICS))
        .filter("line_count > 0")
    )


def _aggregate_lines(lines: DataFrame, *group_columns: str) -> DataFrame:
    return lines.groupBy(*group_columns).agg(
        count("*").alias("line_count"),
        count_if(col("total_amount").isNull()).alias("null_amounts"),
        sum_amounts("total_amount").alias("amount"),
    )


def find_outlier_lines(lines: DataFrame) -> DataFrame:
    """Return one row per line and measure (quantity or unit price) outside the exact IQR fences for its product."""
    id_columns = ["source", "row_no", "orderid", "productid"]
    measures = ["quantity", "unit_price"]
    decimal_measures = [col(name).cast("decimal(19,4)") for name in measures]
    measures_df = materialize(
        drop_null_keys(lines, ["productid"]).select(*id_columns, *decimal_measures)
    )

    values = measures_df.unpivot("productid", measures, "measure", "value").filter(
        "value IS NOT NULL"
    )
    quartiles = exact_quantiles(
        values.groupBy(*values.columns).count(),
        ["productid", "measure"],
        {"q1": 25, "q3": 75},
    )
    fence = expr("struct(q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper)")
    fences_by_measure = map_from_entries(collect_list(struct("measure", fence))).alias(
        "fences"
    )

    fences_df = quartiles.groupBy("productid").agg(fences_by_measure)
    joined_df = skew_aware_lookup(
        measures_df, fences_df, ["productid"], ["source", "row_no"], "inner"
    )
    unpivoted_df = joined_df.unpivot(
        [*id_columns, "fences"], measures, "measure", "value"
    )
    return unpivoted_df.filter(
        "value < fences[measure].lower OR value > fences[measure].upper"
    ).selectExpr(
        "source",
        "row_no",
        "measure",
        "orderid",
        "productid",
        "value",
        "double(fences[measure].lower) AS lower_fence",
        "double(fences[measure].upper) AS upper_fence",
    )
