"""Territory reports: employee assignments, delivery efficiency, coverage and overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    percentile,
    when,
)

from starmart.execution import materialize
from starmart.functions.measures import days_to_ship, is_delivered, percent, sum_counts
from starmart.operators.aggregates import subtotals
from starmart.operators.components import group_by_shared_links
from starmart.operators.grids import densify
from starmart.operators.joins import lookup, drop_null_keys
from starmart.operators.skew import skew_aware_lookup
from starmart.warehouse.territories import TerritoryMap


def territory_assignments(coverage: DataFrame) -> DataFrame:
    """Sort the output of :meth:`TerritoryMap.covered_by` by employee name, region and territory."""
    return coverage.orderBy(
        *map(asc_nulls_last, ("employee_name", "region", "territory", "bk_employee_id"))
    )


def territory_distribution(coverage: DataFrame) -> DataFrame:
    """Roll up assignments by region (level 1), employee name (2) and territory (3), where all three are non-null."""
    hierarchy = ["region", "employee_name", "territory"]
    return subtotals(
        drop_null_keys(coverage, hierarchy),
        hierarchy,
        [F.count("*").alias("assignments")],
    )


def territory_delivery_efficiency(coverage: DataFrame, orders: DataFrame) -> DataFrame:
    """Return delivery rate and days to ship per territory.

    An order counts toward every territory assigned to its employee. Orders are pre-aggregated by employee and days
    to ship before the territory join, and the exact median is computed from those frequencies.
    """
    order_counts = orders.groupBy(
        col("employeeid").alias("bk_employee_id"), days_to_ship().alias("days")
    ).agg(F.count("*").alias("count"), count_if(is_delivered()).alias("delivered"))
    days, count = col("days"), col("count")
    # The coverage plan also ends in a join on employee; reusing its partitioning would send a hot key to one task.
    assignments = materialize(
        coverage.select("bk_employee_id", "territoryid", "territory", "region")
    )
    by_territory = lookup(assignments, order_counts, ["bk_employee_id"]).groupBy(
        "territoryid", "territory", "region"
    )
    return by_territory.agg(
        sum_counts(count).alias("orders"),
        sum_counts("delivered").alias("delivered"),
        percent(F.sum("delivered"), F.sum(count)).alias("delivered_pct"),
        (F.sum(days * count) / F.sum(when(days.isNotNull(), count))).alias("mean_days"),
        percentile(days, 0.5, count).alias("median_days"),
    )


def territory_coverage(territory_map: TerritoryMap, employees: DataFrame) -> DataFrame:
    """Count each region's territories with zero, one or multiple known employees, and its distinct employees."""
    territories = drop_null_keys(territory_map.territories(), ["territoryid"]).select(
        "territoryid", "regionid"
    )
    assignments = lookup(
        territory_map.assignments(),
        employees.select("bk_employee_id"),
        ["bk_employee_id"],
        "left_semi",
    )

    headcount = col("count")
    territory_headcounts = territories.join(
        assignments.groupBy("territoryid").count(), "territoryid", "left"
    )
    metrics = {
        "territory_count": F.count("*"),
        "uncovered": count_if(headcount.isNull()),
        "single_covered": count_if(headcount == 1),
        "multi_covered": count_if(headcount > 1),
    }
    coverage_counts = territory_headcounts.groupBy("regionid").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    employee_counts = (
        lookup(assignments, territories, ["territoryid"], "inner")
        .groupBy("regionid")
        .agg(count_distinct("bk_employee_id").alias("employee_count"))
    )
    region_counts = coverage_counts.join(employee_counts, "regionid", "left")
    return densify(
        territory_map.regions(),
        region_counts,
        ["regionid"],
        dict.fromkeys([*metrics, "employee_count"], 0),
    )


def territory_sharing_groups(assignments: DataFrame) -> DataFrame:
    """Group employees into connected components by shared territories, each identified by its lowest employee id."""
    edges = materialize(
        assignments.select("employeeid", "territoryid").dropna().distinct()
    )
    # Attribute each territory to its lowest employee id so that it is counted only once in its group.
    territory_owners = edges.groupBy("territoryid").agg(
        F.min("employeeid").alias("employeeid")
    )
    employees = (
        territory_owners.unionByName(
            edges.select("employeeid"), allowMissingColumns=True
        )
        .groupBy("employeeid")
        .agg(F.count("territoryid").alias("owned"))
    )
    with_components = employees.join(
        group_by_shared_links(edges, "employeeid", "territoryid"), "employeeid", "left"
    )
    members = materialize(
        with_components.withColumn("component", coalesce("component", "employeeid"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("employeeid").alias("group_id"),
        F.count("*").alias("group_employees"),
        F.sum("owned").alias("group_territories"),
    )
    return skew_aware_lookup(
        members, group_stats, ["component"], spread_by=["employeeid"]
    ).drop("component", "owned")
