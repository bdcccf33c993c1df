"""Entry points that run each data quality audit against a raw zone folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.execution import map_concurrently
from starmart.profiling.completeness import count_missing, missing_values
from starmart.quality import comparison, keys, lines, losses, matching, repeats, rules
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import (
    conform,
    consolidate,
    consolidate_lines,
    consolidated_orders,
)
from starmart.warehouse.entities import CUSTOMERS, ORDERS
from starmart.warehouse.star import Star


def key_integrity(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count null, duplicate and orphaned keys in the warehouse built from the raw zone."""
    return keys.check_key_integrity(Star.build(RawZone.at(spark, raw_folder)))


def warehouse_missing_values(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count missing values in each warehouse column that has any, to explain the validation warnings."""
    table_dfs = Star.build(RawZone.at(spark, raw_folder)).tables()
    return missing_values(
        count_missing({table.name: df for table, df in table_dfs.items()})
    )


def source_priority_impact(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report the orders and revenue that would change if the source priority were reversed."""
    raw = RawZone.at(spark, raw_folder)
    zones = (raw, RawZone.at(spark, raw_folder, priority=raw.sources[::-1]))
    return comparison.compare_warehouses(*map_concurrently(spark, Star.build, zones))


def unreadable_values(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the raw ids, amounts and dates that fail to parse and become null, with their row counts."""
    return losses.find_unparseable_values(RawZone.at(spark, raw_folder))


def discarded_values(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count, per column, the dropped duplicates that differ from the retained row or have a value where it is null."""
    return losses.discarded_values(RawZone.at(spark, raw_folder))


def raw_reference_check(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count raw rows that reference an order, product, customer, employee, territory or region found in no source."""
    return keys.find_orphan_keys(RawZone.at(spark, raw_folder))


def duplicate_key_audit(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report what consolidation drops: duplicate keys, keys shared across sources, and conflicting duplicates."""
    return repeats.audit_duplicate_keys(RawZone.at(spark, raw_folder))


def employee_id_conflicts(
    spark: SparkSession,
    raw_folder: str,
    primary: str = "access",
    secondary: str = "sql",
) -> DataFrame:
    """Find employee ids used for different people in two sources, and the orders a shared key would misattribute."""
    return repeats.find_employee_id_conflicts(
        RawZone.at(spark, raw_folder, priority=(primary, secondary)), primary, secondary
    )


def reconcile_lines_to_fact(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Reconcile raw lines and amounts to the fact table: loaded, dropped as a duplicate, or without a matching order."""
    return lines.reconcile_lines(RawZone.at(spark, raw_folder))


def outlier_order_lines(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Find order lines whose quantity or price is an IQR outlier for their product."""
    return lines.find_outlier_lines(consolidate_lines(RawZone.at(spark, raw_folder)))


def match_clients_across_sources(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Group customer keys that refer to the same company, matching on phone or on name and city."""
    return matching.match_clients(consolidate(RawZone.at(spark, raw_folder), CUSTOMERS))


def business_rule_violations(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count, per source, the consolidated orders and lines that load without error but violate a business rule."""
    raw = RawZone.at(spark, raw_folder)
    return rules.count_rule_violations(consolidated_orders(raw), consolidate_lines(raw))


def order_date_gaps(
    spark: SparkSession, raw_folder: str, min_days: int = rules.MIN_GAP_DAYS
) -> DataFrame:
    """Find date ranges in which a source has no orders, which suggest missing or partial extracts."""
    return rules.order_date_gaps(
        conform(RawZone.at(spark, raw_folder), ORDERS), min_days
    )
