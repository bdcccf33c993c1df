"""Mappings from employees to territories and from territories to sales regions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, shiftright

from starmart.execution import map_concurrently
from starmart.functions.text import clean_text
from starmart.operators.aggregates import concat_distinct, concat_ordered
from starmart.operators.columns import find_column
from starmart.operators.joins import lookup, drop_null_keys
from starmart.sources.datasets import ROW_NO
from starmart.sources.raw_zone import RawZone, parse_table_name
from starmart.warehouse.consolidation import ROW_ORDER, consolidate, scope_key
from starmart.warehouse.entities import (
    EMPLOYEE_TERRITORIES,
    REGIONS,
    TERRITORIES,
    UNKNOWN,
)

NO_TERRITORY = "No Territory"
NO_REGION = "No Region"

# Row numbers are unique within an extract, so each range bucket holds at most 2^14 rows.
_RANGE_BUCKET_BITS = 14


@dataclass(frozen=True)
class TerritoryMap:
    """The consolidated assignment, territory and region tables of a raw zone."""

    raw: RawZone
    by_source: bool = False

    def assignments(self) -> DataFrame:
        """Return the distinct (``bk_employee_id``, ``territoryid``) pairs with their row order in the extracts."""
        pairs = consolidate(
            self.raw, EMPLOYEE_TERRITORIES, self.by_source
        ).withColumnRenamed("employeeid", "bk_employee_id")
        return drop_null_keys(pairs, ["bk_employee_id"]).select(
            *self._key("bk_employee_id"), "territoryid", *ROW_ORDER
        )

    def territories(self) -> DataFrame:
        """Return each ``territoryid`` with its ``regionid`` and its name as ``territory``."""
        return consolidate(self.raw, TERRITORIES, self.by_source).select(
            *self._key("territoryid"),
            "regionid",
            clean_text("territorydescription").alias("territory")
        )

    def regions(self) -> DataFrame:
        """Return each ``regionid`` with its name as ``region``."""
        return drop_null_keys(
            consolidate(self.raw, REGIONS, self.by_source), ["regionid"]
        ).select(
            *self._key("regionid"), clean_text("regiondescription").alias("region")
        )

    def covered_by(self, employees: DataFrame) -> DataFrame:
        """Return one row per assignment that has a matching employee, territory and region."""
        territory_regions = lookup(
            self.territories(), self.regions(), self._key("regionid"), "inner"
        )
        assignments = lookup(
            self.assignments(), territory_regions, self._key("territoryid"), "inner"
        )
        employee_details = employees.select(
            *self._key("bk_employee_id"), "employee_name", "title"
        )
        return lookup(
            assignments, employee_details, self._key("bk_employee_id"), "inner"
        ).select(
            *self._key("bk_employee_id"),
            "territoryid",
            "employee_name",
            "title",
            "region",
            "territory"
        )

    def with_lists(self, employees: DataFrame) -> DataFrame:
        """Add each employee's ``territories``, in assignment order, and distinct regions as ``sales_region``.

        Employees with none default to ``No Territory`` or ``No Region``. If a required extract is missing or
        empty, the value is ``Unknown`` instead. Each list is a single string and is never truncated, so one
        employee's territory names must fit in a row.
        """
        available_tables = self._delivered_tables()
        if not {EMPLOYEE_TERRITORIES.table, TERRITORIES.table} <= available_tables:
            return employees.withColumns(
                {"sales_region": lit(UNKNOWN), "territories": lit(UNKNOWN)}
            )
        territory_regions = lookup(
            self.territories(), self.regions(), self._key("regionid")
        )
        assignments = lookup(
            self.assignments(), territory_regions, self._key("territoryid")
        )
        if (
            REGIONS.table not in available_tables
            or not self._territories_name_regions()
        ):
            assignments = assignments.withColumn("region", lit(UNKNOWN))
        joined_df = employees.join(
            self._lists(assignments), self._key("bk_employee_id"), "left"
        )
        return joined_df.fillna(
            {"sales_region": NO_REGION, "territories": NO_TERRITORY}
        )

    def _lists(self, assignments: DataFrame) -> DataFrame:
        """Concatenate names per employee, pre-aggregating by range bucket to spread large sorts across tasks."""
        employee_key = self._key("bk_employee_id")
        range_bucket = shiftright(ROW_NO, _RANGE_BUCKET_BITS).alias("stretch")
        partial_aggregates = assignments.groupBy(
            *employee_key, "source_rank", range_bucket
        ).agg(
            collect_set("region").alias("regions"),
            concat_ordered("territory", [ROW_NO]).alias("territories"),
        )
        return partial_aggregates.groupBy(*employee_key).agg(
            concat_distinct("regions").alias("sales_region"),
            concat_ordered("territories", ["source_rank", "stretch"]).alias(
                "territories"
            ),
        )

    def _key(self, name: str) -> list[str]:
        return scope_key(self.by_source, name)

    def _delivered_tables(self) -> set[str]:
        datasets = self.raw.datasets(
            EMPLOYEE_TERRITORIES.table, TERRITORIES.table, REGIONS.table
        )
        empty_flags = map_concurrently(
            self.raw.spark, lambda df: df.isEmpty(), datasets.values()
        )
        return {
            parse_table_name(name)
            for name, is_empty in zip(datasets, empty_flags, strict=True)
            if not is_empty
        }

    def _territories_name_regions(self) -> bool:
        return any(
            find_column(df, "regionid")
            for df in self.raw.datasets(TERRITORIES.table).values()
        )
