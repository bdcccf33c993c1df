"""Star schema table definitions, build and storage logic, and the denormalized view."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from starmart.execution import map_concurrently, materialize, run_concurrently
from starmart.functions.dates import year_month
from starmart.operators.columns import resolve_aliases
from starmart.operators.joins import lookup
from starmart.operators.skew import skew_aware_lookup
from starmart.sources import storage
from starmart.sources.datasets import write_parquet
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import (
    consolidate,
    consolidated_orders,
    scope_key,
    with_line_amount,
)
from starmart.warehouse.dimensions import (
    build_client_dimension,
    build_date_dimension,
    build_employee_dimension,
    build_employee_roster,
)
from starmart.warehouse.entities import CUSTOMERS, EMPLOYEES
from starmart.warehouse.fact import DIMENSION_KEYS, line_aggregates, build_sales_fact
from starmart.warehouse.lines import OrderLines
from starmart.warehouse.territories import TerritoryMap

UNKNOWN_EMPLOYEE = "Unknown Employee"
# Partition column for tables with a date key. It appears only in directory names, not in the table schema or data files.
YEAR_PARTITION_COLUMN = "order_year"


@dataclass(frozen=True)
class Table:
    """A warehouse table definition: name, staging name, primary key and optional date key for partitioning."""

    name: str
    staging_name: str
    primary_key: str
    dated_by: str | None = None

    def staging_path(self, staging_folder: str) -> str:
        return f"{staging_folder}/{self.staging_name}.parquet"

    def parquet_path(self, warehouse_folder: str) -> str:
        return f"{warehouse_folder}/{self.name}.parquet"

    def csv_path(self, warehouse_folder: str) -> str:
        return f"{warehouse_folder}/{self.name}.csv"

    def store(self, df: DataFrame, warehouse_folder: str) -> None:
        """Overwrite the Parquet table. If it has a date key, partition by year and sort within files, without a shuffle."""
        path = self.parquet_path(warehouse_folder)
        if self.dated_by is None:
            write_parquet(df, path)
            return
        self._write_by_year(df, path, "overwrite")
        if not _has_year_partitions(df.sparkSession, path):
            # An empty partitioned write produces no data files, so write an empty file to preserve the schema.
            write_parquet(df.limit(0), path)

    def append(self, df: DataFrame, warehouse_folder: str) -> None:
        """Append rows to the Parquet table, matching its existing partition layout."""
        path = self.parquet_path(warehouse_folder)
        if _has_year_partitions(df.sparkSession, path):
            self._write_by_year(df, path, "append")
        else:
            df.write.parquet(path, "append")

    def _write_by_year(self, df: DataFrame, path: str, mode: str) -> None:
        with_year_df = df.withColumn(
            YEAR_PARTITION_COLUMN, expr(f"{self.dated_by} div 10000")
        )
        sorted_df = with_year_df.sortWithinPartitions(
            YEAR_PARTITION_COLUMN, self.dated_by, self.primary_key
        )
        sorted_df.write.option("partitionOverwriteMode", "static").parquet(
            path, mode, YEAR_PARTITION_COLUMN
        )


def _has_year_partitions(spark: SparkSession, path: str) -> bool:
    return any(
        name.startswith(YEAR_PARTITION_COLUMN)
        for name in storage.list_names(spark, path)
    )


DIM_DATE = Table("DimDate", "cleaned_date", "sk_date")
DIM_CLIENT = Table("DimClient", "cleaned_clients", "sk_client")
DIM_EMPLOYEE = Table("DimEmployee", "cleaned_employees", "sk_employee")
FACT_SALES = Table("FactSales", "cleaned_sales", "fact_id", dated_by="sk_date")
TABLES = (DIM_DATE, DIM_CLIENT, DIM_EMPLOYEE, FACT_SALES)


def build_clients_and_roster(raw: RawZone, by_source: bool = False) -> list[DataFrame]:
    """Build the client dimension and the employee roster, which provide the surrogate keys the fact table references."""
    return run_concurrently(
        raw.spark,
        lambda: build_client_dimension(
            consolidate(raw, CUSTOMERS, by_source), by_source
        ),
        lambda: build_employee_roster(
            consolidate(raw, EMPLOYEES, by_source), by_source
        ),
    )


class FactInputs(NamedTuple):
    """Inputs to the fact table, in the argument order of :func:`build_sales_fact`."""

    orders: DataFrame
    lines: OrderLines
    clients: DataFrame
    roster: DataFrame


def prepare_fact_inputs(
    raw: RawZone, by_source: bool = False, guess_dates: bool = False
) -> FactInputs:
    """Prepare all inputs concurrently. Orders are consolidated once and reused by the fact table and date dimension."""
    header_columns = (
        *scope_key(by_source, "orderid"),
        "customerid",
        "employeeid",
        "order_ts",
        "delivery_status",
    )

    def prepare_order_lines() -> tuple[OrderLines, list[float]]:
        lines = OrderLines(raw, by_source)
        return lines, lines.cuts

    orders, (lines, _), dimensions = run_concurrently(
        raw.spark,
        lambda: materialize(
            consolidated_orders(raw, by_source, guess_dates).select(*header_columns)
        ),
        prepare_order_lines,
        lambda: build_clients_and_roster(raw, by_source),
    )
    return FactInputs(orders, lines, *dimensions)


class Star(NamedTuple):
    """The three dimensions and the fact table, in the order of ``TABLES``."""

    dates: DataFrame
    clients: DataFrame
    employees: DataFrame
    facts: DataFrame

    @classmethod
    def plan(
        cls, raw: RawZone, by_source: bool = False, guess_dates: bool = False
    ) -> "Star":
        """Build the star schema lazily, for jobs that read each table once. Only shared inputs are materialized.

        By default, matching ids across sources identify the same order, customer or employee. With ``by_source``,
        keys are scoped to their source, and clients, employees and facts get a ``source`` column. With
        ``guess_dates``, order date formats are inferred instead of being limited to the known formats.
        """
        orders, lines, clients, roster = prepare_fact_inputs(
            raw, by_source, guess_dates
        )
        employees, facts = run_concurrently(
            raw.spark,
            lambda: build_employee_dimension(roster, TerritoryMap(raw, by_source)),
            lambda: build_sales_fact(orders, lines, clients, roster),
        )
        return cls(build_date_dimension(orders).coalesce(1), clients, employees, facts)

    @classmethod
    def build(
        cls, raw: RawZone, by_source: bool = False, guess_dates: bool = False
    ) -> "Star":
        """Like :meth:`plan`, but materialize the tables concurrently so they can be read repeatedly."""
        star = cls.plan(raw, by_source, guess_dates)
        # total_amount is by far the widest column and is cheaper to recompute than to materialize.
        lazy_dfs = [star.dates, star.employees, star.facts.drop("total_amount")]
        dates, employees, facts = map_concurrently(raw.spark, materialize, lazy_dfs)
        return cls(
            dates,
            star.clients,
            employees,
            with_line_amount(facts).select(*star.facts.columns),
        )

    @classmethod
    def read(
        cls, spark: SparkSession, warehouse_folder: str, year: int | None = None
    ) -> "Star":
        """Read a warehouse from Parquet, accepting ``date_key`` as an alias for the date dimension's key.

        Pass ``year`` to read only that year's partition of the fact table; the other partitions are pruned.
        """
        paths = [table.parquet_path(warehouse_folder) for table in TABLES]
        star = cls(
            *map_concurrently(spark, lambda path: spark.read.parquet(path), paths)
        )
        if year is not None and YEAR_PARTITION_COLUMN in star.facts.columns:
            star = star._replace(
                facts=star.facts.filter(col(YEAR_PARTITION_COLUMN) == year)
            )
        dates = resolve_aliases(star.dates, {"sk_date": ("date_key",)})
        return star._replace(dates=dates, facts=star.facts.drop(YEAR_PARTITION_COLUMN))

    def write(self, warehouse_folder: str) -> None:
        """Overwrite the four Parquet tables of a warehouse."""
        dfs_by_table = self.tables()
        map_concurrently(
            self.facts.sparkSession,
            lambda table: table.store(dfs_by_table[table], warehouse_folder),
            TABLES,
        )

    def tables(self) -> dict[Table, DataFrame]:
        """Return the four DataFrames keyed by table definition."""
        return dict(zip(TABLES, self, strict=True))

    @property
    def by_source(self) -> bool:
        """Whether ids are scoped to their source."""
        return "source" in self.facts.columns

    def orders(self) -> DataFrame:
        """Aggregate facts to one row per order, with dimension keys, delivery status, ``fact_rows`` and ``revenue``."""
        header_columns = (
            *scope_key(self.by_source, "bk_order_id"),
            *DIMENSION_KEYS,
            "delivery_status",
        )
        return self.facts.groupBy(*header_columns).agg(*line_aggregates())

    def view(self, unknown_employee: str | None = UNKNOWN_EMPLOYEE) -> DataFrame:
        """Return the fact table denormalized with its date, employee and client attributes."""
        employee_renames = {
            "title": "emp_title",
            "city": "emp_city",
            "country": "emp_country",
        }
        employees = self.employees.drop("source").withColumnsRenamed(employee_renames)
        clients = self.clients.drop("source").withColumnRenamed(
            "region", "client_region"
        )
        # Safe to broadcast: the date dimension has at most one row per calendar day, regardless of fact table size.
        dates = broadcast(self.dates.withColumn("year_month", year_month("full_date")))
        # Join employees after clients to avoid shuffling a territory list with every fact row.
        joined_df = skew_aware_lookup(self.facts, clients, ["sk_client"], ["fact_id"])
        joined_df = skew_aware_lookup(
            joined_df, employees, ["sk_employee"], ["fact_id"], counted_in=self.facts
        )
        columns = dict.fromkeys(
            [
                *self.facts.columns,
                *self.dates.columns,
                *employees.columns,
                *clients.columns,
            ]
        )
        filled_df = joined_df.withColumn(
            "employee_name", coalesce("employee_name", lit(unknown_employee))
        )
        return lookup(filled_df, dates, ["sk_date"]).select(*columns, "year_month")
