"""Append a new source's flat text export to an existing warehouse without modifying any stored row.

Each step inserts only the rows missing from its table, so a batch can be split or replayed. An interrupted batch
must be rerun before anything else is added. A full build replaces the warehouse tables, so all batches must then
be reloaded, using a new folder for the source's own tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from starmart.execution import materialize, run_concurrently, scratch_space
from starmart.incremental.ledger import MEASURES_SCHEMA
from starmart.operators.columns import add_absent_columns
from starmart.operators.joins import null_safe_join
from starmart.operators.ranking import keep_first
from starmart.operators.running import number_rows
from starmart.operators.skew import skew_aware_lookup
from starmart.plans.validate import validate
from starmart.sources import storage
from starmart.sources.datasets import ROW_NO, Dataset
from starmart.sources.keyed_table import KeyedTable
from starmart.warehouse.consolidation import with_line_amount
from starmart.warehouse.dimensions import build_date_dimension
from starmart.warehouse.fact import with_dimension_keys
from starmart.warehouse.star import (
    DIM_CLIENT,
    DIM_DATE,
    DIM_EMPLOYEE,
    FACT_SALES,
    Star,
    Table,
)
from starmart.warehouse.territories import NO_REGION, NO_TERRITORY
from starmart.warehouse.text_exports import parse_text_rows

_HEADER_SCHEMA = "orderid bigint, sk_client bigint, sk_employee bigint, sk_date int, delivery_status string"
_LINE_SCHEMA = f"{_HEADER_SCHEMA}, productid bigint, fact_id bigint, {MEASURES_SCHEMA}"


class FlatSource:
    """A flat-file source for a warehouse built by source. ``folder`` holds its deduplicated orders and lines."""

    def __init__(
        self, spark: SparkSession, warehouse_folder: str, name: str, folder: str
    ):
        self._spark = spark
        self._warehouse = warehouse_folder
        self._name = name
        self._orders = KeyedTable(
            spark, f"{folder}/orders", _HEADER_SCHEMA, ["orderid"]
        )
        self._lines = KeyedTable(
            spark, f"{folder}/lines", _LINE_SCHEMA, ["orderid", "productid"]
        )
        self._set_aside_path = f"{folder}/set_aside.parquet"

    def add(self, batch: Dataset) -> DataFrame:
        """Append a batch's new rows to the Parquet tables and return the validation report.

        Deduplication keeps the first row of each order, order line, customer and employee, ordered by batch and then
        by ``row_no`` or file position. New rows continue their table's surrogate key sequence. Rows without an
        order id are quarantined.
        """
        star = Star.read(self._spark, self._warehouse)
        if not star.by_source:
            raise ValueError(
                "a further source needs a warehouse whose keys are scoped by source"
            )
        with scratch_space(self._spark):
            # The unparsed values are only needed for quarantined rows.
            lineage_columns = {
                "source": lit(self._name),
                "written": when(isnull("orderid"), col("written")),
            }
            parsed_df = materialize(
                parse_text_rows(batch.in_order()).withColumns(lineage_columns)
            )
            valid_df = parsed_df.filter("orderid IS NOT NULL").drop("written")
            territory_defaults = {
                "sales_region": lit(NO_REGION),
                "territories": lit(NO_TERRITORY),
            }
            clients = valid_df.withColumnRenamed("customerid", "bk_customer_id")
            employees = valid_df.withColumnRenamed(
                "employeeid", "bk_employee_id"
            ).withColumns(territory_defaults)
            orders, *_ = run_concurrently(
                self._spark,
                lambda: materialize(_get_new_rows(self._orders, valid_df)),
                lambda: self._add_members(
                    DIM_CLIENT, star.clients, clients, "bk_customer_id"
                ),
                lambda: self._add_members(
                    DIM_EMPLOYEE, star.employees, employees, "bk_employee_id"
                ),
                lambda: self._put_aside(
                    parsed_df.filter("orderid IS NULL").select(ROW_NO, "written.*")
                ),
            )
            star = Star.read(self._spark, self._warehouse)
            self._add_orders(orders, star)
            self._add_facts(valid_df, star.facts)
        return validate(self._spark, self._warehouse)

    def set_aside(self) -> DataFrame:
        """Return the unparsed rows from all batches that were quarantined for a missing or invalid order id."""
        return self._spark.read.parquet(self._set_aside_path)

    def _put_aside(self, df: DataFrame) -> None:
        if storage.exists(self._spark, self._set_aside_path):
            df = null_safe_join(
                df,
                self._spark.read.schema(df.schema).parquet(self._set_aside_path),
                df.columns,
                "anti",
            )
        df.write.mode("append").parquet(self._set_aside_path)

    def _add_members(
        self, table: Table, existing_df: DataFrame, df: DataFrame, business_key: str
    ) -> None:
        new_members = keep_first(
            df.dropna(subset=business_key), [business_key], [ROW_NO]
        ).join(existing_df, ["source", business_key], "left_anti")
        keyed_members = number_rows(
            new_members,
            table.primary_key,
            [ROW_NO],
            _max_key(existing_df, table.primary_key) + 1,
        )
        self._append(table, existing_df, keyed_members)

    def _add_orders(self, orders: DataFrame, star: Star) -> None:
        self._append(
            DIM_DATE,
            star.dates,
            build_date_dimension(orders)
            .join(star.dates, "sk_date", "left_anti")
            .coalesce(1),
        )
        keyed_orders = with_dimension_keys(
            orders, star.clients, star.employees, by_source=True
        )
        self._orders.commit(keyed_orders, self._orders.next_version())

    def _add_facts(self, df: DataFrame, facts: DataFrame) -> None:
        """Assign fact ids to new lines in the source's own table, then append those missing from the fact table."""
        version = self._lines.next_version()
        max_fact_id = _max_key(facts, "fact_id")
        incoming_lines = df.select(
            ROW_NO, *self._lines.key, "quantity", "unit_price", "discount"
        )
        new_lines = materialize(_get_new_rows(self._lines, incoming_lines))
        headers = self._orders.read(matching=new_lines.select("orderid"))
        joined = skew_aware_lookup(new_lines, headers, ["orderid"], [ROW_NO], "inner")
        next_fact_id = (
            max(max_fact_id, self._lines.highest_ever("fact_id", before=version) or 0)
            + 1
        )
        self._lines.commit(
            with_line_amount(
                number_rows(
                    joined, "fact_id", [ROW_NO], next_fact_id, new_lines.count()
                )
            ),
            version,
        )
        pending_facts = (
            self._lines.read()
            .filter(col("fact_id") > max_fact_id)
            .withColumnRenamed("orderid", "bk_order_id")
        )
        self._append(
            FACT_SALES, facts, pending_facts.withColumn("source", lit(self._name))
        )

    def _append(self, table: Table, existing_df: DataFrame, df: DataFrame) -> None:
        table.append(
            add_absent_columns(df, dict(existing_df.dtypes)).select(
                *existing_df.columns
            ),
            self._warehouse,
        )


def _get_new_rows(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Return the first row for each key that is not yet in the table."""
    existing_keys = table.read(matching=df.select(*table.key)).select(*table.key)
    return null_safe_join(
        keep_first(df, table.key, [ROW_NO]), existing_keys, table.key, "left_anti"
    )


def _max_key(df: DataFrame, key: str) -> int:
    return df.agg(F.max(key)).first()[0] or 0
