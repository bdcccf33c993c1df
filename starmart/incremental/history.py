"""SCD Type 2 client history built from full extracts, and point-in-time joins of sales to that history."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from starmart.execution import materialize, scratch_space, create_small_df
from starmart.functions.dates import date_key
from starmart.functions.text import normalize_key
from starmart.operators.ranking import keep_first
from starmart.operators.skew import skew_aware_lookup
from starmart.sources.datasets import ROW_NO
from starmart.sources.keyed_table import KeyedTable
from starmart.warehouse.consolidation import ROW_ORDER, with_line_amount
from starmart.warehouse.dimensions import CLIENT_ATTRIBUTES
from starmart.warehouse.lines import OrderLines

_KEY = "bk_customer_id"
_SCHEMA = (
    f"{_KEY} string, version int, company_name string, city string, country string, region string, "
    "valid_from date, valid_to date, end_reason string"
)


class ClientHistory:
    """A persisted SCD Type 2 history. A version spans consecutive extracts in which a client has the same attributes.

    ``valid_to`` is exclusive: it is the date of the next extract, in which the client was ``changed`` or ``removed``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = KeyedTable(
            spark, f"{folder}/versions", _SCHEMA, [_KEY, "version"]
        )
        self._applied = KeyedTable(
            spark, f"{folder}/extracts", "extract_date date", ["extract_date"]
        )

    def read(self) -> DataFrame:
        """Return all client versions as of the last completed :meth:`extend`."""
        return self._versions.read(before=self._applied.next_version())

    def extend(self, extracts: DataFrame) -> None:
        """Apply the extracts, identified by ``extract_date``, that are not yet in the history.

        Undated rows are ignored, and only newly opened or closed versions are written. Raises ``ValueError`` if a new
        extract is older than one already applied.
        """
        applied_dates = _collect_extract_dates(self._applied.read())
        new_dates = sorted(_collect_extract_dates(extracts) - applied_dates)
        if not new_dates:
            return
        if applied_dates and new_dates[0] < max(applied_dates):
            raise ValueError(
                f"the extract of {new_dates[0]} is older than the history, which must be built anew for it"
            )
        commit_version = self._applied.next_version()
        with scratch_space(self._spark):
            latest = keep_first(self.read(), [_KEY], [desc("version")])
            self._versions.commit(
                _compute_changed_versions(
                    latest, _deduplicate_extracts(extracts, new_dates), new_dates
                ),
                commit_version,
            )
            self._applied.commit(
                create_small_df(self._spark, zip(new_dates), "extract_date date"),
                commit_version,
            )


def _collect_extract_dates(df: DataFrame) -> set[datetime.date]:
    """Collect the distinct extract dates. One per day at most, which bounds this collect and the rows per client."""
    return {
        day
        for (day,) in df.select(col("extract_date").try_cast("date"))
        .distinct()
        .dropna()
        .collect()
    }


def _deduplicate_extracts(extracts: DataFrame, dates: list[datetime.date]) -> DataFrame:
    """Keep the first row per client for each extract in ``dates``. ``place`` is the extract's 1-based index."""
    extract_date = col("extract_date").try_cast("date")
    snapshots = extracts.withColumnRenamed("companyname", "company_name").select(
        normalize_key("customerid").alias(_KEY),
        array_position(lit(dates), extract_date).cast("int").alias("place"),
        extract_date.alias("valid_from"),
        *CLIENT_ATTRIBUTES,
        ROW_NO,
    )
    return keep_first(
        snapshots.filter(f"place > 0 AND {_KEY} IS NOT NULL"), [_KEY, "place"], [ROW_NO]
    ).drop(ROW_NO)


def _compute_changed_versions(
    latest: DataFrame, snapshots: DataFrame, dates: list[datetime.date]
) -> DataFrame:
    """Return new or newly closed versions, seeded by each client's latest version at ``place`` 0 (-1 if closed)."""
    seed_rows = latest.withColumn("place", expr("if(valid_to IS NULL, 0, -1)")).drop(
        "valid_to", "end_reason"
    )
    window = Window.partitionBy(_KEY).orderBy("place")
    attributes = struct(*CLIENT_ATTRIBUTES)
    is_unchanged = (lag("place").over(window) == col("place") - 1) & (
        lag(attributes).over(window) == attributes
    )
    increments = seed_rows.unionByName(snapshots, allowMissingColumns=True).withColumns(
        {
            "step": coalesce("version", when(is_unchanged, 0), lit(1)),
            "next_place": lead("place").over(window),
        }
    )
    grouped = increments.withColumn("version", F.sum("step").over(window)).groupBy(
        _KEY, "version", *CLIENT_ATTRIBUTES
    )
    last_index = F.max("place")
    valid_to = get(lit(dates), last_index)
    end_reason = when(F.max("next_place") == last_index + 1, "changed").when(
        valid_to.isNotNull(), "removed"
    )
    versions = grouped.agg(
        F.min("valid_from").alias("valid_from"),
        valid_to.alias("valid_to"),
        end_reason.alias("end_reason"),
    )
    return versions.filter(isnotnull("valid_to") | (col("valid_from") >= dates[0]))


def join_client_as_of_order(
    orders: DataFrame, lines: OrderLines, history: DataFrame
) -> DataFrame:
    """Join each fact to the client version effective on its order date. ``match_status`` explains unmatched rows.

    Each client's versions are collected into an array, allowing an equi-join per order instead of a range join per line.
    """
    headers = materialize(
        orders.selectExpr("orderid", f"customerid AS {_KEY}", "date(order_ts) AS day")
    )
    version_struct = struct(
        "valid_from", "valid_to", struct("version", *CLIENT_ATTRIBUTES).alias("client")
    )
    versions = history.groupBy(_KEY).agg(collect_list(version_struct).alias("versions"))
    as_of_expr = "get(filter(versions, v -> v.valid_from <= day AND coalesce(v.valid_to > day, true)), 0).client"
    match_status = (
        when(isnull("versions"), "unknown client")
        .when(isnull("day"), "undated")
        .when(isnull("client"), "not listed")
        .otherwise("matched")
    )
    enriched = skew_aware_lookup(headers, versions, [_KEY], ["orderid"]).withColumn(
        "client", expr(as_of_expr)
    )
    enriched = enriched.withColumn("match_status", match_status).drop("versions")
    facts = with_line_amount(lines.with_orders(enriched)).select(
        *ROW_ORDER, *enriched.columns, "total_amount"
    )
    return lines.in_source_order(facts).select(
        "fact_id",
        col("orderid").alias("bk_order_id"),
        date_key("day").alias("sk_date"),
        "total_amount",
        _KEY,
        "client.*",
        "match_status",
    )
