"""Tests for CSV I/O and the raw zone. All file contents are synthetic."""

import json
import random
from datetime import datetime
from decimal import Decimal

import pytest

from starmart.execution import create_small_df
from starmart.operators.columns import ColumnClashError
from starmart.plans.queries import transform_raw_to_staging
from starmart.plans.transform import SKIPPED_FILE
from starmart.profiling.queries import preview_raw_tables
from starmart.reports.queries import kpi_summary
from starmart.sources.csv_files import read_csv, write_csv
from starmart.sources.errors import READ_ERRORS, UnreadableDatasetError
from starmart.sources.queries import raw_inventory
from starmart.sources.raw_zone import RawZone, ReadOptions
from starmart.sources.systems import ExportFolder
from starmart.warehouse.consolidation import deduplicate_raw
from starmart.warehouse.entities import ORDERS
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows
from tests.sessions import session_settings


def write_files(base_dir, files):
    for name, text in files.items():
        (base_dir / name).parent.mkdir(exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(' \t\r\n",\\#0aé\xa0', k=rng.randint(1, 6)))
        for _ in range(3000)
    ] + ["x" * 100_000]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    write_csv(
        create_small_df(spark, rows, "first string, number int, last string"),
        f"{tmp_path}/texts",
    )
    assert_same_rows(collect_rows(read_csv(spark, f"{tmp_path}/texts")), rows)


def test_csv_round_trip_preserves_types_but_converts_empty_string_and_nan_to_null(
    spark, tmp_path
):
    preserved_values = (Decimal("1e-10"), datetime(2021, 3, 14, 2, 30, 0, 1))
    schema = "text string, rate double, amount decimal(37,10), moment timestamp_ntz"
    write_csv(
        create_small_df(spark, [("", float("nan"), *preserved_values)], schema),
        f"{tmp_path}/typed",
    )
    assert collect_rows(read_csv(spark, f"{tmp_path}/typed")) == [
        (None, None, *preserved_values)
    ]
    assert ",,0.0000000001," in "".join(
        path.read_text() for path in (tmp_path / "typed").glob("*.csv")
    )


def test_binary_columns_are_written_as_hex_strings(spark, tmp_path):
    write_csv(
        create_small_df(
            spark, [(1, b'\x00\xff"\n'), (2, None)], "id int, photo binary"
        ),
        f"{tmp_path}/photos",
    )
    assert_same_rows(
        collect_rows(read_csv(spark, f"{tmp_path}/photos")),
        [(1, "00FF220A"), (2, None)],
    )


def test_deduplication_aligns_sources_by_header_and_keeps_first_row_in_file_order(
    spark, tmp_path
):
    files = {
        "desk_orders/file b.csv": "Order ID,Employee ID\n1,7.0\n3,8.0\n",
        "desk_orders/file a.csv": "Order ID,Employee ID\n2,4.0\n2,5.0\n1,6.0\n",
        "web_orders.csv": "\N{BYTE ORDER MARK} CustomerID ,order_id\r\nx,1\r\n ab ,4\r\n",
    }
    orders_df = deduplicate_raw(RawZone.at(spark, write_files(tmp_path, files)), ORDERS)
    expected = [(1, 6, None), (2, 4, None), (3, 8, None), (4, None, " ab ")]
    assert_same_rows(
        collect_rows(orders_df.select("orderid", "employeeid", "customerid")), expected
    )


def test_parquet_without_row_numbers_is_read_in_file_order(spark, tmp_path):
    df = spark.range(0, 900, 1, 3).selectExpr("id % 400 AS orderid", "id AS employeeid")
    df.write.parquet(f"{tmp_path}/web_orders")
    assert (
        deduplicate_raw(RawZone.at(spark, str(tmp_path)), ORDERS)
        .filter("orderid = employeeid")
        .count()
        == 400
    )


@pytest.mark.parametrize(
    ("note", "is_split"), [('"says ""hi"", twice"', True), ('"two\n1,2,lines"', False)]
)
def test_large_csv_is_split_unless_it_has_multiline_records(
    spark, tmp_path, note, is_split
):
    def build_csv(employee_ids):
        return "orderid,employeeid,notes\n" + "".join(
            f"{n % 700},{n},{note}\n" for n in employee_ids
        )

    raw_dir = write_files(
        tmp_path,
        {
            "a_orders/1.csv": build_csv(range(900)),
            "a_orders/2.csv": build_csv(range(900, 1500)),
        },
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        df = RawZone.at(spark, raw_dir).open("a_orders").in_order()
        assert (df.rdd.getNumPartitions() > 2) == is_split
        rows = df.orderBy("row_no").collect()
    assert [int(row.employeeid) for row in rows] == list(range(1500))
    assert len({row.row_no for row in rows}) == 1500
    assert {row.notes for row in rows} == {note[1:-1].replace('""', '"')}


@pytest.mark.parametrize(
    ("ending", "body", "expected", "is_split"),
    [
        ("\n", "1,a\rb\n2,c\n", [("1", "a\rb"), ("2", "c")], False),
        ("\n", "2,c\n   \n3,d\n", [("2", "c"), ("   ", None), ("3", "d")], False),
        ("\n", '1,"a\nb"\n', [("1", "a\nb")], False),
        ("\n", "1,a\r\n2,b\n", [("1", "a\r"), ("2", "b")], False),
        ("\n", "1, a \n\n,\n", [("1", " a "), (None, None)], True),
        ("\r\n", '1,"a,b"\r\n\r\n2,c\r\n', [("1", "a,b"), ("2", "c")], True),
    ],
)
def test_csv_parsing_is_independent_of_file_size(
    spark, tmp_path, ending, body, expected, is_split
):
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        for copies in (1, 300):
            write_files(
                tmp_path, {f"{copies}.csv": f"id,t{ending}{body * copies}9,last"}
            )
            df = read_csv(spark, f"{tmp_path}/{copies}.csv")
            assert_same_rows(collect_rows(df), [*expected * copies, ("9", "last")])
        assert (df.rdd.getNumPartitions() > 1) == is_split


def test_export_folder_supports_custom_null_values(spark, tmp_path):
    export_dir = write_files(
        tmp_path, {"a_customers.csv": "id,region,no.\nNULL,NA,n/a\n"}
    )
    dataset = ExportFolder("a", export_dir, null_values=["NULL", "n/a"]).read(
        spark, "Customers"
    )
    assert collect_rows(dataset.rows.drop("row_no")) == [(None, "NA", None)]


def test_source_discovery_ignores_prefixes_without_order_system_tables(spark, tmp_path):
    files = dict.fromkeys(
        ["a_orders.csv", "a_invoices.csv", "customer_extracts.csv"], "id\n1\n"
    )
    assert RawZone.at(spark, write_files(tmp_path, files)).names == [
        "a_invoices",
        "a_orders",
    ]


def test_source_priority_overrides_alphabetical_order(spark, tmp_path):
    raw_dir = write_files(
        tmp_path, {"a_orders.csv": "orderid\n1\n", "b_orders.csv": "orderid\n1\n"}
    )
    assert (
        deduplicate_raw(RawZone.at(spark, raw_dir, priority=["b"]), ORDERS)
        .first()
        .source
        == "b"
    )


def test_unreadable_datasets_are_reported_and_skipped_on_request(spark, tmp_path):
    files = {
        "a_orders.csv": "",
        "b_orders.parquet": "not Parquet",
        "c_orders.csv": "orderid\n1\n",
        "notes.txt": "x",
    }
    raw = RawZone.at(
        spark, write_files(tmp_path, files), rules=ReadOptions(skip_damaged=True)
    )
    assert list(raw.first_available("orders", "products")) == ["c_orders"]
    assert set(raw.skipped) == {"a_orders", "b_orders"}
    assert collect_rows(raw.inventory()) == [("c_orders", 1, 1)]


def test_corrupt_dataset_fails_reports_but_standalone_transform_logs_it_as_skipped(
    spark, tmp_path
):
    files = {
        "raw/a_orders.csv": "orderid\n1\n",
        "raw/a_order_details.csv": "orderid,productid,unitprice,quantity,discount\n1,1,5,1,0\n",
        "raw/b_order_details.parquet": "not Parquet",
    }
    raw_dir = f"{write_files(tmp_path, files)}/raw"
    for report in (kpi_summary, raw_inventory):
        with pytest.raises(UnreadableDatasetError, match="b_order_details"):
            report(spark, raw_dir)
    staged_df = transform_raw_to_staging(spark, raw_dir, f"{tmp_path}/staging")
    assert staged_df.filter("dataset = 'cleaned_sales'").first().revenue == 5
    assert list(json.loads((tmp_path / "staging" / SKIPPED_FILE).read_text())) == [
        "b_order_details"
    ]


def test_cluster_failure_is_not_treated_as_corrupt_dataset(spark):
    def failing_job():
        spark.range(1).selectExpr("raise_error('lost executor')").collect()

    with pytest.raises(READ_ERRORS, match="lost executor"):
        RawZone(
            spark, {"a_orders": failing_job}, rules=ReadOptions(skip_damaged=True)
        ).datasets()


@pytest.mark.parametrize("header", ["Order ID,order_id", "id,ID"])
def test_rejects_headers_that_collide_after_normalization(spark, tmp_path, header):
    with pytest.raises(ColumnClashError):
        deduplicate_raw(
            RawZone.at(
                spark, write_files(tmp_path, {"a_orders.csv": f"{header}\n1,2\n"})
            ),
            ORDERS,
        )


def test_rejects_dataset_files_with_different_column_order(spark, tmp_path):
    files = {
        "a_orders/1.csv": "orderid,employeeid\n1,2\n",
        "a_orders/2.csv": "employeeid,orderid\n3,4\n",
    }
    with pytest.raises(READ_ERRORS):
        deduplicate_raw(
            RawZone.at(spark, write_files(tmp_path, files)), ORDERS
        ).collect()


def test_missing_dataset_returns_empty_df_with_declared_schema(spark, tmp_path):
    orders_df = deduplicate_raw(RawZone.at(spark, f"{tmp_path}/absent"), ORDERS)
    assert orders_df.isEmpty() and set(ORDERS.types.items()) <= set(orders_df.dtypes)


def test_preview_returns_first_rows_by_row_number(spark, odd_zone):
    previews = preview_raw_tables(spark, odd_zone).orderBy("position").collect()
    with connect_duckdb(odd_zone) as conn:
        first_rows = conn.sql(
            "SELECT * EXCLUDE (row_no) FROM sql_orders ORDER BY row_no LIMIT 3"
        )
        records = [
            zip(first_rows.columns, row, strict=True) for row in first_rows.fetchall()
        ]
    expected = [
        {name: value for name, value in record if value is not None}
        for record in records
    ]
    assert len(previews) == 12 * 3
    assert [
        json.loads(row.record) for row in previews if row.dataset == "sql_orders"
    ] == expected
