"""Tests for reading, onboarding and comparing a flat-file source. All file contents are synthetic."""

import random
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from starmart.execution import create_small_df
from starmart.operators.date_guessing import guess_timestamps
from starmart.plans.onboarding import FlatSource
from starmart.plans.queries import onboard_new_source
from starmart.sources.datasets import Dataset
from starmart.sources.raw_zone import RawZone
from starmart.streaming.comparison import (
    COMPARED_TABLES,
    LiveSourceComparison,
    compare_sources,
)
from starmart.warehouse.queries import fact_sales_by_source, read_text_export
from starmart.warehouse.star import FACT_SALES, Star, Table
from starmart.warehouse.text_exports import parse_exact_number, parse_text_rows
from tests.comparison import assert_same_rows, collect_rows
from tests.query_runs import get_physical_plan
from tests.samples import line, make_raw_zone
from tests.test_raw_zone import write_files

HEADER = "Order ID,customerid,companyname,employeeid,employeename,orderdate,shippeddate,productid,unitprice,quantity,"
HEADER += "discount\n"
ROWS = [
    "1.0, a ,Ash,1,Bo,9 March 2021,N/A,1,1250e-2,2,0\n",
    "#REF!,z,Lost,9,Lost,,,1,1,1,0\n",
    "1,b,Birch,2,NULL,junk,sent,,5%,1,0\n",
    "1,a,Later,1,Later,,,1,99,1,0\n",
    "2,B,Later,, NA,,none,1,3,1,0.5\n",
]


@pytest.mark.parametrize(
    ("kind", "scale", "limit"), [("bigint", 0, 2**63), ("decimal(5,4)", 4, 10)]
)
def test_parses_number_only_if_exactly_representable(spark, kind, scale, limit):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("0001259.e+-", k=rng.randint(1, 6))) for _ in range(6000)
    }
    texts |= {
        str(2**63 - 1),
        str(2**63),
        f"1.{'0' * 50}",
        f"1.{'0' * 50}1",
        f"0.{'0' * 50}7E51",
        "７",
        "1,5",
        "1d",
    }

    def reference_parse(text):
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            return None
        return (
            Decimal(text)
            if (Fraction(text) * 10**scale).denominator == 1
            and abs(Fraction(text)) < limit
            else None
        )

    result_df = create_small_df(spark, zip(texts), "text string").select(
        "text", parse_exact_number(col("text"), kind)
    )
    assert dict(collect_rows(result_df)) == {
        text: reference_parse(text) for text in texts
    }


def test_parses_text_without_a_projection_per_date_inference_step(spark):
    rows = [
        (1, "7", "9 March 2021"),
        (2, "\xa07 ", " 2021-03-09"),
        (3, "NaN", "NaN"),
        (4, " NaN", " "),
    ]
    raw_df = create_small_df(
        spark, rows, "row_no bigint, orderid string, orderdate string"
    ).repartition(1)
    parsed_df = parse_text_rows(raw_df).select("orderid", "order_ts", "unreadable")
    day = datetime(2021, 3, 9)
    assert (
        get_physical_plan(
            guess_timestamps(raw_df, "orderdate", "moment", "layout")
        ).count("Project")
        <= 2
    )
    assert_same_rows(
        collect_rows(parsed_df),
        [(7, day, None), (7, day, None), (None, None, None), (None, None, "orderid")],
    )


def test_null_tokens_become_null_and_unparseable_columns_are_reported(spark, tmp_path):
    parsed = read_text_export(
        spark, write_files(tmp_path, {"branch_export.csv": HEADER + "".join(ROWS)})
    ).collect()
    assert parsed[0][1:] == (
        1,
        "A",
        "Ash",
        1,
        "Bo",
        datetime(2021, 3, 9),
        "Not Delivered",
        1,
        12.5,
        2,
        0,
        None,
    )
    assert [row.unreadable for row in parsed] == [
        None,
        "orderid",
        "orderdate,unitprice",
        None,
        None,
    ]
    assert (
        parsed[2].employee_name,
        parsed[4].employee_name,
        parsed[4].delivery_status,
    ) == (None, "NA", "Delivered")


@pytest.mark.parametrize("deliveries", [[ROWS], [ROWS[:2], ROWS[2:], ROWS[:2]]])
def test_incremental_load_is_idempotent_and_independent_of_batching(
    spark, tmp_path, monkeypatch, deliveries
):
    raw = make_raw_zone(
        spark, a_orders=[(1, "A", 1, "2020-01-01", None)], a_order_details=[line(1)]
    )
    Star.plan(raw, by_source=True).write(f"{tmp_path}/warehouse")
    source = FlatSource(spark, f"{tmp_path}/warehouse", "branch", f"{tmp_path}/branch")
    append = Table.append
    for batch_id, rows in enumerate(deliveries):
        write_files(tmp_path, {f"{batch_id}.csv": HEADER + "".join(rows)})
        batch = Dataset.open(spark, f"{tmp_path}/{batch_id}.csv")
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(
                    Table,
                    "append",
                    lambda table, *args: (
                        1 / 0 if table == FACT_SALES else append(table, *args)
                    ),
                )
                source.add(batch)
        report_df = source.add(batch)
    view_df = Star.read(spark, f"{tmp_path}/warehouse").view(unknown_employee=None)
    facts_df = view_df.select(
        "fact_id",
        "source",
        "sk_client",
        "company_name",
        "employee_name",
        "year",
        "total_amount",
    )
    assert_same_rows(
        collect_rows(facts_df),
        [
            (1, "a", None, None, None, 2020, 10),
            (2, "branch", 1, "Ash", "Bo", 2021, 25),
            (3, "branch", 1, "Ash", "Bo", 2021, None),
            (4, "branch", 2, "Birch", None, None, Decimal("1.5")),
        ],
    )
    assert [row.row_count for row in report_df.collect()] == [
        2,
        2,
        2,
        4,
    ] and report_df.first().warehouse_passed
    assert collect_rows(source.set_aside().select("orderid", "companyname")) == [
        ("#REF!", "Lost")
    ]


def test_onboarding_sample_export_continues_fact_id_sequence(spark, small_zone):
    facts_df = onboard_new_source(spark, small_zone)
    existing_df = fact_sales_by_source(spark, small_zone)
    assert_same_rows(
        collect_rows(
            facts_df.filter("source <> 'branch'").select(*existing_df.columns)
        ),
        collect_rows(existing_df),
    )
    orders, lines, companies = {}, {}, {None: None}
    for row in (
        read_text_export(spark, small_zone)
        .filter("orderid IS NOT NULL")
        .orderBy("row_no")
        .collect()
    ):
        companies.setdefault(row.customerid, row.company_name)
        order = orders.setdefault(row.orderid, row)
        fact = (
            row.orderid,
            row.quantity,
            order.delivery_status,
            companies[order.customerid],
        )
        lines.setdefault((row.orderid, row.productid), fact)
    columns = ("fact_id", "bk_order_id", "quantity", "delivery_status", "company_name")
    added_df = facts_df.filter("source = 'branch'").select(*columns)
    assert_same_rows(
        collect_rows(added_df),
        [(n, *fact) for n, fact in enumerate(lines.values(), existing_df.count() + 1)],
    )


def test_streaming_source_comparison_matches_batch(spark, tmp_path):
    lines_header = "orderid,productid,unitprice,quantity,discount\n"
    orders_header = "orderid,orderdate,shippeddate\n"
    batches = [
        {
            "branch_export/2.csv": HEADER + "".join(ROWS[2:]),
            "web_orders/1.csv": orders_header,
            "web_order_details/1.csv": f"{lines_header}1,1,7,1,0\n2,1,7,1,0\n",
        },
        {
            "branch_export/1.csv": HEADER + "".join(ROWS[:2]),
            "web_orders/2.csv": f"{orders_header}1,20220105,NULL\n",
        },
    ]
    for files in batches:
        raw = RawZone.at(
            spark, write_files(tmp_path, files), source_tables=COMPARED_TABLES
        )
        streaming_rows = collect_rows(
            LiveSourceComparison(spark, f"{tmp_path}/live").catch_up(raw)
        )
        assert_same_rows(streaming_rows, collect_rows(compare_sources(raw)))
    undated = ("branch", "Undated", 1, Decimal("1.5"), 1, 0)
    assert_same_rows(
        streaming_rows,
        [("branch", "2021-03", 2, 25, 0, 1), undated, ("web", "2022-01", 1, 7, 0, 1)],
    )
