"""Tests for column profiling on synthetic data and the error bounds of approximate queries."""

from collections import Counter, defaultdict
from decimal import Decimal
from statistics import quantiles

import pytest
from pyspark.sql.functions import col

from starmart.execution import create_small_df
from starmart.operators import running
from starmart.profiling import queries
from starmart.profiling.column_types import infer_column_types, with_inferred_types
from starmart.profiling.correlation import correlation_matrix
from starmart.profiling.numeric import (
    describe_numeric,
    iqr_outliers,
    price_distribution,
)
from starmart.profiling.quartiles import exact_quartiles
from starmart.profiling.sketches import frequent_keys
from starmart.sources.csv_files import write_csv
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import conform, with_order_timestamp_and_status
from starmart.warehouse.entities import ORDER_LINES, ORDERS
from tests.comparison import assert_same_rows, collect_rows


def test_iqr_outliers_and_price_distribution_on_small_sample(spark):
    tables = {
        "t": create_small_df(spark, [[10], [3], [2], [1], [None]], "`List Price` int")
    }
    assert collect_rows(iqr_outliers(tables, exact_quartiles(tables))) == [
        ("t", "List Price", 1.75, 4.75, 1, 10, 10)
    ]
    assert price_distribution(tables).first()[:5] == ("t", "List Price", 4, 2.5, 1)


def test_value_on_iqr_bound_is_not_outlier_beyond_double_precision(spark):
    offsets = [0, 0, 0, 2, 2, 2, 2, 5, 6]
    rows = [
        (2**60 + offset, Decimal("0.1") + Decimal("0.3") * offset) for offset in offsets
    ]
    tables = {"t": create_small_df(spark, rows, "id bigint, price decimal(19,4)")}
    assert [
        row.outlier_count
        for row in iqr_outliers(tables, exact_quartiles(tables)).collect()
    ] == [1, 1]


@pytest.mark.parametrize("rows_per_window", [0, running.MAX_ROWS_PER_WINDOW])
def test_sketch_pruning_keeps_quartiles_exact(
    cluster_like, monkeypatch, rows_per_window
):
    monkeypatch.setattr(running, "MAX_ROWS_PER_WINDOW", rows_per_window)
    df = cluster_like.range(0, 60_002, 1, 16).selectExpr(
        "id AS rising",
        "xxhash64(id) AS scattered",
        "id % 2 AS two_values",
        "1152921504606846976 + id * id % 9973 AS beyond_doubles",
        "CAST(if(id % 3 = 0, 7, id % 5000) / 100 AS decimal(19,4)) AS lumpy",
        "if(id % 5 = 0, -id, NULL) AS sparse",
    )
    actual = exact_quartiles({"t": df})
    rows = df.collect()
    for name in df.columns:
        values = [Decimal(row[name]) for row in rows if row[name] is not None]
        assert list(actual["t", name]) == quantiles(values, method="inclusive")


def test_iqr_outliers_include_infinities_and_ignore_nan(spark):
    tables = {
        "t": create_small_df(
            spark,
            [[float(text)] for text in "-inf 1 2 3 inf nan".split()],
            "rate double",
        )
    }
    assert iqr_outliers(tables, exact_quartiles(tables)).first()[2:5] == (1, 3, 2)


def test_statistics_are_empty_without_numeric_columns(spark):
    tables = {"t": create_small_df(spark, [["x"]], "name string")}
    assert (
        describe_numeric(tables, exact_quartiles(tables)).isEmpty()
        and correlation_matrix(tables).isEmpty()
    )


@pytest.mark.parametrize("kind", ["bigint", "decimal(25,2)"])
def test_stddev_and_correlation_are_accurate_beyond_double_precision(spark, kind):
    tables = {
        "t": spark.range(10).selectExpr(f"CAST(id + {2**60} AS {kind}) AS large", "id")
    }
    statistics = describe_numeric(tables, exact_quartiles(tables)).collect()
    assert [row.std for row in statistics] == pytest.approx([3.0277] * 2, abs=1e-4)
    assert [
        row.correlation for row in correlation_matrix(tables).collect()
    ] == pytest.approx([1] * 4)


def test_correlation_is_exact_when_paired_rows_are_far_from_other_values(spark):
    rows = (
        [(n, None, None) for n in range(20)]
        + [(2**60 + n, -n, 0.1) for n in range(5)]
        + [(None, None, -7.0)]
    )
    matrix_df = correlation_matrix(
        {"t": create_small_df(spark, rows, "id bigint, falling int, flat double")}
    )
    id_pairs_df = matrix_df.filter("column_a = 'id'").select(
        "column_b", "pair_count", "correlation"
    )
    assert_same_rows(
        collect_rows(id_pairs_df),
        [("id", 25, 1.0), ("falling", 5, -1.0), ("flat", 5, None)],
    )


def test_min_and_max_bigint_values_do_not_overflow(spark):
    tables = {
        "t": create_small_df(
            spark, [(-(2**63), 0), (0, 1), (2**63 - 1, 2)], "wide bigint, id int"
        )
    }
    assert describe_numeric(
        tables, exact_quartiles(tables)
    ).first().std == pytest.approx(2.0**63)
    assert [
        row.correlation for row in correlation_matrix(tables).collect()
    ] == pytest.approx([1] * 4)


def test_correlation_is_null_for_constant_and_all_null_columns(spark):
    df = spark.range(0, 99, 1, 7).selectExpr(
        "id", "-id AS minus", "0.1D AS constant", "int(NULL) AS nothing"
    )
    id_pairs_df = (
        correlation_matrix({"t": df})
        .filter("column_a = 'id'")
        .select("column_b", "correlation")
    )
    assert dict(id_pairs_df.collect()) == {
        "id": 1,
        "minus": pytest.approx(-1),
        "constant": None,
        "nothing": None,
    }


def test_type_inference_widens_to_fit_all_values(spark, tmp_path):
    cases = {
        "-12": "integer",
        "0.50": "float",
        "1E-4": "float",
        "00420": "text",
        "7 ": "text",
        "7\n": "text",
    }
    rows = [["1"] * len(cases) + [None], [None] * (len(cases) + 1), [*cases, ""]]
    strings_df = create_small_df(
        spark, rows, ", ".join(f"`it's {n}` string" for n in range(len(cases) + 1))
    )
    write_csv(strings_df, f"{tmp_path}/a_bare", declare_schema=False)
    write_csv(strings_df, f"{tmp_path}/a_declared")
    raw = RawZone.at(spark, str(tmp_path))
    inferred_df = infer_column_types(raw.datasets("bare"))
    assert [row.inferred_type for row in inferred_df.collect()] == [
        *cases.values(),
        "empty",
    ]
    typed_tables = with_inferred_types(raw, raw.datasets())
    assert (-12, 0.5, 0.0001, "00420", "7 ", "7\n", None) in collect_rows(
        typed_tables["a_bare"]
    )
    assert typed_tables["a_declared"].dtypes == strings_df.dtypes


@pytest.fixture(params=["odd_zone", "medium_zone"])
def zone(request):
    return request.getfixturevalue(request.param)


def test_approximate_quartiles_are_within_rank_error_bound(spark, zone):
    tables = {
        name: df.collect()
        for name, df in RawZone.at(spark, zone).datasets("order_details").items()
    }
    profiles = (
        queries.approx_iqr_outliers(spark, zone)
        .filter(col("table_name").isin(*tables))
        .collect()
    )
    cells = (
        (table, *cell)
        for table, rows in tables.items()
        for row in rows
        for cell in row.asDict().items()
    )
    numeric_cols = {
        (table, name)
        for table, name, value in cells
        if isinstance(value, int | Decimal) and name != "row_no"
    }
    assert {row[:2] for row in profiles} == numeric_cols
    for profile in profiles:
        column = [row[profile.column_name] for row in tables[profile.table_name]]
        values = [float(value) for value in column if value is not None]
        assert profile.value_count == len(values)
        for quantile, estimate in (
            (0.25, profile.q1),
            (0.5, profile.median),
            (0.75, profile.q3),
        ):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * len(values) - 1
            )
        margin = 1.5 * (profile.q3 - profile.q1)
        assert profile.outlier_count == sum(
            not profile.q1 - margin <= value <= profile.q3 + margin for value in values
        )


def test_distinct_counts_are_within_five_percent(spark, zone):
    orders_by_period = defaultdict(list)
    for order in with_order_timestamp_and_status(
        conform(RawZone.at(spark, zone), ORDERS)
    ).collect():
        for period in [
            "All Years",
            *(
                [f"{order.order_ts:%Y}", f"{order.order_ts:%Y-%m}"]
                if order.order_ts
                else []
            ),
        ]:
            orders_by_period[period].append(order)
    estimates = {
        row.period: row for row in queries.approx_active_clients(spark, zone).collect()
    }
    assert estimates.keys() == orders_by_period.keys()
    for period, orders in orders_by_period.items():
        exact_counts = [
            len({order[name] for order in orders} - {None})
            for name in ("customerid", "orderid")
        ]
        assert estimates[period].row_count == len(orders)
        assert list(estimates[period][2:]) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def assert_heavy_hitters(actual, values):
    counts = Counter(str(value) for value in values if value is not None)
    total = counts.total()
    estimates = {row.key_value: row.row_estimate for row in actual}
    assert {row.total_rows for row in actual} == {total}
    assert {
        value for value, count in counts.items() if count >= total * 0.01
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert (
            counts[value] >= total * 0.005
            and abs(estimate - counts[value]) <= total * 0.0025
        )


def test_finds_frequent_keys_in_raw_zone(spark, zone):
    raw = RawZone.at(spark, zone)
    actual = queries.approx_frequent_keys(spark, zone).collect()
    for kind, entity in (
        ("customer", ORDERS),
        ("employee", ORDERS),
        ("product", ORDER_LINES),
    ):
        values = [
            value for (value,) in conform(raw, entity).select(f"{kind}id").collect()
        ]
        assert_heavy_hitters([row for row in actual if row.key_kind == kind], values)


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 100 = 0, -1, if(id % 211 = 1, -2, id))"
    )
    assert_heavy_hitters(
        frequent_keys({"key": keys_df}).collect(),
        [value for (value,) in keys_df.collect()],
    )
