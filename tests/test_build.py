"""Tests for the build phases, publishing, dashboard and CLI, using file exports from two source systems."""

import shutil
import sqlite3
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from starmart.cli import main
from starmart.plans.build import BuildError, WarehouseBuild, Zones
from starmart.plans.load import load
from starmart.plans.publish import PrimaryKeyError, publish
from starmart.plans.validate import validate
from starmart.settings import load_build
from starmart.sources.csv_files import read_csv
from starmart.sources.raw_zone import RawZone
from starmart.sources.systems import ExportFolder
from starmart.warehouse.star import DIM_CLIENT, DIM_DATE, Star
from tests.comparison import assert_same_rows, collect_rows

# Synthetic data. Employee ID 1 exists in both systems, and the desk system uses "ID" as a generic key column name.
EXPORTS = {
    "desk_orders.csv": "Order ID,Employee ID,Customer ID,Order Date,Shipped Date\n30,1.0,7,2006-01-15 00:00:00,\n",
    "desk_order_details.csv": "ID,Order ID,Product ID,Quantity,Unit Price,Discount\n1,30,5,2.0,14.5,0.0\n",
    "desk_customers.csv": f"ID,Company,City,State/Province,Country/Region\n7,{'Long' * 64},Oakby,OK,Norland\n",
    "desk_employees.csv": 'ID,Last Name,First Name,Job Title,City\n1,Rook,Ada,"Lead, Sales",Oakby\n',
    "web_orders.csv": "OrderID,CustomerID,EmployeeID,OrderDate,ShippedDate\n900,pearl,1,2004-07-04,2004-07-16\n",
    "web_order_details.csv": "OrderID,ProductID,UnitPrice,Quantity,Discount\n900,5,10,3,0.1\n900,6,1,1,0\n",
    "web_customers.csv": 'CustomerID,CompanyName,City,Region,Country\nPEARL,"Pearl\nFoods",Elmby,,Sudland\n',
    "web_employees.csv": "EmployeeID,LastName,FirstName,Title,City,Country\n1,Wren,Bo,Clerk,Elmby,Sudland\n",
    "web_employeeterritories.csv": "EmployeeID,TerritoryID\n1,00420\n",
    "web_territories.csv": "TerritoryID,TerritoryDescription,RegionID\n00420,Vale      ,1\n420,Other,1\n",
    "web_region.csv": "RegionID,RegionDescription\n1,Upland    \n",
}
SETTINGS = """
by_source = true

[zones]
raw = "{folder}/raw"
staging = "{folder}/staging"
warehouse = "{folder}/warehouse"

[sources.desk]
folder = "{folder}/exports"

[sources.web]
folder = "{folder}/exports"

[sources.closed]
folder = "{folder}/nowhere"
"""


@pytest.fixture(scope="module")
def settings(spark, tmp_path_factory):
    """Run a full build and return the path to its settings file."""
    build_dir = tmp_path_factory.mktemp("build")
    (build_dir / "exports").mkdir()
    for name, text in EXPORTS.items():
        (build_dir / "exports" / name).write_text(text)
    (build_dir / "build.toml").write_text(SETTINGS.format(folder=build_dir))
    assert main(["build", f"{build_dir}/build.toml"]) == 0
    return f"{build_dir}/build.toml"


@pytest.fixture
def build(spark, settings):
    return load_build(spark, settings)


@pytest.fixture
def star(spark, build):
    return Star.read(spark, build.zones.warehouse)


def read_warehouse_rows(spark, warehouse_dir):
    return [sorted(map(str, df.collect())) for df in Star.read(spark, warehouse_dir)]


def test_sales_join_to_dimensions_from_same_source(star):
    sales = star.view().select(
        "employee_name", "emp_title", "territories", "country", "year", "total_amount"
    )
    assert_same_rows(
        collect_rows(sales),
        [
            ("Ada Rook", "Lead, Sales", "No Territory", "Norland", 2006, 29),
            ("Bo Wren", "Clerk", "Vale", "Sudland", 2004, 27),
            ("Bo Wren", "Clerk", "Vale", "Sudland", 2004, 1),
        ],
    )


def test_csv_copies_and_ddl_match_parquet_tables(spark, build, star):
    connection = sqlite3.connect(":memory:")
    connection.executescript(Path(build.zones.warehouse, "schema.sql").read_text())
    for table, df in star.tables().items():
        assert_same_rows(
            collect_rows(read_csv(spark, table.csv_path(build.zones.warehouse))),
            collect_rows(df),
        )
        ddl_columns = connection.execute(
            f"SELECT name, pk FROM pragma_table_info('{table.name}')"
        ).fetchall()
        assert ddl_columns == [(name, name == table.primary_key) for name in df.columns]
    connection.close()


def test_build_is_idempotent(spark, build):
    before = read_warehouse_rows(spark, build.zones.warehouse)
    build.run()
    assert read_warehouse_rows(spark, build.zones.warehouse) == before


def test_rebuild_drops_stale_sources_and_tables(spark, build, tmp_path):
    for name in ("web_orders.csv", "web_order_details.csv", "web_employees.csv"):
        (tmp_path / name).write_text(EXPORTS[name])
    shutil.copytree(build.zones.raw, tmp_path / "again" / "raw")
    for build_dir in ("again", "fresh"):
        WarehouseBuild(
            spark,
            Zones.under(f"{tmp_path}/{build_dir}"),
            [ExportFolder("web", str(tmp_path))],
        ).run()
    assert read_warehouse_rows(
        spark, f"{tmp_path}/again/warehouse"
    ) == read_warehouse_rows(spark, f"{tmp_path}/fresh/warehouse")
    assert RawZone.at(spark, f"{tmp_path}/again/raw").names == [
        "web_employees",
        "web_order_details",
        "web_orders",
    ]


@pytest.mark.parametrize(
    ("reuse", "status"), [(True, "reused"), (False, "unreachable")]
)
def test_unreachable_source_reuses_last_extract_only_when_enabled(
    spark, build, tmp_path, reuse, status
):
    shutil.copytree(build.zones.raw, tmp_path / "raw")
    sources = [ExportFolder("desk", f"{tmp_path}/nowhere"), build.sources[1]]
    rerun = WarehouseBuild(
        spark, Zones.under(str(tmp_path)), sources, reuse_unreachable=reuse
    )
    assert (
        rerun.extract()
        .filter("source = 'desk' AND wanted_name = 'Orders'")
        .first()
        .status
        == status
    )
    assert ("desk_orders" in rerun.raw_zone().names) == reuse


def test_incomplete_extract_blocks_transform(spark, build, tmp_path):
    shutil.copytree(build.zones.raw, tmp_path / "raw")
    # Simulate a corrupt export.
    (tmp_path / "web_orders.parquet").write_text("not Parquet")
    rerun = WarehouseBuild(
        spark, Zones.under(str(tmp_path)), [ExportFolder("web", str(tmp_path))]
    )
    with pytest.raises(BuildError, match="could not copy"):
        rerun.run()
    with pytest.raises(BuildError, match="did not finish"):
        rerun.run(start="transform")


def test_raw_zone_stays_usable_when_all_sources_are_unreachable(spark, build, tmp_path):
    shutil.copytree(build.zones.raw, tmp_path / "raw")
    rerun = WarehouseBuild(
        spark, Zones.under(str(tmp_path)), [ExportFolder("web", f"{tmp_path}/nowhere")]
    )
    with pytest.raises(BuildError, match="no source delivered"):
        rerun.run()
    assert rerun.raw_zone().names == build.raw_zone().names


def test_partial_load_resumes_from_staging_without_raw_zone(spark, build, tmp_path):
    resumed = WarehouseBuild(
        spark, Zones(f"{tmp_path}/no-raw", build.zones.staging, f"{tmp_path}/warehouse")
    )
    load(spark, build.zones.staging, resumed.zones.warehouse, [DIM_DATE, DIM_CLIENT])
    assert [row.passed for row in resumed.validate().collect()] == [
        True,
        True,
        False,
        False,
    ]
    assert resumed.run(start="load").first().warehouse_passed
    assert read_warehouse_rows(spark, resumed.zones.warehouse) == read_warehouse_rows(
        spark, build.zones.warehouse
    )


@pytest.mark.parametrize("phase", ["extract", "transform", "load"])
def test_failed_phase_aborts_build(spark, tmp_path, phase):
    # Simulate a corrupt export.
    (tmp_path / "web_orders.parquet").write_text("not Parquet")
    with pytest.raises(BuildError) as exc_info:
        WarehouseBuild(
            spark, Zones.under(str(tmp_path)), [ExportFolder("web", str(tmp_path))]
        ).run(start=phase)
    assert exc_info.value.phase == phase and not (tmp_path / "warehouse").exists()


def test_transform_write_failure_blocks_load(spark, build, tmp_path, monkeypatch):
    shutil.copytree(build.zones.staging, tmp_path / "staging")
    rerun = WarehouseBuild(
        spark, Zones(build.zones.raw, f"{tmp_path}/staging", f"{tmp_path}/warehouse")
    )
    monkeypatch.setattr("starmart.plans.transform.write_parquet", lambda *_: 1 / 0)
    with pytest.raises(BuildError, match="division by zero"):
        rerun.run(start="transform")
    with pytest.raises(BuildError, match="did not finish"):
        rerun.run(start="load")


def test_load_reports_missing_staging_tables(spark, star, tmp_path):
    star.clients.write.parquet(DIM_CLIENT.staging_path(str(tmp_path)))
    report = load(spark, str(tmp_path), f"{tmp_path}/warehouse").select(
        "status", "parquet_rows", "csv_rows"
    )
    assert_same_rows(
        collect_rows(report), [("loaded", 2, 2)] + [("missing", None, None)] * 3
    )


def test_validate_distinguishes_failure_types(spark, star, tmp_path):
    star.clients.filter("false").write.parquet(f"{tmp_path}/DimClient.parquet")
    (tmp_path / "DimEmployee.parquet").write_text("not Parquet")
    star.facts.withColumn("sk_client", lit(None).cast("bigint")).write.parquet(
        f"{tmp_path}/FactSales.parquet"
    )
    assert collect_rows(validate(spark, str(tmp_path))) == [
        ("DimDate", "missing", None, None, False, False),
        ("DimClient", "empty", 0, 0, False, False),
        ("DimEmployee", "unreadable", None, None, False, False),
        ("FactSales", "warning", 3, 3, True, False),
    ]


def test_repeated_publish_creates_typed_tables_and_quarantines_overlong_strings(
    spark, settings, tmp_path
):
    for _ in range(2):
        assert main(["publish", settings, str(tmp_path), "--database", "shop"]) == 0
    assert collect_rows(spark.sql("SELECT bk_customer_id FROM shop.DimClient")) == [
        ("PEARL",)
    ]
    assert spark.table("shop.FactSales").count() == 3
    assert (
        spark.read.parquet(f"{tmp_path}/rejected/DimClient").first().company_name
        == "Long" * 64
    )
    assert {row.data_type for row in spark.sql("DESCRIBE shop.DimDate").collect()} == {
        "date",
        "int",
        "varchar(255)",
    }


@pytest.mark.parametrize("key", ["1L", "nullif(fact_id, 1)"])
def test_primary_key_violation_aborts_publish(star, tmp_path, key):
    with pytest.raises(PrimaryKeyError, match="FactSales.fact_id"):
        publish(
            star._replace(facts=star.facts.withColumn("fact_id", expr(key))),
            str(tmp_path),
            "refused",
        )
    assert not list(tmp_path.iterdir())


def test_publish_never_drops_managed_table(spark, star, tmp_path):
    spark.sql("CREATE DATABASE occupied")
    spark.range(5).write.saveAsTable("occupied.FactSales")
    with pytest.raises(FileExistsError):
        publish(star, str(tmp_path), "occupied")
    assert spark.table("occupied.FactSales").count() == 5


def test_read_accepts_date_key_alias(spark, star, tmp_path):
    star._replace(dates=star.dates.withColumnRenamed("sk_date", "date_key")).write(
        str(tmp_path)
    )
    assert Star.read(spark, str(tmp_path)).dates.columns == star.dates.columns


def test_dashboard_writes_all_reports(spark, settings, tmp_path):
    assert main(["dashboard", settings, str(tmp_path), "--year", "2004"]) == 0
    assert len(list(tmp_path.iterdir())) == 11
    leaves = spark.read.parquet(f"{tmp_path}/territory_distribution.parquet").filter(
        "level = 3"
    )
    assert collect_rows(leaves) == [(3, "Upland", "Bo Wren", "Vale", 1)]


def test_explore_profiles_numeric_strings_and_skips_missing_products_table(
    spark, settings, tmp_path
):
    assert (
        main(
            [
                "explore",
                settings,
                f"{tmp_path}/profile",
                "--save",
                f"{tmp_path}/findings",
            ]
        )
        == 0
    )
    price_stats = (
        spark.read.parquet(f"{tmp_path}/findings")
        .filter("column_name = 'Unit Price'")
        .first()
    )
    assert (price_stats.table_name, price_stats.median) == ("desk_order_details", 14.5)
    report_names = {path.stem for path in (tmp_path / "profile").iterdir()}
    assert {
        "orders_preview",
        "missing_values",
        "correlation_matrix",
    } <= report_names and "price_distribution" not in report_names


def test_cli_prints_panels_and_queries(settings, build, capsys):
    assert main(["panel", settings, "kpis", "--year", "2004"]) == main(["list"]) == 0
    assert main(["query", "raw_inventory", build.zones.raw]) == 0
    stdout = capsys.readouterr().out
    assert (
        "|2004  |28.0000000000|" in stdout
        and "kpi_summary: " in stdout
        and "|web_region" in stdout
    )


def test_cli_audits_stored_warehouse(settings, build, capsys):
    assert (
        main(["keys", settings])
        == main(["compare", settings, build.zones.warehouse])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "|bk_customer_id|business" in stdout and "|unchanged|2 " in stdout


def test_merge_is_idempotent(spark, build, tmp_path):
    for outcome in ("inserted", "unchanged"):
        assert (
            main(
                [
                    "merge",
                    build.zones.raw,
                    f"{tmp_path}/tables",
                    "--save",
                    f"{tmp_path}/{outcome}",
                ]
            )
            == 0
        )
        report = collect_rows(spark.read.parquet(f"{tmp_path}/{outcome}"))
        assert_same_rows(report, [("DimClient", outcome, 2), ("FactSales", outcome, 3)])


def test_repeated_catch_up_counts_each_order_once(spark, build, tmp_path):
    for run in range(2):
        assert (
            main(
                [
                    "catch-up",
                    "deliveries",
                    build.zones.raw,
                    f"{tmp_path}/live",
                    "--save",
                    f"{tmp_path}/{run}",
                ]
            )
            == 0
        )
        counts = collect_rows(spark.read.parquet(f"{tmp_path}/{run}"))
        assert_same_rows(counts, [("desk", 20060115, 0, 1), ("web", 20040704, 1, 0)])


def test_query_fails_on_missing_raw_directory(spark, tmp_path):
    assert main(["query", "kpi_summary", f"{tmp_path}/mistyped"]) == 1


@pytest.mark.parametrize("phase", ["load", "validate"])
def test_failed_build_returns_nonzero_exit_code(spark, tmp_path, phase):
    (tmp_path / "build.toml").write_text(SETTINGS.format(folder=tmp_path))
    assert main(["build", f"{tmp_path}/build.toml", "--start", phase]) == 1


def test_passwords_are_read_from_environment_and_hidden_from_repr(
    spark, tmp_path, monkeypatch
):
    # Dummy credentials for this test.
    monkeypatch.setenv("SHOP_PASSWORD", "made-up")
    source_config = '[sources.shop]\nurl = "jdbc:example:shop"\nproperties = { password = "$SHOP_PASSWORD" }\n'
    (tmp_path / "build.toml").write_text(
        SETTINGS.format(folder=tmp_path) + source_config
    )
    source = load_build(spark, tmp_path / "build.toml").sources[-1]
    assert source.properties == {"password": "made-up"} and "made-up" not in repr(
        source
    )
