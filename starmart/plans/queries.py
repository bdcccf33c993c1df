"""End-to-end jobs over the tables in a folder. Output goes to ``output_folder``, by default a new work folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.execution import scratch_space, new_work_dir
from starmart.plans.build import WarehouseBuild, Zones
from starmart.plans.dashboard import refresh
from starmart.plans.exploration import explore
from starmart.plans.onboarding import FlatSource
from starmart.plans.publish import publish
from starmart.plans.transform import transform
from starmart.reports.queries import CUBE_YEAR
from starmart.sources.raw_zone import RawZone, ReadOptions, open_dataset
from starmart.sources.systems import ExportFolder
from starmart.warehouse.fact import FACT_VALUE_COLUMNS
from starmart.warehouse.star import Star
from starmart.warehouse.text_exports import FLAT_EXPORT


def run_warehouse_build(
    spark: SparkSession, export_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Extract every source in the export folder, then build, load and validate the warehouse."""
    zones = Zones.under(output_folder or new_work_dir(spark, "build"))
    report = WarehouseBuild(
        spark, zones, ExportFolder.all_in(spark, export_folder)
    ).run()
    return report.select("table_name", "row_count", "null_cells", "status", "passed")


def transform_raw_to_staging(
    spark: SparkSession, raw_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Consolidate the raw zone and write the three dimensions and the fact table to staging.

    Corrupt datasets are reported and skipped.
    """
    raw = RawZone.at(spark, raw_folder, rules=ReadOptions(skip_damaged=True))
    return transform(raw, output_folder or new_work_dir(spark, "staging"))


def publish_typed_tables(
    spark: SparkSession, raw_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Build the warehouse and publish it as typed SQL tables, rejecting rows that exceed the string length limit."""
    with scratch_space(spark):
        return publish(
            Star.build(RawZone.at(spark, raw_folder)),
            output_folder or new_work_dir(spark, "published"),
        )


def refresh_dashboard(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str | None = None,
    year: int = CUBE_YEAR,
) -> DataFrame:
    """Build and write the warehouse, then compute and write all dashboard tables from it."""
    raw = RawZone.at(spark, raw_folder)
    folder = output_folder or new_work_dir(spark, "dashboard")
    with scratch_space(spark):
        Star.plan(raw).write(f"{folder}/warehouse")
    return refresh(raw, f"{folder}/warehouse", f"{folder}/reports", year)


def profile_raw_zone(
    spark: SparkSession, raw_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write all profiling reports for the raw zone's main tables and return one summary row per column."""
    return explore(
        RawZone.at(spark, raw_folder), output_folder or new_work_dir(spark, "profile")
    )


def onboard_new_source(
    spark: SparkSession, raw_folder: str, source: str = "branch"
) -> DataFrame:
    """Write the warehouse with source-scoped keys, append a new source's flat text export and return all facts."""
    folder = new_work_dir(spark, "warehouse")
    with scratch_space(spark):
        Star.plan(RawZone.at(spark, raw_folder), by_source=True).write(folder)
    export = open_dataset(spark, raw_folder, f"{source}_{FLAT_EXPORT}")
    FlatSource(spark, folder, source, f"{folder}/sources/{source}").add(export)
    facts = Star.read(spark, folder).view(unknown_employee=None)
    return facts.select(
        "fact_id", "source", *FACT_VALUE_COLUMNS, "company_name", "employee_name"
    )
