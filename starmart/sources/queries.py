"""Jobs that operate on the files in a raw zone folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.execution import new_work_dir
from starmart.sources.csv_files import read_csv, write_csv
from starmart.sources.raw_zone import RawZone


def raw_inventory(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the row and column counts of every dataset in the raw zone."""
    return RawZone.at(spark, raw_folder).inventory()


def raw_csv_round_trip(
    spark: SparkSession, raw_folder: str, dataset: str = "access_orders"
) -> DataFrame:
    """Export a dataset to CSV and read it back with its schema. Only empty strings and NaNs change, becoming null."""
    df = RawZone.at(spark, raw_folder).open(dataset).rows
    path = f"{new_work_dir(spark, 'export')}/{dataset}.csv"
    write_csv(df, path)
    return read_csv(spark, path, df.schema)
