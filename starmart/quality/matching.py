"""Entity resolution for customer keys that refer to the same company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    when,
)

from starmart.execution import materialize
from starmart.functions.text import extract_digits, normalize_key
from starmart.operators.columns import add_absent_columns
from starmart.operators.components import group_by_shared_links
from starmart.operators.joins import drop_null_keys
from starmart.operators.skew import skew_aware_lookup

MIN_PHONE_DIGITS = 7
PHONE_COLUMNS = ("phone", "businessphone")


def match_clients(customers: DataFrame) -> DataFrame:
    """Group consolidated customers that share a phone number, or a company name and city, directly or transitively.

    Each group is identified by its smallest key. Punctuation, case and padding are ignored; accents are not.
    """
    valid_df = add_absent_columns(
        drop_null_keys(customers, ["customerid"]),
        dict.fromkeys(PHONE_COLUMNS, "string"),
    )
    clients = materialize(
        valid_df.select(
            col("customerid").alias("bk_customer_id"),
            extract_digits(coalesce(*PHONE_COLUMNS)).alias("phone"),
            normalize_key("companyname").alias("name"),
            normalize_key("city").alias("city"),
        )
    )
    phone_key = when(length("phone") >= MIN_PHONE_DIGITS, col("phone"))
    # The length prefix distinguishes ("AB", "C") from ("A", "BC"), and the colon prevents collisions with phone keys.
    name_city_key = concat(length("name").cast("string"), lit(":"), "name", "city")
    links = clients.select(
        "bk_customer_id", explode(array(phone_key, name_city_key)).alias("link")
    ).dropna()

    joined = clients.join(
        group_by_shared_links(links, "bk_customer_id", "link"), "bk_customer_id", "left"
    )
    members = materialize(
        joined.select(
            "bk_customer_id", coalesce("component", "bk_customer_id").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("bk_customer_id").alias("group_key"), count("*").alias("group_size")
    )
    return skew_aware_lookup(
        members, groups, ["component"], spread_by=["bk_customer_id"]
    ).drop("component")
