"""Tests that jobs return the same rows when shuffle output is removed to simulate executor loss."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.catalog import get_all_queries
from starmart.sql_statements import standalone_sql
from tests.comparison import assert_matches_sql

# Spark aborts a stage after four consecutive failed attempts.
EXECUTOR_LOSSES = 3


def remove_shuffle_output(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "name", ["fact_sales", "client_revenue_concentration", "territory_sharing_groups"]
)
def test_results_match_sql_after_executor_loss(cluster_like, odd_zone, name):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(get_all_queries()[name], cluster_like, odd_zone)
        for _ in range(EXECUTOR_LOSSES):
            time.sleep(0.4)
            remove_shuffle_output(cluster_like)
    result = future.result()
    remove_shuffle_output(cluster_like)
    assert_matches_sql(result, standalone_sql(name), odd_zone)
