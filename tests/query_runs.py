"""Check queries against their reference SQL concurrently, since a single query leaves most cores idle."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starmart.catalog import Query
from tests.comparison import assert_matches_sql

ZONES = ("small_zone", "odd_zone", "empty_zone")

_UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian product, nested loop join or Python UDF."""
    plan = get_physical_plan(df)
    assert not [operator for operator in _UNSCALABLE_OPERATORS if operator in plan]


@contextmanager
def inspecting_stored_frames(
    spark: SparkSession, callback: Callable[[DataFrame], None]
) -> Iterator[None]:
    """Call ``callback`` on each DataFrame any thread writes or checkpoints, as the final plan omits their lineage."""

    def wrap_action(action: Callable, get_df: Callable) -> Callable:
        def wrapper(instance, *args, **kwargs):
            callback(get_df(instance))
            return action(instance, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", wrap_action(df_class.checkpoint, lambda df: df)
        )
        for name in ("parquet", "csv", "insertInto"):
            patch.setattr(
                DataFrameWriter,
                name,
                wrap_action(getattr(DataFrameWriter, name), lambda writer: writer._df),
            )
        yield


def start_checks(
    request: pytest.FixtureRequest,
    queries: Mapping[str, Query],
    get_sql: Callable[[str], str],
) -> Iterator[dict[str, Future]]:
    """Submit a check per selected query and yield the futures by ``name``. Use in a fixture parametrized by ``ZONES``."""
    spark = request.getfixturevalue("spark")
    zone_dir = request.getfixturevalue(request.param)

    def check_query(name: str) -> None:
        result_df = queries[name](spark, zone_dir)
        assert_matches_sql(result_df, get_sql(name), zone_dir)
        assert_scalable(result_df)

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    selected_params = [
        test.callspec.params
        for test in module_tests
        if request.fixturename in test.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params[request.fixturename] == request.param
    ]
    with inspecting_stored_frames(spark, assert_scalable), ThreadPoolExecutor(
        4
    ) as pool:
        yield {name: pool.submit(check_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)
