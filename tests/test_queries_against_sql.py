"""Check each query that has a SQL equivalent against that SQL on typical, edge-case and empty tables."""

import pytest

from starmart.catalog import get_all_queries
from starmart.sql_statements import standalone_sql, statement_files
from tests.comparison import assert_matches_sql
from tests.query_runs import ZONES, start_checks

QUERIES_WITH_SQL = [name for name in get_all_queries() if name in statement_files()]


@pytest.fixture(scope="class", params=ZONES)
def checks(request):
    yield from start_checks(request, get_all_queries(), standalone_sql)


@pytest.mark.parametrize(
    "name",
    [
        "star_view",
        "client_revenue_concentration",
        "outlier_order_lines",
        "discarded_values",
        "match_clients_across_sources",
    ],
)
def test_partitioned_and_shuffled_plans_match_sql(cluster_like, odd_zone, name):
    assert_matches_sql(
        get_all_queries()[name](cluster_like, odd_zone), standalone_sql(name), odd_zone
    )


def test_only_approximate_ml_history_and_free_text_queries_lack_sql():
    assert set(get_all_queries()) - set(QUERIES_WITH_SQL) == {
        "approx_active_clients",
        "approx_frequent_keys",
        "approx_iqr_outliers",
        "client_history",
        "forecast_country_revenue",
        "onboard_new_source",
        "parse_free_form_dates",
        "point_in_time_sales",
        "predict_undelivered_orders",
        "preview_raw_tables",
        "read_text_export",
        "segment_clients",
    }
