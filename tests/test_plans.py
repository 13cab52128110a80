"""Physical-plan checks: JVM-side execution, pruned scans, no funnelling."""

import re

import pytest

from millrace.plans import approx, logetl, relational, text, weblog
from tests.conftest import data_root

REPORTS = {
    **{n: getattr(weblog, n) for n in (
        "page_views", "unique_ips", "hourly_views", "browser_views", "referrer_views", "weblog_kpi_report",
        "status_counts", "error_pages", "daily_unique_ips", "bytes_per_page", "visitor_sessions", "top_pages",
    )},
    **{n: getattr(text, n) for n in ("word_count", "term_frequency", "inverted_index", "document_token_counts", "tf_idf")},
    **{n: getattr(relational, n) for n in (
        "average_score", "traffic_totals", "site_type_traffic", "grandparents", "children_counts", "ranked_sort",
        "sort_by_key", "secondary_sort",
    )},
    **{n: getattr(logetl, n) for n in ("log_level_hourly_counts", "daemon_log_records", "exception_counts")},
    "approx_unique_ips": approx.approx_unique_ips,
}

# One-row aggregates and top-k merges may end in a single partition; nothing else may.
SINGLE_PARTITION_OK = {"top_pages"}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_is_jvm_side_and_not_funnelled(spark, name):
    plan = executed_plan(REPORTS[name](spark, data_root("sf0.01")))
    assert not re.search(r"Python|ArrowEval|MapInArrow|MapInPandas|FlatMapGroupsInPandas", plan)
    if name not in SINGLE_PARTITION_OK:
        assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["page_views", "word_count", "traffic_totals", "average_score"])
def test_scans_read_only_the_line_column(spark, name):
    plan = executed_plan(REPORTS[name](spark, data_root("sf0.01")))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<line:string>"}
