"""Test that sketches and samples match exact results within their stated error bounds."""

import bisect
import math
from collections import defaultdict

import pytest

from starmart.definitions import build_definition_sql
from starmart.jobs.extracts import sample_sales_by_customer
from starmart.reports.customers import approx_distinct_customers
from starmart.reports.revenue import AMOUNT_PERCENTS, approx_amount_quantiles
from tests.support import to_multiset, run_sql, write_source


@pytest.fixture(params=["awkward_source", "medium_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_within_tolerance(spark, source):
    exact_rows, _ = run_sql(
        source,
        f"""SELECT period, count(*), count(DISTINCT sls_cust_id)
            FROM (SELECT *, unnest([strftime(ordered, '%Y-%m'), strftime(ordered, '%Y'), 'all'])
                            AS period
                  FROM ({build_definition_sql("standardised_sales")}))
            WHERE ordered IS NOT NULL AND sls_cust_id IS NOT NULL GROUP BY period""",
    )
    estimates = sorted(approx_distinct_customers(spark, source).collect())
    assert [row[:2] for row in estimates] == [row[:2] for row in sorted(exact_rows)]
    for (_, _, estimate), (_, _, exact_count) in zip(estimates, sorted(exact_rows)):
        assert abs(estimate - exact_count) <= max(2, 0.03 * exact_count)


def test_approx_amount_quantiles_within_rank_tolerance(spark, source):
    star_lines_sql = build_definition_sql("star_lines")
    rows, _ = run_sql(source, f"SELECT category, sales_amount FROM ({star_lines_sql})")
    amounts_by_category = defaultdict(list)
    for category, amount in rows:
        if amount is not None:
            bisect.insort(amounts_by_category[category], amount)
    estimates = approx_amount_quantiles(spark, source).collect()
    assert len(estimates) == len(amounts_by_category) * len(AMOUNT_PERCENTS)
    for category, percent, line_count, amount in estimates:
        amounts = amounts_by_category[category]
        min_rank = bisect.bisect_left(amounts, amount) + 1
        max_rank = bisect.bisect_right(amounts, amount)
        tolerance = len(amounts) / 1000 + 1
        assert line_count == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(amounts) * percent / 100 <= max_rank + tolerance
        )


def test_sample_keeps_all_rows_for_a_stable_10_percent_of_customers(
    spark, source, tmp_path
):
    sales_rows, _ = run_sql(source, "FROM crm_sales_details")
    sample = sample_sales_by_customer(spark, source).collect()
    sampled_ids = {row.sls_cust_id for row in sample}
    all_ids = {row[2] for row in sales_rows} - {None}
    assert sampled_ids <= all_ids
    assert (
        abs(len(sampled_ids) - len(all_ids) / 10) <= 1.2 * math.sqrt(len(all_ids)) + 1
    )
    assert to_multiset(sample) == to_multiset(
        row for row in sales_rows if row[2] in sampled_ids
    )

    subset = sales_rows[::-2]
    resampled_df = sample_sales_by_customer(
        spark, write_source(tmp_path, crm_sales_details=subset)
    )
    assert to_multiset(resampled_df) == to_multiset(
        row for row in subset if row[2] in sampled_ids
    )
