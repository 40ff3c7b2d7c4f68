"""Physical plans: pushed filters, bounded top-k, no row-at-a-time Python."""

import pytest

from basketlens.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_pushes_the_household_filter(spark, data_dir):
    p = plan(jobs.household_transactions(spark, f"{data_dir}/sf0.01", 1000000))
    assert p.count("EqualTo(hshd_num,1000000)") >= 2


def test_top_pairs_is_a_bounded_top_k(spark, data_dir):
    p = plan(jobs.top_product_pairs(spark, f"{data_dir}/sf0.01"))
    assert "TakeOrderedAndProject" in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


@pytest.mark.parametrize(
    "name",
    ["spend_by_demographics", "units_by_department", "engagement_metrics", "enrich_transactions", "product_pairs",
     "retention_analysis", "coerce_numeric", "transaction_quality_report"],
)
def test_no_python_udf(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_breakdown_reads_only_needed_columns(spark, data_dir):
    p = plan(jobs.spend_by_demographics(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<hshd_num:bigint,spend:decimal(18,2)>" in p
