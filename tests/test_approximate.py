"""Approximate queries stay inside their stated error bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from basketlens.operators import customers
from basketlens.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_risk_threshold_rank_error(spark, root):
    got = jobs.approx_risk_threshold(spark, root).first()
    vals = sorted(r["engagement_score"] for r in jobs.engagement_score(spark, root).collect() if r["engagement_score"] is not None)
    n = len(vals)
    ranks = [j for j, v in enumerate(vals) if v == got["risk_threshold"]]
    assert ranks and min(abs(j - 0.2 * (n - 1)) for j in ranks) <= 0.01 * n
    assert got["at_risk_count"] == sum(1 for v in vals if v < got["risk_threshold"])
    assert got["total_customers"] == jobs.engagement_score(spark, root).count()


def test_approx_product_diversity_bound(spark, root):
    exact = {r["hshd_num"]: r["product_diversity"] for r in jobs.engagement_metrics(spark, root).collect()}
    approx = {r["hshd_num"]: r["product_diversity"] for r in jobs.approx_product_diversity(spark, root).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        a = approx[k]
        if e == 0:
            assert a == 0
        elif e < 20:
            assert abs(a - e) <= 1
        else:
            assert abs(a - e) <= 0.05 * e


def test_diversity_takes_little_memory_for_each_household(spark):
    # Made-up purchases: one commodity may be empty text, one household has none.
    t = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (2, 2, 9)], "hshd_num bigint, basket_num bigint, product_num bigint").withColumn("spend", F.lit(1))
    p = spark.createDataFrame([(1, ""), (2, "PET")], "product_num bigint, commodity string")
    found = customers.engagement_metrics(t, t.select("hshd_num"), p, exact_diversity=False)
    assert {r["hshd_num"]: r["product_diversity"] for r in found.collect()} == {1: 2, 2: 0}
    # A sketch of fixed size takes 13 KB of a household's row.
    assert "approx_count_distinct" not in found._jdf.queryExecution().toString()


def test_approx_top_pairs_bounds(spark, root):
    exact = {(r[0], r[1]): r[2] for r in jobs.product_pairs(spark, root).collect()}
    total = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    got = jobs.approx_top_product_pairs(spark, root).collect()
    assert len(got) == 20
    reported = {(r[0], r[1]): r[2] for r in got}
    for pair, count in reported.items():
        assert abs(count - exact[pair]) <= 0.001 * total
        assert exact[pair] >= c20 - 0.002 * total
    for pair, count in exact.items():
        if count > c20 + 0.002 * total:
            assert pair in reported
    counts = [r[2] for r in got]
    assert counts == sorted(counts, reverse=True)


def test_python_task_code_needs_no_package_on_workers(data_dir, tmp_path):
    """The Arrow task function must run where only the driver can import basketlens."""
    import os
    import subprocess
    import sys
    import textwrap

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "run.py"
    script.write_text(textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        from basketlens.plans import jobs
        print("rows", len(jobs.approx_top_product_pairs(spark, {data_dir + '/sf0.001'!r}).collect()))
    """))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "rows 20" in out.stdout, out.stderr[-2000:]
