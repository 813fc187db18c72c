"""Plan shape of the main report: native expressions only, no single-task
ranking, and the URL parsing done once."""

from searchcredit.plans import queries


def _executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan(spark, data_dir):
    plan = _executed(queries.keyword_revenue_report(spark, f"{data_dir}/sf0.01"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"):
        assert python_node not in plan
    final = plan.split("== Initial Plan ==")[0]
    # Only the per-band row counts (one row per revenue band) meet in one task.
    assert final.count("Exchange SinglePartition") == 1
    assert "windowspecdefinition(__band" in final
    # The window input is the written enriched table, scanned by both branches.
    assert final.count("UrlCodec") == 0


def test_ranking_parallel(spark, data_dir):
    ranked = queries.order_by_revenue(spark, f"{data_dir}/sf0.01")
    plan = _executed(ranked)
    assert "windowspecdefinition(__band" in plan


def test_hits_are_not_sorted_to_set_the_bad_ones_apart(spark, scratch):
    from tests.conftest import make_hits

    rows = [{"hit_seq": n, "ip": "1.2.3.4", "hit_time_gmt": "1790000000" if n % 3 else ""} for n in range(30)]
    make_hits(spark, rows).write.parquet(f"{scratch}/hits.parquet")
    usual = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    found = queries.validate_hits(spark, scratch, f"{scratch}/out")
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    writes = [plan for plan in plans if f"{scratch}/out" in plan and "InsertIntoHadoopFsRelationCommand" in plan]
    assert len(writes) == 1 and "Sort" not in writes[0]
    assert sorted(found.collect()) == [(n, "missing_time") for n in range(0, 30, 3)]
    assert spark.read.parquet(f"{scratch}/out/status=accepted").count() == 20
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == usual
