"""Incremental daily runs."""

from searchcredit.operators import reports
from searchcredit.plans import incremental, pipeline


def test_runs_add_up_to_arrival_report(spark, data_dir, scratch):
    hits, dictionary = pipeline.load(spark, f"{data_dir}/sf0.01")
    marks = [int(m) for m in hits.approxQuantile("hit_seq", [0.2, 0.55, 0.9], 0.0)]
    top = hits.agg({"hit_seq": "max"}).first()[0]
    assert incremental.run_once(hits, dictionary, scratch, marks[0])
    assert incremental.run_once(hits, dictionary, scratch, marks[1])
    assert not incremental.run_once(hits, dictionary, scratch, marks[0])
    before = sorted(incremental.current_totals(spark, scratch).collect())
    assert not incremental.run_once(hits, dictionary, scratch, marks[1])
    assert sorted(incremental.current_totals(spark, scratch).collect()) == before
    assert incremental.run_once(hits, dictionary, scratch, marks[2])
    assert incremental.run_once(hits, dictionary, scratch, top)
    expected = reports.keyword_revenue(pipeline.attributed_purchases(hits, dictionary, "arrival"))
    assert sorted(incremental.current_totals(spark, scratch).collect()) == sorted(expected.collect())


def test_scratch_folders_are_removed_on_request(spark, data_dir):
    import os

    from searchcredit.plans import queries
    from searchcredit.sources import workspace

    workspace.remove_job_dirs(spark)
    rows = queries.keyword_revenue_report(spark, f"{data_dir}/sf0.001").collect()
    made = list(workspace._created)
    assert rows and made and all(os.path.exists(p.removeprefix("file:")) for p in made)
    assert workspace.remove_job_dirs(spark) == len(made)
    assert not any(os.path.exists(p.removeprefix("file:")) for p in made)
