"""Streaming attribution equals the batch result for any batch split and
across a restart."""

import os

from pyspark.sql import functions as F

from searchcredit.operators import reports
from searchcredit.plans import pipeline
from searchcredit.streaming.attribution import CREDITED_SCHEMA, read_hits_stream
from searchcredit.streaming.jobs import (
    credited_purchases_to_table,
    keyword_revenue_stream,
    published_totals,
)


def _split(spark, hits, folder, parts):
    """Write the hit table as ``parts`` files in hit_seq order."""
    bounds = hits.approxQuantile("hit_seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = hits
        if edges[i] is not None:
            part = part.where(F.col("hit_seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("hit_seq") <= edges[i + 1])
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, inbox, upto, start=0):
    for i, p in enumerate(paths[start:upto], start):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(inbox, f"{i:03d}-{f}"))
                os.utime(os.path.join(inbox, f"{i:03d}-{f}"), (1_000_000 + i, 1_000_000 + i))


def test_stream_matches_batch_across_restart(spark, data_dir, scratch):
    hits, dictionary = pipeline.load(spark, f"{data_dir}/sf0.01")
    paths = _split(spark, hits, os.path.join(scratch, "parts"), 5)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    totals, tckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "tckpt")

    def run():
        credited_purchases_to_table(read_hits_stream(spark, inbox, 1), dictionary, out, ckpt)
        keyword_revenue_stream(read_hits_stream(spark, inbox, 1), dictionary, totals, tckpt)

    _stage(paths, inbox, 2)
    run()
    # A stop, three more files, and a restart from the same checkpoints.
    _stage(paths, inbox, 5, 2)
    run()
    run()
    streamed = spark.read.schema(CREDITED_SCHEMA).parquet(out)
    batch = pipeline.attributed_purchases(hits, dictionary, "arrival")
    cols = ["hit_seq", "domain", "keyword", "revenue"]
    assert sorted(streamed.select(cols).collect()) == sorted(batch.select(cols).collect())
    assert sorted(published_totals(spark, totals).collect()) == sorted(
        reports.keyword_revenue(batch).collect()
    )


def test_hourly_windows_drop_late_purchases(spark, dictionary, scratch):
    import datetime as dt
    from decimal import Decimal

    from searchcredit.streaming.jobs import HOURLY_SCHEMA, hourly_engine_revenue_stream
    from tests.conftest import make_hits

    base = 1_790_000_000 - 1_790_000_000 % 3600  # an hour boundary

    def hit(seq, minutes, **kw):
        return {"hit_seq": seq, "hit_time_gmt": str(base + minutes * 60), "ip": "7.7.7.7", **kw}

    touch = {"referrer": "http://www.findwell.example/?q=lamp"}

    def buy(amount):
        return {"event_list": "1", "product_list": f"E;L;1;{amount};"}

    first = [hit(1, 0, **touch), hit(2, 30, **buy(10)), hit(3, 300, **buy(1))]
    # Arrives later but happened in the first hour, far behind the watermark.
    second = [hit(4, 40, **buy(500)), hit(5, 310, **buy(2))]
    inbox = os.path.join(scratch, "inbox")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, rows in enumerate((first, second)):
        make_hits(spark, rows).coalesce(1).write.parquet(os.path.join(inbox, f"drop-{i}"))
        hourly_engine_revenue_stream(
            read_hits_stream(spark, os.path.join(inbox, "*")), dictionary, out, ckpt, lateness="1 hour"
        )
    rows = spark.read.schema(HOURLY_SCHEMA).parquet(out).collect()
    first_hour = [r for r in rows if r["window_start"] == dt.datetime.fromtimestamp(base, dt.timezone.utc).replace(tzinfo=None)]
    assert [(r["purchases"], r["revenue"]) for r in first_hour] == [(1, Decimal("10.00"))]


def test_a_time_in_milliseconds_does_not_close_windows(spark, dictionary, scratch):
    from searchcredit.streaming.jobs import HOURLY_SCHEMA, hourly_engine_revenue_stream
    from tests.conftest import make_hits

    base = 1_790_000_000 - 1_790_000_000 % 3600

    def buy(seq, time):
        return {"hit_seq": seq, "hit_time_gmt": str(time), "ip": "7.7.7.7", "event_list": "1", "product_list": "E;L;1;3;"}

    touch = {"hit_seq": 1, "hit_time_gmt": str(base), "ip": "7.7.7.7", "referrer": "http://www.findwell.example/?q=lamp"}

    def run(name, odd):
        inbox, out = os.path.join(scratch, name, "inbox"), os.path.join(scratch, name, "out")
        drops = [[touch, buy(2, base + 60), *odd], [buy(4, base + 120), buy(5, base + 9 * 3600)], [buy(6, base + 20 * 3600)]]
        for i, rows in enumerate(drops):
            make_hits(spark, rows).coalesce(1).write.parquet(os.path.join(inbox, f"drop-{i}"))
            hourly_engine_revenue_stream(
                read_hits_stream(spark, os.path.join(inbox, "*")), dictionary, out, f"{out}-checkpoint", odd_times_dir=f"{out}-odd"
            )
        windows = spark.read.schema(HOURLY_SCHEMA).parquet(out).collect()
        return sorted(windows), [r["hit_seq"] for r in spark.read.schema(CREDITED_SCHEMA).parquet(f"{out}-odd").collect()]

    plain, mistaken = run("plain", []), run("mistaken", [buy(3, (base + 90) * 1000)])
    assert plain[0] == mistaken[0] and sum(r["purchases"] for r in plain[0]) == 3
    assert (plain[1], mistaken[1]) == ([], [3])
