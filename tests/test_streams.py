"""Streams end in the batch result, also after a restart and with a replayed file."""

import datetime as dt
import os
import shutil

from shipflow.operators import intraday, sales, sync
from shipflow.streaming import complete_pulls, hourly, snapshots

from .helpers import hour_rows, ship_rows


def _cells(vals):
    return [None if v is None else str(v) for v in vals] + [None] * (24 - len(vals))


def _polls(spark):
    t = dt.datetime(2025, 6, 29)
    return [
        hour_rows(spark, [(t.replace(hour=4), "p1", 2, "S", "2025-06-29", _cells([1, 2]))]),
        hour_rows(spark, [(t.replace(hour=7), "p2", 2, "S", "2025-06-29", _cells([1, 3, 5])),
                          (t.replace(hour=7), "p2", 3, "S", "날짜", _cells(["0", "1"]))]),
        hour_rows(spark, [(t.replace(hour=10), "p3", 2, "S", "2025-06-29", _cells([1, None, "1,005"])),
                          (t.replace(hour=10), "p3", 3, "T", "2025/6/28", _cells([9]))]),
    ]


def test_hourly_stream_matches_batch_after_restart_and_replay(spark, run_dir):
    landing, state, ckpt = (os.path.join(run_dir, x) for x in ("landing", "state", "ckpt"))
    polls = _polls(spark)
    polls[0].write.parquet(os.path.join(landing, "poll=1"))
    hourly.start_hourly_stream(spark, landing, state, ckpt, available_now=True).awaitTermination()
    for i, p in enumerate(polls[1:], start=2):
        p.write.parquet(os.path.join(landing, f"poll={i}"))
    # a replayed copy of the first poll under another name changes nothing
    shutil.copytree(os.path.join(landing, "poll=1"), os.path.join(landing, "poll=9"))
    hourly.start_hourly_stream(spark, landing, state, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    got = hourly.hourly_state(spark, state)
    batch = polls[0].unionByName(polls[1]).unionByName(polls[2])
    want = intraday.hourly_table(batch)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    row = got.where("site = 'S' AND hour = 2").collect()[0]
    assert row.cum == 1005.0 and row.updated_at == dt.datetime(2025, 6, 29, 10)


def test_hourly_stream_with_a_new_checkpoint_keeps_the_stored_table(spark, run_dir):
    landing, state, ckpt = (os.path.join(run_dir, x) for x in ("landing", "state", "ckpt"))
    polls = _polls(spark)
    for i, p in enumerate(polls):
        p.write.parquet(os.path.join(landing + str(i), "poll=1"))
        hourly.start_hourly_stream(spark, landing + str(i), state, ckpt + str(i), available_now=True).awaitTermination()
    got = hourly.hourly_state(spark, state)
    want = intraday.hourly_table(polls[0].unionByName(polls[1]).unionByName(polls[2]))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _land(rows, run_dir, name):
    rows.coalesce(1).write.parquet(os.path.join(run_dir, "landing", f"batch={name}"))


def test_a_pull_is_published_once_all_its_files_are_there(spark, run_dir):
    landing, manifest, state, ckpt = (os.path.join(run_dir, x) for x in ("landing", "manifest", "state", "ckpt"))
    day = lambda d, f, rows: ship_rows(spark, rows, pulled_at=dt.datetime(2025, 6, d), src_file=f)
    old = day(28, "a.csv", [("2025-05-01", "A", "X", "1", "1", "10"), ("2025-05-02", "A", "X", "2", "2", "20")])
    new = [day(29, "b.csv", [("2025-05-01", "A", "X", "5", "5", "50")]), day(29, "c.csv", [("2025-05-03", "B", "X", "7", "7", "70")])]
    complete_pulls.pull_manifest(old.union(new[0]).union(new[1])).write.parquet(manifest)

    def run(checkpoint=ckpt):
        snapshots.start_snapshot_stream(spark, landing, manifest, state, checkpoint, available_now=True, max_files_per_trigger=1).awaitTermination()
        return {r.ship_date.day: r.boxes for r in snapshots.daily_totals_state(spark, state).collect()}

    _land(old, run_dir, "1")
    assert run() == {1: 1.0, 2: 2.0}
    _land(new[0], run_dir, "2")
    assert run() == {1: 1.0, 2: 2.0}
    _land(new[0], run_dir, "3")  # the file again, which completes nothing
    assert run() == {1: 1.0, 2: 2.0}
    _land(new[1], run_dir, "4")
    assert run() == {1: 5.0, 3: 7.0}
    _land(old, run_dir, "5")  # an older pull does not come back
    assert run() == run(ckpt + "-new") == {1: 5.0, 3: 7.0}
    published = spark.read.parquet(f"{state}/shipments")
    assert published.select("v").distinct().count() == 2


def test_inventory_stream_ends_in_the_batch_table(spark, run_dir, odd_dir):
    landing, manifest, state, ckpt = (os.path.join(run_dir, x) for x in ("landing", "manifest", "state", "ckpt"))
    rows = spark.read.parquet(f"{odd_dir}/stock_rows.parquet")
    complete_pulls.pull_manifest(rows).write.parquet(manifest)
    rows.repartition(5).write.parquet(landing)  # every file holds a part of every pull
    snapshots.start_inventory_stream(spark, landing, manifest, state, ckpt, available_now=True, max_files_per_trigger=2).awaitTermination()
    got, want = snapshots.inventory_state(spark, state), sync.inventory_sync(rows)
    assert got.columns == want.columns and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(f"{state}/inventory").select("v").distinct().count() == 1


def test_upsert_stream_matches_one_pass_merge(spark, run_dir):
    from shipflow.streaming import pulls

    landing, table, ckpt = (os.path.join(run_dir, x) for x in ("landing", "table", "ckpt"))
    p1 = ship_rows(spark, [("2025-05-01", "A", "X", "1"), ("2025-05-02", "A", "X", "2")],
                   pulled_at=dt.datetime(2025, 6, 28), src_file="a.csv")
    p2 = ship_rows(spark, [("2025-05-01", "A", "X", None), ("2025-05-03", "B", "Y", "3")],
                   pulled_at=dt.datetime(2025, 6, 29), src_file="b.csv")
    p2.write.parquet(os.path.join(landing, "pull=2"))
    pulls.start_upsert_stream(spark, landing, table, ckpt, available_now=True).awaitTermination()
    p1.write.parquet(os.path.join(landing, "pull=1"))
    shutil.copytree(os.path.join(landing, "pull=2"), os.path.join(landing, "pull=3"))
    pulls.start_upsert_stream(spark, landing, table, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    got = pulls.upserted_table(spark, table)
    want = sync.upsert_all_pulls(p1.unionByName(p2))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert {r.ship_date: r.boxes for r in got.collect()}[dt.date(2025, 5, 1)] is None


def test_store_insights_adds_only_new_days(spark):
    from shipflow.operators import reports

    notes = spark.createDataFrame([(dt.date(2025, 5, 1), "", dt.datetime(2025, 5, 2))],
                                  "note_date date, summary string, created_at timestamp_ntz")
    new = spark.createDataFrame([(dt.date(2025, 5, 1), "x"), (dt.date(2025, 5, 2), "y")], "note_date date, summary string")
    once = reports.store_insights(notes, new, dt.datetime(2025, 5, 3))
    twice = reports.store_insights(once, new, dt.datetime(2025, 5, 4))
    assert once.count() == 2 and twice.count() == 2


def test_staged_rows_are_compared_only_once_a_pull_may_be_complete(spark, run_dir, monkeypatch):
    landing, manifest, state, ckpt = (os.path.join(run_dir, x) for x in ("landing", "manifest", "state", "ckpt"))
    rows = ship_rows(spark, [("2025-06-01", f"item {i}", "c", "1", "1", "1") for i in range(40)])
    complete_pulls.pull_manifest(rows).write.parquet(manifest)
    rows.repartition(5).write.parquet(landing)
    calls, compare = [], complete_pulls.newest_complete_pull
    monkeypatch.setattr(complete_pulls, "newest_complete_pull", lambda *a: calls.append(1) or compare(*a))
    snapshots.start_snapshot_stream(spark, landing, manifest, state, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    assert [r.boxes for r in snapshots.daily_totals_state(spark, state).collect()] == [40.0] and len(calls) == 1
