"""Streaming jobs on files landed here in two rounds, with a restart in between."""

from __future__ import annotations

import datetime
import os
import random
import tempfile

from builders import action, actions_df

from clickpath.operators import categories as cat
from clickpath.operators import pageflow as pf
from clickpath.sources import landed
from clickpath.streaming import jobs, state


def land_rows(df, folder, part):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"arrival-{part:03d}"))


def logs(spark):
    # Session s1 gets a late row (seq 9, time 10:00:02) that belongs between its first two rows.
    first = [
        action(1, session_id="s1", page_id=1, action_time="2024-01-01 10:00:01", click_category_id=3),
        action(2, session_id="s1", page_id=2, action_time="2024-01-01 10:00:05", order_category_ids="3,3"),
        action(3, session_id="s2", page_id=1, action_time="2024-01-01 10:00:01"),
        action(4, session_id="s2", page_id=2, action_time="2024-01-01 10:00:02", pay_category_ids="4"),
        action(5, session_id="s4", page_id=7, action_time="2023-12-30 23:00:00"),
        action(6, session_id="s4", page_id=8, action_time="2023-12-31 01:00:00"),
        action(7, session_id="s1", page_id=6, action_time="2024-01-02 08:00:00"),
    ]
    second = [
        action(9, session_id="s1", page_id=3, action_time="2024-01-01 10:00:02", click_category_id=4),
        action(10, session_id="s2", page_id=2, action_time="2024-01-01 10:00:02", pay_category_ids="4"),
        action(11, session_id="s3", page_id=5, action_time="2024-01-01 11:00:00"),
        action(12, session_id="s1", page_id=1, action_time="2024-01-01 09:00:00", click_category_id=3),
        # s4 continues days later; its previous row lies before every day this batch reads.
        action(13, session_id="s4", page_id=9, action_time="2024-01-02 12:00:00"),
        action(14, session_id="s1", page_id=4, action_time="2024-01-01T23:00:00"),
    ]
    return actions_df(spark, first), actions_df(spark, second)


def run_twice(spark, run):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    first, second = logs(spark)
    land_rows(first, landing, 0)
    run(spark, landing + "/*", os.path.join(root, "cp"), os.path.join(root, "out"))
    land_rows(second.where("seq < 11"), landing, 1)
    land_rows(second.where("seq >= 11"), landing, 2)
    got = run(spark, landing + "/*", os.path.join(root, "cp"), os.path.join(root, "out"))
    return got, first.unionByName(second)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_running_counts_equal_batch(spark):
    got, whole = run_twice(spark, jobs.run_category_counts)
    assert rows(got) == rows(cat.category_action_counts(whole))


def test_live_top_ten_equals_batch(spark):
    got, whole = run_twice(spark, jobs.run_top_categories)
    assert rows(got) == rows(cat.top_categories(whole))


def test_transitions_place_late_rows_by_time(spark):
    got, whole = run_twice(spark, jobs.run_transition_counts)
    assert rows(got) == rows(pf.transition_counts(pf.page_transitions(whole)))


def test_a_session_of_many_late_rows_is_counted_in_small_tasks(spark):
    # Made-up rows of three days in random order; nearly all are of one session.
    dice = random.Random(4)
    times = [f"2024-01-0{dice.randint(1, 3)} {dice.randint(8, 12):02d}:{dice.randint(0, 59):02d}:00" for _ in range(600)]
    log = [action(i, session_id="s1" if i % 10 else "s2", page_id=dice.randint(1, 4), action_time=t) for i, t in enumerate(times)]
    root = tempfile.mkdtemp(prefix="stream-")
    add = jobs._transition_batch(root, task_rows=50)
    for i, part in enumerate((log[:200], log[200:590], log[590:], log[590:])):
        add(actions_df(spark, part).coalesce(1), min(i, 2))  # the last batch is replayed
    got = state.read_latest(spark, f"{root}/counts", jobs.TRANSITION_SCHEMA)
    assert rows(got) == rows(pf.transition_counts(pf.page_transitions(actions_df(spark, log))))
    files = spark.read.parquet(f"{root}/rows").groupBy("_metadata.file_path").count()
    assert max(r["count"] for r in files.collect()) <= 100


def lines_df(spark, file_name, texts, landed_at):
    return spark.createDataFrame(
        [(file_name, i + 1, t, landed_at) for i, t in enumerate(texts)],
        "file_name string, line_no long, line string, landed_at timestamp",
    )


def line(page, time, click):
    return "\t".join(["2024-01-01", "1", "s1", str(page), time, "null", str(click), "-1", "null", "null", "null", "null", "1"])


def test_ingest_commits_whole_files_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    landing = os.path.join(root, "landing")
    t0 = datetime.datetime(2024, 1, 1, 12)
    good = lines_df(spark, "a.log", [line(1, "2024-01-01 10:00:00", 3), line(2, "2024-01-01 10:05:00", -1)], t0)
    # A malformed line made up for this test (page id '5.0') keeps its whole file out.
    bad = lines_df(spark, "b.log", [line(1, "2024-01-01 10:00:00", 3), line("5.0", "2024-01-01 10:05:00", 1)], t0)
    late = lines_df(spark, "c.log", [line(4, "2024-01-01 08:00:00", 7)], t0 - datetime.timedelta(hours=3))

    def run():
        return jobs.run_ingest(spark, landing + "/*", os.path.join(root, "cp"), os.path.join(root, "t"), os.path.join(root, "q"))

    land_rows(good, landing, 0)
    land_rows(bad, landing, 1)
    run()
    land_rows(late, landing, 2)
    got = run()
    want = landed.loadable_lines(good.unionByName(bad).unionByName(late))
    cols = ["file_name", "line_no", "page_id", "click_category_id"]
    assert rows(got.select(cols)) == rows(want.select(cols))
    quarantined = spark.read.parquet(os.path.join(root, "q")).select("file_name", "line_no", "reason").collect()
    assert [tuple(r) for r in quarantined] == [("b.log", 2, "number")]


def test_hourly_clicks_drop_lines_behind_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="hourly-")
    landing = os.path.join(root, "landing")
    t0 = datetime.datetime(2024, 1, 2)
    batches = [
        [line(1, "2024-01-01 10:10:00", 3), line(1, "2024-01-01T12:30:00", 3)],
        # Watermark is now 11:30: the 10:xx hour is closed, the 11:xx hour is open.
        [line(1, "2024-01-01 10:50:00", 3), line(1, "2024-01-01 11:59:59", 3), line(1, "2024-01-01 9:00:00", 4)],
        [line(1, "2024-01-01 12:00:00", 3), line(1, "2024-01-01 bad", 3), line(1, "2024-01-01 15:00:00", -1)],
        # The line without a click moved the watermark to 14:00.
        [line(1, "2024-01-01 13:30:00", 3), line(1, "2024-01-01 14:00:00", 5)],
    ]

    def run():
        return jobs.run_hourly_clicks(spark, landing + "/*", os.path.join(root, "cp"), os.path.join(root, "out"))

    def hour(h):
        return datetime.datetime(2024, 1, 1, h)

    for i, texts in enumerate(batches):
        land_rows(lines_df(spark, f"f{i}.log", texts, t0 + datetime.timedelta(hours=i)), landing, i)
        if i == 1:
            # The run stops here; the hours 11 and 12 go on counting after the restart.
            assert rows(run()) == [(hour(10), "3", 1, True), (hour(11), "3", 1, False), (hour(12), "3", 1, False)]
    want = [(hour(10), "3", 1, True), (hour(11), "3", 1, True), (hour(12), "3", 2, True), (hour(14), "5", 1, False)]
    assert rows(run()) == want
    # Nothing new has landed: no window is written again.
    assert rows(run()) == want


def test_landings_of_one_batch_keep_their_own_watermarks(spark):
    root = tempfile.mkdtemp(prefix="hourly-")
    t0 = datetime.datetime(2024, 1, 2)
    texts = [
        [line(1, "2024-01-01 10:10:00", 3), line(1, "2024-01-01 12:30:00", -1)],
        # The watermark is now 11:30, so the line of 10:50 is late although its batch is the first.
        [line(1, "2024-01-01 10:50:00", 3), line(1, "2024-01-01 11:10:00", 3)],
    ]
    parts = [lines_df(spark, f"f{i}.log", t, t0 + datetime.timedelta(hours=i)) for i, t in enumerate(texts)]
    land_rows(parts[1].unionByName(parts[0]), os.path.join(root, "landing"), 0)
    got = jobs.run_hourly_clicks(spark, root + "/landing/*", os.path.join(root, "cp"), os.path.join(root, "out"))
    assert rows(got) == [(datetime.datetime(2024, 1, 1, h), "3", 1, h == 10) for h in (10, 11)]


def test_ingest_commits_all_landed_files_at_once(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    for i in range(3):
        df = lines_df(spark, f"f{i}.log", [line(i, "2024-01-01 10:00:00", 3)], datetime.datetime(2024, 1, 1, 12 + i))
        land_rows(df, os.path.join(root, "landing"), i)
    got = jobs.run_ingest(spark, root + "/landing/*", os.path.join(root, "cp"), os.path.join(root, "t"), os.path.join(root, "q"))
    assert rows(got.select("file_name", "page_id")) == [(f"f{i}.log", i) for i in range(3)]
    assert [d for d in os.listdir(os.path.join(root, "t")) if d.startswith("batch=")] == ["batch=0"]
