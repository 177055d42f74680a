"""Storing jobs: what a second run does to the tables of the first."""

from __future__ import annotations

import datetime

import pytest

from clickpath.plans import jobs

LANDED = "file_name string, line_no long, line string, landed_at timestamp"


def landed(spark, *files):
    """Landed files made up for the test: (name, day of January, number of lines, whether all lines parse)."""
    fields = ["2024-01-01", "1", "s1", "1", "2024-01-01 10:00:00", "null", "5", "6", "null", "null", "null", "null", "1"]
    rows = []
    for name, day, lines, good in files:
        for i in range(lines):
            line = "\t".join(fields) if good or i else "broken"
            rows.append((name, i + 1, line, datetime.datetime(2024, 1, day)))
    return spark.createDataFrame(rows, LANDED)


@pytest.fixture
def load(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("table", "rejected", "quarantine")]

    def run(*files):
        jobs.ingest_landed(landed(spark, *files), *paths).collect()
        stored = spark.read.parquet(paths[0]).where("file_name IS NOT NULL")
        return {(r.file_name, str(r.land_day)): r["count"] for r in stored.groupBy("file_name", "land_day").count().collect()}

    return run


def test_file_landing_again_on_another_day_replaces_its_rows(load):
    assert load(("a", 1, 2, True), ("b", 1, 3, True)) == {("a", "2024-01-01"): 2, ("b", "2024-01-01"): 3}
    assert load(("a", 2, 4, True)) == {("a", "2024-01-02"): 4, ("b", "2024-01-01"): 3}


def test_day_whose_only_file_breaks_is_emptied(load):
    assert load(("a", 1, 2, True), ("b", 2, 3, True)) == {("a", "2024-01-01"): 2, ("b", "2024-01-02"): 3}
    assert load(("a", 1, 2, False)) == {("b", "2024-01-02"): 3}
    assert load(("a", 1, 1, True)) == {("a", "2024-01-01"): 1, ("b", "2024-01-02"): 3}


def write_folder(spark, folder, category, count):
    from builders import action, actions_df

    actions_df(spark, [action(1, click_category_id=category)]).write.mode("overwrite").parquet(f"{folder}/user_visit_action.parquet")
    counts = spark.createDataFrame([("2023-12-31", "9", "click", count)], "count_date string, category_id string, action_type string, n long")
    counts.write.mode("overwrite").parquet(f"{folder}/daily_category_counts.parquet")


def test_upsert_follows_the_stored_counts(spark, tmp_path):
    got = []
    for count in (4, 7):
        write_folder(spark, tmp_path, 1, count)
        got.append(sorted(tuple(r) for r in jobs.upsert_daily_category_counts(spark, str(tmp_path)).collect()))
    new = ("2024-01-01", "1", "click", 1)
    assert got == [[("2023-12-31", "9", "click", 4), new], [("2023-12-31", "9", "click", 7), new]]


def test_results_of_two_folders_do_not_disturb_each_other(spark, tmp_path):
    results = []
    for category in (1, 2):
        write_folder(spark, tmp_path / str(category), category, 1)
        results.append(jobs.report_entry(spark, str(tmp_path / str(category))))
    assert [r.collect()[0].category_id for r in results] == ["1", "2"]


def log_line(session, page, second, click=-1):
    """A line of a text log made up for the test."""
    return "\t".join(["2024-01-01", "1", session, str(page), f"2024-01-01 10:00:{second:02d}", "null", str(click), "-1", "null", "null", "null", "null", "1"])


def test_reports_over_text_logs(spark, tmp_path):
    """Sessions span files, a large file is read in blocks, all line ends count, and a malformed file adds nothing."""
    logs = tmp_path / "logs"
    logs.mkdir()
    many = [log_line(f"t{i}", page, page, click=7) for i in range(2_000) for page in (1, 2, 3)]
    (logs / "a.log").write_bytes("\n".join(many + [log_line("s", 1, 5)]).encode())
    (logs / "b.log").write_bytes((log_line("s", 2, 5) + "\r\n" + log_line("s", 4, 6) + "\r" + log_line("s", 5, 7)).encode())
    (logs / "c.log").write_bytes((log_line("s", 3, 5) + "\n\n").encode())
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "40000")
    try:
        assert spark.read.text(f"{logs}/a.log").rdd.getNumPartitions() > 3
        got = jobs.report_text_logs(spark, f"{logs}/*", str(tmp_path / "out")).collect()
    finally:
        spark.conf.set(key, before)
    counts = {(r.from_page, r.to_page): (r.transitions, r.visits) for r in got}
    assert counts == {(1, 2): (2_001, 2_001), (2, 3): (2_000, 2_001), (4, 5): (1, 1)}
    printed = lambda name: [r.value for r in spark.read.text(str(tmp_path / "out" / name)).collect()]
    assert printed("categories_text") == ["CategoryCountInfo(7,6000,0,0)"]
    assert len(printed("sessions_text")) == 1 and sorted(printed("conversion_text"))[0] == "1-2=1.0"


def test_small_faults_are_mended_and_other_files_stay_out(spark, tmp_path):
    """Landed lines made up for the test, with a header, spaces, full-width digits and line ends."""
    from clickpath.schema import LINE_FIELDS

    def line(user, city="1"):
        return "\t".join(["2024-01-01", user, "s1", "1", " 10:00", "null", "5", "6", "null", "null", "null", "null", city])

    files = {
        "good": [line("1")],
        "small": ["\t".join(name for name, _ in LINE_FIELDS), line(" ５.0"), "  ", line("7", "3 \r"), line("8") + "\tmore "],
        "large": [line("1"), line("5.5"), "short"],
        "ends": [line("1", "3\r\r")],
    }
    landing = datetime.datetime(2024, 1, 1)
    lines = spark.createDataFrame([(f, i + 1, text, landing) for f, texts in files.items() for i, text in enumerate(texts)], LANDED)
    paths = [str(tmp_path / name) for name in ("table", "rejected", "quarantine", "beyond", "mended")]
    jobs.ingest_landed(lines, *paths[:3])
    for _ in range(2):
        got = sorted((r.line_no, r.user_id, r.city_id, r.action_time, r.repaired) for r in jobs.repair_landed(lines, paths[0], *paths[3:]).collect())
        assert got == [(2, 5, 1, " 10:00", True), (4, 7, 3, " 10:00", True), (5, 8, 1, " 10:00", False)]
        stored = spark.read.parquet(paths[0]).where("file_name IS NOT NULL").groupBy("file_name").count()
        assert {tuple(r) for r in stored.collect()} == {("good", 1), ("small", 3)}
    assert {tuple(r) for r in spark.read.parquet(paths[3]).collect()} == {("large", 2), ("ends", 1)}


def test_copies_are_dropped_in_tasks_of_bounded_size(spark, tmp_path):
    log = spark.range(4000).selectExpr("id % 2000 AS seq", "id % 7 AS page_id", "id % 2000 % 3 AS city_id").coalesce(1)
    stored = jobs.deduplicate(log, str(tmp_path / "log"), task_rows=100)
    assert sorted(map(tuple, stored.collect())) == sorted(set(map(tuple, log.collect())))
    assert len(list((tmp_path / "log").glob("part-*"))) >= 40
