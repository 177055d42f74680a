"""Parsing of landed tab-separated lines."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from clickpath.sources import landed

GOOD = ["2024-01-01", "1", "s1", "1", "2024-01-01 10:00:00", "null", "-1", "-1", "null", "null", "null", "null", "1"]


def line(**changes) -> str:
    fields = list(GOOD)
    for i, v in changes.items():
        fields[int(i[1:])] = v
    return "\t".join(fields)


def lines_df(spark, texts, file_name="f1"):
    at = datetime.datetime(2024, 1, 2)
    return spark.createDataFrame(
        [(file_name, i + 1, t, at) for i, t in enumerate(texts)], "file_name string, line_no long, line string, landed_at timestamp"
    )


def reasons(spark, texts):
    return [r.reason for r in landed.check_lines(lines_df(spark, texts)).orderBy("line_no").collect()]


def test_valid_odd_forms(spark):
    texts = [
        line() + "\textra",
        line(f5='"x"'),
        line(f8=""),
        line(f3="+5"),
        line(f3="007"),
        line() + "\r",
    ]
    assert reasons(spark, texts) == [None] * len(texts)
    rows = landed.loadable_lines(lines_df(spark, texts)).orderBy("line_no").collect()
    assert [r.page_id for r in rows] == [1, 1, 1, 5, 7, 1]
    assert rows[1].search_keyword == '"x"'
    assert rows[2].order_category_ids == ""
    assert rows[5].city_id == 1


def test_malformed_lines(spark):
    # Broken lines made up for this test: too few fields, a header, bad numbers.
    short = "\t".join(GOOD[:12])
    texts = ["", short, "date\tuser_id\tsession_id"] + [line(f3=v) for v in ["", "5.0", "null", " 5", "5 ", "５", "0x1F"]]
    texts += [line(f1="9223372036854775808"), line(f12="x")]
    assert reasons(spark, texts) == ["fields", "fields", "fields"] + ["number"] * 9


def test_a_bad_line_rejects_its_file_only(spark):
    # File names and the bad city id are made up for this test.
    bad = lines_df(spark, [line(), line(f12="x")], "bad")
    good = lines_df(spark, [line(), line()], "good")
    loaded = landed.loadable_lines(bad.unionByName(good))
    assert sorted(r.file_name for r in loaded.collect()) == ["good", "good"]
    rejected = [tuple(r) for r in landed.rejected_files(bad.unionByName(good)).collect()]
    assert rejected == [("bad", 1)]


def test_text_files_round_trip(spark, tmp_path):
    from builders import golden

    from clickpath.schema import LINE_FIELDS

    log = golden(spark)
    names = [n for n, _ in LINE_FIELDS]
    text = log.select(F.concat_ws("\t", *[F.col(n).cast("string") for n in names]).alias("value"), "seq")
    out = str(tmp_path / "log")
    text.orderBy("seq").coalesce(1).select("value").write.text(out)
    lines = landed.read_log_lines(spark, out)
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(1, 14))
    parsed = landed.parse_actions(lines)
    got = sorted(tuple(r) for r in parsed.select(*names).collect())
    assert got == sorted(tuple(r) for r in log.select(*names).collect())


def test_strict_parse_fails_on_a_bad_line_even_when_unread(spark):
    import pytest
    from pyspark.errors import PySparkException

    lines = lines_df(spark, [line(), line(f12="x")])
    with pytest.raises(PySparkException):
        landed.parse_actions(lines).select("session_id").collect()


def test_ingest_rerun_replaces_rows(spark, tmp_path):
    from clickpath.plans import jobs

    first = lines_df(spark, [line(), line(f3="5")], "a.log").unionByName(lines_df(spark, [line()], "b.log"))
    paths = [str(tmp_path / n) for n in ("t", "r", "q")]
    jobs.ingest_landed(first, *paths)
    again = jobs.ingest_landed(first, *paths)
    assert sorted((r.file_name, r.line_no) for r in again.collect()) == [("a.log", 1), ("a.log", 2), ("b.log", 1)]
    # The same file landing again with a malformed line (made up for this test) drops its old rows.
    broken = lines_df(spark, [line(), line(f3="x")], "a.log")
    jobs.ingest_landed(broken, *paths)
    table = spark.read.parquet(paths[0])
    assert sorted((r.file_name, r.line_no) for r in table.collect()) == [("b.log", 1)]
