"""Report line formats."""

from __future__ import annotations

from clickpath.functions.text import category_line, conversion_line, session_list_line


def test_category_line(spark):
    df = spark.createDataFrame([("2", 3, 3, 1), (" 7", 0, 12, 0)], "category_id string, click_count long, order_count long, pay_count long")
    assert [r[0] for r in df.select(category_line()).collect()] == ["CategoryCountInfo(2,3,3,1)", "CategoryCountInfo( 7,0,12,0)"]


def test_session_line(spark):
    df = spark.createDataFrame(
        [("1", [("s1", 2), ("s2", 1)])],
        "category_id string, sessions array<struct<session_id:string,click_count:bigint>>",
    )
    assert df.select(session_list_line()).first()[0] == "(1,List((s1,2), (s2,1)))"


def test_rates_print_as_shortest_jvm_doubles(spark):
    rows = [(1, 2, 0.4), (2, 3, 1 / 3), (3, 4, 1.0), (5, 6, 1e-4), (7, 8, 0.001), (9, 10, 2 / 3)]
    df = spark.createDataFrame(rows, "from_page long, to_page long, rate double")
    got = [r[0] for r in df.select(conversion_line()).collect()]
    assert got == ["1-2=0.4", "2-3=0.3333333333333333", "3-4=1.0", "5-6=1.0E-4", "7-8=0.001", "9-10=0.6666666666666666"]
