"""Edge cases of the column rules, on small rows built here (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from logflow.functions import accesslog as al
from logflow.functions.text import COMMA, SPACE, TAB, decode_utf8, split_tokens, trim_control
from logflow.operators import blacklist as bl
from logflow.operators import clicks as ck


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


@pytest.mark.parametrize("url,expected", [
    ("/class/64.html", 64), ("/learn/35", 0), ("/class/0.html", 0), ("/class/007.html", 7),
    ("/class/-5.html", -5), ("/classic/9.html", 9), ("/class/9.html?x=1", 9),
    ("/class/9.html?v=1.2", None), ("/class/64", None), ("/class/abc.html", None),
    ("/class", None), ("/class/99999999999.html", None), ("/CLASS/12.html", 0),
    ("/class/１２.html", None), ("/class/+8.htm", 8),
])
def test_course_id_from_url(spark, url, expected):
    got = one_col(spark, [url]).select(al.course_id_from_url("v")).first()[0]
    assert got == expected


@pytest.mark.parametrize("referer,host", [
    ("-", ""), ('"-"', ""), ('"https://find.example.net/search?q=x"', "find.example.net"),
    ("https://a.example", ""), ("https://a.example/", ""), ('"https://a.example/"', "a.example"),
    ("https://a.example?q=1", ""), ("https://a.example/?q=1", "a.example"),
    ("https://A.example:8080/x", "A.example:8080"), ("/class/64.html", "class"),
    ("http://cn.findit.example//search?q=a", "cn.findit.example"),
])
def test_referer_host(spark, referer, host):
    assert one_col(spark, [referer]).select(al.referer_host("v")).first()[0] == host


@pytest.mark.parametrize("text,ok", [
    ("2026-03-09 07:12:33", True), ("2026-02-30 00:00:00", False), ("2026-03-09T07:12:33", False),
    ("2026-3-09 07:12:33", False), ("2026-03-09", False), ("2026-03-09 24:00:00", False),
    ("2026-03-09 23:59:60", False), ("2026-03-09 07:12:33 ", False), ("2020-02-29 12:00:00", True),
])
def test_parse_log_time(spark, text, ok):
    got = one_col(spark, [text]).select(al.parse_log_time("v")).first()[0]
    assert (got is not None) == ok
    if ok:
        assert got == dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


@pytest.mark.parametrize("text,status", [
    ("200", 200), ("+200", 200), ("-1", -1), (" 200", None), ("OK", None), ("2OO", None),
    ("-", None), ("2147483648", None), ("007", 7),
])
def test_parse_status(spark, text, status):
    assert one_col(spark, [text]).select(al.parse_status("v")).first()[0] == status


@pytest.mark.parametrize("line,delimiter,tokens", [
    ("a  b", SPACE, ["a", "", "b"]), (" a", SPACE, ["", "a"]), ("a b  ", SPACE, ["a", "b"]),
    ("", SPACE, [""]), ("   ", SPACE, []), ("a\tb", SPACE, ["a\tb"]), ("a,,b,,", COMMA, ["a", "", "b"]),
    (",,", COMMA, []), ("\ta\t\tb\t", TAB, ["", "a", "", "b"]), ("it's", SPACE, ["it's"]),
    ("x\r", SPACE, ["x\r"]),
])
def test_split_tokens(spark, line, delimiter, tokens):
    assert one_col(spark, [line]).select(split_tokens("v", delimiter)).first()[0] == tokens


def test_decode_and_trim_bodies(spark):
    bodies = [bytearray(b" a b\r\n"), bytearray(b"a\xff"), bytearray(b"\x00\tx y\t\x00"),
              bytearray(b"   "), None]
    df = spark.createDataFrame([(b,) for b in bodies], "v binary")
    got = [r[0] for r in df.select(trim_control(decode_utf8("v"))).collect()]
    assert got == ["a b", "a�", "x y", "", None]


def access_lines(spark, lines):
    rows = [("weblog", 0, i, dt.datetime(2026, 3, 5, 12, 0, 0),
             None if line is None else bytearray(line.encode("utf-8")))
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, "
                                       "timestamp timestamp, value binary")


def test_rejects_and_reasons(spark):
    # Made-up access-log lines covering each rejection rule once.
    good = '198.51.100.7\t2026-03-09 07:12:33\t"GET /class/64.html HTTP/1.1"\t200\t"-"'
    lines = [
        good, None, "", "a\tb\tc\td", "198.51.100.7\t2026-03-09 07:12:33\t\"GET /x\"\t200\t",
        '198.51.100.7\t2026-02-30 00:00:00\t"GET /class/1.html HTTP/1.1"\t200\t"-"',
        '198.51.100.7\t2026-03-09 07:12:33\t"GET"\t200\t"-"',
        '198.51.100.7\t2026-03-09 07:12:33\t"GET /class/1.html HTTP/1.1"\t OK\t"-"',
        '198.51.100.7\t2026-03-09 07:12:33\t"GET /class/abc.html HTTP/1.1"\t200\t"-"',
        '198.51.100.7\t2026-03-09 07:12:33\t"GET /learn/35 HTTP/1.1"\t404\t"-"',
        '198.51.100.7\t2026-03-09 07:12:33\t"GET /class/5.html HTTP/1.1"\t500\t"-"\textra',
        '198.51.100.7\t2026-03-09 07:12:33\t"GET /class/6.html HTTP/1.1"\t200\t"x"\r',
    ]
    msgs = access_lines(spark, lines)
    reasons = {r["offset"]: r["reason"] for r in ck.access_log_rejects(msgs).collect()}
    assert reasons == {1: "null_value", 2: "too_few_fields", 3: "too_few_fields",
                       4: "too_few_fields", 5: "bad_time", 6: "bad_url", 7: "bad_status",
                       8: "bad_course_id"}
    clicks = {r["offset"]: r for r in ck.clean_access_log(msgs).collect()}
    assert sorted(clicks) == [0, 10, 11]
    assert clicks[0]["time"] == "20260309071233" and clicks[0]["day"] == "20260309"
    assert clicks[11]["referer"] == '"x"\r'
    assert clicks[10]["status_code"] == 500


def test_strict_mode_fails_on_first_reject(spark):
    msgs = access_lines(spark, ["not a log line"])
    with pytest.raises(Exception, match="rejected access-log message"):
        ck.clean_access_log(msgs, strict=True).collect()


def test_redelivered_copies_count_once(spark):
    line = '198.51.100.7\t2026-03-09 07:12:33\t"GET /class/77.html HTTP/1.1"\t200\t"-"'
    msgs = access_lines(spark, [line])
    doubled = msgs.unionByName(msgs).unionByName(msgs)
    assert ck.clean_access_log(doubled).count() == 1


def test_blacklist_rules(spark):
    # Made-up visit records and block list.
    visits = spark.createDataFrame(
        [(dt.datetime(2026, 3, 5), v) for v in
         ["20260311,mira", "20260311,otto", "20260311,lena", "20260311,MIRA", "20260311,mira,x",
          "20260311", "20260311,", "20260311,,x", "", "20260311,lena"]],
        "arrived_at timestamp, value string")
    blocked = spark.createDataFrame([("mira", dt.datetime(2026, 1, 1)), ("otto", dt.datetime(2026, 1, 1)),
                                     ("mira", dt.datetime(2026, 1, 2))],
                                    "name string, listed_at timestamp")
    kept = sorted(r.value for r in bl.filter_visits(visits, blocked).collect())
    assert kept == ["20260311,,x", "20260311,MIRA", "20260311,lena", "20260311,lena"]
    rejects = sorted(r.value for r in bl.visit_rejects(visits).collect())
    assert rejects == ["", "20260311", "20260311,"]
    empty = spark.createDataFrame([], "name string, listed_at timestamp")
    assert bl.filter_visits(visits, empty).count() == 7
    flagged = bl.flag_visits(visits, blocked)
    assert flagged.where("not blocked").count() == 4 and flagged.count() == 7


@pytest.mark.parametrize("referer,term", [
    ('"https://s.example/q?x=abc"\r', "abc"), ('"https://s.example/q?x=abc"', "abc"),
    ("https://s.example/q?x= a b ", "a b"), ('"https://s.example/q?x=a=b"', "a=b"),
    ('"https://s.example/q"', None), ('"https://s.example/q?x="', ""),
    ('"https://s.example/q?x=Straße und Daten"', "Straße und Daten"),
    ('"https://s.example/q?x=abc""', 'abc"'),
])
def test_search_term(spark, referer, term):
    assert one_col(spark, [referer]).select(al.search_term("v")).first()[0] == term
