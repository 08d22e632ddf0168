"""Roster payload parsing, fallback and report lines on hand-made bodies.

The bodies and names below are made up for the test; the fallback crew is the
job's fixed default.
"""

import datetime as dt

from starloom.functions.roster import is_object, parse_body
from starloom.plans.roster import parse, report_lines, with_fallback
from starloom.schemas import ROSTER_PAYLOADS_SCHEMA

FALLBACK_LINES = [
    "Marco Alain Sieber is in space flying on the ISS! Hello! :)",
    "Claude Nicollier is in space flying on the ISS! Hello! :)",
    "12 people are in space!",
]


def payloads(spark, cases):
    t = dt.datetime(2026, 10, 1)
    rows = [(i, "http://roster.test/a", t, status, body, None) for i, (status, body) in enumerate(cases)]
    return spark.createDataFrame(rows, ROSTER_PAYLOADS_SCHEMA)


def lines_of(spark, status, body):
    got = report_lines(payloads(spark, [(status, body)])).orderBy("line_no").collect()
    return [r["message"] for r in got], {r["used_fallback"] for r in got}, [r["line_no"] for r in got]


def test_failures_fall_back(spark):
    for status, body in (
        (None, None),
        (503, '{"number": 1, "people": []}'),
        (200, "{oops"),
        (200, '{"number": 2}'),
        (200, '{"number": "3", "people": []}'),
        (200, '{"number": 2.5, "people": []}'),
        (200, '{"number": 3000000000, "people": []}'),
        (200, '{"number": 1, "people": "A"}'),
        (200, '[{"number": 1}]'),
        (200, '{"number": 1, "people": [{"craft": "X", "name": "Y"}]'),
    ):
        messages, fallback, line_no = lines_of(spark, status, body)
        assert messages == FALLBACK_LINES, body
        assert fallback == {True} and line_no == [1, 2, 3]


def test_empty_list_keeps_the_headcount(spark):
    messages, fallback, _ = lines_of(spark, 200, '{"number": 0, "people": [], "message": "x"}')
    assert messages == ["0 people are in space!"] and fallback == {False}


def test_missing_or_odd_fields_give_null_lines(spark):
    body = '{"people": [{"name": "A"}, {"craft": 5, "name": "B"}, 7, {"craft": "C", "name": "\\u00d8rn"}], "number": 9}'
    messages, fallback, line_no = lines_of(spark, 200, body)
    assert messages == [None, None, None, "Ørn is in space flying on the C! Hello! :)", "9 people are in space!"]
    assert line_no == [1, 2, 3, 4, 5] and fallback == {False}


def test_pretty_printed_body_and_extra_keys(spark):
    body = '{\n  "message": "success",\n  "number": 1,\n  "people": [ {"craft": "ISS", "name": "Ana", "agency": "X"} ]\n}'
    messages, _, _ = lines_of(spark, 200, body)
    assert messages == ["Ana is in space flying on the ISS! Hello! :)", "1 people are in space!"]


def test_parse_without_fallback(spark):
    df = payloads(spark, [(500, '{"number": 4, "people": [{"craft": "K"}]}'), (200, "oops"), (200, None)])
    got = {r["fetch_id"]: (r["parsed"], r["number"], r["people"]) for r in parse(df).collect()}
    assert got[0][0] is True and got[0][1] == 4 and [tuple(p) for p in got[0][2]] == [("K", None)]
    assert got[1] == (False, None, None) and got[2] == (False, None, None)


def test_reported_number_is_kept(spark):
    df = payloads(spark, [(200, '{"number": 5, "people": [{"craft": "K", "name": "N"}]}')])
    row = with_fallback(df).collect()[0]
    assert row["number"] == 5 and len(row["people"]) == 1 and row["used_fallback"] is False


def test_only_a_whole_json_object_counts(spark):
    # Bodies made up for the test, most of them broken on purpose.
    good = '{"number": 1, "people": []}'
    bodies = [good, f" {good}\n", f"{good} trailing", f"{good}}}", f"{good}] x", f"{good}, {good}", f"{good},0] x", f"[{good}]", "", None, "7"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = rows.select("i", is_object(parse_body("body")).alias("ok")).collect()
    assert [r.i for r in got if r.ok] == [0, 1]


def test_repeated_keys_do_not_matter(spark):
    # Bodies made up for the test.
    extra = '{"x": 1, "x": 2, "number": 1, "people": []}'
    df = payloads(spark, [(200, extra), (200, '{"number": "one", "number": 3, "people": []}')])
    got = {r["fetch_id"]: (r["parsed"], r["number"]) for r in parse(df).collect()}
    assert got == {0: (True, 1), 1: (True, 3)}
