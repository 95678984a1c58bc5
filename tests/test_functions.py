import re
import sys
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnotnull

from tests.support import create_df
from trailsift.functions import json_values, search, text, times

EDGE_CASE_TEXT = st.text("saSA.'_-1 \t\r\n\xa0\x85\x1cЖжİΣ𝐀🔒", max_size=8)
batches = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, expression, texts):
    df = create_df(spark, "ledger_lines", list(enumerate(texts)))
    return [
        row[1]
        for row in sorted(df.select("line_no", expression(df.raw_line)).collect())
    ]


def check(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_first_sentence(spark):
    cases = {
        "A b. c": "A b",
        "  no dot \r\n": "  no dot \r\n",
        "\t pad\xa0. x": "pad",
        ".lead": "",
        "": "",
        "from 192.0.2.1 ok": "from 192",
        "l1\r\nl2. z": "l1\r\nl2",
        None: None,
    }
    check(spark, text.first_sentence, cases)


def test_normalize_text(spark):
    check(
        spark,
        text.normalize_text,
        {" ВХОД  Выполнен\r\n": "вход  выполнен", "ΟΔΟΣ": "οδος"},
    )


@batches
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=100, max_size=100))
def test_action_key_matches_python_reference(spark, texts):
    expected = [value.partition(".")[0].lower().strip() for value in texts]
    assert evaluate_expression(spark, text.action_key, texts) == expected


def test_machine_of(spark):
    cases = {
        "PC-1.Corp.example": "pc-1",
        " a ": " a ",
        "-": None,
        "-.x": None,
        ".x": None,
    }
    check(spark, text.machine_of, cases)


def test_network_addresses(spark):
    cases = {
        "at 192.0.2.1:80, again 192.0.2.1.": ["192.0.2.1"],
        "..192.000.2.255..": ["192.000.2.255"],
        "1.2.3 1.2.3.4.5 1.2.3.256 1.2.3.0004 1.2..3.4 1.2.3.4..5": [],
    }
    check(spark, text.network_addresses, cases)


def test_regexes_handle_very_long_dotted_strings(spark):
    dotted_text = "1." * 100_000 + "1"
    assert evaluate_expression(spark, text.mask_numbers, [dotted_text]) == ["#"]
    assert evaluate_expression(spark, search.tokens, [dotted_text]) == [[dotted_text]]


def test_match_requires_account_as_whole_token(spark):
    cases = dict.fromkeys(
        ["sa", "SA", "CORP\\sa", "sa-backup", "sa@corp.example", "a..sa."], True
    )
    cases |= dict.fromkeys(
        ["sa_svc", "sales", "sa2", "sa.ops", "o'sa", "𝐀sa", "𝐀.sa", ""], False
    )
    check(spark, lambda _: search.match("raw_line", "sa"), cases)


@batches
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=100, max_size=100), query=EDGE_CASE_TEXT)
def test_match_is_equivalent_to_token_overlap(spark, texts, query):
    def tokenize(value):
        return re.findall(r"\w+(?:[.']\w+)*", value.lower())

    query = f"{query} s a"
    assert evaluate_expression(spark, search.tokens, texts) == list(
        map(tokenize, texts)
    )
    expected = [bool({*tokenize(value)} & {*tokenize(query)}) for value in texts]
    assert (
        evaluate_expression(spark, lambda _: search.match("raw_line", query), texts)
        == expected
    )


def test_parse_zoned_time_converts_to_utc(spark):
    time_in_dst_gap = datetime(2024, 3, 10, 2, 30)
    cases = dict.fromkeys(
        [
            "2024-03-10T02:30:00Z",
            "2024-03-10T02:30Z",
            "2024-03-10T05:30:00+03:00",
            "2024-03-09T21:30:00-0500",
            "20240310T033000+01",
        ],
        time_in_dst_gap,
    )
    cases["2024-03-10T02:30:00,123456789Z"] = time_in_dst_gap.replace(
        microsecond=123456
    )
    cases |= dict.fromkeys(
        ["2024-03-10T02:30:00", "2024-02-30T00:00:00Z", "2024-03-10", "now"]
    )
    check(spark, times.parse_zoned_time, cases)


@pytest.mark.parametrize(
    "moment", [datetime(2024, 3, 10, 2, 59), datetime(1969, 12, 31, 23, 5)]
)
def test_floor_time(spark, moment):
    floored = times.floor_time(times.timestamp_literal(moment), timedelta(hours=1))
    assert spark.range(1).select(floored).first()[0] == moment.replace(
        minute=0, second=0
    )


def test_parse_object_accepts_only_single_valid_json_object(spark):
    # The malformed inputs are synthetic test data.
    cases = dict.fromkeys(["{}", ' {"a":null} ', '{"a":{"b":[1]},"c":1,"c":2}'], True)
    cases |= dict.fromkeys(
        ["", "{", "{} x", "{}{}", "{},{}", "[{}]", "null", "{}]}", None], False
    )
    cases |= dict.fromkeys(
        ["{'c':1}", '{"c":NaN}', '{"c":1,}', '{"c":01}', '{"a":"text"}'], False
    )
    check(
        spark,
        lambda c: isnotnull(json_values.parse_object(c, "a: struct<b: string>")),
        cases,
    )
