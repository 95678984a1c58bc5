"""Tests that valid JSON edge cases parse identically from dumps and result pages.

All malformed inputs are synthetic test data.
"""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import to_multiset, create_df, write_snapshot
from trailsift.plans import ingest
from trailsift.sources.exports import parse_lines

ACCOUNT_JSON = '"event_data":{"SubjectUserName":"sa"}'

# Raw JSON values mapped to the expected parsed strings.
JSON_VALUE_CASES = {
    **{
        n: n
        for n in ("10000000.5", "0.0001", "1.10", "-0", "1e400", "-2.5E-7", "9" * 1_200)
    },
    '[ 0.0001 , {"a": 1e5, "b": "1e5"} ]': '[0.0001,{"a":1e5,"b":"1e5"}]',
    r'"say \"1.50\", 2.50] \\"': 'say "1.50", 2.50] \\',
    '"first","message":"last"': "last",
    "true": "true",
}

# Raw JSON event IDs mapped to the expected parsed values.
EVENT_ID_CASES = {"7": 7, "-7": -7, '"007"': 7, '1,"event_id":2': 2}
EVENT_ID_CASES |= dict.fromkeys(
    ['{"a":1,"a":2}', '"-7"', "7.0", "7e0", "2147483648", '[{"a":1,"a":1}]']
)


def source(message="1", event_id="null"):
    return f'{{"message":{message},"winlog":{{"event_id":{event_id},{ACCOUNT_JSON}}}}}'


def page(sources, total):
    hits = ",".join(f'{{"_source":{text}}}' for text in sources)
    return f'{{"hits":{{"total":{total},"hits":[{hits}]}}}}'


def test_dumps_and_pages_preserve_number_literals_and_allow_duplicate_keys(
    spark, tmp_path
):
    sources = [
        *map(source, JSON_VALUE_CASES),
        *(source(event_id=raw_id) for raw_id in EVENT_ID_CASES),
    ]
    messages = [*JSON_VALUE_CASES.values(), *["1"] * len(EVENT_ID_CASES)]
    snapshot_dir = write_snapshot(
        tmp_path,
        export_lines=[("a", n, text) for n, text in enumerate(sources)],
        result_pages=[(1, "b", 1, page(sources, '{"value":1,"x":1,"x":2,"value":21}'))],
    )
    rows = sorted(
        ingest.scan_logs(spark, snapshot_dir)
        .select("seq", "message", "event_id")
        .collect()
    )
    assert [row.message for row in rows] == messages
    assert [row.event_id for row in rows[len(JSON_VALUE_CASES) :]] == [
        *EVENT_ID_CASES.values()
    ]

    hits_df = ingest.explode_hits(spark, snapshot_dir).select(
        "hit_no", "total_hits", "message"
    )
    assert sorted(hits_df.collect()) == [
        (n, 21, text) for n, text in enumerate(messages, 1)
    ]
    union_df = ingest.union_indices(spark, snapshot_dir).select("index_name", "message")
    assert to_multiset(union_df) == to_multiset(
        (index, text) for index in "ab" for text in messages
    )


def test_total_hits_is_null_unless_value_field_is_integer(spark, tmp_path):
    totals = [
        '{"value":5}',
        '{"value":5.0}',
        '{"value":"5"}',
        r'"{\"value\":5}"',
        "5",
        "[5]",
    ]
    pages = [(1, "a", n, page(["{}"], total)) for n, total in enumerate(totals)]
    hits_df = ingest.explode_hits(spark, write_snapshot(tmp_path, result_pages=pages))
    assert [row.total_hits for row in sorted(hits_df.collect())] == [5, *[None] * 5]


def is_one_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


JSON_TOKENS = [
    "0",
    "1",
    "12",
    "-",
    ".",
    "e",
    "+",
    " ",
    ",",
    ":",
    '"',
    '"k"',
    "\\",
    *"[]{}",
    "true",
]
JSON_FRAGMENTS = st.lists(st.sampled_from(JSON_TOKENS), max_size=5).map("".join)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(fragments=st.lists(JSON_FRAGMENTS, min_size=300, max_size=300))
def test_marking_numbers_does_not_change_json_validity(spark, fragments):
    lines = [
        f'{{"a":[1,{text}],"b":2.5}}'
        for text in [*fragments, "{1:2}", "01", "1.", "1 2"]
    ]
    parsed_df = parse_lines(
        create_df(spark, "export_lines", [("a", *row) for row in enumerate(lines)])
    )
    actual = sorted(parsed_df.selectExpr("seq", "line_status = 'sound'").collect())
    assert actual == [*enumerate(map(is_one_object, lines))]
