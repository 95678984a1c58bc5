from datetime import timedelta

from tests.support import to_multiset, document, create_events_df, create_df, at_minute
from trailsift.analytics import quality


def test_profile_json_fields_handles_edge_case_keys(spark):
    lines = [
        '{"a":{"gone":1},"a":"the last counts","A":null}',
        '{"x/y":1,"x":{"y":2}}',
        '{"a":{"b":{"c":{"d":{"e":{}}}}},"list":[{"inner":1}]}',
        "{}",
    ]
    profile_df = quality.profile_json_fields(
        create_df(
            spark,
            "export_lines",
            [("idx", seq, line) for seq, line in enumerate(lines)],
        )
    )
    assert to_multiset(profile_df.drop("index_name")) == to_multiset(
        [
            ("a", "string", 1, 0),
            ("A", "null", 1, 0),
            ("x/y", "number", 1, 1),
            ("a/b/c/d/e", "object", 1, 2),
            ("list", "array", 1, 2),
        ]
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_clock_skew_is_distinguished_from_ingestion_lag(spark):
    lags_by_host = {"ahead": [-179] * 9 + [600], "slow": [120] * 10, "prompt": [1] * 10}
    documents = [
        document(
            host=host,
            ts=at_minute(n),
            ingested_at=at_minute(n) + timedelta(minutes=lag),
        )
        for host, host_lags in lags_by_host.items()
        for n, lag in enumerate(host_lags)
    ]
    assert quality.fast_clocks(create_events_df(spark, documents)).collect() == [
        ("ahead", 180, 10, 0.9)
    ]
