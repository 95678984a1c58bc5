"""A small snapshot of edge-case rows. All names, messages and malformed lines are synthetic.

The data is skewed so that one host has half of the events. Timestamps fall on and next to the
boundaries that the queries use, and every nullable field is null in at least one row.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import document

INDICES = [
    "007",
    "idx-2",
    "idx-10",
    "IDX-2",
    "журнал",
    "a b=c/d%*",
    "",
    "done",
    "unlisted",
]
HOSTS = ["hot.example"] * 14 + [
    *("HOT.example", "hot", "h1", "h2.example", "H2", "h3", "h4", "h5"),
    *("", "-", " h1", 'line\nbreak, "quoted"', "Неизвестно", None),
]
USERS = (
    ["sa"] * 8
    + ["ann"] * 3
    + ["bob", "bob", "SA", "CORP\\sa", "sa ", "sa_svc", "", "-", None]
)
MESSAGES = [
    None,
    "",
    ".hidden",
    "NA",
    "null",
    "007",
    "Signed in. First",
    "Signed in. Second",
    "SIGNED IN.",
    " Signed in ",
    "\tSigned in\xa0. Padded",
    "Вход выполнен. Подробности",
    'Quote " comma , slash \\',
    "two\r\nlines\n",
    "Vault 🔒 opened by sa. Done",
    "Asked by sa.ops, sa's friend",
    "Caller 192.0.2.1 let in from .192.0.2.1. and 198.51.100.007, not 1.2.3.4.5 or 256.1.1.1",
    "Pulled 12 rows at 0x1F. More",
    "Pulled 3.5 rows at 0xZ. More",
    "one two three four five six seven",
    "one two three four five six eight",
    "one two three four five nine eight",
    "Job ran.\r\n\tEarly:\tx\r\nActor: \r\n\tLogin:\tsa\r\n\tPath: C:\\a:b\r\n\tplain\r\n:\n\t:",
]
BASE_TIMESTAMPS = [
    datetime(2024, 2, 5, 7, 30),
    datetime(2024, 2, 18, 23, 30),
    datetime(2024, 3, 3, 23, 30),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 26, 17, 30),
]
ONE_MICROSECOND = timedelta(microseconds=1)


def _generate_documents(rng):
    rows = []
    for seq in range(900):
        ts = (
            rng.choice(BASE_TIMESTAMPS)
            + timedelta(minutes=5 * rng.randrange(24))
            + ONE_MICROSECOND * (seq % 5 == 0)
        )
        lag = rng.choice(
            [
                timedelta(0),
                timedelta(hours=-3),
                timedelta(1),
                timedelta(1) + ONE_MICROSECOND,
            ]
        )
        row = document(
            rng.choice(MESSAGES),
            rng.choice(HOSTS),
            rng.choice(USERS),
            INDICES[seq % len(INDICES)],
            seq=seq // len(INDICES) * 3 - 5,
            ts=ts,
            ingested_at=ts + lag,
            outcome=rng.choice(["success", "success", "failure", "failure", "Failure"]),
            domain="sa" if seq % 200 == 0 else rng.choice(["SA", "corp", None]),
            workstation=(
                rng.choice(HOSTS) if seq % 16 == 0 else rng.choice(["-", "-", None])
            ),
            event_id=rng.choice([1, 2, 3, None]),
            record_id=rng.choice([None, rng.randrange(-70, 200), 5_000_000_000 + seq]),
        )
        if seq % 11 == 0:
            row[rng.choice(["ts", "ingested_at", "outcome", "host", "winlog"])] = None
        rows.append(row)
    rows += [
        {**row, "seq": 1000 + n, "ingested_at": BASE_TIMESTAMPS[2]}
        for n, row in enumerate(rows[:40])
    ]
    rows.append(document("Rare step.", "quiet", seq=2000, ts=BASE_TIMESTAMPS[0]))
    hot_key_row = document(
        "Flood.",
        "hot.example",
        index="idx-2",
        seq=2001,
        ts=BASE_TIMESTAMPS[3],
        record_id=63,
    )
    rows += rng.sample(rows, 50) + [hot_key_row] * 450
    rng.shuffle(rows)
    return rows


def _source(rng):
    event_data = {"SubjectUserName": rng.choice(USERS), "SubjectDomainName": "corp"}
    event_id = rng.choice([7, "7", "007", -7, "-7", 7.5, 2**31, "x", None, [7]])
    source = {
        "@timestamp": rng.choice(
            [
                "2024-03-10T02:30:00.456Z",
                "2024-03-10T02:30:00+03:00",
                "2024-03-10T02:30:00",
            ]
            + ["2024-02-30T00:00:00Z", "soon", 5]
        ),
        "message": rng.choice([*MESSAGES, 5, True, {"b": 1, "a": [None]}]),
        "outcome": "success",
        "host": rng.choice(
            [{"name": rng.choice(HOSTS)}] * 4 + [{"name": ["a", "ж"]}, {}, None]
        ),
        "host.name": "flat",
        "winlog": {
            "event_id": event_id,
            "event_data": rng.choice([event_data] * 5 + [None]),
        },
        "Deep": {"er": {"": {"still": rng.choice([[], {}, 1.5, None])}}},
    }
    return {key: value for key, value in source.items() if rng.random() < 0.9}


def _generate_export_lines(rng):
    valid_line = json.dumps(_source(rng))
    lines = {
        index: [
            json.dumps(_source(rng), ensure_ascii=index == "007") for _ in range(40)
        ]
        for index in ("007", "журнал", "a b=c/d%*", "", "damaged")
    }
    lines["007"] += ["", "  ", "{}", f"  {valid_line} ", f"{valid_line}\r"]
    lines["damaged"] += [
        valid_line[:-1],
        f"{valid_line} x",
        valid_line * 2,
        f"{valid_line},{valid_line}",
        f"[{valid_line}]",
    ]
    lines["damaged"] += ["5", "null", "\t", "{'a':1}"]
    lines["damaged"] += ['{"host":""}', '{"winlog":{"event_data":[]}}']
    lines["blank"] = ["", " "]
    rows = [
        (index, 2 * n, line)
        for index, index_lines in lines.items()
        for n, line in enumerate(index_lines)
    ]
    return rows + rng.sample(rows, 30) + rows[-5:]


def _generate_result_pages(rng):
    def make_page(hits, total):
        return json.dumps({"_scroll_id": "c", "hits": {"total": total, "hits": hits}})

    def make_hits(count):
        return [{"_id": "x", "_source": _source(rng)} for _ in range(count)]

    malformed_hits = [
        {},
        None,
        5,
        "t",
        [],
        {"_source": 1},
        {"_source": {"host": "h", "message": "m"}},
    ]
    rows = [
        (1, "whole", 1, make_page(make_hits(20), {"value": 27})),
        (1, "whole", 2, make_page(malformed_hits, {"value": 27})),
        (1, "whole", 3, make_page([], {"value": 27})),
        (2, "whole", 2, make_page(make_hits(9), {"value": "9"})),
        (2, "whole", 10, make_page(make_hits(9), {"value": 9})),
        (3, "007", 1, make_page(make_hits(5), 5)),
        (3, "007", 2, make_page([], {"value": 5.0})),
        (4, "no hits", 1, make_page([], {"value": 0})),
        (5, "damaged", 1, None),
        (5, "damaged", 2, make_page(make_hits(6), {"value": 6})),
        (5, "damaged", 3, make_page(make_hits(6), {"value": 6})[:-3]),
        (6, "damaged", 1, '{"error":"lapsed"}'),
        (6, "damaged", 2, '{"hits":{"hits":{}}}'),
        (6, "damaged", 3, make_page([], {"value": 0}) + " x"),
    ]
    return rows + rows[::4]


def _generate_prior_report(rng):
    short_messages = [
        None,
        "NA",
        "null",
        "007",
        "Signed in",
        " Signed in ",
        "two\r\nlines\n",
        "Other",
    ]
    rows = [
        (
            rng.choice(HOSTS),
            rng.choice(USERS),
            rng.choice(["old-2", "old-10", ""]),
            short_message,
            message,
        )
        for short_message, message in zip(
            rng.choices(short_messages, k=40), rng.choices(MESSAGES, k=40)
        )
    ]
    return [*rows, *rows[:5], ("gone.example", None, None, None, None), (None,) * 5]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    user_field = "winlog.event_data.SubjectUserName"
    catalog_indices = [*INDICES[:-1], "without documents"]
    ledger = ["done", "", " done\r", "\t007\xa0", "IDX-10", "idx-", "deleted", " \t"]
    return {
        "winlog_docs": _generate_documents(rng),
        "export_lines": _generate_export_lines(rng),
        "result_pages": _generate_result_pages(rng),
        "prior_report": _generate_prior_report(rng),
        "index_catalog": [
            (name, BASE_TIMESTAMPS[-n % len(BASE_TIMESTAMPS)])
            for n, name in enumerate(catalog_indices)
        ],
        "ledger_lines": list(enumerate(ledger)),
        "search_clauses": [
            (1, "term", user_field, "sa"),
            (1, "term", user_field, "sa"),
            (1, "match", "message", "SIGNED, вход"),
            (2, "match", user_field, "sa"),
            (2, "match", "host.name", "hot h2.example"),
            (3, "match", "message", "192.0.2.1 sa's"),
            (4, "term", "message", ""),
            (5, "match", "message", "--"),
            (6, "term", user_field, "sa"),
            (6, "term", "host.rack", "r7"),
            (7, "match", "message", None),
            (8, "prefix", user_field, "sa"),
            (9, "match", "message", "one"),
            (9, "match", "message", "eight nine"),
        ],
    }
