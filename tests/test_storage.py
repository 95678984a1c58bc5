import csv
import json
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    to_multiset,
    column,
    document,
    create_df,
    list_part_files,
    read_csv,
    read_text,
)
from trailsift.labels import REPORT_HEADERS
from trailsift.operators.extract import flatten
from trailsift.sources.documents import read_documents
from trailsift.sources.exports import Dump
from trailsift.stores import files, scratch
from trailsift.stores.keyed_table import UpsertTable
from trailsift.stores.ledger import read_ledger
from trailsift.stores.parts import PartStore, overwriting
from trailsift.stores.report import (
    read_external_report,
    read_report_csv,
    write_report_csv,
)

EDGE_CASE_VALUES = [
    *(
        "a,b",
        'q"q',
        '"',
        '""',
        "C:\\x\\",
        '\\"',
        "#note",
        "  pad ",
        "\t",
        "",
        "NA",
        "null",
        "007",
    ),
    *("l1\r\nl2", "l1\nl2", "l1\rl2", "\n", "Вход 🔒", "long " * 20_000),
]


def test_report_csv_round_trips_edge_case_values(spark, tmp_path):
    rows = [(value,) * 5 for value in [*EDGE_CASE_VALUES, "\r", "a\0b", None]]
    write_report_csv(
        create_df(spark, "prior_report", rows), f"{tmp_path}/out", rows_per_file=2
    )
    assert to_multiset(read_report_csv(spark, f"{tmp_path}/out")) == to_multiset(rows)

    parsed_files = list(map(read_csv, list_part_files(tmp_path)))
    assert max(map(len, parsed_files)) == 3
    csv_reader_rows = to_multiset(
        row for file_rows in parsed_files for row in file_rows[1:]
    )
    assert csv_reader_rows == to_multiset(
        [value or "" for value in row] for row in rows
    )


def test_report_csv_round_trips_special_character_combinations(spark, tmp_path):
    values = map(
        "".join, product(["", *'a",\\\r\n #\0', "\N{BYTE ORDER MARK}"], repeat=4)
    )
    rows = [(value, "", value, None, value) for value in set(values)]
    write_report_csv(create_df(spark, "prior_report", rows), f"{tmp_path}/out")
    report_df = read_report_csv(spark, f"{tmp_path}/out")
    assert to_multiset(report_df) == to_multiset(rows)
    assert to_multiset(report_df.select("index_name")) == to_multiset(
        row[2:3] for row in rows
    )


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
@pytest.mark.parametrize("row_end", ["\n", "\r\n"])
def test_read_external_report_preserves_values(spark, tmp_path, row_end, encoding):
    rows = [(value,) * 5 for value in EDGE_CASE_VALUES]
    path = tmp_path / "old report.csv"
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=row_end).writerows(
            [REPORT_HEADERS, *rows, ["cut"]]
        )
    assert to_multiset(
        read_external_report(spark, str(path)).fillna("")
    ) == to_multiset([*rows, ("cut", *[""] * 4)])


def test_read_external_report_detects_line_ending_per_file(spark, tmp_path):
    for name, row_end in {"a.csv": "\n", "b[1].csv": "\r\n"}.items():
        with (tmp_path / name).open("w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator=row_end).writerows(
                [REPORT_HEADERS, [name] * 5]
            )
    assert to_multiset(read_external_report(spark, str(tmp_path))) == to_multiset(
        [["a.csv"] * 5, ["b[1].csv"] * 5]
    )


def test_ledger_lines_are_stripped(spark, tmp_path):
    (tmp_path / "done.txt").write_bytes(
        "idx-a\n\n  idx-a \r\n\tжурнал\xa0\n \r\n007".encode()
    )
    index_names = column(read_ledger(spark, f"{tmp_path}/done.txt"), "index_name")
    assert index_names == ["007", "idx-a", "idx-a", "журнал"]


def test_reads_documents_from_partitioned_json(spark, tmp_path):
    (tmp_path / "index_name=007").mkdir()
    raw_document = {
        "seq": 1,
        "host": {"name": "h1"},
        "winlog": document()["winlog"],
        "extra": 1,
    }
    (tmp_path / "index_name=007" / "a.json").write_text(json.dumps(raw_document))
    events_df = flatten(read_documents(spark, str(tmp_path), "json"))
    rows = events_df.select("index_name", "host_name", "user_name", "ts").collect()
    assert rows == [("007", "h1", "sa", None)]


def test_rejects_documents_without_seq(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"index_name": "a", "message": "No seq."}')
    with pytest.raises(Exception, match="has no seq"):
        read_documents(spark, str(tmp_path), "json").collect()


@pytest.mark.parametrize("split_bytes", ["200", "1000000"])
def test_dump_line_numbers_do_not_depend_on_splits(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    configure({"spark.sql.files.openCostInBytes": "1"})
    expected = []
    for index in ("007", "b"):
        lines = [json.dumps({"n": n}) if n % 9 else "" for n in range(120)]
        expected += [(index, n + 1, line) for n, line in enumerate(lines)]
        partition_dir = tmp_path / f"index_name={index}"
        partition_dir.mkdir()
        for name, chunk in [("2.jsonl", lines[100:]), ("1.jsonl", lines[:100])]:
            (partition_dir / name).write_text("".join(f"{line}\n" for line in chunk))
    lines = Dump(spark, str(tmp_path)).lines()
    assert to_multiset(lines) == to_multiset(expected)
    assert to_multiset(
        lines.filter("index_name = 'b' AND raw_line <> ''")
    ) == to_multiset(row for row in expected if row[0] == "b" and row[2])


def test_part_is_published_atomically_and_never_overwritten(spark, tmp_path):
    store = PartStore(spark, str(tmp_path), "part_no")
    with pytest.raises(InterruptedError), store.publishing(1) as path:
        spark.range(9).write.parquet(path)
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []

    with store.publishing(1) as path:
        spark.range(2).write.parquet(path)
    with pytest.raises(FileExistsError), store.publishing(1) as path:
        spark.range(5).write.parquet(path)
    assert column(store.read_parquet("id bigint"), "id") == [0, 1]


def test_overwriting_backs_up_previous_output_and_discards_failed_write(
    spark, tmp_path
):
    for size in (1, 2):
        with overwriting(spark, str(tmp_path), "list") as path:
            spark.range(size).write.csv(path)
    with pytest.raises(InterruptedError), overwriting(
        spark, str(tmp_path), "list"
    ) as path:
        spark.range(3).write.csv(path)
        raise InterruptedError
    contents_by_dir = {
        output_dir.name: read_text(output_dir) for output_dir in tmp_path.iterdir()
    }
    assert contents_by_dir == {"list": "0\n1\n", "_earlier_list=000001": "0\n"}


def test_upsert_table_applies_changes_and_compacts_parts(spark, tmp_path):
    schema = "key int, value int"
    table, expected = (
        UpsertTable(spark, str(tmp_path), schema, ["key"], max_parts=3),
        {},
    )
    for batch_no in range(7):
        upserts, deletes = {batch_no % 4: batch_no, 9: batch_no}, {
            (batch_no + 2) % 4: 0,
            9: 0,
        }
        change_dfs = [
            spark.createDataFrame([*rows.items()], schema)
            for rows in (upserts, deletes)
        ]
        table.upsert(batch_no, *change_dfs)
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert to_multiset(table.read()) == to_multiset(expected.items())
        assert len(table.batches.numbers()) <= 3


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        (file_uri,) = scratch.materialize(
            spark.range(3, numPartitions=1), "rows"
        ).inputFiles()
        path = Path(file_uri.removeprefix("file:"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), files.temporary_folder(spark, str(tmp_path)):
        pass
    assert tmp_path.exists()
