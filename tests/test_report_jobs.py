import pytest

from tests.support import (
    create_catalog_df,
    column,
    document,
    create_events_df,
    list_part_files,
    read_csv,
    read_text,
)
from trailsift.jobs import reports
from trailsift.labels import REPORT_HEADERS
from trailsift.stores.report import MAX_SHEET_ROWS

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_host_report_preserves_order_and_is_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's")
    for hosts in ([f"h{n}" for n in range(60, 0, -1)], ["only"], []):
        events_df = create_events_df(
            spark, [document(host=host, user="ann") for host in [*hosts * 2, None]]
        )
        reports.host_inventory(
            events_df, create_catalog_df(spark, "idx-a"), "ann", str(tmp_path)
        )
        assert read_text(tmp_path / "host_report").splitlines() == [
            "Отчет по пользователям ann",
            "=" * 50,
            "",
            *(f"Хост: {host}, Пользователь: ann" for host in hosts),
            "",
            "=" * 50,
            f"Всего найдено уникальных хостов: {len(hosts)}",
        ]
        rejects_df = spark.read.parquet(f"{tmp_path}/host_rejects")
        assert column(rejects_df, "missing_fields") == ["host.name"]
    assert (tmp_path / "notes.txt").exists()


def test_domain_reports(spark, tmp_path):
    documents = [
        document(user=user, domain="lab") for user in ("яна", "ann", "ann", None)
    ]
    events_df = create_events_df(
        spark, [*documents, document("Left.", user="ann"), document(user="bob")]
    )
    for _ in range(2):
        reports.list_domain_users(events_df, "lab", str(tmp_path))
        reports.report_domain_actions(events_df, "lab", str(tmp_path))
    assert read_text(tmp_path / "users") == "ann\nяна\n"
    rows = [
        row
        for file in list_part_files(tmp_path / "actions")
        for row in read_csv(file)[1:]
    ]
    assert sorted((row[0], row[2], row[-1]) for row in rows) == [
        (user, action, "2024-03-04 09:00:00.000000")
        for user, action in [
            ("ann", "Left"),
            ("ann", "Signed in"),
            ("яна", "Signed in"),
        ]
    ]


def test_export_writes_one_full_file_per_sheet_despite_many_duplicates(spark, tmp_path):
    documents = [document(f"m{n}") for n in range(30)]
    documents[7:8] *= 25
    reports.export_sheets(
        create_events_df(spark, documents[::-1]), "sa", str(tmp_path), sheet_rows=10
    )
    sheets = list(map(read_csv, list_part_files(tmp_path)))
    assert [len(sheet) - 1 for sheet in sheets] == [10, 10, 10, 10, 10, 4]
    assert all(sheet[0] == list(REPORT_HEADERS) for sheet in sheets)
    assert [row[-1] for sheet in sheets for row in sheet[1:]] == [
        d["message"] for d in documents
    ]


def test_empty_export_writes_single_header_only_file(spark, tmp_path):
    events_df = create_events_df(spark, [document(), document()])
    reports.export_sheets(events_df, "sa", str(tmp_path), sheet_rows=1)
    assert reports.export_sheets(events_df, "nobody", str(tmp_path)).isEmpty()
    assert list(map(read_csv, list_part_files(tmp_path / "sheets"))) == [
        [list(REPORT_HEADERS)]
    ]


@pytest.mark.parametrize("sheet_rows", [0, MAX_SHEET_ROWS + 1])
def test_export_rejects_out_of_range_sheet_rows(spark, tmp_path, sheet_rows):
    with pytest.raises(ValueError):
        reports.export_sheets(
            create_events_df(spark, [document()]), "sa", str(tmp_path), sheet_rows
        )
