"""CSV exports: parsing by position against Python's csv module, quirks, once-per-file ingestion, round trips."""

from __future__ import annotations

import csv
import datetime as dt
import io
import tempfile

import pytest

from ticketyard.plans import jobs
from ticketyard.schema import RAW_FIELDS
from ticketyard.sources import csv_export as csvx

HEADER = ",".join(name for name, _ in RAW_FIELDS)


def _line(fields: list[str]) -> str:
    return ",".join(fields)


def _fields(**values) -> list[str]:
    out = [""] * len(RAW_FIELDS)
    names = [n for n, _ in RAW_FIELDS]
    for k, v in values.items():
        out[names.index(k)] = v
    return out


@pytest.fixture(scope="module")
def quirky_lines(spark):
    """Made-up export lines with the quirks exported files show."""
    swapped = HEADER.replace("email", "tmp").replace("buyer_tmp", "email").replace("tmp", "buyer_email")
    lines = [
        ("f1.csv", 1, HEADER + "\r"),
        ("f1.csv", 2, _line(_fields(event_id="38871000011", order_id=" 100000017", order_date="2025-11-12T14:12:23Z",
                                    email="a@x.test", quantity="1", ticket_type='"Family Pack, Lights & Music"',
                                    attendee_id="800000043", event_date="2025-11-14T17:00:00",
                                    order_city='"Say ""Hi"" Town"', order_state=" CA", total_paid="21",
                                    home_zip="02134", zip="12345-6789")) + "\r"),
        ("f1.csv", 3, _line(_fields(event_id="1", order_date="2025-11-12 14:12:23", event_date="2025-11-14 17:00:00",
                                    total_paid="not money"))),
        ("f1.csv", 4, "38871000011,100000018,2025-11-12T14:12:23Z"),
        ("f1.csv", 5, ""),
        ("f2.csv", 1, swapped),
        ("f2.csv", 2, _line(_fields(email="attendee@x.test", buyer_email="buyer@x.test", discount=" ", quantity=" 2 "))),
    ]
    rows = [(i, f, n, text) for i, (f, n, text) in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_quirks_are_parsed_by_position(quirky_lines):
    rows = {(r["file_name"], r["line_no"]): r for r in csvx.read_export_typed(quirky_lines).collect()}
    assert set(rows) == {("f1.csv", 2), ("f1.csv", 3), ("f1.csv", 4), ("f2.csv", 2)}
    a = rows[("f1.csv", 2)]
    assert a["order_id"] == 100000017 and a["ticket_type"] == "Family Pack, Lights & Music"
    assert a["order_city"] == 'Say "Hi" Town' and a["order_state"] == " CA"
    assert a["order_date"] == dt.datetime(2025, 11, 12, 14, 12, 23)
    assert a["event_date"] == dt.datetime(2025, 11, 14, 17, 0)
    assert (a["home_zip"], a["zip"], a["total_paid"], a["zip"]) == (2134, None, 21.0, None)
    assert a["billing_zip"] is None and a["discount"] is None
    b = rows[("f1.csv", 3)]
    assert b["order_date"] == dt.datetime(2025, 11, 12, 14, 12, 23) and b["total_paid"] is None
    short = rows[("f1.csv", 4)]
    assert short["order_id"] == 100000018 and short["email"] is None
    swapped = rows[("f2.csv", 2)]
    assert (swapped["email"], swapped["buyer_email"], swapped["discount"], swapped["quantity"]) == \
        ("attendee@x.test", "buyer@x.test", " ", 2)


def test_field_counts_send_short_lines_to_quarantine(spark, quirky_lines):
    root = tempfile.mkdtemp(prefix="ingest-")
    paths = (f"{root}/bronze", f"{root}/quarantine", f"{root}/log")
    out = csvx.ingest_export_files(spark, quirky_lines, *paths)
    assert sorted((r["file_name"], r["line_no"]) for r in out.collect()) == [("f1.csv", 2), ("f1.csv", 3),
                                                                          ("f2.csv", 2)]
    quarantine = spark.read.parquet(paths[1]).collect()
    assert [(r["file_name"], r["line_no"], r["field_count"]) for r in quarantine] == [("f1.csv", 4, 3)]
    again = csvx.ingest_export_files(spark, quirky_lines, *paths)
    assert again.count() == 3


def test_export_lines_match_pythons_csv_reader(spark, medium_dir):
    lines = spark.read.parquet(f"{medium_dir}/ticket_csv_lines.parquet")
    got = {(r["file_name"], r["line_no"]): r for r in csvx.read_export_typed(lines).collect()}
    checked = 0
    for r in lines.collect():
        text = r["line"].removesuffix("\r")
        if r["line_no"] == 1 or text == "":
            continue
        fields = next(csv.reader(io.StringIO(text)))
        row = got[(r["file_name"], r["line_no"])]
        for (name, dtype), value in zip(RAW_FIELDS, fields):
            if dtype.simpleString() == "string":
                assert row[name] == (value if value != "" else None), (name, value)
            elif dtype.simpleString() in ("bigint", "int") and value.strip().isdigit():
                assert row[name] == int(value.strip()), (name, value)
        checked += 1
    assert checked == len(got)


def test_gold_tables_round_trip_through_csv(spark, small_dir):
    out = tempfile.mkdtemp(prefix="gold-csv-")
    report = {r["table_name"]: r for r in jobs.export_gold_tables(spark, small_dir, out).collect()}
    assert set(report) == {"sales_by_affiliate", "sales_by_location", "sales_over_time"}
    assert all(r["matches"] and r["rows_written"] > 0 for r in report.values())


def test_typed_csv_read_binds_by_position_whatever_the_header(spark, tmp_path):
    from ticketyard.sources.exports import read_csv_typed
    names = [n for n, _ in RAW_FIELDS]
    header = ",".join(["buyer_email" if n == "email" else "email" if n == "buyer_email" else n for n in names])
    row = _fields(event_id="38871000011", email="attendee@x.test", buyer_email="buyer@x.test", quantity="2",
                  total_paid="12.5", zip="2134")
    path = tmp_path / "export.csv"
    path.write_text(header + "\r\n" + _line(row) + "\r\n")
    got = read_csv_typed(spark, str(path)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["event_id"], r["email"], r["buyer_email"], r["quantity"], r["total_paid"], r["zip"]) == \
        (38871000011, "attendee@x.test", "buyer@x.test", 2, 12.5, 2134)
