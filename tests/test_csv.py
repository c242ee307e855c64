"""CSV extract files: quoting, header binding, missing values, typing, round trip."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.sources import csv_extract as cx

HEADER = ",".join(cx.RAW_COLUMNS)


def record(**v):
    base = dict(index="1", url="u", title="t", images="i", description="d", product_id="7", sku="1", gtin13="2",
                brand="b", price="9.5", currency="USD", availability="InStock", uniq_id="x",
                scraped_at="2025-03-01 00:00:00", created_at="2025-03-01 00:00:00.5",
                updated_at="2025-03-01 00:00:00.123456")
    base.update(v)
    return ",".join(base[c] for c in cx.RAW_COLUMNS)


def files(spark, *contents):
    rows = [(f"f{i}.csv", dt.date(2025, 3, 21), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_name string, extract_date date, content string")


def test_quoting_newlines_and_exact_text(spark):
    # made-up record with a quoted comma, a doubled quote, a newline and padding
    text = record(description='"a, ""b""\nc"', title="  Ünïcode  ")
    rows = cx.read_extract_files(files(spark, HEADER + "\n" + text + "\n")).collect()
    assert len(rows) == 1
    assert rows[0].description == 'a, "b"\nc'
    assert rows[0].title == "  Ünïcode  "


@pytest.mark.parametrize("token", ["", "NA", "N/A", "NULL", "None", "NaN", "nan", "null", "#N/A", "<NA>", "n/a"])
def test_missing_value_tokens(spark, token):
    rows = cx.read_extract_files(files(spark, HEADER + "\n" + record(brand=token))).collect()
    assert rows[0].brand is None


def test_binding_by_header_name_with_reordered_extra_and_missing_columns(spark):
    cols = list(reversed(cx.RAW_COLUMNS)) + ["scrape_source"]
    values = dict(zip(cx.RAW_COLUMNS, record().split(",")))
    values["scrape_source"] = "feed"
    reordered = ",".join(cols) + "\n" + ",".join(values[c] for c in cols)
    missing = ",".join(c for c in cx.RAW_COLUMNS if c != "availability") + "\n" + ",".join(
        values[c] for c in cx.RAW_COLUMNS if c != "availability")
    header_only = HEADER + "\n"
    parsed = cx.parse_files(files(spark, reordered, missing, header_only))
    heads = {r.file_name: r for r in cx.describe_headers(parsed).collect()}
    assert heads["f0.csv"].reordered and heads["f0.csv"].accepted and heads["f0.csv"].extra_columns == ["scrape_source"]
    assert heads["f1.csv"].missing_columns == ["availability"] and not heads["f1.csv"].accepted
    assert heads["f2.csv"].n_records == 0
    rows = cx.records(cx.accepted_files(parsed)).collect()
    assert [r.product_id for r in rows] == ["7"]


def test_typing(spark):
    text = HEADER + "\n" + record(product_id="123.0", index="-4.7")
    typed = cx.coerce_raw_types(cx.read_extract_files(files(spark, text))).first()
    assert typed.product_id == 123 and typed["index"] == -4
    assert typed.created_at == dt.datetime(2025, 3, 1, 0, 0, 0, 500000)
    assert typed.updated_at == dt.datetime(2025, 3, 1, 0, 0, 0, 123456)


def test_text_that_cannot_be_typed_fails(spark):
    text = HEADER + "\n" + record(price="cheap")
    with pytest.raises(Exception):
        cx.coerce_raw_types(cx.read_extract_files(files(spark, text))).collect()


def test_round_trip_is_lossless(spark, tmp_path):
    text = HEADER + "\n" + record(title='" \tpadded, ""quoted"" "', description='"multi\nline"',
                                  gtin13="700000000001", price="0.1")
    typed = cx.coerce_raw_types(cx.read_extract_files(files(spark, text))).select(*cx.RAW_COLUMNS)
    path = cx.write_csv_extract(typed, str(tmp_path / "out"))
    back = cx.coerce_raw_types(cx.records(cx.parse_files(cx.read_csv_folder(spark, path)))).select(*cx.RAW_COLUMNS)
    assert back.collect() == typed.collect()


def test_written_files_hold_a_bounded_number_of_records(spark, tmp_path):
    text = HEADER + "\n" + "\n".join(record(index=str(i)) for i in range(25))
    typed = cx.coerce_raw_types(cx.read_extract_files(files(spark, text))).coalesce(1)
    parsed = cx.parse_files(cx.read_csv_folder(spark, cx.write_csv_extract(typed, str(tmp_path / "out"), 10)))
    assert sorted(r.n_records for r in cx.describe_headers(parsed).collect()) == [5, 10, 10]
    assert sorted(int(r["index"]) for r in cx.records(parsed).collect()) == list(range(25))


def test_a_field_of_any_length_loads(spark):
    rows = cx.read_extract_files(files(spark, HEADER + "\n" + record(description="d" * 200_000) + "\n")).collect()
    assert len(rows[0].description) == 200_000
def test_long_files_are_parsed_in_parts(spark):
    # made-up files: each way to end a line, a last field whose quote is not closed, and one of 1.5 MB
    small = "a,b\r\n1,\"x\r\n\ny\"\r2,\n\n3,\"open\n"
    large = "a,b\n" + "\n".join(f"{i},{'z' * 2000}" for i in range(750))
    parsed = cx.parse_files(files(spark, small, large, None, small).coalesce(1)).collect()
    assert [r.n_records for r in parsed] == [3, None, 750, 0, 3]
    assert parsed[0].records == parsed[4].records == [["1", "x\r\n\ny"], ["2", ""], ["3", "open\n"]]
    assert [r[0] for part in parsed[1:3] for r in part.records] == [str(i) for i in range(750)]
    assert {tuple(part.header) for part in parsed[1:3]} == {("a", "b")}
    heads = cx.describe_headers(cx.parse_files(files(spark, small, large, None, small)))
    assert sorted(r.n_records for r in heads.collect()) == [0, 3, 3, 750]
    counted = cx.parse_files(files(spark, small, large), keep_records=False).orderBy("n_records").collect()
    assert [(r.n_records, r.records) for r in counted] == [(3, []), (750, [])]
