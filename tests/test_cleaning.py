"""Cleaning rules on hand-made raw rows, one field changed per case."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import cleaning
from tidemark.sources.catalog import RAW_TABLE_COLUMNS

RAW_DDL = ("index bigint, url string, title string, images string, description string, product_id bigint, "
           "sku double, gtin13 double, brand string, price double, currency string, availability string, "
           "uniq_id string, scraped_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz, "
           "extract_date date, loaded_at timestamp_ntz")
TS = dt.datetime(2024, 1, 1)


def raw_row(**changes):
    row = dict(index=1, url=" u ", title=" Lamp ", images="a.jpg", description=" d ", product_id=1,
               sku=1.0, gtin13=700000000001.0, brand="Acme", price=10.0, currency=" usd ",
               availability=" InStock ", uniq_id="x", scraped_at=TS, created_at=TS, updated_at=TS,
               extract_date=dt.date(2024, 1, 1), loaded_at=TS)
    row.update(changes)
    return tuple(row[c] for c in RAW_TABLE_COLUMNS)


def clean(spark, *rows):
    return cleaning.clean_products(spark.createDataFrame(list(rows), RAW_DDL)).collect()


@pytest.mark.parametrize("changes", [dict(product_id=None), dict(title=None), dict(price=None),
                                     dict(price=0.0), dict(price=-1.0), dict(price=float("nan"))])
def test_invalid_rows_are_dropped(spark, changes):
    assert clean(spark, raw_row(**changes)) == []


@pytest.mark.parametrize("raw,cents", [(0.004, "0.00"), (1.005, "1.01"), (19.995, "20.00"), (10.001, "10.00")])
def test_price_rounds_half_up_after_the_filter(spark, raw, cents):
    assert clean(spark, raw_row(price=raw))[0].price == Decimal(cents)


def test_price_too_large_for_the_money_type_raises(spark):
    with pytest.raises(Exception):
        clean(spark, raw_row(price=100000000.0))


@pytest.mark.parametrize("brand,expected", [(None, "Unbranded"), ("", "Unbranded"), ("   ", ""),
                                            ("  Acme ", "Acme")])
def test_brand_and_category(spark, brand, expected):
    row = clean(spark, raw_row(brand=brand))[0]
    assert (row.brand, row.category) == (expected, expected)


def test_text_trims_spaces_only_and_codes_are_upper_cased(spark):
    row = clean(spark, raw_row(title="\tLamp  ", currency=" usd "))[0]
    assert row.title == "\tLamp"
    assert row.currency == "USD"
    assert row.availability == "InStock"
    all_space = clean(spark, raw_row(title="   "))[0]
    assert all_space.title == ""


def test_repeats_are_kept_in_staging_and_guarded_out_when_they_conflict(spark):
    df = spark.createDataFrame([raw_row(), raw_row(), raw_row(product_id=2), raw_row(product_id=2, price=11.0)],
                               RAW_DDL)
    staged = cleaning.clean_products(df)
    assert staged.count() == 4
    guarded = cleaning.guarded_batch(staged)
    assert [r.product_id for r in guarded.collect()] == [1]
    report = {r.product_id: (r.n_rows, r.n_distinct, r.conflicting) for r in cleaning.repeated_keys(staged).collect()}
    assert report == {1: (2, 1, False), 2: (2, 2, True)}


def test_identical_rows_with_nulls_still_count_once(spark):
    df = spark.createDataFrame([raw_row(description=None, sku=None), raw_row(description=None, sku=None)], RAW_DDL)
    assert cleaning.guarded_batch(cleaning.clean_products(df)).count() == 1


def test_drop_reasons_take_the_first_that_holds(spark):
    df = spark.createDataFrame([raw_row(index=1, product_id=None, title=None), raw_row(index=2, title=None),
                                raw_row(index=3, price=float("nan")), raw_row(index=4, price=0.0),
                                raw_row(index=5)], RAW_DDL)
    reasons = {r["index"]: r.reason for r in cleaning.drop_reasons(df).collect()}
    assert reasons == {1: "missing_id", 2: "missing_title", 3: "missing_price", 4: "nonpositive_price"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_staging_keeps_no_python_in_the_plan(spark):
    df = spark.createDataFrame([raw_row()], RAW_DDL)
    plan = plan_text(cleaning.guarded_batch(cleaning.clean_products(df)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "raw")
    spark.createDataFrame([raw_row()], RAW_DDL).write.parquet(path)
    staged = cleaning.clean_products(spark.read.parquet(path)).filter(F.col("extract_date") == "2024-01-01")
    plan = plan_text(staged.select("product_id", "price"))
    for pushed in ("IsNotNull(product_id)", "IsNotNull(title)", "GreaterThan(price,0.0)",
                   "EqualTo(extract_date,2024-01-01)"):
        assert pushed in plan
    assert "ReadSchema: struct<title:string,product_id:bigint,price:double,extract_date:date>" in plan
