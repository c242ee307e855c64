"""The sales fact table after every run, against a plain search through that
run's versions."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir

from tidemark.plans.context import Catalog
from tidemark.plans.daily import dimension_runs
from tidemark.plans.sales_facts import sales_runs
from tidemark.sources.tables import new_folder

UNTIL = dt.date(2025, 3, 6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_run_adds_and_corrects_lines(spark, folder):
    cat, root = Catalog(spark, data_dir(folder)), new_folder(spark, "sales-test")
    lines = [(r.line_id, r.product_id, r.ordered_at.replace(tzinfo=None)) for r in cat.basket_lines.collect()]
    states, held, want = sales_runs(cat, root, UNTIL), {}, set()
    for (day, facts), (_, dimension) in zip(states, dimension_runs(cat, root, UNTIL)):
        versions = {}
        for v in dimension.table().select("product_id", "valid_from", "valid_to", "surrogate_key").collect():
            versions.setdefault(v.product_id, []).append(v)
        now = {line: next((v.surrogate_key for v in versions.get(product, ())
                           if v.valid_from <= at and (v.valid_to is None or at < v.valid_to)), None)
               for line, product, at in lines if at.date() <= day}
        want |= {(day, line, held[line], now[line]) for line in held if held[line] != now[line]}
        held = now
        if day in (cat.first_date, UNTIL):
            assert {r.line_id: r.surrogate_key for r in facts.table().collect()} == held
    corrections = [tuple(r) for r in states[-1][1].corrections().collect()]
    assert want and set(corrections) == want and len(corrections) == len(want)
    # dates that have run are not run again
    assert sales_runs(cat, root, UNTIL)[-1][1].runs == states[-1][1].runs
