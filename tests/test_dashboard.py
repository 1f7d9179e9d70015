"""Test that dashboard totals reconcile and that labels are HTML-escaped."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import Row

from claimloom.plans.dashboard import claims_dashboard
from claimloom.plans.dashboard.figures import PANEL_QUESTIONS
from claimloom.plans.dashboard.page import render_page
from tests.support import reference_rows


def test_panel_totals_reconcile_without_double_counting(spark, any_source, target):
    bars = claims_dashboard(spark, any_source, target).orderBy("position").collect()
    claimed_invoices = reference_rows(any_source, "claimed_invoices")
    invoices = reference_rows(any_source, "valued_invoices")

    def sum_panels(*panels: str) -> tuple:
        panel_bars = [bar for bar in bars if bar.panel in panels]
        return sum(bar.records for bar in panel_bars), sum(
            bar.amount for bar in panel_bars
        )

    for panel in PANEL_QUESTIONS.keys() - {"item", "lost"}:
        assert sum_panels(panel) == (
            len(claimed_invoices),
            sum(row["money"] for row in claimed_invoices),
        )
    assert sum_panels("service", "lost") == (
        len(invoices),
        sum(row["money"] for row in invoices),
    )

    claim_line_ids = {
        row["invoice_linesid"] for row in reference_rows(any_source, "claims")
    }
    spend_by_item = Counter()
    for line in reference_rows(any_source, "valued_lines"):
        if line["id"] in claim_line_ids:
            spend_by_item[line["item"] or "Unknown"] += line["line_value"]
    assert sum_panels("item") == (
        len(claim_line_ids),
        pytest.approx(spend_by_item.total(), abs=1),
    )
    assert [bar.label for bar in bars if bar.panel == "item"][:10] == [
        name for name, _ in spend_by_item.most_common(10)
    ]

    page = ElementTree.fromstring(
        Path(target, "dashboard.html").read_text(encoding="utf-8")
    )
    assert [heading.text for heading in page.iter("h2")] == list(
        PANEL_QUESTIONS.values()
    )
    assert len(page.findall(".//tbody/tr")) == len(bars)


def test_labels_cannot_inject_markup():
    # The item name is a synthetic XSS payload.
    bar = Row(
        panel="item",
        label="<script>alert(1)</script>",
        records=1,
        amount=Decimal(-5),
        share=None,
    )
    page = ElementTree.fromstring(render_page({"Which?": [bar]}))
    assert (
        page.find(".//script") is None and page.find(".//tbody/tr/th").text == bar.label
    )
