"""Test every report and audit on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from claimloom.jobs import JOBS
from claimloom.plans import audits, reports
from tests.awkward import board_body, board_entry
from tests.support import assert_same_rows, write_tables

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))


def make_timestamp(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2024, month, day, hour)


# Member 100 has two cards, and an encounter that was registered twice and billed twice. Member 300 has no card.
CLINICS = {
    "board_responses": [
        (
            1,
            make_timestamp(1, 1),
            board_body([board_entry("1", "North"), board_entry("2", "South")]),
        )
    ],
    "beneficiaries": [
        ("a", '{"id": 100, "gender": "female", "payer_code": 276}'),
        ("b", '{"id": "500"}'),
    ],
    "cards": [
        (1, 100, "ACTIVE", "CHIP"),
        (2, 100, "lost", "CHIP"),
        (3, 200, "LOST", "CHIP"),
        (None, 400, None, None),
    ],
    "encounters": [
        (10, 1, "V1", make_timestamp(1, 1), 100),
        (11, 1, "V1", make_timestamp(1, 1, 10), 100),
        (12, 2, "V2", make_timestamp(3, 2), 100),
        (13, 2, "V3", make_timestamp(1, 3), 200),
        (14, 9, "V4", make_timestamp(1, 4), 300),
    ],
    "invoices": [
        (1, 1, "DENTAL", None, make_timestamp(1, 5), 10, 50.0),
        (2, 1, "DENTAL", None, make_timestamp(3, 5), 10, 50.0),
        (3, 2, "optical ", None, make_timestamp(1, 2), 13, 40.0),
        (4, 9, "DENTAL", None, make_timestamp(1, 10), 14, 7.0),
        (5, 2, "DENTAL", None, None, 12, 5.0),
    ],
    "invoice_lines": [
        (1, 1, 1, "Filling", 1.0, 20.0),
        (2, 1, 1, "filling ", 1.0, 20.0),
        (3, 1, 1, "X-ray", 2.0, 5.0),
        (4, 2, 1, "Filling", 1.0, 30.0),
        (5, 3, 1, "Lens", 4.0, 10.0),
        (6, 4, 9, "X-ray", 1.0, 7.0),
        (7, 99, 2, "X-ray", 0.0, 9.0),
    ],
    "invoice_outcomes": [
        (1, make_timestamp(1, 20), False),
        (1, make_timestamp(1, 30), True),
        (2, make_timestamp(3, 20), False),
        (3, make_timestamp(2, 1), None),
    ],
}

CLINIC_RESULTS = {
    "billing_lag_by_provider": [
        (1, 2, 0, 1, 34.0, 4, 64),
        (2, 1, 1, 0, -1.0, -1, -1),
        (9, 1, 0, 0, 6.0, 6, 6),
    ],
    "card_type_spend": [
        ("CHIP", "ACTIVE", 4, 1, 1, 40.0),
        ("CHIP", "LOST", 5, 2, 2, 80.0),
    ],
    "claims_fanout_audit": [(1, 1, 1, 1, 40, 0), (2, 4, 1, 8, 80, 80)],
    "claims_join_losses": [
        ("kept", 5, 3, 120),
        ("no_invoice", 1, 1, 0),
        ("no_encounter", 0, 0, 0),
        ("no_card", 1, 1, 7),
        ("no_provider", 0, 0, 0),
    ],
    "claims_spend_rollup": [
        (0, None, None, None, 3, 5, 2, 140),
        (1, JAN, None, None, 2, 4, 2, 90),
        (2, JAN, "DENTAL", None, 1, 3, 1, 50),
        (3, JAN, "DENTAL", 1, 1, 3, 1, 50),
        (2, JAN, "OPTICAL", None, 1, 1, 1, 40),
        (3, JAN, "OPTICAL", 2, 1, 1, 1, 40),
        (1, MAR, None, None, 1, 1, 1, 50),
        (2, MAR, "DENTAL", None, 1, 1, 1, 50),
        (3, MAR, "DENTAL", 1, 1, 1, 1, 50),
    ],
    "encounter_weekday_calendar": [
        (JAN, 2, 0, 1, 1, 0, 0, 0, 4, 3),
        (MAR, 0, 0, 0, 0, 0, 1, 0, 1, 1),
    ],
    "encounters_registered_twice": [(100, 1, "V1", JAN, 10, 2, 1, 100)],
    "invoice_line_reconciliation": [
        (2, 1, "over", 1, 50, 30, 20),
        (5, 2, "no_lines", 0, 5, 0, 5),
    ],
    "item_price_distribution": [
        ("filling", 3, 1, 20.0, 20.0, 20.0, 30.0, 30.0, 70 / 3),
        ("lens", 1, 1, 10.0, 10.0, 10.0, 10.0, 10.0, 10.0),
        ("x-ray", 3, 3, 5.0, 5.0, 7.0, 9.0, 9.0, 7.0),
    ],
    "lines_billed_twice": [(1, "filling", 1, 20, 1, 2, 20)],
    "member_care_episodes": [
        (100, 1, make_timestamp(1, 1), make_timestamp(1, 1, 10), 2, 1, 2, 100),
        (100, 2, make_timestamp(3, 2), make_timestamp(3, 2), 1, 1, 1, 5),
        (200, 1, make_timestamp(1, 3), make_timestamp(1, 3), 1, 1, 1, 40),
        (300, 1, make_timestamp(1, 4), make_timestamp(1, 4), 1, 1, 1, 7),
    ],
    "member_rolling_year_spend": [
        (1, 100, date(2024, 1, 5), 1, 50),
        (2, 100, date(2024, 3, 5), 2, 100),
        (3, 200, date(2024, 1, 2), 1, 40),
        (4, 300, date(2024, 1, 10), 1, 7),
    ],
    "member_source_coverage": [
        (True, True, True, 1, 3, 2, 1),
        (True, True, False, 1, 1, 1, 0),
        (True, False, False, 1, 1, 0, 0),
        (False, True, False, 1, 0, 1, 0),
        (False, False, True, 1, 0, 0, 1),
    ],
    "member_spend_deciles": [
        (1, 1, 3, 105, 105, 105, 105 / 152),
        (4, 1, 1, 40, 40, 40, 145 / 152),
        (7, 1, 1, 7, 7, 7, 1.0),
    ],
    "open_invoice_aging": [
        (2, "older", 1, 40, 365),
        (2, "undated", 1, 5, None),
        (9, "older", 1, 7, 357),
    ],
    "payer_gender_spend": [("276", "F", 1, 2, 100), (None, "U", 1, 1, 40)],
    "provider_appeal_outcomes": [(1, 2, 1, 1, 50, 10.0)],
    "provider_mismatches": [(2, 1, 2, 1, 1, 40)],
    "provider_monthly_trend": [
        (1, JAN, 1, 50, None, 50, 50 / 97),
        (1, FEB, 0, 0, -50, 50, None),
        (1, MAR, 1, 50, 50, 100, 1.0),
        (2, JAN, 1, 40, None, 40, 40 / 97),
        (9, JAN, 1, 7, None, 7, 7 / 97),
    ],
    "provider_payment_rates": [
        (1, 1, 1, 0, 50, 50, 0, 0.5),
        (2, 0, 0, 2, 0, 0, 45, None),
        (9, 0, 0, 1, 0, 0, 7, None),
    ],
    "resubmitted_invoices": [(2, 1, 60, False)],
    "source_validation": [
        ("invoices_no_encounter", 5, 0),
        ("invoices_no_lines", 5, 1),
        ("invoices_no_date", 5, 1),
        ("invoices_before_encounter", 5, 1),
        ("invoice_lines_no_invoice", 7, 1),
        ("invoice_lines_bad_price", 7, 0),
        ("invoice_lines_bad_quantity", 7, 1),
        ("encounters_no_card", 5, 1),
        ("cards_no_key", 4, 1),
        ("cards_repeated", 4, 0),
    ],
    "spend_without_active_card": [
        (2, "inactive", 1, 1, 40, 0.5),
        (9, "no_card", 1, 1, 7, 1.0),
    ],
    "top_items_per_provider": [
        (1, 1, "filling", 3, 70),
        (1, 2, "lens", 1, 40),
        (1, 3, "x-ray", 1, 10),
        (2, 1, "x-ray", 1, 0),
        (9, 1, "x-ray", 1, 7),
    ],
}

# Q1 has 18 zinc invoices, five of which also bill gauze. Q2 has two at higher prices, one of which also bills tape.
PHARMACY = {
    "invoices": [
        (n, 1, "pharmacy", None, make_timestamp(2 if n < 18 else 5, 9), None, None)
        for n in range(20)
    ],
    "invoice_lines": [
        *((n, n, 1, "Zinc", 1.0, 2.0) for n in range(18)),
        *((100 + n, n, 1, "Gauze", 2.0, 1.0) for n in range(5)),
        (18, 18, 1, "zinc", 5.0, 6.0),
        (19, 19, 1, "zinc", 4.0, 15.0),
        (119, 19, 1, "Tape", 1.0, 3.0),
    ],
}

PHARMACY_RESULTS = {
    "items_billed_together": [("gauze", "zinc", 5, 5, 20, 1.0)],
    "overpriced_lines": [(19, 19, 1, "zinc", 15, 2, 7.5)],
    "spend_growth_drivers": [
        ("PHARMACY", JAN, 46.0, 0.0, 46.0, 0.0, None, None),
        ("PHARMACY", APR, 93.0, 46.0, 3.0, 10.0, 5.0, 0.5),
    ],
}


@pytest.fixture(scope="module")
def clinics(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("clinics"), **CLINICS)


@pytest.mark.parametrize("name", CLINIC_RESULTS)
def test_job_returns_expected_rows_for_clinic_data(spark, clinics, name):
    assert_same_rows(JOBS[name](spark, clinics), CLINIC_RESULTS[name])


@pytest.mark.parametrize("name", PHARMACY_RESULTS)
def test_job_returns_expected_rows_for_pharmacy_data(spark, tmp_path, name):
    assert_same_rows(
        JOBS[name](spark, write_tables(tmp_path, **PHARMACY)), PHARMACY_RESULTS[name]
    )


def test_claims_column_profile_for_clinic_data(spark, clinics):
    expected = [
        ("diagnosed_date", 4, "timestamp_ntz", 9, 0, 0),
        ("invoice_linesname", 10, "string", 0, 4, 4),
        ("member_id", 17, "bigint", 0, 2, 8),
    ]
    assert_same_rows(
        audits.claims_column_profile(spark, clinics).filter("position IN (4, 10, 17)"),
        expected,
    )


def test_all_reports_and_audits_are_covered():
    assert {*CLINIC_RESULTS, *PHARMACY_RESULTS, "claims_column_profile"} == {
        *audits.__all__,
        *reports.__all__,
    }
