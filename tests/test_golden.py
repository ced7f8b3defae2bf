"""Hand-checked values on a small made-up delivery with dirty rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from golden import CORE, export_row, golden_export_rows, write_delivery
from paystar import jobs
from paystar.operators import measures as ms
from paystar.operators.evaluation import evaluate_measures
from paystar.operators import time_measures as tm
from paystar.plans import analyses as an
from paystar.plans import quality
from paystar.plans.star import load_star, quarantine_rows


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    return write_delivery(spark, str(tmp_path_factory.mktemp("golden")), golden_export_rows())


@pytest.fixture(scope="module")
def star(spark, delivery):
    return load_star(spark, delivery)


def rows(df, *cols):
    return {tuple(r[c] for c in cols[:-1]) if len(cols) > 2 else r[cols[0]]: r[cols[-1]] for r in df.collect()}


def test_fact_keeps_newest_valid_version_once(star):
    fact = {r["transaction_id"]: r for r in star.fact.collect()}
    assert sorted(fact) == [f"T{i}" for i in range(1, 10)]
    assert float(fact["T4"]["amount"]) == 20.0 and fact["T4"]["status"] == "Success"
    assert fact["T6"]["status"] == "Success"
    assert fact["T7"]["date_id"] == 20240229
    assert fact["T9"]["sent_bank_id"] == 2 and fact["T9"]["currency"] is None


def test_bank_dimension_numbers_new_banks_after_published(star):
    assert {r["bank_id"]: r["bank_name"] for r in star.dim_bank.collect()} == {
        1: "Arka Bank",
        2: "Bodhi Bank",
        3: "Chandra Bank",
    }


def test_quarantine_reasons_and_row_law(spark, delivery, star):
    q = quarantine_rows(spark, delivery)
    assert sorted(r["reason"] for r in q.collect()) == sorted(
        ["missing_id", "superseded", "bad_date", "bad_amount", "missing_status"]
    )
    distinct_raw = spark.read.parquet(delivery + "/payment_export.parquet").distinct().count()
    assert star.fact.count() + q.count() == distinct_raw


def test_calendar_is_whole_years(star):
    assert star.dim_date.count() == 365 + 366


def test_core_measures(star):
    r = evaluate_measures(
        star,
        ["total_transaction_value", "total_transactions", "average_ticket_size", "success_rate", "failure_rate", "total_failed_value"],
        keep_empty=True,
    ).first()
    assert r["total_transaction_value"] == 600 and r["total_transactions"] == 7
    assert math.isclose(r["average_ticket_size"], 600 / 7)
    assert math.isclose(r["success_rate"], 7 / 9) and math.isclose(r["failure_rate"], 2 / 9)
    assert r["total_failed_value"] == 800


def test_measure_filter_replaces_status_slice(star):
    r = evaluate_measures(
        star, ["total_transaction_value", "success_rate"], filters={"status": ["Failed"]}, keep_empty=True
    ).first()
    assert r["total_transaction_value"] == 600
    assert math.isclose(r["success_rate"], 3.5)


def test_strict_balance_flag_and_breach_order(star):
    ids = [r["transaction_id"] for r in an.top_balance_breaches(star).collect()]
    assert ids == ["T5", "T7", "T9", "T3"]
    r = evaluate_measures(star, ["exceeds_balance_rate"], keep_empty=True).first()
    assert math.isclose(r["exceeds_balance_rate"], 4 / 9)


def test_tie_at_limit_breaks_on_id(star):
    assert [r["transaction_id"] for r in an.top_failed_transactions(star, n=1).collect()] == ["T5"]


def test_tied_leaders_add_and_ranks_share(star):
    assert ms.top_purpose_value(star, by=()).first()["top_purpose_value"] == 400
    ranks = {r["merchant_name"]: r["merchant_rank"] for r in ms.merchant_rank(star).collect()}
    assert ranks == {"Ash": 1, "Birch": 1, "Cedar": 3, "Elm": 4}


def test_bank_flows_keep_one_sided_banks(star):
    flows = {r["bank_name"]: (r["value_sent"], r["value_received"], r["net_flow"]) for r in ms.bank_flows(star).collect()}
    assert flows == {
        "Arka Bank": (280.0, 240.0, -40.0),
        "Bodhi Bank": (320.0, 250.0, -70.0),
        "Chandra Bank": (None, 110.0, 110.0),
    }
    assert sum(v[2] for v in flows.values()) == 0


def test_failure_rate_by_sending_bank(star):
    got = {r["bank_name"]: r["failure_rate_pct"] for r in an.bank_failure_rate(star).collect()}
    assert got == {"Bodhi Bank": 25.0, "Arka Bank": 20.0}


def test_day_type_split(star):
    r = evaluate_measures(star, ["weekend_spend", "weekday_spend"], keep_empty=True).first()
    assert (r["weekend_spend"], r["weekday_spend"]) == (230.0, 370.0)


def test_transfer_share_by_count_and_by_value(star):
    by_count = {r["transaction_type"]: r["pct_of_txns"] for r in an.spend_by_type(star).collect()}
    assert by_count["Transfer"] == 42.86
    r = evaluate_measures(star, ["transfer_share"], keep_empty=True).first()
    assert math.isclose(r["transfer_share"], 370 / 600)


def test_foreign_currency_by_rows_and_by_measure(star):
    got = {r["currency"]: r["total_amount"] for r in an.foreign_currency_spend(star).collect()}
    assert got == {"GBP": 150.0, "USD": 10.0}
    r = evaluate_measures(star, ["foreign_currency_value", "foreign_currency_share"], keep_empty=True).first()
    assert r["foreign_currency_value"] == 590
    assert math.isclose(r["foreign_currency_share"], 590 / 1400)


def test_moving_averages_differ_between_rows_and_calendar_days(star):
    rows_avg = {str(r["full_date"]): r["moving_avg_7d"] for r in an.daily_moving_average(star).collect()}
    assert rows_avg["2024-01-02"] == 82.5 and rows_avg["2024-01-10"] == 84.0
    cal = {str(r["full_date"]): r["moving_average_7d"] for r in tm.moving_average_7d(star).collect()}
    assert math.isclose(cal["2024-01-02"], 230 / 3) and cal["2024-01-10"] == 90


def test_to_date_totals(star):
    mtd = {str(r["full_date"]): r["mtd_value"] for r in tm.mtd_value(star).collect()}
    qtd = {str(r["full_date"]): r["qtd_value"] for r in tm.qtd_value(star).collect()}
    assert mtd["2024-01-06"] == 30 and qtd["2024-02-29"] == 270


def test_calendar_growth_and_year_on_year(star):
    mom = {(r["year"], r["month"]): r["mom_growth"] for r in tm.mom_growth(star).collect()}
    assert math.isclose(mom[(2024, 1)], -0.4) and math.isclose(mom[(2024, 2)], 0.25)
    assert mom[(2024, 3)] == -1 and (2024, 4) not in mom
    yoy = {(r["year"], r["month"]): r["yoy_growth"] for r in tm.yoy_growth(star).collect()}
    assert math.isclose(yoy[(2024, 2)], 0.5) and (2023, 2) not in yoy


def test_row_growth_pooled_and_by_year(star):
    pooled = {r["month"]: r["mom_growth_pct"] for r in an.monthly_growth(star).collect()}
    assert pooled == {1: None, 2: 108.33, 4: -88.0, 12: 566.67}
    by_year = {(r["year"], r["month"]): r["mom_growth_pct"] for r in an.monthly_growth(star, by_year=True).collect()}
    assert by_year[(2024, 4)] == -80.0


def test_age_bands_are_open_ended(star):
    counts = [r["txn_count"] for r in an.spend_by_age_gender(star).collect()]
    assert counts == [2, 2, 1, 2]


def test_transfer_value_repeats_under_its_own_slice(spark, delivery):
    values = {r["transaction_type"]: r["transfer_value"] for r in jobs.transfer_value_by_type_slice(spark, delivery).collect()}
    assert values == {"Transfer": 370.0, "Payment": 370.0}


def test_purpose_share_within_city_sums_to_one(spark, delivery):
    df = jobs.purpose_share_within_city(spark, delivery)
    for city, total in df.groupBy("city").agg(F.sum("share").alias("s")).collect():
        assert math.isclose(total, 1.0)


def test_quality_checks_find_planted_defects(spark, delivery):
    dups = {r["transaction_id"]: r["count"] for r in quality.duplicate_keys(spark, delivery).collect()}
    assert dups == {"T1": 2, "T4": 2}
    gaps = [str(r["missing_date"]) for r in quality.calendar_gaps(spark, delivery).collect()]
    assert gaps == ["2023-07-04"]
    orphans = {(r["relationship"], r["key"]): r["count"] for r in quality.orphan_keys(spark, delivery).collect()}
    assert orphans == {("receiver", 3): 2}
    violations = {(r["column_name"], r["value"]): r["count"] for r in quality.domain_violations(spark, delivery).collect()}
    assert violations[("Currency", "USD")] == 1 and violations[("Status", "  success ")] == 1
    gate = {r["check_name"]: r["passed"] for r in quality.quality_gate(spark, delivery).collect()}
    assert gate == {k: False for k in gate} and len(gate) == 5


def test_profile_counts_blank_strings_as_values(spark, delivery):
    prof = {r["column_name"]: r for r in quality.profile_columns(spark, delivery).collect()}
    assert len(prof) == 22
    assert prof["TransactionID"]["nulls"] == 0 and not prof["TransactionID"]["is_unique"]
    assert prof["Currency"]["nulls"] == 1


def test_histogram_puts_maximum_in_last_bin(star):
    hist = quality.amount_histogram_of(star.fact, bins=10).orderBy("bin").collect()
    assert [r["bin"] for r in hist] == list(range(1, 12))
    assert hist[-1]["count"] == 2 and sum(r["count"] for r in hist) == 9


def test_tied_versions_are_a_fact_row_or_quarantined(spark, tmp_path):
    """Made-up versions of one export time, which differ in bank and status; whichever wins, no row is lost or doubled."""
    at = dt.datetime(2024, 5, 1)
    valid, invalid = (CORE[0][:4] + (bank, "B", status) + CORE[0][7:] for bank, status in (("A", "Success"), ("Z", None)))
    folder = write_delivery(spark, str(tmp_path), [export_row(v, at) for v in (valid, invalid)])
    reasons = [r.reason for r in quarantine_rows(spark, folder).collect()]
    assert load_star(spark, folder).fact.count() + len(reasons) == 2
