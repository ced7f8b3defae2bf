"""Runnable jobs: each takes a session and a delivery folder and returns a DataFrame.

A delivery folder holds the export and the published lookups as Parquet
(``payment_export``, ``bank_list``, ``calendar_days``, ``value_domains``,
``export_workbooks``).  Every job rebuilds what it needs from those tables, so
its work grows with the data it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators import evaluation
from paystar.operators import measures as ms
from paystar.operators import time_measures as tm
from paystar.plans import analyses as an
from paystar.plans import reports as rp
from paystar.plans.publish import store_fact
from paystar.plans.star import (
    build_bank_dimension,
    build_calendar,
    build_fact,
    load_star,
    quarantine_rows,
    quarantine_rows_of,
)
from paystar.session import run_folder
from paystar.sources.tables import Inputs, read_table
from paystar.sources.workbooks import read_workbooks_of, unreadable_workbooks_of, workbooks_as_export

__all__ = ["build_fact", "build_bank_dimension", "build_calendar", "quarantine_rows"]

MONTH = ("year", "month")


def _star(spark: SparkSession, folder: str):
    return load_star(spark, folder)


# ------------------------------------------------------------------- sources


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed export rows of every workbook in the folder's file listing."""
    return read_workbooks_of(read_table(spark, folder, "export_workbooks"))


def unreadable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the folder's workbook listing that cannot be opened, with the reason."""
    return unreadable_workbooks_of(read_table(spark, folder, "export_workbooks"))


def _all_sources(spark: SparkSession, folder: str) -> Inputs:
    inputs = Inputs.load(spark, folder)
    workbooks = workbooks_as_export(read_table(spark, folder, "export_workbooks"))
    return Inputs(inputs.export.unionByName(workbooks), inputs.bank_list, inputs.value_domains)


def build_fact_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One transaction fact from the flat export and the workbooks together, stored with its quarantined rows."""
    return store_fact(_all_sources(spark, folder), run_folder(spark, "fact-all-sources")).select(
        "transaction_id",
        "date_id",
        "amount",
        "sent_bank_id",
        "received_bank_id",
        "status",
        "purpose",
        "currency",
        "amount_exceeds_balance",
    )


def quarantine_rows_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows of the flat export and the workbooks together."""
    return quarantine_rows_of(_all_sources(spark, folder))


# ------------------------------------------------------------------ analyses


def currency_mix(spark: SparkSession, folder: str) -> DataFrame:
    return an.currency_mix(_star(spark, folder))


def purpose_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return an.purpose_distribution(_star(spark, folder))


def balance_flag_rate(spark: SparkSession, folder: str) -> DataFrame:
    return an.balance_flag_rate(_star(spark, folder))


def account_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    return an.account_uniqueness(_star(spark, folder))


def spend_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    return an.spend_by_purpose(_star(spark, folder))


def payments_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Successful count and value per hour of day."""
    return an.payments_by_hour(_star(spark, folder))


def spend_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return an.spend_by_type(_star(spark, folder))


def spend_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return an.spend_by_merchant(_star(spark, folder))


def spend_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return an.spend_by_city(_star(spark, folder))


def spend_by_age_gender(spark: SparkSession, folder: str) -> DataFrame:
    return an.spend_by_age_gender(_star(spark, folder))


def device_method_usage(spark: SparkSession, folder: str) -> DataFrame:
    return an.device_method_usage(_star(spark, folder))


def weekday_weekend_spend(spark: SparkSession, folder: str) -> DataFrame:
    return an.weekday_weekend_spend(_star(spark, folder))


def spend_by_payment_mode(spark: SparkSession, folder: str) -> DataFrame:
    return an.spend_by_payment_mode(_star(spark, folder))


def top_balance_breaches(spark: SparkSession, folder: str) -> DataFrame:
    return an.top_balance_breaches(_star(spark, folder), n=50)


def zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return an.zscore_outliers(_star(spark, folder), threshold=3.0)


def bank_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    return an.bank_failure_rate(_star(spark, folder))


def foreign_currency_spend(spark: SparkSession, folder: str) -> DataFrame:
    return an.foreign_currency_spend(_star(spark, folder), home="INR")


def top_failed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return an.top_failed_transactions(_star(spark, folder), n=20)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return an.monthly_trend(_star(spark, folder))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return an.monthly_growth(_star(spark, folder))


def daily_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return an.daily_moving_average(_star(spark, folder), rows=7)


def quarterly_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return an.quarterly_by_type(_star(spark, folder))


def status_split(spark: SparkSession, folder: str) -> DataFrame:
    return an.status_split(_star(spark, folder))


def device_split(spark: SparkSession, folder: str) -> DataFrame:
    return an.device_split(_star(spark, folder))


def method_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return an.method_success_rate(_star(spark, folder))


# ------------------------------------------------------------------ measures


def _monthly(spark: SparkSession, folder: str, measure: str) -> DataFrame:
    return evaluation.evaluate_measures(_star(spark, folder), [measure], by=MONTH)


def total_transaction_value(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder, "total_transaction_value")


def total_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder, "total_transactions")


def average_ticket_size(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder, "average_ticket_size")


def success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder, "success_rate")


def failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder, "failure_rate")


def total_failed_value(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder, "total_failed_value")


def transfer_share(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder, "transfer_share")


def exceeds_balance_count(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder, "exceeds_balance_count")


def exceeds_balance_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder, "exceeds_balance_rate")


def foreign_currency_value(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder, "foreign_currency_value")


def foreign_currency_share(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder, "foreign_currency_share")


def weekend_spend(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.evaluate_measures(_star(spark, folder), ["weekend_spend"], by=["year"])


def weekday_spend(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.evaluate_measures(_star(spark, folder), ["weekday_spend"], by=["year"])


def mtd_value(spark: SparkSession, folder: str) -> DataFrame:
    return tm.mtd_value(_star(spark, folder))


def qtd_value(spark: SparkSession, folder: str) -> DataFrame:
    return tm.qtd_value(_star(spark, folder))


def previous_month_value(spark: SparkSession, folder: str) -> DataFrame:
    return tm.previous_month_value(_star(spark, folder))


def mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    return tm.mom_growth(_star(spark, folder))


def yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return tm.yoy_growth(_star(spark, folder))


def moving_average_7d(spark: SparkSession, folder: str) -> DataFrame:
    return tm.moving_average_7d(_star(spark, folder))


def value_sent_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    return ms.value_sent_by_bank(_star(spark, folder))


def value_received_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    return ms.value_received_by_bank(_star(spark, folder))


def bank_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    return ms.bank_net_flow(_star(spark, folder))


def bank_pair_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Successful count and value per (sending bank, receiving bank) pair."""
    return ms.bank_pair_matrix(_star(spark, folder))


def top_purpose_value(spark: SparkSession, folder: str) -> DataFrame:
    return ms.top_purpose_value(_star(spark, folder), by=["year"])


def merchant_rank(spark: SparkSession, folder: str) -> DataFrame:
    return ms.merchant_rank(_star(spark, folder))


def merchant_ranks_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return ms.merchant_ranks_by_device(_star(spark, folder))


def monthly_city_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return tm.monthly_city_scorecard(_star(spark, folder))


def city_rank(spark: SparkSession, folder: str) -> DataFrame:
    return ms.city_rank(_star(spark, folder))


# ------------------------------------------------------ measures under slices


def receiver_bank_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Successful value, count and success rate per receiving bank (receiver role)."""
    return evaluation.evaluate_measures(
        _star(spark, folder),
        ["total_transaction_value", "total_transactions", "success_rate"],
        by=["bank_name"],
        role="receiver",
        keep_empty=True,
    )


def transfer_value_by_type_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Successful transfer value under each transaction-type slice (the measure's filter wins)."""
    # the measure needs two passes, by type and over all types, so what they read is stored first
    star = evaluation.SettledStar(_star(spark, folder), {"amount", "date_id", "status", "transaction_type"})
    return evaluation.evaluate_measures(star, [ms.TRANSFER_VALUE], by=["transaction_type"], keep_empty=True)


def status_sliced_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Overview cards per status slice; only the denominators follow the slice."""
    rows = ms.Measure("rows_in_slice", "count", zero_is_null=False)
    return evaluation.evaluate_measures(
        _star(spark, folder),
        [
            rows,
            "total_transaction_value",
            "total_transactions",
            "success_rate",
            "failure_rate",
            "total_failed_value",
        ],
        by=["status"],
        keep_empty=True,
    )


def purpose_share_within_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each purpose's successful value in a city beside the city's all-purpose value."""
    value = ms.Measure("value", "sum")
    city_value = ms.ignoring(value, "purpose", name="city_value")
    share = ms.derived_measure(
        "share",
        lambda: F.try_divide(F.col("value"), F.nullif(F.col("city_value"), F.lit(0.0))),
        value,
        city_value,
    )
    return evaluation.evaluate_measures(
        _star(spark, folder),
        [value, city_value, share],
        by=["city", "purpose"],
        filters={"status": ["Success"]},
        keep_empty=True,
    )


def monthly_bank_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and sending bank: successful value and count, rates and failed value."""
    return evaluation.evaluate_measures(
        _star(spark, folder),
        [
            "total_transaction_value",
            "total_transactions",
            "success_rate",
            "failure_rate",
            "total_failed_value",
        ],
        by=["year", "month", "bank_name"],
        keep_empty=True,
    )


def evaluate_measures(spark: SparkSession, folder: str) -> DataFrame:
    """A sample evaluation: core measures per year and purpose, sliced to mobile devices."""
    return evaluation.evaluate_measures(
        _star(spark, folder),
        ["total_transaction_value", "total_transactions", "average_ticket_size", "success_rate", "failure_rate"],
        by=["year", "purpose"],
        filters={"device_type": ["Mobile"]},
    )


def derived_measure(spark: SparkSession, folder: str) -> DataFrame:
    """A user-defined measure: failed value as a fraction of all attempted value, per month."""
    at_risk_share = ms.derived_measure(
        "failed_value_share",
        lambda: F.try_divide(F.col("total_failed_value"), F.col("_all_value")),
        ms.TOTAL_FAILED_VALUE,
        ms.ALL_VALUE,
    )
    return evaluation.evaluate_measures(_star(spark, folder), [at_risk_share], by=MONTH)


# ------------------------------------------------------------------- reports


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return rp.overview_kpis(_star(spark, folder))


def overview_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return rp.overview_monthly(_star(spark, folder))


def overview_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return rp.overview_by_type(_star(spark, folder))


def overview_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return rp.overview_by_city(_star(spark, folder))


def spending_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    return rp.spending_by_purpose(_star(spark, folder))


def spending_merchant_table(spark: SparkSession, folder: str) -> DataFrame:
    return rp.spending_merchant_table(_star(spark, folder))


def spending_day_type(spark: SparkSession, folder: str) -> DataFrame:
    return rp.spending_day_type(_star(spark, folder))


def spending_age_gender_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return rp.spending_age_gender_matrix(_star(spark, folder))


def quality_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return rp.quality_kpis(_star(spark, folder))


def quality_breach_table(spark: SparkSession, folder: str) -> DataFrame:
    return rp.quality_breach_table(_star(spark, folder))


def quality_bank_failures(spark: SparkSession, folder: str) -> DataFrame:
    return rp.quality_bank_failures(_star(spark, folder))


def quality_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return rp.quality_by_currency(_star(spark, folder))


def flow_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    return rp.flow_by_bank(_star(spark, folder))


def flow_mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    return rp.flow_mom_growth(_star(spark, folder))


def flow_quarterly_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return rp.flow_quarterly_by_type(_star(spark, folder))


def flow_mtd_vs_previous(spark: SparkSession, folder: str) -> DataFrame:
    return rp.flow_mtd_vs_previous(_star(spark, folder))
