"""The tables behind the four dashboard pages (overview, spending, quality, bank flow).

Each report is one DataFrame per visual, computed with measure semantics
(unrounded, fractions rather than percentages, blanks as NULL).  Periods carry
their year.

With ``within``, a report is worked out for each group of these columns of the fact at once, as if the group's rows were all
there are: shares and ranks are those within the group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from inspect import signature

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.operators.evaluation import evaluate_measures
from paystar.operators.measures import (
    AVERAGE_TICKET_SIZE,
    EXCEEDS_BALANCE_COUNT,
    EXCEEDS_BALANCE_RATE,
    FAILURE_RATE,
    FOREIGN_CURRENCY_SHARE,
    HOME_CURRENCY,
    SUCCESS_RATE,
    TOTAL_FAILED_VALUE,
    TOTAL_TRANSACTION_VALUE,
    TOTAL_TRANSACTIONS,
    bank_flows,
    SlicedStar,
    slice_star,
)
from paystar.operators.ranking import column_total
from paystar.plans.analyses import age_band, day_type
from paystar.plans.star import Star

# Allowed values by column.
Filters = Mapping[str, Sequence] | None

GENDER_COLUMNS = ("Female", "Male", "Other")


def _ok():
    return F.col("status") == F.lit("Success")


def _ok_value_by(star: Star, *keys) -> DataFrame:
    return (
        star.payments.where(_ok())
        .groupBy(*keys)
        .agg(F.sum("amount").cast("double").alias("total_transaction_value"))
    )


# ------------------------------------------------------------------ overview


def overview_kpis(star: Star, filters: Filters = None, within: Sequence[str] = ()) -> DataFrame:
    """Cards: successful value and count, success rate, average ticket and failed value."""
    return evaluate_measures(
        star,
        [TOTAL_TRANSACTION_VALUE, TOTAL_TRANSACTIONS, SUCCESS_RATE, AVERAGE_TICKET_SIZE, TOTAL_FAILED_VALUE],
        by=within,
        filters=filters,
        keep_empty=True,
    )


def overview_monthly(star: Star, filters: Filters = None, within: Sequence[str] = ()) -> DataFrame:
    """Monthly successful value beside the 7-day moving average read at each month's last day."""
    return evaluate_measures(star, ["total_transaction_value", "moving_average_7d"], [*within, "year", "month"], filters)


def overview_by_type(star: Star, within: Sequence[str] = ()) -> DataFrame:
    """Successful value per transaction type and its share of all successful value."""
    per_type = star.payments.where(_ok()).groupBy(*within, "transaction_type").agg(F.sum("amount").alias("_v"))
    total = F.sum("_v").over(Window.partitionBy(*within)) if within else column_total(per_type, "_v")
    return per_type.select(
        *within,
        "transaction_type",
        F.col("_v").cast("double").alias("total_transaction_value"),
        F.try_divide(F.col("_v").cast("double"), total.cast("double")).alias("value_share"),
    )


def overview_by_city(star: Star, within: Sequence[str] = ()) -> DataFrame:
    """Successful value per city."""
    return _ok_value_by(star, *within, "city")


# ------------------------------------------------------------------ spending


def spending_by_purpose(star: Star, within: Sequence[str] = ()) -> DataFrame:
    """Successful value per purpose."""
    return _ok_value_by(star, *within, "purpose")


def spending_merchant_table(star: Star, filters: Filters = None, within: Sequence[str] = ()) -> DataFrame:
    """Per merchant: successful count, value, average ticket and rank by value among all merchants."""
    columns = ["total_transactions", "total_transaction_value", "average_ticket_size", "merchant_rank"]
    return evaluate_measures(star, columns, [*within, "merchant_name"], filters)


def spending_day_type(star: Star, within: Sequence[str] = ()) -> DataFrame:
    """Average successful ticket on weekdays against weekends."""
    return (
        star.payments.where(_ok())
        .groupBy(*within, day_type(F.col("date_id")).alias("day_type"))
        .agg((F.sum("amount").cast("double") / F.count(F.lit(1))).alias("average_ticket_size"))
    )


def spending_age_gender_matrix(star: Star, within: Sequence[str] = ()) -> DataFrame:
    """Average successful ticket by age band (rows) and gender (columns)."""
    return (
        star.payments.where(_ok())
        .withColumn("age_group", age_band(F.col("customer_age")))
        .groupBy(*within, "age_group")
        .pivot("gender", list(GENDER_COLUMNS))
        .agg(F.avg(F.col("amount").cast("double")))
        .select(*within, "age_group", *[F.col(g) for g in GENDER_COLUMNS])
    )


# ------------------------------------------------------------------- quality


def quality_kpis(star: Star, filters: Filters = None, within: Sequence[str] = ()) -> DataFrame:
    """Cards: flagged count and rate, foreign-currency share and failure rate."""
    return evaluate_measures(
        star,
        [EXCEEDS_BALANCE_COUNT, EXCEEDS_BALANCE_RATE, FOREIGN_CURRENCY_SHARE, FAILURE_RATE],
        by=within,
        filters=filters,
        keep_empty=True,
    )


def quality_breach_table(star: Star, within: Sequence[str] = ()) -> DataFrame:
    """Every transaction whose amount exceeds the balance, largest excess first."""
    excess = F.col("amount") - F.col("remaining_balance")
    return (
        star.payments.where(F.col("amount_exceeds_balance") == 1)
        .orderBy(excess.desc(), "transaction_id")
        .select(
            *within,
            "transaction_id",
            "txn_time",
            F.col("amount").cast("double").alias("amount"),
            F.col("remaining_balance").cast("double").alias("remaining_balance"),
            excess.cast("double").alias("excess"),
            "purpose",
            "status",
        )
    )


def quality_bank_failures(star: Star, filters: Filters = None, within: Sequence[str] = ()) -> DataFrame:
    """Failure rate (a fraction) per sending bank."""
    return evaluate_measures(star, [FAILURE_RATE], by=[*within, "bank_name"], filters=filters)


def quality_by_currency(star: Star, home: str = HOME_CURRENCY, within: Sequence[str] = ()) -> DataFrame:
    """Successful value per currency, flagging currencies other than ``home``."""
    return _ok_value_by(star, *within, "currency").withColumn(
        "is_foreign", ~F.col("currency").eqNullSafe(F.lit(home))
    )


# ----------------------------------------------------------------- bank flow


def flow_by_bank(star: Star, within: Sequence[str] = ()) -> DataFrame:
    """Value sent beside value received and the net flow, per bank."""
    return bank_flows(star, within)


def flow_mom_growth(star: Star, filters: Filters = None, within: Sequence[str] = ()) -> DataFrame:
    """Monthly successful value and month-over-month growth against the calendar month before."""
    return evaluate_measures(star, ["total_transaction_value", "mom_growth"], [*within, "year", "month"], filters)


def flow_quarterly_by_type(star: Star, within: Sequence[str] = ()) -> DataFrame:
    """Successful value per year, quarter and transaction type."""
    q = ((F.floor(F.col("date_id") / 100) % 100 - 1) / 3 + 1).cast("int")
    return (
        star.payments.where(_ok())
        .groupBy(*within, F.floor(F.col("date_id") / 10000).cast("int").alias("year"), q.alias("quarter"), "transaction_type")
        .agg(F.sum("amount").cast("double").alias("total_transaction_value"))
    )


def flow_mtd_vs_previous(star: Star, filters: Filters = None, within: Sequence[str] = ()) -> DataFrame:
    """Month-to-date value at each month's end beside the previous month's value."""
    return evaluate_measures(star, ["mtd_value", "previous_month_value"], [*within, "year", "month"], filters)


REPORTS = {
    "overview_kpis": overview_kpis,
    "overview_monthly": overview_monthly,
    "overview_by_type": overview_by_type,
    "overview_by_city": overview_by_city,
    "spending_by_purpose": spending_by_purpose,
    "spending_merchant_table": spending_merchant_table,
    "spending_day_type": spending_day_type,
    "spending_age_gender_matrix": spending_age_gender_matrix,
    "quality_kpis": quality_kpis,
    "quality_breach_table": quality_breach_table,
    "quality_bank_failures": quality_bank_failures,
    "quality_by_currency": quality_by_currency,
    "flow_by_bank": flow_by_bank,
    "flow_mom_growth": flow_mom_growth,
    "flow_quarterly_by_type": flow_quarterly_by_type,
    "flow_mtd_vs_previous": flow_mtd_vs_previous,
}


def report(star: Star, name: str, filters: Filters = None, within: Sequence[str] = ()) -> DataFrame:
    """A report table, sliced if ``filters`` are given, with each measure's own filter rules."""
    build = REPORTS[name]
    if not filters:
        return build(star, within=within)
    if "filters" in signature(build).parameters:
        return build(star, filters, within)  # each measure decides which parts of the slice it follows
    return build(SlicedStar(star, filters) if build is quality_breach_table else slice_star(star, filters), within=within)
