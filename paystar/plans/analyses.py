"""The standard analyses of the payments feed.

Each takes a :class:`~paystar.plans.star.Star` and returns a DataFrame.  Money is
summed exactly as decimals; reported amounts, means and percentages are rounded
to two decimals with halves away from zero (see :mod:`paystar.functions.money`).
Currencies are added without conversion, on purpose: the feed is analysed as it
lands, and the currency analyses expose the mix.

Every analysis aggregates the fact first; windows and sorts run only on the
aggregated rows (categories, months, days), never on the fact itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.dates import hour_of_day, id_month, id_to_date, id_year, is_weekend
from paystar.functions.money import (
    cents,
    mean_round,
    money_double,
    money_round,
    pct_round,
    ratio_round,
)
from paystar.operators.joins import checked_broadcast
from paystar.operators.ranking import column_total
from paystar.plans.star import Star
from paystar.session import run_folder

SUCCESS = "Success"
FAILED = "Failed"


def is_ok() -> Column:
    return F.col("status") == F.lit(SUCCESS)


def is_failed() -> Column:
    return F.col("status") == F.lit(FAILED)


def _successful(star: Star) -> DataFrame:
    return star.payments.where(is_ok())


def _with_share(grouped: DataFrame, count_col: str, out: str) -> DataFrame:
    """Add each group's percent share of the total count (over aggregated rows only)."""
    return grouped.withColumn(out, pct_round(F.col(count_col), column_total(grouped, count_col)))


def _count_share(star: Star, column: str) -> DataFrame:
    grouped = star.payments.groupBy(column).agg(F.count(F.lit(1)).alias("txn_count"))
    return _with_share(grouped, "txn_count", "pct")


# ---------------------------------------------------------------- data profile


def currency_mix(star: Star) -> DataFrame:
    """Share of all transactions per currency, most frequent first."""
    return _count_share(star, "currency").orderBy(F.desc("txn_count"))


def purpose_distribution(star: Star) -> DataFrame:
    """Number of transactions of any status per purpose."""
    return star.payments.groupBy("purpose").agg(F.count(F.lit(1)).alias("txn_count"))


def balance_flag_rate(star: Star) -> DataFrame:
    """Count and share of transactions flagged as exceeding the balance, and of the rest."""
    return _count_share(star, "amount_exceeds_balance")


def account_uniqueness(star: Star) -> DataFrame:
    """Rows against distinct customer and merchant accounts (exact counts), one row."""
    return star.payments.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("customer_account_number").alias("unique_customers"),
        F.count_distinct("merchant_account_number").alias("unique_merchants"),
    )


# ------------------------------------------------------------------- spending


def _spend(star: Star, keys: list[str | Column], money_name: str, with_avg: bool) -> DataFrame:
    grouped = _successful(star).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("_total")
    )
    cols = [F.col("txn_count"), money_round(F.col("_total")).alias(money_name)]
    if with_avg:
        cols.append(mean_round(F.col("_total"), F.col("txn_count")).alias("avg_ticket_size"))
    key_names = [k if isinstance(k, str) else None for k in keys]
    return grouped.select(*[F.col(k) for k in key_names if k], *cols, "_total")


def spend_by_purpose(star: Star) -> DataFrame:
    """Count, total and average ticket of successful transactions per purpose."""
    return (
        _spend(star, ["purpose"], "total_spend", True)
        .orderBy(F.desc("_total"))
        .select("purpose", "txn_count", "total_spend", "avg_ticket_size")
    )


def spend_by_type(star: Star) -> DataFrame:
    """Successful transactions per type with total value and share of the successful count."""
    grouped = _spend(star, ["transaction_type"], "total_spend", False)
    return _with_share(grouped, "txn_count", "pct_of_txns").select(
        "transaction_type", "txn_count", "total_spend", "pct_of_txns"
    )


def spend_by_merchant(star: Star) -> DataFrame:
    """Count, total received and average ticket of successful transactions per merchant."""
    return (
        _spend(star, ["merchant_name"], "total_received", True)
        .orderBy(F.desc("_total"))
        .select("merchant_name", "txn_count", "total_received", "avg_ticket_size")
    )


def spend_by_city(star: Star) -> DataFrame:
    """Count and total of successful transactions per city."""
    return (
        _spend(star, ["city"], "total_spend", False)
        .orderBy(F.desc("_total"))
        .select("city", "txn_count", "total_spend")
    )


def age_band(age: Column) -> Column:
    """Age band label; under 20 joins the first band, 60+ and unknown the last."""
    return (
        F.when(age < 30, "20-29").when(age < 40, "30-39").when(age < 50, "40-49").otherwise("50-59")
    )


def spend_by_age_gender(star: Star) -> DataFrame:
    """Successful transactions by age band and gender: count and average ticket."""
    grouped = (
        _successful(star)
        .withColumn("age_group", age_band(F.col("customer_age")))
        .groupBy("age_group", "gender")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("_total"))
    )
    return grouped.orderBy("age_group", "gender").select(
        "age_group",
        "gender",
        "txn_count",
        mean_round(F.col("_total"), F.col("txn_count")).alias("avg_ticket_size"),
    )


def device_method_usage(star: Star) -> DataFrame:
    """Successful transactions per device and payment method, most used first."""
    return (
        _spend(star, ["device_type", "payment_method"], "total_spend", False)
        .orderBy(F.desc("txn_count"))
        .select("device_type", "payment_method", "txn_count", "total_spend")
    )


def payments_by_hour(star: Star) -> DataFrame:
    """Successful count and value per hour of day (NULL hour: an unreadable time).

    Times arrive in a 24-hour and a 12-hour spelling; both are read into one hour.
    """
    return (
        star.payments.where(is_ok())
        .groupBy(hour_of_day(F.col("txn_time")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").cast("double").alias("total_transaction_value"),
        )
    )


def day_type(date_id: Column) -> Column:
    """'Weekend' for Saturday and Sunday, else 'Weekday'."""
    return F.when(is_weekend(id_to_date(date_id)) == 1, "Weekend").otherwise("Weekday")


def weekday_weekend_spend(star: Star) -> DataFrame:
    """Successful spending on weekend days against weekdays."""
    grouped = (
        _successful(star)
        .withColumn("day_type", day_type(F.col("date_id")))
        .groupBy("day_type")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("_total"))
    )
    return grouped.select(
        "day_type",
        "txn_count",
        mean_round(F.col("_total"), F.col("txn_count")).alias("avg_ticket_size"),
        money_round(F.col("_total")).alias("total_spend"),
    )


def spend_by_payment_mode(star: Star) -> DataFrame:
    """Count and average ticket of successful transactions per payment mode."""
    return _spend(star, ["payment_mode"], "_unused", True).select(
        "payment_mode", "txn_count", "avg_ticket_size"
    )


# ------------------------------------------------------------------ anomalies


def top_balance_breaches(star: Star, n: int = 50) -> DataFrame:
    """The ``n`` transactions, any status, whose amount most exceeds the remaining balance."""
    return (
        star.payments.where(F.col("amount_exceeds_balance") == 1)
        .orderBy((F.col("amount") - F.col("remaining_balance")).desc(), F.col("transaction_id"))
        .limit(n)
        .select(
            "transaction_id",
            "txn_time",
            money_double("amount").alias("amount"),
            money_double("remaining_balance").alias("remaining_balance"),
            "purpose",
            "status",
        )
    )


def zscore_outliers(star: Star, threshold: float = 3.0) -> DataFrame:
    """Successful transactions more than ``threshold`` population deviations from their purpose's mean.

    The per-purpose statistics are a small aggregate, broadcast after a size
    check, so the fact is never shuffled or windowed by its few purposes.  The few columns
    needed are stored, since the statistics, the outliers and their order each read them.
    """
    spark = star.payments.sparkSession
    path = run_folder(spark, "successful-amounts")
    _successful(star).where(F.col("purpose").isNotNull()).select(
        "transaction_id", "txn_time", "purpose", money_double("amount").alias("_x")
    ).write.parquet(path)
    ok = spark.read.parquet(path)
    stats = (
        ok.groupBy("purpose")
        .agg(F.avg("_x").alias("_mean"), F.stddev_pop("_x").alias("_sd"))
        .where(F.col("_sd") > 0)
        .checkpoint()
    )
    z = (F.col("_x") - F.col("_mean")) / F.col("_sd")
    return (
        ok.join(checked_broadcast(stats), "purpose")
        .withColumn("_z", z)
        .where(F.abs(F.col("_z")) > F.lit(float(threshold)))
        .withColumn("z_score", F.round(F.col("_z"), 2))
        .orderBy(F.desc("z_score"), "transaction_id")
        .select("transaction_id", "txn_time", "purpose", F.col("_x").alias("amount"), "z_score")
    )


def _with_bank_name(grouped: DataFrame, star: Star, key: str) -> DataFrame:
    """Name the bank of an already aggregated key (the dimension is checked small)."""
    dim = checked_broadcast(star.dim_bank.withColumnRenamed("bank_id", key))
    return grouped.join(dim, key)


def bank_failure_rate(star: Star) -> DataFrame:
    """Per sending bank: all transactions, failed ones and the failure rate in percent."""
    grouped = (
        star.fact.where(F.col("sent_bank_id").isNotNull())
        .groupBy("sent_bank_id")
        .agg(
            F.count(F.lit(1)).alias("total_txns"),
            F.count_if(is_failed()).alias("failed_txns"),
        )
    )
    return (
        _with_bank_name(grouped, star, "sent_bank_id")
        .withColumn("failure_rate_pct", pct_round(F.col("failed_txns"), F.col("total_txns")))
        .orderBy(F.desc("failure_rate_pct"))
        .select("bank_name", "total_txns", "failed_txns", "failure_rate_pct")
    )


def foreign_currency_spend(star: Star, home: str = "INR") -> DataFrame:
    """Successful transactions in each currency other than ``home``: count and total."""
    return (
        _successful(star)
        .where(F.col("currency").isNotNull() & (F.col("currency") != F.lit(home)))
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("_total"))
        .orderBy(F.desc("_total"))
        .select("currency", "txn_count", money_round(F.col("_total")).alias("total_amount"))
    )


def top_failed_transactions(star: Star, n: int = 20) -> DataFrame:
    """The ``n`` largest failed transactions."""
    return (
        star.payments.where(is_failed())
        .orderBy(F.desc("amount"), "transaction_id")
        .limit(n)
        .select(
            "transaction_id",
            "txn_time",
            money_double("amount").alias("amount"),
            "purpose",
            "merchant_name",
            "city",
        )
    )


# ---------------------------------------------------------------- time series


def _month_label(month: Column) -> Column:
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMM")


def _period_keys(by_year: bool, part: Column, name: str) -> list[Column]:
    keys = [part.alias(name)]
    if by_year:
        keys.insert(0, id_year(F.col("date_id")).alias("year"))
    return keys


def monthly_trend(star: Star, by_year: bool = False) -> DataFrame:
    """Successful count and value per month number (years pooled unless ``by_year``)."""
    keys = _period_keys(by_year, id_month(F.col("date_id")), "month")
    grouped = _successful(star).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("_total")
    )
    lead = ["year"] if by_year else []
    return grouped.orderBy(*lead, "month").select(
        *lead,
        "month",
        _month_label(F.col("month")).alias("month_name"),
        "txn_count",
        money_round(F.col("_total")).alias("total_value"),
    )


def monthly_growth(star: Star, by_year: bool = False) -> DataFrame:
    """Successful value per month and percent change from the previous month present."""
    keys = _period_keys(by_year, id_month(F.col("date_id")), "month")
    lead = ["year"] if by_year else []
    grouped = _successful(star).groupBy(*keys).agg(F.sum("amount").alias("_total"))
    prev = F.lag("_total").over(Window.orderBy(*lead, "month"))
    return (
        grouped.withColumn("_prev", prev)
        .orderBy(*lead, "month")
        .select(
            *lead,
            "month",
            money_double("_total").alias("total_value"),
            ratio_round(cents(F.col("_total") - F.col("_prev")) * 100, cents(F.col("_prev"))).alias(
                "mom_growth_pct"
            ),
        )
    )


def daily_moving_average(star: Star, rows: int = 7) -> DataFrame:
    """Daily successful value and the mean of the last ``rows`` days that have data."""
    daily = _successful(star).groupBy("date_id").agg(F.sum("amount").alias("_total"))
    w = Window.orderBy("date_id").rowsBetween(-(rows - 1), 0)
    return (
        daily.withColumn("_wsum", F.sum("_total").over(w))
        .withColumn("_wn", F.count(F.lit(1)).over(w))
        .orderBy("date_id")
        .select(
            id_to_date(F.col("date_id")).alias("full_date"),
            money_double("_total").alias("daily_total"),
            ratio_round(cents(F.col("_wsum")), F.col("_wn") * 100).alias("moving_avg_7d"),
        )
    )


def quarter_of(date_id: Column) -> Column:
    return ((id_month(date_id) - 1) / 3 + 1).cast("int")


def quarterly_by_type(star: Star, by_year: bool = False) -> DataFrame:
    """Successful value per quarter number and transaction type (years pooled unless ``by_year``)."""
    keys = _period_keys(by_year, quarter_of(F.col("date_id")), "quarter")
    lead = ["year"] if by_year else []
    return (
        _successful(star)
        .groupBy(*keys, "transaction_type")
        .agg(F.sum("amount").alias("_total"))
        .orderBy(*lead, "quarter")
        .select(*lead, "quarter", "transaction_type", money_round(F.col("_total")).alias("total_value"))
    )


# ---------------------------------------------------------------- operations


def status_split(star: Star) -> DataFrame:
    """Count and percent share of transactions per status."""
    return _count_share(star, "status")


def device_split(star: Star) -> DataFrame:
    """Count and percent share of transactions per device type."""
    return _count_share(star, "device_type")


def method_success_rate(star: Star) -> DataFrame:
    """Per payment method: all transactions and the percent that succeeded."""
    return (
        star.payments.groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("total_txns"), F.count_if(is_ok()).alias("_ok"))
        .withColumn("success_rate_pct", pct_round(F.col("_ok"), F.col("total_txns")))
        .orderBy(F.desc("success_rate_pct"))
        .select("payment_method", "total_txns", "success_rate_pct")
    )
