"""Data-quality profiling and validation.

These checks report findings and never alter rows: bad data is flagged, not
silently cleaned.  ``quality_gate`` runs them together before the star is
published and can stop publishing when a blocking check fails.

Scale notes: every check aggregates before it joins (partial aggregation absorbs
hot values such as a repeated file name or a NULL), and only published lookups or
already-aggregated sides are broadcast, after a size check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.dates import date_to_id, parse_export_date
from paystar.functions.money import cents
from paystar.functions.text import clean_text
from paystar.operators.joins import checked_broadcast
from paystar.plans.star import DOMAIN_COLUMNS, Star, load_star, quarantine_rows_of
from paystar.session import run_folder
from paystar.sources.tables import Inputs, read_table

CATEGORY_COLUMNS = (
    "city",
    "gender",
    "transaction_type",
    "status",
    "device_type",
    "payment_method",
    "merchant_name",
    "purpose",
    "payment_mode",
    "currency",
)


def _as_strings(df: DataFrame, columns) -> DataFrame:
    """Unpivot columns into (column_name, value) with values as text (NULL kept)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )


def profile_columns_of(export: DataFrame) -> DataFrame:
    """Rows, nulls, exact distinct non-null values and uniqueness of every column."""
    # as text, equal numbers and equal times must look alike
    alike = {"double": lambda c: F.col(c) + 0.0, "timestamp": F.unix_micros}
    values = export.select(*[alike.get(kind, F.col)(c).alias(c) for c, kind in export.dtypes])
    per_value = _as_strings(values, export.columns).groupBy("column_name", "value").count()
    non_null_count = F.when(F.col("value").isNotNull(), F.col("count"))
    return per_value.groupBy("column_name").agg(
        F.sum("count").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0))
        .cast("bigint")
        .alias("nulls"),
        F.count("value").cast("bigint").alias("distinct"),
        (F.coalesce(F.max(non_null_count), F.lit(0)) <= 1).alias("is_unique"),
    )


def amount_histogram_of(fact: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of amounts with ``bins + 1`` bins (the maximum lands in the last).

    Bin numbers are computed exactly on cents.  Empty bins are kept.
    """
    stats = fact.agg(
        F.min("amount").alias("_lo"), F.max("amount").alias("_hi"), F.count(F.lit(1)).alias("_n")
    ).withColumn("_one", F.lit(1))
    span = cents(F.col("_hi")) - cents(F.col("_lo"))
    bin_of = F.when(
        span > 0,
        F.call_function(
            "div", (cents(F.col("amount")) - cents(F.col("_lo"))) * F.lit(bins), span
        ).cast("int")
        + 1,
    ).otherwise(F.lit(1))
    counted = (
        fact.select("amount")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(stats), "_one")
        .groupBy(bin_of.alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = stats.where(F.col("_n") > 0).select(
        F.explode(
            F.when(F.col("_hi") > F.col("_lo"), F.sequence(F.lit(1), F.lit(bins + 1))).otherwise(F.array(F.lit(1)))
        ).alias("bin"),
        "_lo",
        "_hi",
        "_n",
    )
    width = (F.col("_hi") - F.col("_lo")).cast("double") / F.lit(float(bins))
    lower = F.col("_lo").cast("double") + (F.col("bin") - 1) * width
    return grid.join(counted, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        lower.alias("lower"),
        (lower + width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / F.col("_n")).alias("share"),
    )


def category_balance_of(fact: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Share of each value of each categorical column beside the even share."""
    counts = _as_strings(fact, columns).groupBy("column_name", "value").count()
    per_column = counts.groupBy("column_name").agg(F.sum("count").alias("_all"), F.count(F.lit(1)).alias("_values"))
    return counts.join(F.broadcast(per_column), "column_name").select(  # one row for each of a few columns
        "column_name",
        "value",
        (F.col("count") / F.col("_all")).alias("share"),
        (F.lit(1.0) / F.col("_values")).alias("even_share"),
    )


def late_arrival_profile_of(export: DataFrame) -> DataFrame:
    """Delivered rows per export delay: days from the transaction date to its export.

    ``delay_days`` is the export day (``ExportedAt`` in the session time zone)
    minus the transaction day; it is NULL when either is missing or the date is
    not a real date.  Every delivered row counts, copies included, and
    ``transaction_count`` counts the distinct cleaned ids among them, so a long
    tail shows how far back corrections reach.  Rows are first grouped by
    (delay, id), which spreads a delay shared by most rows over many tasks.
    """
    delays = export.select(
        F.datediff(F.to_date("ExportedAt"), parse_export_date(clean_text("TransactionDate"))).alias("delay_days"),
        clean_text("TransactionID").alias("_id"),
    )
    per_id = delays.groupBy("delay_days", "_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("delay_days").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count("_id").cast("bigint").alias("transaction_count"),
    )


def duplicate_keys_of(export: DataFrame) -> DataFrame:
    """Transaction ids (exact, untrimmed) on two or more rows; a NULL id is reported on any row."""
    return (
        export.groupBy(F.col("TransactionID").alias("transaction_id"))
        .agg(F.count(F.lit(1)).alias("count"))
        .where((F.col("count") >= 2) | F.col("transaction_id").isNull())
    )


def orphan_keys_of(fact: DataFrame, calendar_days: DataFrame, bank_list: DataFrame) -> DataFrame:
    """Fact foreign keys without a row in the published date table or bank lookup."""
    columns = {"date": "date_id", "sender": "sent_bank_id", "receiver": "received_bank_id"}
    # few groups, so the fact is read once for all three relationships
    groups = fact.groupBy(*columns.values()).agg(F.count(F.lit(1)).alias("_n"))
    keys = [F.struct(F.lit(name).alias("relationship"), F.col(c).cast("int").alias("key")) for name, c in columns.items()]
    counts = (
        groups.select("_n", F.inline(F.array(*keys)))
        .where(F.col("key").isNotNull())
        .groupBy("relationship", "key")
        .agg(F.sum("_n").alias("count"))
    )
    days = calendar_days.select(F.lit("date").alias("relationship"), F.col("date_id").alias("key"))
    roles = F.explode(F.array(F.lit("sender"), F.lit("receiver")))
    published = days.union(bank_list.select(roles, "bank_id")).distinct()
    return counts.join(checked_broadcast(published), ["relationship", "key"], "left_anti")


def calendar_gaps_of(calendar_days: DataFrame) -> DataFrame:
    """Days of the whole years spanned by the published date table that it lacks."""
    span = calendar_days.agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi")).where(
        F.col("lo").isNotNull()
    )
    days = span.select(
        F.explode(
            F.sequence(
                F.make_date((F.col("lo") / 10000).cast("int"), F.lit(1), F.lit(1)),
                F.make_date((F.col("hi") / 10000).cast("int"), F.lit(12), F.lit(31)),
            )
        ).alias("missing_date")
    )
    have = checked_broadcast(calendar_days.select("date_id").distinct())
    return days.withColumn("date_id", date_to_id(F.col("missing_date"))).join(
        have, "date_id", "left_anti"
    ).select("missing_date")


def domain_violations_of(export: DataFrame, value_domains: DataFrame) -> DataFrame:
    """Raw values outside the documented allowed sets, compared exactly; NULLs are not reported."""
    counts = (
        _as_strings(export, [*DOMAIN_COLUMNS, "Currency"])
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    allowed = checked_broadcast(
        value_domains.select("column_name", F.col("allowed_value").alias("value")).distinct()
    )
    documented = allowed.select("column_name").distinct()
    return counts.join(documented, "column_name", "left_semi").join(allowed, ["column_name", "value"], "left_anti")


def read_calendar_dimension_of(calendar_days: DataFrame) -> DataFrame:
    """The published date table as a typed date dimension, as delivered (gaps kept)."""
    head = F.substring(F.col("full_date"), 1, 10)
    parsed = F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
    return calendar_days.select(
        F.col("date_id").cast("int"),
        parsed.alias("full_date"),
        *[F.col(c).cast("int") for c in ("year", "quarter", "month")],
        F.col("month_name").cast("string"),
        F.col("day").cast("int"),
        F.col("day_name").cast("string"),
        F.col("is_weekend").cast("int"),
    )


def calendar_schema_violations(dim: DataFrame) -> DataFrame:
    """Rows of a typed date table whose date is unreadable or disagrees with its other columns."""
    d = F.col("full_date")
    consistent = (
        d.isNotNull()
        & (date_to_id(d) == F.col("date_id"))
        & (F.year(d) == F.col("year"))
        & (F.quarter(d) == F.col("quarter"))
        & (F.month(d) == F.col("month"))
        & (F.dayofmonth(d) == F.col("day"))
        & (F.date_format(d, "MMM") == F.col("month_name"))
        & (F.date_format(d, "EEE") == F.col("day_name"))
        & (F.dayofweek(d).isin(1, 7).cast("int") == F.col("is_weekend"))
    )
    return dim.where(~F.coalesce(consistent, F.lit(False)))


# ----------------------------------------------------------------- the gate

BLOCKING_CHECKS = ("duplicate_keys", "orphan_keys", "calendar_gaps", "domain_violations", "quarantine_rows")


def quality_findings(spark: SparkSession, folder: str, star: Star | None = None) -> dict[str, DataFrame]:
    """The findings of every check of the gate, by check name."""
    inputs = Inputs.load(spark, folder)
    star = star or load_star(spark, folder)
    calendar_days = read_table(spark, folder, "calendar_days")
    return {
        "duplicate_keys": duplicate_keys_of(inputs.export),
        "orphan_keys": orphan_keys_of(star.fact, calendar_days, inputs.bank_list),
        "calendar_gaps": calendar_gaps_of(calendar_days),
        "domain_violations": domain_violations_of(inputs.export, inputs.value_domains),
        "quarantine_rows": quarantine_rows_of(inputs),
    }


def summarize_findings(findings: dict[str, DataFrame]) -> DataFrame:
    """One line per check: number of findings, rows affected and whether it passed."""
    lines = []
    for name, df in findings.items():
        affected = F.sum("count") if "count" in df.columns else F.count(F.lit(1))
        lines.append(
            df.agg(F.count(F.lit(1)).alias("findings"), F.coalesce(affected, F.lit(0)).cast("bigint").alias("affected_rows"))
            .select(F.lit(name).alias("check_name"), "findings", "affected_rows", (F.col("findings") == 0).alias("passed"))
        )
    out = lines[0]
    for more in lines[1:]:
        out = out.unionByName(more)
    return out


def write_findings(findings: dict[str, DataFrame], folder: str) -> None:
    """Write each check's findings as its own Parquet table under ``folder``."""
    for name, df in findings.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, name))


def quality_gate(spark: SparkSession, folder: str, findings_folder: str | None = None) -> DataFrame:
    """Run the checks together, write the findings of each as a table, and sum them up."""
    findings_folder = findings_folder or run_folder(spark, "quality-findings")
    findings = quality_findings(spark, folder)
    write_findings(findings, findings_folder)
    return summarize_findings({name: spark.read.parquet(os.path.join(findings_folder, name)) for name in findings})


def assert_publishable(summary: DataFrame, blocking=BLOCKING_CHECKS) -> None:
    """Raise when a blocking check failed, so publishing stops."""
    failed = [r["check_name"] for r in summary.where(~F.col("passed")).select("check_name").collect()]
    failed = [c for c in failed if c in blocking]
    if failed:
        raise RuntimeError(f"quality checks failed: {', '.join(sorted(failed))}")


# ------------------------------------------------------------ folder entry points


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profile_columns_of(read_table(spark, folder, "payment_export"))


def amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return amount_histogram_of(load_star(spark, folder).payments, bins=10)


def category_balance(spark: SparkSession, folder: str) -> DataFrame:
    return category_balance_of(load_star(spark, folder).payments)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrival_profile_of(read_table(spark, folder, "payment_export"))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_keys_of(read_table(spark, folder, "payment_export"))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_keys_of(
        load_star(spark, folder).fact,
        read_table(spark, folder, "calendar_days"),
        read_table(spark, folder, "bank_list"),
    )


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return calendar_gaps_of(read_table(spark, folder, "calendar_days"))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    return domain_violations_of(
        read_table(spark, folder, "payment_export"), read_table(spark, folder, "value_domains")
    )


def read_calendar_dimension(spark: SparkSession, folder: str, misfits_folder: str | None = None) -> DataFrame:
    """The published calendar under its declared types; rows that contradict themselves are also written apart."""
    days = read_calendar_dimension_of(read_table(spark, folder, "calendar_days"))
    calendar_schema_violations(days).write.parquet(misfits_folder or run_folder(spark, "calendar-misfits"))
    return days
