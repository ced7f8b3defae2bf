"""From the raw export to the star: versioning, validation, bank keys and the calendar.

The export is dirty by design: exact copies (a file sent twice), corrections that
arrive in a later file with a later ``ExportedAt``, and rows that cannot become a
transaction.  The rules, in order:

1. Every text column is trimmed, inner white-space runs collapse to one space and
   blanks become NULL (:func:`paystar.functions.text.clean_text`).
2. Per cleaned ``TransactionID`` the version with the latest ``ExportedAt`` wins.
   Exact copies count once.  Of differing rows that tie one wins; whether it is valid
   is the same in every run.
3. The winning version becomes a fact row when it is valid: a real date, a
   non-negative amount and a status.  Everything else is quarantined with the
   first reason that applies.

Scale notes.  Rows are cleaned and typed first, once.  Versions are numbered per id over a few ordering columns, so Spark
reads and shuffles only the columns that a query uses, and drops all but the newest version of an id in
each task before the shuffle, however many copies a hot id has.  Bank ids are attached only
when they are asked for.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.dates import (
    date_to_id,
    day_name,
    id_to_date,
    is_weekend,
    month_name,
    parse_export_date,
)
from paystar.functions.money import to_money
from paystar.functions.text import clean_text, identity_key
from paystar.operators.joins import checked_broadcast, rows_with_ids
from paystar.session import ensure_checkpoint_dir, run_folder
from paystar.sources.schemas import EXPORT_COLUMNS, FACT_COLUMNS
from paystar.sources.tables import Inputs

RAW_COLUMNS = EXPORT_COLUMNS + ["ExportFile", "ExportedAt"]

# Export columns whose values take the documented spelling from value_domains
# when they match it ignoring case.
DOMAIN_COLUMNS = {
    "TransactionType": "transaction_type",
    "Status": "status",
    "DeviceType": "device_type",
    "PaymentMethod": "payment_method",
    "Purpose": "purpose",
    "PaymentMode": "payment_mode",
    "Gender": "gender",
}

# The newest version comes first.  After the export time only columns that decide whether a
# version is valid break ties; which of several otherwise tied versions wins is left open.
NEWEST_FIRST = ("ExportedAt", "TransactionID", "TransactionDate", "Amount", "Status")

# Quarantine reasons, in the order they are tested.
REASONS = ("missing_id", "superseded", "bad_date", "bad_amount", "missing_status")


class Star:
    """The star schema: the transaction fact and its two dimensions.

    ``payments`` are the fact's rows for uses that need no bank ids.
    """

    def __init__(self, fact: DataFrame, dim_bank: DataFrame, dim_date: DataFrame):
        self.fact, self.dim_bank, self.dim_date = fact, dim_bank, dim_date

    @property
    def payments(self) -> DataFrame:
        return self.fact


class RawStar(Star):
    """A star over the raw export whose parts are planned when they are first used."""

    def __init__(self, inputs: Inputs):
        self.inputs = inputs

    @cached_property
    def payments(self) -> DataFrame:
        return valid_versions(self.inputs)

    @cached_property
    def _banks(self) -> DataFrame:
        """Few rows that several joins read, so they are computed once and stored."""
        ensure_checkpoint_dir(self.inputs.export.sparkSession)
        return build_bank_dimension_from(self._naming_new_banks, self.inputs.bank_list).checkpoint()

    @property
    def _naming_new_banks(self) -> DataFrame:
        """Payments among which are all that name an unpublished bank."""
        return valid_versions(naming_new_banks(self.inputs))

    @cached_property
    def fact(self) -> DataFrame:
        return attach_bank_ids(self.payments, self._banks).select(*FACT_COLUMNS)

    @cached_property
    def dim_bank(self) -> DataFrame:
        return self._banks.select("bank_id", "bank_name")

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_calendar_for(self.payments)


class StoredStar(RawStar):
    """A star to be written out: the export is read once, and all parts come from its stored, judged versions."""

    @cached_property
    def versions(self) -> DataFrame:
        spark = self.inputs.export.sparkSession
        path = run_folder(spark, "versions")
        judged_versions(self.inputs).write.parquet(path)
        return spark.read.parquet(path)

    @cached_property
    def payments(self) -> DataFrame:
        return spelled(self.versions.where(F.col("reason").isNull()), domain_spellings(self.inputs.value_domains))

    @property
    def _naming_new_banks(self) -> DataFrame:
        return self.payments

    @cached_property
    def quarantine(self) -> DataFrame:
        return quarantined(self.versions)


def version_order() -> Column:
    """Total order of versions, the newest last: as :data:`NEWEST_FIRST` says, then by all other columns."""
    return F.struct(*NEWEST_FIRST, *[c for c in RAW_COLUMNS if c not in NEWEST_FIRST])


def by_id(column: str) -> list[Column]:
    """Keys that group rows by id.  Ids begin alike, so a hash comes first: sorting then rarely compares whole ids."""
    return [F.xxhash64(column), F.col(column)]


def domain_spellings(value_domains: DataFrame) -> Column:
    """For each domain column a map from lower-case value to the documented spelling, looked up inside Spark."""
    listed = value_domains.where("column_name is not null and allowed_value is not null")
    values = listed.groupBy("column_name", F.lower("allowed_value").alias("key")).agg(F.min("allowed_value").alias("value"))
    maps = [
        F.map_from_entries(F.collect_list(F.when(F.col("column_name") == c, F.struct("key", "value")))).alias(c) for c in DOMAIN_COLUMNS
    ]
    return values.agg(F.struct(*maps)).scalar()


def spelled(rows: DataFrame, spellings: Column) -> DataFrame:
    """Conformed rows whose domain columns take the documented spelling where they match it ignoring case.

    A step of its own after rows were shuffled or stored: together with :func:`conform` it would make one generated
    method that is too long for the JVM to compile.
    """
    documented = {
        name: F.coalesce(F.try_element_at(F.col("_spellings")[raw_name], F.lower(name)), F.col(name))
        for raw_name, name in DOMAIN_COLUMNS.items()
    }
    return rows.withColumn("_spellings", spellings).withColumns(documented).drop("_spellings")


def _reason(txn_date: Column, amount: Column, status: Column) -> Column:
    """First reason a newest version cannot become a fact row; NULL when valid."""
    return (
        F.when(txn_date.isNull(), F.lit("bad_date"))
        .when(amount.isNull() | (F.col("Amount") < 0), F.lit("bad_amount"))
        .when(status.isNull(), F.lit("missing_status"))
    )


_TEXT_COLUMNS = [c for c in EXPORT_COLUMNS if c not in (
    "Amount", "RemainingBalance", "CustomerAge", "CustomerAccountNumber", "MerchantAccountNumber"
)]


def conform(versions: DataFrame) -> DataFrame:
    """Clean and type the raw columns of each version and work out its validity.

    Returns the fact columns (bank names still as text in ``_sent_name`` and
    ``_received_name``), ``_date`` and ``_reason`` (NULL when valid).  Each text
    column is cleaned once in its own projection, and the rules read the cleaned
    values, so no regular expression runs twice on a value.  Columns that are not
    the export's own pass through.  :func:`spelled` then gives domain columns their documented spelling.
    """
    others = [c for c in versions.columns if c not in RAW_COLUMNS]
    cleaned = versions.select(
        *[clean_text(c).alias(f"_c_{c}") for c in _TEXT_COLUMNS],
        *[F.col(c) for c in ("Amount", "RemainingBalance", "CustomerAge", "CustomerAccountNumber",
                               "MerchantAccountNumber", "ExportFile", "ExportedAt", *others)],
    )
    typed = cleaned.select(
        "*",
        parse_export_date(F.col("_c_TransactionDate")).alias("_date"),
        to_money("Amount").alias("_amount"),
        to_money("RemainingBalance").alias("_balance"),
    )
    amount = F.col("_amount")
    balance = F.col("_balance")
    cols = {
        "transaction_id": F.col("_c_TransactionID"),
        "_date": F.col("_date"),
        "txn_time": F.col("_c_TransactionTime"),
        "amount": amount,
        "remaining_balance": balance,
        "_sent_name": F.col("_c_BankNameSent"),
        "_received_name": F.col("_c_BankNameReceived"),
        "city": F.col("_c_City"),
        "merchant_name": F.col("_c_MerchantName"),
        "customer_age": F.col("CustomerAge"),
        "currency": F.upper(F.col("_c_Currency")),
        "customer_account_number": F.col("CustomerAccountNumber"),
        "merchant_account_number": F.col("MerchantAccountNumber"),
        "amount_exceeds_balance": F.when(balance.isNotNull() & (amount > balance), 1)
        .otherwise(0)
        .cast("int"),
    }
    for raw_name, fact_name in DOMAIN_COLUMNS.items():
        cols[fact_name] = F.col(f"_c_{raw_name}")
    reason = _reason(F.col("_date"), amount, F.col("_c_Status"))
    return typed.select(
        *[c.alias(n) for n, c in cols.items()],
        reason.alias("_reason"),
        F.col("ExportFile").alias("_export_file"),
        F.col("ExportedAt").alias("_exported_at"),
        *others,
    ).withColumn("date_id", date_to_id(F.col("_date")))


def valid_versions(inputs: Inputs) -> DataFrame:
    """Conformed newest versions that pass validation (bank names still as text).

    Rows are conformed before their versions are compared.  So each value is cleaned and parsed once, and the columns and
    filters of later steps read the result instead of repeating the rules.
    """
    raw = inputs.export.withColumns({f"_by_{c}": F.col(c) for c in NEWEST_FIRST})
    rows = conform(raw).where(F.col("transaction_id").isNotNull())
    newest = Window.partitionBy(*by_id("transaction_id")).orderBy(*[F.col(f"_by_{c}").desc_nulls_last() for c in NEWEST_FIRST])
    valid = (
        rows.withColumn("_place", F.row_number().over(newest))
        .where((F.col("_place") == 1) & F.col("_reason").isNull())
        .drop("_place", *[f"_by_{c}" for c in NEWEST_FIRST])
    )
    return spelled(valid, domain_spellings(inputs.value_domains))


def build_bank_dimension_from(valid: DataFrame, bank_list: DataFrame) -> DataFrame:
    """Bank dimension for the given valid versions.

    Published banks keep their ids and names.  Other identities (name cleaned and
    compared ignoring case) seen in either role get ids after the largest
    published id, in order of the identity; their name is the most frequent
    cleaned spelling, ties to the smallest by code point.
    """
    published = bank_list.select(
        F.col("bank_id").cast("int").alias("bank_id"),
        F.col("bank_name"),
        identity_key("bank_name").alias("_key"),
    )
    seen = (
        valid.select(F.explode(F.array("_sent_name", "_received_name")).alias("spelling"))
        .where(F.col("spelling").isNotNull())
        .groupBy("spelling")
        .count()
        .withColumn("_key", F.lower("spelling"))
    )
    new = (
        seen.join(published.select("_key"), "_key", "left_anti")
        .groupBy("_key")
        .agg(F.min(F.struct((-F.col("count")).alias("n"), F.col("spelling"))).alias("best"))
        .select("_key", F.col("best.spelling").alias("bank_name"))
    )
    everyone = published.withColumn("_new", F.lit(0)).unionByName(
        new.withColumn("bank_id", F.lit(None).cast("int")).withColumn("_new", F.lit(1))
    )
    # Both windows run over the handful of bank identities, never over the fact.
    top = F.coalesce(F.max("bank_id").over(Window.partitionBy()), F.lit(0))
    rank_new = F.row_number().over(Window.partitionBy("_new").orderBy("_key"))
    return everyone.select(
        F.coalesce(F.col("bank_id"), (top + rank_new).cast("int")).alias("bank_id"),
        "bank_name",
        "_key",
    )


def attach_bank_ids(valid: DataFrame, dim_bank: DataFrame) -> DataFrame:
    """Replace both bank names by their ids (a NULL name gives a NULL id)."""
    lookup = checked_broadcast(dim_bank.select("_key", "bank_id"))
    sent = lookup.select(F.col("_key").alias("_sk"), F.col("bank_id").alias("sent_bank_id"))
    received = lookup.select(
        F.col("_key").alias("_rk"), F.col("bank_id").alias("received_bank_id")
    )
    return (
        valid.withColumn("_sk", F.lower("_sent_name"))
        .withColumn("_rk", F.lower("_received_name"))
        .join(sent, "_sk", "left")
        .join(received, "_rk", "left")
    )


def naming_new_banks(inputs: Inputs) -> Inputs:
    """The inputs with all versions of those transactions of which a version names an unpublished bank.

    Only these can add to the bank dimension, so the versions of all others need not be compared for it.
    """
    published = inputs.bank_list.select("bank_id", identity_key("bank_name").alias("_key"))
    named = inputs.export.select(
        clean_text("TransactionID").alias("_id"),
        clean_text("BankNameSent").alias("_sent_name"),
        clean_text("BankNameReceived").alias("_received_name"),
    )
    new = "(_sent_name is not null and sent_bank_id is null) or (_received_name is not null and received_bank_id is null)"
    ids = attach_bank_ids(named, published).where(new).select("_id")
    return replace(inputs, export=rows_with_ids(inputs.export, clean_text("TransactionID"), ids))


def build_calendar_for(fact: DataFrame) -> DataFrame:
    """Gap-free calendar of whole years covering every ``date_id`` of the fact."""
    span = fact.agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi")).where(
        F.col("lo").isNotNull()
    )
    days = span.select(
        F.explode(
            F.sequence(
                F.make_date((F.col("lo") / 10000).cast("int"), F.lit(1), F.lit(1)),
                F.make_date((F.col("hi") / 10000).cast("int"), F.lit(12), F.lit(31)),
            )
        ).alias("full_date")
    )
    return calendar_columns(days)


def calendar_columns(days: DataFrame, *others: str) -> DataFrame:
    """The nine date-dimension columns for a column ``full_date`` of dates, after the ``others``."""
    d = F.col("full_date")
    return days.select(
        *others,
        date_to_id(d).alias("date_id"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    )


def build_star(inputs: Inputs) -> Star:
    """The star of one export; nothing runs before a result is asked for."""
    return RawStar(inputs)


def load_star(spark: SparkSession, folder: str) -> Star:
    """Build the star from the tables of a delivery folder."""
    return build_star(Inputs.load(spark, folder))


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, deduplicated transaction fact of a delivery folder."""
    return load_star(spark, folder).fact


def build_bank_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The bank dimension shared by the sender and receiver roles."""
    return load_star(spark, folder).dim_bank


def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free whole-year calendar covering the fact's dates."""
    return load_star(spark, folder).dim_date


def judged_versions(inputs: Inputs) -> DataFrame:
    """Every distinct raw row, conformed but not yet :func:`spelled`, with the first ``reason`` that keeps it out of the fact (NULL for fact rows).

    Reasons: ``missing_id``, ``superseded`` (a newer version, or a tied one that
    sorts higher, exists), ``bad_date``, ``bad_amount``, ``missing_status``.
    """
    # judged before the shuffle, so that no filter on the reason parses a date again
    flaw = _reason(parse_export_date(clean_text("TransactionDate")), to_money("Amount"), clean_text("Status"))
    rows = inputs.export.select(version_order().alias("_version"), clean_text("TransactionID").alias("_id"), flaw.alias("_flaw"))
    # Copies of a row lie next to each other in the order of an id's versions; rows without an id are spread by content.
    # The hash is a column, so both window functions share one shuffle.
    spread = F.when(F.col("_id").isNull(), F.xxhash64("_version")).otherwise(F.xxhash64("_id"))
    newest = Window.partitionBy("_spread", "_id").orderBy(F.col("_version").desc())
    versions = (
        rows.withColumn("_spread", spread)
        .withColumn("_place", F.row_number().over(newest))
        .withColumn("_before", F.lag("_version").over(newest))
        .where((F.col("_place") == 1) | (F.col("_version") != F.col("_before")))
        .select(*[F.col("_version")[c].alias(c) for c in RAW_COLUMNS], "_id", "_place", "_flaw")
    )
    reason = (
        F.when(F.col("_id").isNull(), "missing_id")
        .when(F.col("_place") > 1, "superseded")
        .otherwise(F.col("_flaw"))
    )
    return conform(versions).withColumn("reason", reason).drop("_id", "_place", "_flaw", "_reason")


def quarantined(judged: DataFrame) -> DataFrame:
    """The rows of :func:`judged_versions` that are no fact rows, with where they came from and why."""
    return judged.where(F.col("reason").isNotNull()).select(
        "transaction_id", F.col("_export_file").alias("export_file"), F.col("_exported_at").alias("exported_at"), "reason"
    )


def quarantine_rows_of(inputs: Inputs) -> DataFrame:
    """Every distinct raw row that does not become a fact row, with the first reason."""
    return quarantined(judged_versions(inputs))


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined raw rows of a delivery folder."""
    return quarantine_rows_of(Inputs.load(spark, folder))


def fact_dates(fact: DataFrame) -> DataFrame:
    """The fact with its transaction date as a ``date`` column ``txn_date``."""
    return fact.withColumn("txn_date", id_to_date(F.col("date_id")))
