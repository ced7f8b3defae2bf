"""Declared schemas of every input.  Inputs are always read under these, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 20 export columns, in export order, followed by the two load columns.
EXPORT_COLUMNS = [
    "TransactionID",
    "TransactionDate",
    "Amount",
    "BankNameSent",
    "BankNameReceived",
    "RemainingBalance",
    "City",
    "Gender",
    "TransactionType",
    "Status",
    "TransactionTime",
    "DeviceType",
    "PaymentMethod",
    "MerchantName",
    "Purpose",
    "CustomerAge",
    "PaymentMode",
    "Currency",
    "CustomerAccountNumber",
    "MerchantAccountNumber",
]

_EXPORT_TYPES = {
    "Amount": DoubleType(),
    "RemainingBalance": DoubleType(),
    "CustomerAge": IntegerType(),
    "CustomerAccountNumber": LongType(),
    "MerchantAccountNumber": LongType(),
}

EXPORT_SCHEMA = StructType(
    [StructField(c, _EXPORT_TYPES.get(c, StringType()), True) for c in EXPORT_COLUMNS]
    + [
        StructField("ExportFile", StringType(), True),
        StructField("ExportedAt", TimestampType(), True),
    ]
)

# Workbook rows as typed by the workbook reader (dates already parsed).
WORKBOOK_ROW_SCHEMA = StructType(
    [
        StructField("source_path", StringType(), False),
        StructField("row_number", IntegerType(), False),
    ]
    + [
        StructField(
            c,
            DateType() if c == "TransactionDate" else _EXPORT_TYPES.get(c, StringType()),
            True,
        )
        for c in EXPORT_COLUMNS
    ]
)

WORKBOOK_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), False),
    ]
)

BANK_LIST_SCHEMA = StructType(
    [StructField("bank_id", IntegerType(), False), StructField("bank_name", StringType(), False)]
)

CALENDAR_DAYS_SCHEMA = StructType(
    [
        StructField("date_id", IntegerType(), False),
        StructField("full_date", StringType(), False),
        StructField("year", IntegerType(), False),
        StructField("quarter", IntegerType(), False),
        StructField("month", IntegerType(), False),
        StructField("month_name", StringType(), False),
        StructField("day", IntegerType(), False),
        StructField("day_name", StringType(), False),
        StructField("is_weekend", IntegerType(), False),
    ]
)

VALUE_DOMAINS_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("allowed_value", StringType(), False),
    ]
)

EXPORT_LINES_SCHEMA = "line_id bigint, source_file string, line string"

CUSTOMER_SEGMENTS_SCHEMA = "CustomerAccountNumber bigint, Segment string, ValidFrom date"

FACT_SCHEMA_DDL = (
    "transaction_id string, date_id int, txn_time string, amount decimal(18,2), "
    "remaining_balance decimal(18,2), sent_bank_id int, received_bank_id int, city string, "
    "gender string, transaction_type string, status string, device_type string, "
    "payment_method string, merchant_name string, purpose string, customer_age int, "
    "payment_mode string, currency string, customer_account_number bigint, "
    "merchant_account_number bigint, amount_exceeds_balance int"
)

FACT_COLUMNS = [f.split()[0] for f in FACT_SCHEMA_DDL.split(", ")]

DIM_DATE_COLUMNS = [
    "date_id",
    "full_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "day",
    "day_name",
    "is_weekend",
]
