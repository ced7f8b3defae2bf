"""Small hand-made deliveries for tests.

All rows here are made up for the tests: banks, merchants, cities, ids and
amounts are invented and chosen so that each expected value can be worked out
by hand.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from paystar.sources.schemas import (
    BANK_LIST_SCHEMA,
    CALENDAR_DAYS_SCHEMA,
    EXPORT_SCHEMA,
    VALUE_DOMAINS_SCHEMA,
)

BANKS = {"A": "Arka Bank", "B": "Bodhi Bank", "C": "Chandra Bank"}

# id, date, amount, balance, sent, received, status, type, purpose, merchant, city, currency, age
CORE = [
    ("T1", "2023-02-28", 100.0, 500.0, "A", "B", "Success", "Payment", "Food", "Ash", "North", "INR", 19),
    ("T2", "2023-12-31", 200.0, 200.0, "B", "A", "Success", "Transfer", "Travel", "Birch", "South", "INR", 29),
    ("T3", "2024-01-01", 10.0, 5.0, "A", "A", "Success", "Payment", "Food", "Ash", "North", "USD", 30),
    ("T4", "2024-01-02", 20.0, 100.0, "A", "C", "Success", "Transfer", "Shopping", "Cedar", "South", "INR", 39),
    ("T5", "2024-01-06", 400.0, 50.0, "B", "A", "Failed", "Payment", "Travel", "Birch", "North", "EUR", 40),
    ("T6", "2024-01-10", 90.0, 100.0, "B", "C", "Success", "Payment", "Food", "Ash", "North", "INR", 49),
    ("T7", "2024-02-29", 150.0, 100.0, "A", "B", "Success", "Transfer", "Shopping", "Cedar", "South", "GBP", 60),
    ("T8", "2024-03-15", 400.0, 900.0, "A", "B", "Failed", "Transfer", "Others", "Elm", "South", "INR", 50),
    ("T9", "2024-04-06", 30.0, 10.0, "B", "A", "Success", "Payment", "Others", "Elm", "North", None, None),
]

BASE_TIME = dt.datetime(2024, 5, 1, 2, 0, 0)


def export_row(spec, exported_at, export_file="payments_20240501.xlsx", **changes):
    tid, day, amount, balance, sent, received, status, ttype, purpose, merchant, city, currency, age = spec
    row = {
        "TransactionID": tid,
        "TransactionDate": day + " 00:00:00" if day and "-" in day else day,
        "Amount": amount,
        "BankNameSent": BANKS.get(sent, sent),
        "BankNameReceived": BANKS.get(received, received),
        "RemainingBalance": balance,
        "City": city,
        "Gender": "Female",
        "TransactionType": ttype,
        "Status": status,
        "TransactionTime": "10:00:00",
        "DeviceType": "Mobile",
        "PaymentMethod": "UPI ID",
        "MerchantName": merchant,
        "Purpose": purpose,
        "CustomerAge": age,
        "PaymentMode": "Instant",
        "Currency": currency,
        "CustomerAccountNumber": 300000000000 + int(tid[1:]) if tid and tid[1:].isdigit() else None,
        "MerchantAccountNumber": 500000000001,
        "ExportFile": export_file,
        "ExportedAt": exported_at,
    }
    row.update(changes)
    return row


def golden_export_rows() -> list[dict]:
    """The nine core transactions plus dirty rows around them."""
    rows = [export_row(spec, BASE_TIME + dt.timedelta(seconds=i)) for i, spec in enumerate(CORE)]
    # Exact copy of T1 (a file sent twice).
    rows.append(dict(rows[0]))
    # An older version of T4 in an earlier file, later corrected.
    rows.append(
        export_row(CORE[3], BASE_TIME - dt.timedelta(days=3), "payments_20240428.xlsx", Amount=25.0, Status="Failed")
    )
    # Raw spellings that clean to the core values.
    rows[5]["Status"] = "  success "
    rows[8]["BankNameSent"] = " bodhi   BANK"
    rows[6]["TransactionDate"] = "29/02/2024"
    # Rows that cannot become transactions.
    rows.append(export_row(("T0", "2024-01-03", 5.0, 5.0, "A", "B", "Success", "Payment", "Food", "Ash", "North", "INR", 30),
                           BASE_TIME, TransactionID="   "))
    rows.append(export_row(("T10", "31/02/2024", 5.0, 5.0, "A", "B", "Success", "Payment", "Food", "Ash", "North", "INR", 30), BASE_TIME))
    rows.append(export_row(("T11", "2024-01-03", -5.0, 5.0, "A", "B", "Success", "Payment", "Food", "Ash", "North", "INR", 30), BASE_TIME))
    rows.append(export_row(("T12", "2024-01-03", 5.0, 5.0, "A", "B", None, "Payment", "Food", "Ash", "North", "INR", 30), BASE_TIME))
    return rows


def calendar_rows(years=(2023, 2024), missing=(dt.date(2023, 7, 4),)):
    out = []
    for y in years:
        d = dt.date(y, 1, 1)
        while d.year == y:
            if d not in missing:
                out.append(
                    (
                        int(d.strftime("%Y%m%d")),
                        d.strftime("%Y-%m-%d 00:00:00"),
                        d.year,
                        (d.month - 1) // 3 + 1,
                        d.month,
                        d.strftime("%b"),
                        d.day,
                        d.strftime("%a"),
                        1 if d.weekday() >= 5 else 0,
                    )
                )
            d += dt.timedelta(days=1)
    return out


DOMAINS = [
    ("TransactionType", "Transfer"), ("TransactionType", "Payment"), ("Status", "Success"), ("Status", "Failed"),
    ("DeviceType", "Mobile"), ("DeviceType", "Tablet"), ("DeviceType", "Laptop"), ("PaymentMethod", "UPI ID"),
    ("PaymentMethod", "QR Code"), ("PaymentMethod", "Phone Number"), ("Purpose", "Food"), ("Purpose", "Travel"),
    ("Purpose", "Bill Payment"), ("Purpose", "Shopping"), ("Purpose", "Others"), ("PaymentMode", "Instant"),
    ("PaymentMode", "Scheduled"), ("Currency", "INR"), ("Gender", "Male"), ("Gender", "Female"), ("Gender", "Other"),
]


def write_delivery(spark: SparkSession, folder: str, export_rows: list[dict], bank_names=("Arka Bank", "Bodhi Bank")) -> str:
    """Write a delivery folder of Parquet tables for the given export rows."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(export_rows, EXPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "payment_export.parquet")
    )
    spark.createDataFrame([(i + 1, n) for i, n in enumerate(bank_names)], BANK_LIST_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).parquet(os.path.join(folder, "bank_list.parquet"))
    spark.createDataFrame(DOMAINS, VALUE_DOMAINS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "value_domains.parquet")
    )
    spark.createDataFrame(calendar_rows(), CALENDAR_DAYS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "calendar_days.parquet")
    )
    return folder
