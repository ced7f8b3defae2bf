"""Incremental loading and streaming end where a full build does, whatever the batching."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from golden import CORE, export_row, golden_export_rows, write_delivery
from paystar import jobs
from paystar.plans.incremental import BatchStore
from paystar.plans.publish import append_period, publish_star
from paystar.plans.star import build_bank_dimension, build_calendar, build_fact, quarantine_rows
from paystar.sources.schemas import EXPORT_SCHEMA
from paystar.sources.tables import Inputs
from paystar.streaming.ingest import file_stream, run_feed, stream_all_sources

APPEND_COLUMNS = [
    "transaction_id", "date_id", "amount", "remaining_balance", "sent_bank_id", "received_bank_id",
    "status", "purpose", "currency", "amount_exceeds_balance",
]


@pytest.fixture(scope="module")
def delivery(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def golden(spark, tmp_path):
    return write_delivery(spark, str(tmp_path / "delivery"), golden_export_rows())


def new_store(spark, folder, root):
    inputs = Inputs.load(spark, folder)
    return BatchStore(spark, str(root), inputs.bank_list, inputs.value_domains), inputs.export


def day(i):
    return dt.datetime(2024, 5, 1 + i)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_files_loaded_in_two_runs_equal_a_full_build(spark, delivery, tmp_path):
    store, export = new_store(spark, delivery, tmp_path)
    assert store.load_files(export.where(F.hash("ExportFile") % 2 == 0))
    assert store.load_files(export)
    assert not store.load_files(export)
    assert store.batches().count() == export.select("ExportFile").distinct().count()
    star = store.star()
    assert same_rows(star.fact, build_fact(spark, delivery))
    assert same_rows(star.dim_date, build_calendar(spark, delivery))
    assert same_rows(star.dim_bank, build_bank_dimension(spark, delivery))
    assert same_rows(store.quarantined(), quarantine_rows(spark, delivery))


def test_rows_without_a_file_name_are_kept(spark, tmp_path):
    rows = [export_row(spec, day(i), name) for i, (spec, name) in enumerate(zip(CORE, [None, "", *"fffffff"]))]
    folder = write_delivery(spark, str(tmp_path / "delivery"), rows)
    assert append_period(spark, folder).count() == 9


def test_a_later_delivery_without_file_names_is_kept(spark, tmp_path):
    first, second = ([export_row((i, *CORE[0][1:]), day(n), None) for i in ids] for n, ids in enumerate([["N1"], ["N2", "N1", "N3"]]))
    store, export = new_store(spark, write_delivery(spark, str(tmp_path / "one"), first), tmp_path / "store")
    assert store.load_files(export)
    later = new_store(spark, write_delivery(spark, str(tmp_path / "two"), first + second), tmp_path / "store")[1]
    assert store.load_files(later) and not store.load_files(later)
    assert sorted(r.transaction_id for r in store.fact().collect()) == ["N1", "N2", "N3"]
    assert store.rows().count() == 4


def test_new_banks_are_numbered_as_they_arrive(spark, tmp_path):
    # Made-up banks: Zeta comes in the first file, Alpha in the second, and Gone is corrected within the first.
    specs = [("T1", "Zeta", 1, "a"), ("T2", "Gone", 1, "a"), ("T2", "Zeta", 2, "a"), ("T3", "Alpha", 3, "b")]
    rows = [export_row((t, *CORE[0][1:4], bank, *CORE[0][5:]), day(i), name) for t, bank, i, name in specs]
    folder = write_delivery(spark, str(tmp_path / "delivery"), rows)
    store, export = new_store(spark, folder, tmp_path / "store")
    store.load_files(export)
    top = Inputs.load(spark, folder).bank_list.agg(F.max("bank_id")).first()[0]
    new = {r.bank_name: r.bank_id for r in store.banks().where(F.col("bank_id") > top).collect()}
    assert new == {"Zeta": top + 1, "Alpha": top + 2}


def test_a_stopped_load_is_replaced(spark, golden, tmp_path, monkeypatch):
    store, export = new_store(spark, golden, tmp_path / "store")
    first = export.agg(F.min("ExportFile")).first()[0]
    store.load_files(export.where(F.col("ExportFile") == first))
    before = store.fact().collect()
    with monkeypatch.context() as stopped:
        stopped.setattr(BatchStore, "_number_banks", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load_files(export)
    assert store.fact().collect() == before
    assert store.load_files(export) and not store.load_files(export)
    assert same_rows(store.fact().select(*APPEND_COLUMNS), build_fact(spark, golden).select(*APPEND_COLUMNS))


def test_publish_round_trip_is_lossless(spark, delivery, tmp_path):
    stored = publish_star(spark, delivery, str(tmp_path / "star"))
    assert same_rows(stored.drop("year_month"), build_fact(spark, delivery))
    n = stored.count()
    again = publish_star(spark, delivery, str(tmp_path / "star"))
    assert again.count() == n
    assert spark.sql("SELECT count(*) AS n FROM fact").first()["n"] == n


def test_stream_stops_restarts_and_takes_a_second_stream(spark, delivery, tmp_path):
    store, export = new_store(spark, delivery, tmp_path / "store")
    parts = export.withColumn("_part", F.pmod(F.hash("TransactionID", "ExportFile"), F.lit(3)))
    for part, checkpoint in [(0, "one"), (1, "one"), (2, "two")]:
        source = str(tmp_path / f"from-{checkpoint}")
        parts.where(F.col("_part") == part).drop("_part").repartition(2).write.mode("append").parquet(source)
        run_feed(file_stream(spark, source, EXPORT_SCHEMA, 1), store, str(tmp_path / checkpoint))
    assert same_rows(store.fact(), build_fact(spark, delivery))
    # an epoch that Spark runs again is not stored twice
    assert not store.load_epoch(export, str(tmp_path / "two"), 0)


def test_two_feeds_equal_one_build(spark, delivery, tmp_path):
    both = stream_all_sources(spark, delivery, str(tmp_path))
    assert same_rows(both, jobs.build_fact_all_sources(spark, delivery))
