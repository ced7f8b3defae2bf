"""How stored tables are laid out: what a look-up can skip, and reports of every member beside each other."""

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from golden import golden_export_rows, write_delivery
from paystar.plans import publish
from paystar.plans.reports import REPORTS, report
from paystar.plans.star import Star, StoredStar, load_star
from paystar.sources.tables import Inputs


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    return load_star(spark, write_delivery(spark, str(tmp_path_factory.mktemp("delivery")), golden_export_rows()))


def test_interleaved_order(spark):
    rows = spark.createDataFrame([(a, b) for a in range(4) for b in range(4)] + [(None, 1)], "a int, b int")
    found = {(r.a, r.b): r.key for r in rows.withColumn("key", publish.interleaved("a", "b")).collect()}
    assert (found[0, 1], found[1, 0], found[3, 3], found[2, 1], found[None, 1]) == (1, 2, 15, 9, 1)


def test_row_groups_are_skipped_for_either_bank(spark, star, tmp_path):
    """One month of payments between 16 banks: a bank's rows lie in a part of the row groups, in either role."""
    rows = star.fact.limit(1).crossJoin(spark.range(64_000)).withColumns(
        {
            "transaction_id": F.format_string("T%07d", "id"),
            "purpose": F.lit("Food"),
            "sent_bank_id": (F.pmod(F.xxhash64("id"), F.lit(16)) + 1).cast("int"),
            "received_bank_id": (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(16)) + 1).cast("int"),
        }
    )
    fact = rows.drop("id")
    publish.write_star(Star(fact, star.dim_bank, star.dim_date), str(tmp_path), max_records_per_file=1_000)
    groups = []
    for path in (tmp_path / "fact").rglob("*.parquet"):
        meta = parquet.ParquetFile(path).metadata
        place = {meta.schema.column(i).name: i for i in range(meta.num_columns)}
        for i in range(meta.num_row_groups):
            stats = [meta.row_group(i).column(place[c]).statistics for c in ("sent_bank_id", "received_bank_id")]
            groups.append([(s.min, s.max) for s in stats])
    assert len(groups) >= 64
    for role in (0, 1):
        read = [sum(g[role][0] <= bank <= g[role][1] for g in groups) / len(groups) for bank in range(1, 17)]
        assert sum(read) / len(read) < 0.3


def test_reports_of_every_city_equal_those_sliced_to_it(star):
    marked = Star(star.fact.withColumn("for_city", F.col("city")).cache(), star.dim_bank, star.dim_date)
    cities = [r.city for r in marked.fact.select("city").distinct().collect()]
    assert len(cities) > 1
    for name in REPORTS:
        together = report(marked, name, within=["for_city"]).collect()
        for city in cities:
            alone = report(marked, name, {"city": [city]}).collect()
            assert sorted(str(tuple(r)[1:]) for r in together if r.for_city == city) == sorted(str(tuple(r)) for r in alone), name


def test_each_city_has_its_own_report_files(spark, star, tmp_path):
    publish.write_reports_by(star, "city", str(tmp_path))
    assert {p.name for p in tmp_path.iterdir()} == set(REPORTS)
    north = spark.read.parquet(str(tmp_path / "overview_by_city" / "for_city=North")).collect()
    assert [r.city for r in north] == ["North"]


def test_all_parts_of_a_stored_star_come_from_one_read_of_the_export(spark, tmp_path):
    folder = write_delivery(spark, str(tmp_path / "in"), golden_export_rows())
    stored, plain = StoredStar(Inputs.load(spark, folder)), load_star(spark, folder)
    for part in ("fact", "dim_bank", "dim_date"):
        assert sorted(map(str, getattr(stored, part).collect())) == sorted(map(str, getattr(plain, part).collect()))
    assert stored.quarantine.count() == 5
    for part in (stored.fact, stored.dim_date, stored.quarantine):
        assert part.inputFiles() and not any("payment_export" in file for file in part.inputFiles())
