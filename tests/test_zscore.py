"""Z-scores use the population deviation and skip constant or single-row purposes."""

import datetime as dt

from golden import export_row, write_delivery
from paystar.plans.analyses import zscore_outliers
from paystar.plans.star import load_star


def test_zscore_outliers(spark, tmp_path):
    # Made-up amounts: one high and one low outlier among sixteen equal values.
    groups = {"Food": [10.0] * 16 + [180.0], "Travel": [180.0] * 16 + [10.0], "Shopping": [0.1] * 3, "Others": [50.0]}
    rows, n = [], 0
    for purpose, amounts in groups.items():
        for a in amounts:
            n += 1
            spec = (f"T{n}", "2024-01-01", a, 1000.0, "A", "B", "Success", "Payment", purpose, "Ash", "North", "INR", 30)
            rows.append(export_row(spec, dt.datetime(2024, 5, 1) + dt.timedelta(seconds=n)))
    folder = write_delivery(spark, str(tmp_path / "z"), rows)
    got = [(r["purpose"], r["z_score"]) for r in zscore_outliers(load_star(spark, folder)).collect()]
    assert got == [("Food", 4.0), ("Travel", -4.0)]
