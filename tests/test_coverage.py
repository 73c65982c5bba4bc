import os

import duckdb
import pytest

from gridwell.operators.coverage import session_coverage
from gridwell.operators.sessions import numbered_stretches, session_spans
from gridwell.plans.wearable_sessions import WEARABLE_COVERAGE_SQL, wearable_coverage_report

S = 1_000_000_000


def test_silent_sensors_and_gaps_at_either_end(spark):
    rows = [("p", "watch", "hr", t * S, good) for t, good in
            [(0, False), (10, True), (10, True), (15, False), (50, True), (70, True), (100, False), (500, True)]]
    rows += [("p", "phone", "light", 20 * S, True), ("q", "phone", "light", 5 * S, False)]
    samples = spark.createDataFrame(rows, "participant string, device string, sensor string, timestamps long, usable boolean")
    stretches = numbered_stretches(samples)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in session_coverage(samples, stretches, session_spans(stretches)).collect()}
    assert got == {
        ("p", 1, "watch", "hr"): (7, 3, 2, 2, 40.0),
        ("p", 1, "phone", "light"): (1, 1, 2, 1, 80.0),
        ("p", 2, "watch", "hr"): (1, 1, 1, 1, 0.0),
        ("p", 2, "phone", "light"): (0, 0, 1, 0, 0.0),
        ("q", 1, "phone", "light"): (1, 0, 1, 0, 0.0),
    }


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_matches_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    db = duckdb.connect()
    for name in ("wearable_motion", "wearable_readings", "wearable_followup"):
        file = os.path.join(path, f"{name}.parquet")
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file}{'/*' if os.path.isdir(file) else ''}'")
    got = sorted(map(tuple, wearable_coverage_report(spark, path).collect()))
    want = sorted(db.execute(WEARABLE_COVERAGE_SQL).fetchall())
    assert [r[:-1] for r in got] == [r[:-1] for r in want]
    assert [r[-1] for r in got] == pytest.approx([r[-1] for r in want])
