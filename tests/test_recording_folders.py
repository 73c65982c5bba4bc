import os

import pytest

from gridwell.sources.recording_folders import read_recordings, scan_recordings

CATALOG = [("Accelerometer.csv", "study", "Accelerometer", ["x", "y", "z"], True),
           ("Linear Acceleration.csv", "study", "Linear Acceleration", ["x", "y", "z"], True),
           ("Proximity.csv", "study", "Proximity", ["Distance"], True),
           ("Light.csv", "study", "Light", ["Illuminance"], False),
           ("light_phone.csv", "course", "light", ["lux"], True)]
# Names that listings hide, take for patterns or encode; made up for the test.
NAMES = ["p01", "a b ", "50%", "%20", "a+b", "x=1", "_hidden", ".dot", "né–x", "[z]", "{q,r}", "q?", "#h", "a:b", "star*", "b\\s"]


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame(CATALOG, "source_file string, family string, sensor string, channels array<string>, loaded boolean")


def put(top, participant, folder, file, lines):
    path = os.path.join(top, participant, folder)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, file), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_every_line_of_oddly_named_folders_comes_back(spark, catalog, tmp_path):
    top = str(tmp_path)
    for i, name in enumerate(NAMES):
        put(top, name, f"Walking-{name}", "Linear Acceleration.csv", ['"Time","X"', f"{i}.1,0.1,,1e-300"])
    rows = read_recordings(spark, top, catalog).collect()
    assert sorted((r.participant, r.folder, r.sensor, r.time_s, tuple(r.vals)) for r in rows) == sorted(
        (n, f"Walking-{n}", "Linear Acceleration", float(f"{i}.1"), (0.1, None, 1e-300)) for i, n in enumerate(NAMES))


def test_fields_go_by_position_and_repeats_stay(spark, catalog, tmp_path):
    top = str(tmp_path)
    put(top, "p", "Sitting", "Accelerometer.csv", ["t,z,y,x", "1,2,3,4", "1,2,3,4", ",,,", "5,6", "7,8,9,10,11", "8,x,-0.0,1"])
    put(top, "p", "Sitting", "Proximity.csv", ["t,d", ",", "0.30000000000000004,5"])
    put(top, "p", "Sitting", "Light.csv", ["t,l", "1,2"])
    put(top, "p", "Sitting", "notes.csv", ["t,l", "1,2"])
    put(top, "p", "Empty", "Accelerometer.csv", ["t,x,y,z"])
    rows = read_recordings(spark, top, catalog).collect()
    key = lambda r: tuple((v is not None, v or 0) for v in r)
    assert sorted(((r.time_s, *r.vals) for r in rows if r.sensor == "Accelerometer"), key=key) == sorted(
        [(1, 2, 3, 4), (1, 2, 3, 4), (None,) * 4, (5, 6, None, None), (7, 8, 9, 10), (8, None, -0.0, 1)], key=key)
    assert sorted(((r.time_s, *r.vals) for r in rows if r.sensor == "Proximity"), key=key) == [
        (None, None), (0.30000000000000004, 5)]
    assert len(rows) == 8


def test_inventory_names_what_is_missing(spark, catalog, tmp_path):
    top = str(tmp_path)
    put(top, "p", "Stairs-up-2", "Accelerometer.csv", ["t,x,y,z"])
    put(top, "p", "Stairs-up-2", "Light.csv", ["t,l"])
    (row,) = scan_recordings(spark, top, catalog).collect()
    assert row.asDict() == {"participant": "p", "folder": "Stairs-up-2", "activity": "Stairs", "files": 2, "bytes": 12,
                            "sensors": ["Accelerometer"], "missing_sensors": ["Linear Acceleration", "Proximity"]}


def test_study_without_recordings_is_empty(spark, catalog, tmp_path):
    assert read_recordings(spark, str(tmp_path), catalog).count() == 0
    assert scan_recordings(spark, str(tmp_path), catalog).count() == 0
