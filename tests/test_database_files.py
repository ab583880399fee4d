"""Database files read back field by field. All rows are made up for the tests."""

import re
from datetime import date

from aerocase.plans import database_files
from aerocase.sources.schemas import CASE_RECORD_SCHEMA, DECLARED_COLUMNS, DIMENSION_SCHEMAS, FLIGHT_SCHEMA, LOAD_BATCH
from aerocase.sources.versions import Change, Tables

FIELD = re.compile(r'(?:"((?:[^"]|"")*)"|([^",\n]*))(,|\n)')
ODD = ['Sample "Jet", Lines', "back\\slash", "line\nbreak\r\n", "", "NULL", "é" * 254 + "ab", "x" * 256, " spaces "]


def records(path):
    """Rows of all files of a folder, their headers checked; quoted text as ("text", value)."""
    found, names = [], set()
    files = [f for f in path.iterdir() if f.name.startswith("part-")]
    for file in files:
        rows, row = [], []
        for text, bare, end in FIELD.findall(file.read_bytes().decode()):
            row.append(bare if bare else ("text", text.replace('""', '"')))
            if end == "\n":
                rows.append(tuple(row))
                row = []
        names.add(rows[0])
        found += rows[1:]
    assert files and len(names) == 1
    return names.pop(), found


def test_files_hold_every_row(spark, tmp_path):
    wh, out = str(tmp_path / "wh"), tmp_path / "out"
    change = Change(spark, wh)
    for table in ("airline", "airport", "state"):
        change.replace(table, spark.createDataFrame([(i, f"C{i}", name) for i, name in enumerate(ODD, 1)], DIMENSION_SCHEMAS[table]))
    change.replace("county", spark.createDataFrame([], DIMENSION_SCHEMAS["county"]))
    day = date(2020, 2, 29)
    flights = [(100 * i, day, 2, i, tail, c, True, None, 5, 1, 2, 3, 4, 5) for i, (tail, c) in enumerate([("", True), ("NULL", None), ("N" * 11, False)] * 20)]
    for batch in ("a", "b"):
        rows = spark.createDataFrame(flights, FLIGHT_SCHEMA).selectExpr("*", f"'{batch}' AS {LOAD_BATCH}").repartition(3)
        change.add("flight", rows, [LOAD_BATCH, "month"])
    change.add("flight", rows.selectExpr(f"* EXCEPT ({LOAD_BATCH})", f"'gone' AS {LOAD_BATCH}"), [LOAD_BATCH, "month"])
    change.drop("flight", ["gone"])
    change.replace("case_record", spark.createDataFrame([(7, day, 2, -3, 0, 1, 1)], CASE_RECORD_SCHEMA))
    change.publish()

    for _ in range(2):
        told = {r.table_name: (r.rows, r.shortened) for r in database_files.export_database_files(spark, wh, str(out)).collect()}
    assert told == {"airline": (8, 2), "airport": (8, 2), "state": (8, 2), "county": (0, 0), "flight": (120, 40), "case_record": (1, 0)}
    exports = Tables(spark, str(out)).read(database_files.EXPORTS).collect()
    assert len(exports) == 6
    files = {r.table_name: records(out / r.path.split("/out/")[1]) for r in exports}
    assert {t: list(names) for t, (names, _) in files.items()} == DECLARED_COLUMNS
    want = [(str(i), ("text", f"C{i}"), ("text", name[:255])) for i, name in enumerate(ODD, 1)]
    assert all(sorted(files[t][1]) == want for t in ("airline", "airport", "state"))
    assert files["case_record"][1] == [("1", "2020-02-29", "-3", "0", "1", "1")] and files["county"][1] == []
    found = files["flight"][1]
    assert sorted(int(r[0]) for r in found) == list(range(1, 121))
    flag = {True: "1", False: "0", None: "NULL"}
    assert sorted(r[1:] for r in found) == sorted(("2020-02-29", str(n), ("text", tail[:10]), flag[c], "1", "NULL", *"512345") for _, _, _, n, tail, c, *_ in flights * 2)
