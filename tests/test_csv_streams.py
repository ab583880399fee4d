"""CSV deliveries that stream into a warehouse, with every row accounted for. All rows are made up."""

from aerocase.plans import load, warehouse
from aerocase.sources.raw import read_csv_inputs
from aerocase.streaming import imports
from fixture_data import FLIGHT_HEADER, write_fixture

ODD = '''2020-04-01,X1,1," N
1 ",AAA,"Alpha ""A"",
WA",WA,BBB,"Beta, NY",NY,0.00,N,300.00,2400.00,
2020-04-31,X1,1,N1,AAA,"Alpha, WA",WA,BBB,"Beta, NY",NY,0.00,N,310.00,2400.00,
2020-04-02,ZZ,7,,AAA,"Alpha, WA",WA,BBB,"Beta, NY",NY,1.00,N,,2400.00,
'''


def test_every_row_is_accounted_for_across_restarts(spark, tmp_path):
    paths = write_fixture(str(tmp_path))
    raw = read_csv_inputs(spark, paths["airline"], paths["airport"], paths["state"], paths["flights"], paths["cases"])
    location = str(tmp_path / "wh")
    warehouse.import_all(spark, raw, location).collect()
    before = {tuple(r) for r in imports.stored_flights(spark, location).collect()}
    source = tmp_path / "incoming"
    for name, rows in (("APRIL (1).csv", ODD), ("MAY.csv", "".join(ODD.partition("2020-04-31")[1:]))):
        folder = source / f"file_name={name}"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(FLIGHT_HEADER + rows)
        for _ in range(2):  # started again, it finds nothing new
            imports.start_flight_import(spark, str(source), location, str(tmp_path / "progress"), fmt="csv_folders").awaitTermination()
    cases = tmp_path / "reports"
    cases.mkdir()
    (cases / "cases.csv").write_text((tmp_path / "cases.csv").read_text() + "2020-02-30,Lake,Washington,1,10,0\n")
    imports.start_case_import(spark, str(cases), location, str(tmp_path / "case-progress"), fmt="csv").awaitTermination()

    got = {(r["source"], r["file_name"]): tuple(r)[2:] for r in imports.delivery_tallies(spark, location).collect()}
    assert got == {("flight_records", "APRIL (1).csv"): (3, 1, 1, 1), ("flight_records", "MAY.csv"): (2, 1, 1, 0), ("county_reports", ""): (12, 1, 1, 10)}
    after = {tuple(r) for r in imports.stored_flights(spark, location).collect()}
    added = [r for r in imports.stored_flights(spark, location).collect() if tuple(r) not in before]
    assert before < after and [r["tail_number"] for r in added] == [" N\n1 "]
    assert len({r[0] for r in after}) == len(after)


def test_tally_counts_each_match_of_a_reused_code(spark, tmp_path):
    paths = write_fixture(str(tmp_path))
    raw = read_csv_inputs(spark, paths["airline"], paths["airport"], paths["state"], paths["flights"], paths["cases"])
    dims = load.build_lookup_dims(raw)
    dims["airport"] = dims["airport"].unionByName(dims["airport"].selectExpr("airport_id + 9 as airport_id", "lower(code) as code", "name"))
    tally = {r["file_name"]: (r["unmatched"], r["records"]) for r in imports.tally_flights(raw.flight_records, dims).collect()}
    assert tally == {"FLIGHTS_02.csv": (0, 12), "FLIGHTS_03.csv": (1, 12)} and load.build_flights(raw.flight_records, dims).count() == 24
