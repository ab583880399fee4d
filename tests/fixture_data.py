"""A small invented edge fixture as raw CSV files, with its expected results.

All codes, names and counts are made up for the tests. The state file is in
neither code nor name order; flights carry a leap day, a cancellation, a
duplicate flag, blanks and an unknown carrier; cases carry a gap, a downward
revision, a county name shared by two states, blanks and an unknown state.
"""

import os

STATE_CSV = '''Code,Description
"WA","Washington"
"NY","New York"
"DE","Delaware"
"ON","Ontario, Canada"
'''

AIRLINE_CSV = '''Code,Description
"X1","Example Air"
"X2","Sample ""Jet"" Lines"
"X3","Idle Air"
'''

AIRPORT_CSV = '''Code,Description
"AAA","Alpha, WA: Alpha Field"
"BBB","Beta, NY: Beta Field"
'''

FLIGHT_HEADER = (
    "FL_DATE,MKT_CARRIER,MKT_CARRIER_FL_NUM,TAIL_NUM,ORIGIN,ORIGIN_CITY_NAME,ORIGIN_STATE_ABR,"
    "DEST,DEST_CITY_NAME,DEST_STATE_ABR,CANCELLED,DUP,AIR_TIME,DISTANCE,\n"
)

FEBRUARY = '''2020-02-28,X1,1,N1,AAA,"Alpha, WA",WA,BBB,"Beta, NY",NY,0.00,N,300.00,2400.00,
2020-02-29,X1,1,N1,AAA,"Alpha, WA",WA,BBB,"Beta, NY",NY,0.00,N,310.00,2400.00,
2020-02-29,X2,7,,AAA,"Alpha, WA",WA,BBB,"Beta, NY",NY,1.00,N,,2400.00,
'''

MARCH = '''2020-03-01,X1,2,N1,BBB,"Beta, NY",NY,AAA,"Alpha, WA",WA,0.00,Y,331.00,,
2020-03-02,X2,8,N2,AAA,"Alpha, WA",WA,BBB,"Beta, NY",NY,0.00,N,305.00,2400.00,
2020-03-03,X1,1,N1,AAA,"Alpha, WA",WA,BBB,"Beta, NY",NY,0.00,N,299.00,2400.00,
2020-03-03,ZZ,9,N3,BBB,"Beta, NY",NY,AAA,"Alpha, WA",WA,0.00,N,320.00,2400.00,
'''

CASES_CSV = '''date,county,state,fips,cases,deaths
2020-02-29,Lake,Washington,1,10,0
2020-02-29,Hill,Washington,2,5,
2020-02-29,Lake,New York,3,2,0
2020-03-01,Lake,New York,3,9,0
2020-03-01,Unknown,New York,,,
2020-03-01,Lake,Delaware,4,3,0
2020-03-01,Reef,Atlantis,,1,0
2020-03-02,Lake,Washington,1,20,1
2020-03-02,Hill,Washington,2,6,0
2020-03-03,Lake,Washington,1,18,1
2020-03-03,Hill,Washington,2,6,0
'''


def write_fixture(folder, crlf=False):
    """Write the fixture CSVs under ``folder``; flights are split into two monthly files."""
    os.makedirs(os.path.join(folder, "flights"), exist_ok=True)

    def put(name, text):
        if crlf:
            text = text.replace("\n", "\r\n")
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)

    put("state.csv", STATE_CSV)
    put("airline.csv", AIRLINE_CSV)
    put("airport.csv", AIRPORT_CSV)
    put(os.path.join("flights", "FLIGHTS_02.csv"), FLIGHT_HEADER + FEBRUARY)
    put(os.path.join("flights", "FLIGHTS_03.csv"), FLIGHT_HEADER + MARCH)
    put("cases.csv", CASES_CSV)
    return {
        "airline": os.path.join(folder, "airline.csv"),
        "airport": os.path.join(folder, "airport.csv"),
        "state": os.path.join(folder, "state.csv"),
        "flights": [os.path.join(folder, "flights", "FLIGHTS_02.csv"), os.path.join(folder, "flights", "FLIGHTS_03.csv")],
        "cases": os.path.join(folder, "cases.csv"),
    }
