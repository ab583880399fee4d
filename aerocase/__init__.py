"""aerocase: a Spark-native warehouse of 2020 flights and county case reports.

The package turns raw, all-text flight records, county case reports and three
code lookups into a star schema (airline, airport, state, county, flight,
case_record) stored as Parquet, audits it, and answers questions such as
departures against newly reported cases per state and day.

Layout:

- ``sources``: fixed raw and warehouse schemas, readers and writers.
- ``functions``: column expressions for cleaning text fields.
- ``operators``: reusable DataFrame operators (key assignment, size-checked
  dimension joins, calendar-aware day-over-day deltas, graph iterations).
- ``plans``: the loads, the warehouse import, the analyses and the quality
  reports, each a function from DataFrames or paths to a DataFrame.
- ``streaming``: Structured Streaming versions of the loads and reports.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
