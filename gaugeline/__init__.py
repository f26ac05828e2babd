"""gaugeline: timestamped JSON telemetry on Spark.

Telemetry documents (CO2, humidity, brightness, GPS positions and structured
logs) are validated, stored in Parquet in one of three layouts and queried with
built-in DataFrame operations:

* ``functions``  - column expressions: JSON field extraction, timestamp parsing.
* ``sources``    - table schemas, readers and the append-only table store.
* ``operators``  - DataFrame -> DataFrame building blocks (filters, aggregates,
                   validation, routing, id assignment, generators).
* ``plans``      - complete jobs over a folder of tables, one per named query.
* ``streaming``  - Structured Streaming ingest and continuously updated results.
"""

__version__ = "0.1.0"
