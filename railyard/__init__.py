"""railyard: rail timetable analytics on Spark.

Search and summarise trips, stations, lines, operators and import runs; compare rail
with air travel on time, price and CO2; train, evaluate and serve a model that predicts
whether a train can replace a flight; and monitor those predictions for latency, errors
and drift.

Layout:

* ``sources``   - readers with declared schemas (rail store, features, requests, logs)
* ``functions`` - shared column expressions (rounding, day/night, search patterns)
* ``operators`` - DataFrame -> DataFrame building blocks, one module per domain
* ``ml``        - feature preparation, model fitting, metrics, model bundles
* ``plans``     - jobs taking ``(spark, base_path)``: load the tables, run, write
* ``streaming`` - Structured Streaming versions of the scoring and monitoring jobs
"""

__version__ = "0.1.0"
