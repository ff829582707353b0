"""offerlytics: promotional-offer campaign analytics as Spark DataFrame jobs.

The library turns a raw log of offer events (received, viewed, completed,
transactions), versioned customer profiles and an offer catalog into the
tables behind a campaign study: audience mix per offer, offer frequency,
per-customer spend, reward, efficiency and profit, correlations and least
squares fits by cohort, box-plot summaries, and profit per customer over
time.  Every analysis is a ``DataFrame -> DataFrame`` transformation, so
nothing has to fit on the Spark driver.

Layout:

* ``sources``   - declared schemas, readers and writers for the three tables.
* ``functions`` - column expressions (profit, shares, p-values, NaN handling).
* ``operators`` - reusable relational building blocks (deduplication,
  distributed ranks, box statistics, moments, bootstrap bands).
* ``plans``     - the event view and one module per family of reports.
* ``streaming`` - Structured Streaming jobs over the landing event log.
* ``jobs``      - one function per report taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
