"""Star-schema analytics for vehicle sales on Apache Spark.

The package turns a raw car catalogue and a raw sales feed into a validated
dimensional model (brand, fuel, car, customer, dealer and salesperson
dimensions around one sales fact), stores it as Parquet and answers
data-quality, descriptive and business questions over it.

Layout:

* ``sources``    -- readers for the raw inputs (Parquet or CSV, all text).
* ``functions``  -- column expressions: text parsing and exact decimal measures.
* ``operators``  -- cleaning, surrogate keys, constraint checks, the loaders
                    and the warehouse writer.
* ``plans``      -- the reports, each a pure function from DataFrames to a
                    lazy DataFrame.
* ``streaming``  -- Structured Streaming ingest and running aggregates.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
