"""clinrisk: schema-driven preparation, profiling, training and scoring of
labelled clinical tables on Apache Spark.

The library is organised by what each part does:

* ``clinrisk.spec`` -- the declared table schema (column roles) and the clinical preset.
* ``clinrisk.functions`` -- column expressions (null markers, label parsing, codes).
* ``clinrisk.sources`` -- readers and writers: document collections, CSV, the
  raw clinical extract, feature tables and versioned keyed tables.
* ``clinrisk.operators`` -- DataFrame-to-DataFrame steps: cleaning, sampling,
  encoding, profiling, validation, metrics and cohort curation.
* ``clinrisk.modeling`` -- the fitted preprocessing, MLlib models and the
  saved scoring bundle.
* ``clinrisk.plans`` -- whole jobs (ingest, validate, transform, train, score)
  and one function per published query, each taking ``(spark, tables_dir)``.
* ``clinrisk.streaming`` -- Structured Streaming ingest, upserts and scoring.
"""

__version__ = "0.1.0"
