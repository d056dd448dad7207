"""vitalspark: tabular binary classification on Spark, in batch and on streams.

The library reads labelled cardiac-screening records (CSV uploads, Parquet tables or JSON
messages from a topic), validates and encodes them, trains and evaluates MLlib classifiers,
applies saved scorers, and runs the same decoding and scoring on Structured Streaming.

Layout:
  spec        the record schema, field roles and code domains
  functions/  column expressions (text repair, strict casts, JSON, CSV fields, hashing)
  sources/    table, CSV-line, topic and model-folder readers and writers
  operators/  DataFrame -> DataFrame building blocks (records, features, models, metrics)
  plans/      complete jobs over a folder of tables, one function per job
  streaming/  Structured Streaming jobs over a message topic
"""

__version__ = "0.1.0"
