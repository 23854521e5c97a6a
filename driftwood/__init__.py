"""driftwood: ingest, check, summarise and convert landing-zone files with Spark.

The library reads whole text files, delimited lines and XML records from any
Hadoop-compatible location into DataFrames, validates and reshapes them,
reports file lengths and per-value counts, and writes text or Avro, in batch
or as new files arrive.  Every job is a plain DataFrame plan, so Spark's
optimizer prunes columns, pushes filters and plans the shuffles.

Layout:

* ``sources``   - file listing, whole-file, line and XML readers, archives,
                  storage addresses.
* ``functions`` - column expressions: strict integers, UTF-16 lengths,
                  delimited fields, path handling.
* ``operators`` - DataFrame transforms: line validation, counts, sketches,
                  duplicate detection, notice de-duplication.
* ``sinks``     - text, prefixed text, Avro and no-op writers.
* ``plans``     - end-to-end jobs composed from the above.
* ``streaming`` - folder and notice watchers with checkpointed progress.
"""

__version__ = "0.1.0"
