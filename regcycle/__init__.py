"""regcycle: the lifecycle of a tabular regression model, as Spark jobs.

Labelled rows arrive in delivery files, are keyed and cut into numbered
batches, split for training, scaled, fitted with a random forest, versioned
in an append-only registry, promoted when they beat production, used to score
batches into an append-only prediction log, and monitored by joining stored
predictions to their labels.  Every step is a DataFrame plan; only models,
bucket offsets and single metric or registry rows reach the Spark driver.

Package layout:

* ``sources``   -- table I/O: declared schemas, batch storage, env outputs,
  delivery files and their validation.
* ``functions`` -- column expressions: key hashes, metric formulas, time zones,
  column roles.
* ``operators`` -- DataFrame-to-DataFrame building blocks: sampling and
  positions, scaling, forests, accuracy, the model registry, log reports.
* ``plans``     -- the jobs and reports, each a function of
  ``(spark, data_dir)`` that reads the given tables.
* ``streaming`` -- Structured Streaming versions of scoring and monitoring.
"""

__version__ = "0.1.0"
