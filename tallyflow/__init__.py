"""tallyflow: counting, windowing and message jobs written as Spark DataFrame plans.

The package is split by role:

* ``functions`` -- column expressions (strict parsers, splitters, JSON and CSV field rules);
* ``operators`` -- DataFrame-to-DataFrame transforms that work unchanged on batch and stream input;
* ``sources``   -- readers for tables, text files, CSV folders and topics;
* ``streaming`` -- sinks and the runner that drives a streaming query to completion;
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
