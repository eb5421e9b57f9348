"""flowlens: process mining on Spark.

An event log is a table with one row per executed activity (case, label,
start, end).  flowlens turns uploaded logs into typed events and answers the
usual process-mining questions with DataFrame operators that scale out:

* which paths cases take (directly-follows graphs, variants, process maps),
* where the time goes (activity and hand-off bottlenecks, waiting times),
* which cases or events match a filter,
* what a case will do next and how much work is left (MLlib models),
* what happens to case work time if activities get faster or slower.

Operators take and return DataFrames and never pull event- or case-sized data
to the driver.  ``flowlens.plans`` wires them to the upload tables.
"""

__version__ = "0.1.0"
