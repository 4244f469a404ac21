"""tablerules: reporting, reconciliation, integrity rules and table changes on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``    declared table schemas, typed scans, writes and named views
* ``functions``  column expressions and rule declarations
* ``operators``  reports, fragment reconciliation, validation, change logs,
                 audit trails, interval admission and recursive graph walks
* ``plans``      the named end-to-end jobs over a data folder
* ``streaming``  Structured Streaming forms of the rules that react to arrivals
"""

__version__ = "0.1.0"
