"""shelfscope: product analytics and data quality for scraped shop data, on Spark.

Every job is a pure ``DataFrame -> DataFrame`` function, so Catalyst sees one plan
from the scan to the result.  ``shelfscope.jobs`` wires the functions to stored
tables; the subpackages hold the pieces:

* ``sources``    readers and writers for the raw, silver, gold and metric layers
* ``functions``  Column-level helpers (text clean-up, time parsing, labels, JSON types)
* ``operators``  cleaning, gold models, dashboard queries, rule suites, monitoring
* ``extraction`` product and search page parsing
* ``plans``      multi-step compositions such as the gated daily refresh
* ``streaming``  incremental ingest and the streaming volume monitor
"""

__version__ = "0.1.0"
