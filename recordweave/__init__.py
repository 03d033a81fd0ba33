"""recordweave: person-record extracts built from keyed history tables, on Spark.

The library turns an institution's normalized student-record tables (names,
demographics, visas, transactions, term records, schools, races, addresses,
phones, e-mails and a study cohort) into one coded row per study member, plus
the data-quality, identity, estimate and streaming jobs that go with such a
submission.  Everything is expressed with the DataFrame API so that Catalyst
plans it and the work is partitioned by the person key.

Layout:

* ``sources``   - declared schemas, table loading, curated ingest, CSV export
* ``functions`` - column-level recoding helpers (decode, nvl, case rules, ...)
* ``operators`` - DataFrame-level building blocks (latest row per key,
  bounded lookups, pivots, set operations, audits, connected groups)
* ``plans``     - the record rules and the jobs built from them
* ``streaming`` - Structured Streaming jobs that keep keyed tables current
"""

from recordweave.config import ExtractConfig, DEFAULT_CONFIG
from recordweave.sources.tables import SourceTables

__all__ = ["ExtractConfig", "DEFAULT_CONFIG", "SourceTables"]
