"""meterflow: Spark jobs that load, clean and summarize taxi trip records.

Subpackages:

- ``sources``: reading and conforming monthly trip files; writing tables.
- ``functions``: column expressions (rounding, trip ids, labels).
- ``operators``: staging, marts, dashboard frames, profiles, checks, estimates.
- ``plans``: runnable jobs over a data folder, and multi-step refreshes.
- ``streaming``: incremental versions of staging and marts over arriving files.
"""

__version__ = "0.1.0"
