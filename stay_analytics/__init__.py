"""Hospital admission analytics on Spark.

The package lands a stream of admission messages (bronze), parses and repairs
them (silver), keeps a star schema with patient history (gold) and serves KPI
views and operational reports over it.  Every step is a DataFrame function so
that Catalyst plans it; paths, formats, thresholds and the load time are
arguments.

Subpackages:

* ``functions`` - column expressions (hash keys, time arithmetic, parsing).
* ``sources``   - reading and writing tables and message streams.
* ``operators`` - DataFrame -> DataFrame steps: cleaning, modelling, KPIs,
  quality reports, stay analytics and models.
* ``plans``     - whole batch jobs that read tables from a folder.
* ``streaming`` - Structured Streaming jobs.
"""

from stay_analytics.schemas import (
    AS_OF_DEFAULT,
    MESSAGE_SCHEMA,
    SILVER_SCHEMA,
)

__all__ = ["AS_OF_DEFAULT", "MESSAGE_SCHEMA", "SILVER_SCHEMA"]
