"""eventide: event and business analytics as composable Spark DataFrame operators.

Subpackages:

* ``sources``   -- table loaders, file and topic readers, writers.
* ``functions`` -- column-level helpers (time windows, bands, JSON decoding).
* ``operators`` -- DataFrame -> DataFrame reports, audits, rollups and keyed detectors.
* ``streaming`` -- Structured Streaming runners for the same operators.
* ``plans``     -- jobs that read a folder of tables and run one operator end to end.
"""

from eventide.session import DEFAULT_AS_OF, build_session, work_dir

__all__ = ["DEFAULT_AS_OF", "build_session", "work_dir"]
