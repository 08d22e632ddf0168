"""starloom: keyed threshold loads, vector search and JSON roster reports as Spark jobs.

The package is organised by what the code is:

* ``sources``    – readers that enforce declared schemas (tables, feed files, HTTP).
* ``functions``  – ``Column`` helpers (vector checks, distances, sampling keys, JSON fields).
* ``operators``  – ``DataFrame -> DataFrame`` building blocks (keyed loads, top-k, IVF index).
* ``plans``      – end-to-end jobs over a folder of tables, one function per job.
* ``streaming``  – Structured Streaming versions of the recurring loads.
"""

__version__ = "0.1.0"
