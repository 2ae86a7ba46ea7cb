"""tributary: Spark-native reports and stream jobs over records, text feeds,
sensor readings and message-broker topics.

Subpackages:

* ``functions``  - Column expressions (tokens, exact money, payloads, windows).
* ``operators``  - DataFrame-to-DataFrame transforms usable with ``df.transform``.
* ``sources``    - batch and streaming readers, declared schemas.
* ``streaming``  - exactly-once sinks and the shared checkpoint folder.
* ``plans``      - named queries and job entry points over whole tables.
* ``cli``        - ``python -m tributary <job> ...``: start one job and wait for it.
"""

__version__ = "0.1.0"
