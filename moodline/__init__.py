"""moodline: sentiment analytics over a social-post feed, built on Spark.

The library follows a post from the moment it lands as a raw feed event to
the moment it is a stored time-series point, and answers dashboard
questions over those points:

* ``sources``   -- readers for the landed tables and decoders for the JSON
                   payloads they carry, plus idempotent sinks.
* ``functions`` -- column expressions: JSON type checks, strict event-time
                   parsing, text cleaning, tokenisation and lexicon scoring.
* ``operators`` -- DataFrame -> DataFrame steps of the extractor, processor
                   and loader, and the analytics over stored points.
* ``plans``     -- ready-made jobs that read a folder of tables and return
                   the answer of one question as a DataFrame.
* ``streaming`` -- the same jobs as checkpointed Structured Streaming
                   queries with exactly-once sinks.

Every step is a declarative DataFrame plan; Python only runs where a
per-partition scan needs it (ordered running maxima) or where a user plugs
in a custom scoring model.
"""

__version__ = "0.1.0"
