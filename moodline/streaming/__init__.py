"""Structured Streaming versions of the pipeline jobs.

Every job reads new files (or a broker topic) as they land, keeps its
progress in a checkpoint folder, and writes through a sink that makes a
replayed micro-batch harmless:

* the extractor, processor, end-to-end and direct-sink jobs use Spark's
  file sink, whose commit log hides files of batches that never committed;
* the loader writes each micro-batch with dynamic partition overwrite keyed
  by batch id and skips offsets an earlier batch already loaded;
* aggregating jobs write per-batch snapshots (complete mode) or changelogs
  (update mode) keyed by batch id.
"""
