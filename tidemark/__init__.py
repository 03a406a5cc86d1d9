"""tidemark: batch and streaming jobs over raw comma-separated feeds, built on Spark.

The package turns delimited text lines into typed DataFrames and offers the operators that
the feed jobs are made of: strict field parsing with quarantine, equi-joins with text padding,
grouped aggregates, per-record running aggregates, consecutive keyed blocks, tumbling, sliding
and session windows, event-time lateness, multi-output routing, bounded iteration and text
sinks. Every operator takes and returns DataFrames and composes with ``DataFrame.transform``.

Layout:

* ``tidemark.functions`` - column expressions (field splitting, integer parsing, text layout).
* ``tidemark.sources`` - readers for feed tables, text files, streams and sequences.
* ``tidemark.sinks`` - text and table writers, single-file and rolling outputs.
* ``tidemark.operators`` - reusable DataFrame operators (joins, running aggregates, windows...).
* ``tidemark.streaming`` - Structured Streaming forms of the feed jobs.
* ``tidemark.plans`` - the end-to-end feed jobs, one module per feed.
"""

__version__ = "0.1.0"
