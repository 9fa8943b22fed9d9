"""kinoflow: Spark-native analytics for a media catalog and its audience.

The package turns landed API pages into a cleaned catalog behind a quality
gate, keeps current and historical snapshots, ranks and searches titles,
replays watch-list changes, computes viewing statistics for every user in one
job and maintains live popularity feeds with Structured Streaming.

Layout:
    sources/    table readers with declared types
    functions/  reusable column expressions (JSON coercion, text, rounding)
    operators/  DataFrame -> DataFrame operators, one module per domain
    plans/      end-to-end jobs that read tables, run operators and write sinks
    streaming/  Structured Streaming jobs over the popularity and activity logs
"""

__version__ = "0.1.0"
