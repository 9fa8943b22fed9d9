"""Live popularity jobs over ``popularity_messages`` (batch forms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.operators import live
from kinoflow.sources import read_table

FEED_AS_OF = "2026-06-30 00:00:00"


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "popularity_messages")


def ingested_events(spark: SparkSession, base: str) -> DataFrame:
    """The live event log: one row per distinct accepted message."""
    return live.distinct_events(live.decode_events(_messages(spark, base)))


def decode_events(spark: SparkSession, base: str) -> DataFrame:
    """Every decodable message copy as a typed live event."""
    return live.decode_events(_messages(spark, base)).select(*live.EVENT_COLUMNS)


def reject_events(spark: SparkSession, base: str) -> DataFrame:
    """Message copies that cannot become live events, with a reason."""
    return live.reject_events(_messages(spark, base))


def encode_events(spark: SparkSession, base: str) -> DataFrame:
    """Live events encoded back into keyed messages."""
    return live.encode_events(ingested_events(spark, base))


def latest_updates(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten newest live events."""
    out = live.latest_updates(ingested_events(spark, base), k)
    return out.select(
        "position", "item_id", "title", "current_score", "live_members", "trending_rank",
        "popularity_change", "last_update", "event_type",
    )


def trending(spark: SparkSession, base: str, as_of: str = FEED_AS_OF, hours: int = 24, k: int = 5) -> DataFrame:
    """The five items with the best trending rank of the last 24 hours."""
    end = F.lit(as_of).cast("timestamp")
    # Copies of a message share their arrival time, so older ones need not be decoded.
    recent = _messages(spark, base).where(F.col("arrival_ts").between(end - F.expr(f"INTERVAL {hours} HOURS"), end))
    out = live.trending(live.distinct_events(live.decode_events(recent)), as_of, hours, k)
    return out.select("position", "item_id", "title", "trending_rank", "popularity_change", "last_update")


def event_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Previous value and change of each metric per live event."""
    return live.event_deltas(ingested_events(spark, base))


def event_count(spark: SparkSession, base: str) -> DataFrame:
    """Stored and rejected message counts: the ingest health check."""
    return live.event_count(_messages(spark, base))


# Reference SQL (DuckDB) for the batch forms.

_DECODED_SQL = """
WITH m AS (
  SELECT topic_partition, msg_offset, arrival_ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM popularity_messages),
d AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'bad_json'
         WHEN json_type(j, '$.malId') NOT IN ('BIGINT', 'UBIGINT') AND
              NOT (json_type(j, '$.malId') = 'DOUBLE' AND CAST(j->>'$.malId' AS DOUBLE) = floor(CAST(j->>'$.malId' AS DOUBLE)))
              OR json_type(j, '$.malId') IS NULL THEN 'missing_id'
         WHEN coalesce(json_type(j, '$.title'), '') <> 'VARCHAR' THEN 'missing_title'
         WHEN coalesce(json_type(j, '$.eventType'), '') <> 'VARCHAR' THEN 'missing_type'
    END AS reason
  FROM m)
"""

LATEST_UPDATES_SQL = _DECODED_SQL + """,
e AS (
  SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset,
         CAST(j->>'$.malId' AS DOUBLE)::BIGINT AS item_id, j->>'$.title' AS title,
         arrival_ts AS last_update, j->>'$.eventType' AS event_type
  FROM d WHERE reason IS NULL)
SELECT CAST(row_number() OVER (ORDER BY last_update DESC, msg_offset DESC, topic_partition DESC) AS INTEGER) AS position,
       item_id, title, last_update, event_type
FROM e ORDER BY last_update DESC, msg_offset DESC, topic_partition DESC LIMIT 10
"""

EVENT_COUNT_SQL = _DECODED_SQL + """
SELECT count(DISTINCT (topic_partition, msg_offset)) FILTER (WHERE reason IS NULL) AS events,
       count(DISTINCT (topic_partition, msg_offset)) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM d
"""
