"""ETL run log: fold appended run events into one row per run, and report on runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALIDATION_FIELDS = [
    "validation_success", "validation_run_id", "total_rules", "passed_rules", "failed_rules",
    "success_percent", "validation_details",
]

_EVENT_FIELDS = ["pipeline_step", "status", "rows_processed", "error_message"] + VALIDATION_FIELDS


def _event_order() -> Column:
    """Events by time; at equal times RUNNING, then SUCCESS, then FAILED. The
    remaining fields only make the order total (exact repeats are equal anyway)."""
    status_rank = F.coalesce(
        F.array_position(F.array(F.lit("RUNNING"), F.lit("SUCCESS"), F.lit("FAILED")), F.col("status")),
        F.lit(4),
    )
    return F.struct(F.col("event_ts"), status_rank.alias("s"), *[F.col(c) for c in _EVENT_FIELDS])


def fold_run_log(run_events: DataFrame) -> DataFrame:
    """One row per run: start and step from the first event; status, row count and
    error from the last (even when NULL); end time when the last event is final;
    the seven validation fields together from the last event that carried them.

    Written with ``min_by``/``max_by`` so the fold combines partially before the
    shuffle on ``run_id``.
    """
    ev = run_events.withColumn("_o", _event_order())
    row = F.struct("event_ts", *_EVENT_FIELDS)
    folded = ev.groupBy("run_id").agg(
        F.min_by(row, F.col("_o")).alias("first"),
        F.max_by(row, F.col("_o")).alias("last"),
        F.max_by(
            F.struct(*VALIDATION_FIELDS), F.when(F.col("validation_run_id").isNotNull(), F.col("_o"))
        ).alias("val"),
    )
    return folded.select(
        "run_id",
        F.col("first.event_ts").alias("start_time"),
        F.when(F.col("last.status").isin("SUCCESS", "FAILED"), F.col("last.event_ts")).alias("end_time"),
        F.col("last.status").alias("status"),
        F.col("last.rows_processed").alias("rows_processed"),
        F.col("last.error_message").alias("error_message"),
        F.col("first.pipeline_step").alias("pipeline_step"),
        *[F.col(f"val.{c}").alias(c) for c in VALIDATION_FIELDS],
    )


def attach_validation(run_log: DataFrame, summaries: DataFrame) -> DataFrame:
    """Overwrite the validation fields of runs present in both; never add runs."""
    s = summaries.select(
        "run_id",
        F.lit(True).alias("_m"),
        F.col("success").alias("_success"),
        F.col("total_rules").alias("_total"),
        F.col("passed_rules").alias("_passed"),
        F.col("failed_rules").alias("_failed"),
        F.col("success_percent").alias("_percent"),
    )
    j = run_log.join(s, "run_id", "left")
    matched = F.col("_m").isNotNull()

    def pick(new: str, old: str) -> Column:
        return F.when(matched, F.col(new)).otherwise(F.col(old)).alias(old)

    return j.select(
        *[c for c in run_log.columns if c not in (
            "validation_success", "total_rules", "passed_rules", "failed_rules", "success_percent")],
        pick("_success", "validation_success"),
        pick("_total", "total_rules"),
        pick("_passed", "passed_rules"),
        pick("_failed", "failed_rules"),
        pick("_percent", "success_percent"),
    )


def recent_runs(run_log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` runs that started last, with their validation state."""
    order = [F.col("start_time").desc(), F.col("run_id").asc()]
    top = run_log.orderBy(*order).limit(k)
    state = (
        F.when(F.col("validation_success"), F.lit("passed"))
        .when(~F.col("validation_success"), F.lit("failed"))
        .otherwise(F.lit("not run"))
    )
    from pyspark.sql import Window

    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).withColumn(
        "validation_state", state
    )
