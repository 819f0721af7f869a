"""Saved cleaning sessions held as rows: manifest checks, history, log parsing.

A session row carries its manifest JSON text, the listing of its folder and its
transformation log text. Everything here is row-local (JSON functions and
regexes on one row), so it scales with the number of sessions without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Manifest keys a session needs before it can be resumed, in the order checked.
REQUIRED_KEYS = ["original_path", "step", "current_file", "history"]

_TS = r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})"
# An entry: '[ts] Action' and the directly following lines indented by two spaces,
# or a 'Session Resumed' line with the time on the next 'Resumed: ts' line.
LOG_ENTRY_RE = (
    r"(?m)^(?:\[" + _TS + r"\] ([^\n]*)((?:\n  [^\n]*)*+)"
    r"|(Session Resumed)(?=\n|\z)(?:\nResumed: " + _TS + r"(?=\n|\z))?)"
)


def resume_check(manifest: Column, listing: Column) -> Column:
    """``struct(reason, step, current_file)``; reason is 'ok' or why not."""
    keys = F.json_object_keys(manifest)
    reason = F.when(keys.isNull(), F.lit("invalid_manifest"))
    for k in REQUIRED_KEYS:
        reason = reason.when(~F.array_contains(keys, k), F.lit(f"missing_key:{k}"))
    current = F.get_json_object(manifest, "$.current_file")
    reason = reason.when(
        current.isNull() | ~F.coalesce(F.array_contains(listing, current), F.lit(False)), F.lit("missing_current_file")
    ).otherwise(F.lit("ok"))
    parsed = keys.isNotNull()
    step = F.when(parsed, F.get_json_object(manifest, "$.step").try_cast("bigint"))
    return F.struct(reason.alias("reason"), step.alias("step"), F.when(parsed, current).alias("current_file"))


def manifest_history(manifest: Column) -> Column:
    return F.from_json(manifest, "history array<string>")["history"]


def check_sessions(sessions: DataFrame) -> DataFrame:
    r = resume_check(F.col("manifest"), F.col("listing"))
    return sessions.select(
        "session_id",
        (r["reason"] == "ok").alias("can_resume"),
        r["reason"].alias("reason"),
        r["step"].alias("step"),
        r["current_file"].alias("current_file"),
    )


def resumable(sessions: DataFrame) -> DataFrame:
    r = resume_check(F.col("manifest"), F.col("listing"))
    return sessions.where(r["reason"] == "ok").withColumn("_step", r["step"]).withColumn(
        "_history", manifest_history(F.col("manifest"))
    )


def jump_back(sessions: DataFrame, steps_back: int = 1) -> DataFrame:
    """Undo the last ``steps_back`` steps of every resumable session with enough steps."""
    ok = resumable(sessions).where(F.col("_step") >= 1 + steps_back)
    keep = (F.col("_step") - steps_back).cast("int")
    hist = F.slice("_history", 1, keep)
    return ok.select(
        "session_id",
        (F.col("_step") - steps_back).cast("bigint").alias("new_step"),
        F.try_element_at(hist, F.lit(-1)).alias("new_current"),
        hist.alias("history"),
        F.slice("_history", keep + 1, F.greatest(F.size("_history") - keep, F.lit(0))).alias("deleted"),
    )


def history_steps(sessions: DataFrame) -> DataFrame:
    """Earlier steps (all but the current, last one) of every resumable session."""
    ok = resumable(sessions)
    earlier = F.slice("_history", 1, F.greatest(F.size("_history") - 1, F.lit(0)))
    return ok.select("session_id", F.posexplode(earlier).alias("_p", "file_name")).select(
        "session_id", (F.col("_p") + 1).cast("int").alias("hist_pos"), "file_name"
    )


def log_entries(sessions: DataFrame, text: str = "log_text") -> DataFrame:
    """Audit entries parsed from each session's log text, numbered in text order."""
    t = F.col(text)
    pat = F.lit(LOG_ENTRY_RE)
    parts = F.arrays_zip(
        F.regexp_extract_all(t, pat, 1).alias("ts"),
        F.regexp_extract_all(t, pat, 2).alias("action"),
        F.regexp_extract_all(t, pat, 3).alias("block"),
        F.regexp_extract_all(t, pat, 4).alias("resumed"),
        F.regexp_extract_all(t, pat, 5).alias("resumed_ts"),
    )
    rows = sessions.where(t.isNotNull()).select("session_id", F.posexplode(parts).alias("_i", "_e"))
    resumed = F.col("_e.resumed") != ""
    ts_text = F.when(resumed, F.col("_e.resumed_ts")).otherwise(F.col("_e.ts"))
    details = F.regexp_replace(F.col("_e.block"), r"\n  ", "\n")
    return rows.select(
        "session_id",
        (F.col("_i") + 1).cast("int").alias("entry_no"),
        F.try_to_timestamp(F.when(ts_text != "", ts_text), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("ts"),
        F.when(resumed, F.lit("Session Resumed")).otherwise(F.col("_e.action")).alias("action"),
        F.when(~resumed & (F.col("_e.block") != ""), F.substring(details, 2, 1 << 30)).alias("details"),
    )
