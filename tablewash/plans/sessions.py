"""Jobs over the saved-sessions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.sessions import check_sessions, history_steps, jump_back, log_entries
from tablewash.sources.tables import read_table


def resume_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_sessions(read_table(spark, base_dir, "sessions"))


def jump_back_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return jump_back(read_table(spark, base_dir, "sessions"))


def session_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_steps(read_table(spark, base_dir, "sessions"))


def audit_log_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_entries(read_table(spark, base_dir, "sessions"))
