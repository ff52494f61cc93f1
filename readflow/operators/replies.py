"""Reading the analysis platform's free-text replies as tables.

Each reply kind gets a rule (see ``readflow.functions.status``); replies
delivered twice share a ``seq`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions import status as st
from readflow.functions.text import last_line

SAMPLE_STATUS = "sample_status"
SUBMISSION = "submission"
LAUNCH = "launch"
ANALYSIS = "analysis"
RESULTS = "results"


def replies_of(replies: DataFrame, kind: str) -> DataFrame:
    """Replies of one kind, one row per ``seq``, NULL text read as ''."""
    return (
        replies.where(F.col("kind") == kind)
        .select("seq", "key", F.coalesce("output", F.lit("")).alias("output"), "received_at")
        .dropDuplicates(["seq"])
    )


def classify_sample_replies(replies: DataFrame) -> DataFrame:
    """Status code of every sample-status reply, flagging those that end the session."""
    return replies_of(replies, SAMPLE_STATUS).select(
        "seq", "key",
        st.sample_reply_status("output").alias("status"),
        st.sample_reply_fatal("output").alias("fatal"),
    )


def latest_reply(replies: DataFrame, kind: str) -> DataFrame:
    """The reply with the greatest ``seq`` per key (arrival time plays no part)."""
    latest = F.max_by(F.struct("seq", "output", "received_at"), "seq")
    return (
        replies.where(F.col("kind") == kind)
        .select("key", "seq", F.coalesce("output", F.lit("")).alias("output"), "received_at")
        .groupBy("key").agg(latest.alias("r"))
        .select("key", "r.seq", "r.output", "r.received_at")
    )


def platform_sample_status(replies: DataFrame) -> DataFrame:
    """Each key's current platform answer: the classification of its latest status reply."""
    return latest_reply(replies, SAMPLE_STATUS).select(
        "key",
        st.sample_reply_status("output").alias("status"),
        st.sample_reply_fatal("output").alias("fatal"),
        "seq", "received_at",
    )


def classify_launches(replies: DataFrame) -> DataFrame:
    """Which analysis launches went through (4) and which failed (7)."""
    status = st.launch_reply_status("output")
    return replies_of(replies, LAUNCH).select(
        "seq", "key", status.alias("status"),
        (status == st.ANALYSIS_SUBMITTED).alias("to_ledger"),
    )


def classify_analysis_replies(replies: DataFrame) -> DataFrame:
    """Analysis progress replies: error (8) or still processing (5)."""
    return replies_of(replies, ANALYSIS).select(
        "seq", "key", st.analysis_reply_status("output").alias("status"))


def result_locations(replies: DataFrame) -> DataFrame:
    """Platform path of each project's result file, when a results reply ends with one."""
    return (
        replies_of(replies, RESULTS)
        .select("seq", "key", last_line("output").alias("result_path"))
        .where(F.col("result_path").startswith("/"))
    )
