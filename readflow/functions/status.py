"""Status codes of tracked files and the rules that read the platform's replies.

Any status may follow any other, so a file's current status is always its
latest one, never the greatest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from readflow.functions.text import contains

# Status codes of the ledger, in code order.
MISSING = 0
UPLOADING = 1
UPLOADED = 2
SUBMITTED = 3
ANALYSIS_SUBMITTED = 4
PROCESSING = 5
PROCESSED = 6
SUBMISSION_ERROR = 7
ERROR = 8

STATUS_NAMES = {
    MISSING: "missing",
    UPLOADING: "uploading",
    UPLOADED: "uploaded",
    SUBMITTED: "submitted",
    ANALYSIS_SUBMITTED: "analysis submitted",
    PROCESSING: "processing",
    PROCESSED: "processed",
    SUBMISSION_ERROR: "submission error",
    ERROR: "error",
}


def sample_reply_status(output) -> Column:
    """Status from a sample-status reply; the first matching rule wins.

    'does not exist' -> missing; 'Is Ready' -> submitted when 'True' is also in
    the text, else uploading; 'Session terminated' -> error (and fatal);
    anything else, empty text included -> error. Tests are case-sensitive.
    """
    return (
        F.when(contains(output, "does not exist"), F.lit(MISSING))
        .when(contains(output, "Is Ready") & contains(output, "True"), F.lit(SUBMITTED))
        .when(contains(output, "Is Ready"), F.lit(UPLOADING))
        .otherwise(F.lit(ERROR))
    ).cast("int")


def sample_reply_fatal(output) -> Column:
    """True for a reply that ends the session: the terminating rule is reached."""
    return (
        ~contains(output, "does not exist")
        & ~contains(output, "Is Ready")
        & contains(output, "Session terminated")
    )


def submission_reply_status(output) -> Column:
    """Whether a metadata sheet was accepted: 'Error' fails first, then
    'exists in database' or 'file was processed' succeed, anything else fails."""
    return (
        F.when(contains(output, "Error"), F.lit(SUBMISSION_ERROR))
        .when(contains(output, "exists in database") | contains(output, "file was processed"),
              F.lit(SUBMITTED))
        .otherwise(F.lit(SUBMISSION_ERROR))
    ).cast("int")


def launch_reply_status(output) -> Column:
    """'submitted' anywhere means the analysis launch went through, even in
    'not submitted'; 'Submitted' does not count."""
    return F.when(contains(output, "submitted"), F.lit(ANALYSIS_SUBMITTED)) \
        .otherwise(F.lit(SUBMISSION_ERROR)).cast("int")


def analysis_reply_status(output) -> Column:
    """'Error' anywhere means the analysis failed; otherwise it is still running."""
    return F.when(contains(output, "Error"), F.lit(ERROR)).otherwise(F.lit(PROCESSING)).cast("int")
