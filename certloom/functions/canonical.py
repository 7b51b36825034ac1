"""Column expressions shared by the reports and jobs.

The training application compares text ignoring case and trailing spaces, so codes,
statuses, types and decisions arrive in mixed spellings.  These expressions
bring them to one canonical spelling inside Spark's own expression engine (no
Python UDF), so every rule downstream compares plain strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request statuses, in canonical spelling.
PENDING, COMPLETED, FAILED, EXPIRED = "Pending", "Completed", "Failed", "Expired"
REQUEST_STATUSES = (PENDING, COMPLETED, FAILED, EXPIRED)
ACTIVE_STATUSES = (PENDING, COMPLETED)

# Queue item statuses, in the order an item moves through them.
PENDING_REVIEW, NOTIFIED, RESOLVED = "Pending Review", "Notified", "Resolved"
QUEUE_STATUSES = (PENDING_REVIEW, NOTIFIED, RESOLVED)

# Notification types.
EXPIRY_WARNING = "Expiry Warning"
FAILED_EXAM = "Failed Exam"
RE_ENROLL = "Re-Enroll"
ENROLLMENT_CONFIRMATION = "Enrollment Confirmation"
NOTIFICATION_TYPES = (EXPIRY_WARNING, FAILED_EXAM, RE_ENROLL, ENROLLMENT_CONFIRMATION)

# Review decisions.
REVIEW_DECISIONS = ("Re-Enroll", "Waived", "Terminated")

# Roles that see every row of the row-filtered views.
ADMIN_ROLES = ("HR_Admin", "sysadmin", "dbo")
# Roles that bypass denies when access is judged.
SERVER_ADMIN_ROLES = ("sysadmin", "dbo")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_key(c: str | Column) -> Column:
    """Course code as compared: trimmed and upper case."""
    return F.upper(F.trim(col_of(c)))


def canonical(c: str | Column, choices: Sequence[str], keep_other: bool = True) -> Column:
    """Map a value to the spelling in ``choices`` it equals ignoring case and outer spaces.

    Values matching none of them stay as trimmed text when ``keep_other`` is
    true, else become null.
    """
    value = F.trim(col_of(c))
    low = F.lower(value)
    out = None
    for choice in choices:
        cond = low == F.lit(choice.lower())
        out = F.when(cond, F.lit(choice)) if out is None else out.when(cond, F.lit(choice))
    return out.otherwise(value if keep_other else F.lit(None).cast("string"))


def request_status(c: str | Column = "request_status") -> Column:
    return canonical(c, REQUEST_STATUSES)


def queue_status(c: str | Column = "queue_status") -> Column:
    return canonical(c, QUEUE_STATUSES)


def notification_type(c: str | Column = "notification_type") -> Column:
    return canonical(c, NOTIFICATION_TYPES)


def review_decision(c: str | Column = "review_decision") -> Column:
    """Canonical decision, or null when it is none of the three."""
    return canonical(c, REVIEW_DECISIONS, keep_other=False)


def score_class(score: str | Column = "score") -> Column:
    """Label a decimal score: Not Graded, Pass (>= 70), Conditional (>= 50) or Fail.

    The comparison stays in decimal arithmetic so 70.00 passes and 69.99 does not.
    """
    s = col_of(score).cast("decimal(5,2)")
    return (
        F.when(s.isNull(), F.lit("Not Graded"))
        .when(s >= F.lit(70).cast("decimal(5,2)"), F.lit("Pass"))
        .when(s >= F.lit(50).cast("decimal(5,2)"), F.lit("Conditional"))
        .otherwise(F.lit("Fail"))
    )


def marker_id(login: str | Column, marker: str) -> Column:
    """The integer written by the up to 10 characters after the first ``marker``.

    The marker matches ignoring case.  A missing marker, an empty tail or a tail
    that is not an integer gives null.
    """
    lg = col_of(login)
    pos = F.locate(marker.lower(), F.lower(lg))
    tail = F.trim(F.substring(lg, pos + F.lit(len(marker)), 10))
    return F.when(
        (pos > 0) & tail.rlike(r"^[+-]?[0-9]+$"),
        tail.try_cast("bigint"),
    )


def blank(c: str | Column) -> Column:
    """True when the text is empty after trimming."""
    return F.length(F.trim(col_of(c))) == 0


def rtrim_length(c: str | Column) -> Column:
    """Length in characters ignoring trailing spaces, as the application measures it."""
    return F.length(F.rtrim(col_of(c)))


def fmt_date(c: str | Column) -> Column:
    return F.date_format(col_of(c), "yyyy-MM-dd")
