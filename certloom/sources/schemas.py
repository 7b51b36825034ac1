"""Declared schemas of the training-compliance tables.

Every table is read with one of these schemas, never with an inferred one, so a
landed file whose columns or types drift is caught at the boundary instead of
inside a report.  Ids are bigint, dates are ``date`` and timestamps carry no
zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SCORE_TYPE = DecimalType(5, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENT = _struct(
    ("department_id", LongType()),
    ("name", StringType()),
    ("group_name", StringType()),
)

TRAINING_COURSE = _struct(
    ("course_code", StringType()),
    ("course_name", StringType()),
    ("validity_months", IntegerType()),
    ("is_mandatory", BooleanType()),
    ("created_date", TimestampNTZType()),
)

DEPARTMENT_TRAINING_REQUIREMENT = _struct(
    ("requirement_id", LongType()),
    ("department_id", LongType()),
    ("course_code", StringType()),
    ("is_required", BooleanType()),
    ("created_date", TimestampNTZType()),
)

ROLE_GRANTS = _struct(
    ("role_name", StringType()),
    ("object_name", StringType()),
    ("action_name", StringType()),
    ("effect", StringType()),
)

EMPLOYEE = _struct(
    ("business_entity_id", LongType()),
    ("job_title", StringType()),
    ("hire_date", DateType()),
    ("current_flag", BooleanType()),
)

PERSON = _struct(
    ("business_entity_id", LongType()),
    ("person_type", StringType()),
    ("first_name", StringType()),
    ("middle_name", StringType()),
    ("last_name", StringType()),
)

EMPLOYEE_DEPARTMENT_HISTORY = _struct(
    ("business_entity_id", LongType()),
    ("department_id", LongType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
)

TRAINING_REQUESTS = _struct(
    ("training_request_id", LongType()),
    ("business_employee_id", LongType()),
    ("course_code", StringType()),
    ("enrollment_date", DateType()),
    ("exam_date", DateType()),
    ("score", SCORE_TYPE),
    ("certification_expiry_date", DateType()),
    ("request_status", StringType()),
    ("department_id", LongType()),
    ("created_date", TimestampNTZType()),
)

EXPIRED_CERTIFICATION_QUEUE = _struct(
    ("queue_id", LongType()),
    ("training_request_id", LongType()),
    ("business_employee_id", LongType()),
    ("course_code", StringType()),
    ("expiry_date", DateType()),
    ("days_overdue", IntegerType()),
    ("queue_status", StringType()),
    ("queued_date", TimestampNTZType()),
)

NOTIFICATION_LOG = _struct(
    ("notification_id", LongType()),
    ("business_employee_id", LongType()),
    ("notification_type", StringType()),
    ("message_text", StringType()),
    ("sent_date", TimestampNTZType()),
)

PRINCIPALS = _struct(
    ("login", StringType()),
    ("role_name", StringType()),
)

PROCEDURE_CALLS = _struct(
    ("call_id", LongType()),
    ("called_at", TimestampNTZType()),
    ("login", StringType()),
    ("object_name", StringType()),
    ("action_name", StringType()),
    ("business_employee_id", LongType()),
    ("course_code", StringType()),
    ("enrollment_date", DateType()),
    ("department_id", LongType()),
    ("training_request_id", LongType()),
    ("exam_date", DateType()),
    ("score", SCORE_TYPE),
    ("request_status", StringType()),
    ("certification_expiry_date", DateType()),
    ("queue_id", LongType()),
    ("queue_status", StringType()),
    ("review_decision", StringType()),
    ("review_notes", StringType()),
    ("reviewed_by", StringType()),
)

# Tables that only the workflows write.
CERTIFICATION_RELEASE_REVIEW = _struct(
    ("review_id", LongType()),
    ("training_request_id", LongType()),
    ("review_decision", StringType()),
    ("review_notes", StringType()),
    ("reviewed_by", StringType()),
    ("review_date", TimestampNTZType()),
)

ERROR_LOG = _struct(
    ("error_log_id", LongType()),
    ("error_number", IntegerType()),
    ("error_message", StringType()),
    ("error_procedure", StringType()),
    ("error_line", IntegerType()),
    ("log_category", StringType()),
    ("logged_date", TimestampNTZType()),
)

ROLE_MEMBERSHIP_HISTORY = _struct(
    ("membership_id", LongType()),
    ("login", StringType()),
    ("role_name", StringType()),
    ("valid_from", TimestampNTZType()),
    ("valid_to", TimestampNTZType()),
)

# The twelve landed tables, in load order.
LANDED: dict[str, StructType] = {
    "department": DEPARTMENT,
    "training_course": TRAINING_COURSE,
    "department_training_requirement": DEPARTMENT_TRAINING_REQUIREMENT,
    "role_grants": ROLE_GRANTS,
    "employee": EMPLOYEE,
    "person": PERSON,
    "employee_department_history": EMPLOYEE_DEPARTMENT_HISTORY,
    "training_requests": TRAINING_REQUESTS,
    "expired_certification_queue": EXPIRED_CERTIFICATION_QUEUE,
    "notification_log": NOTIFICATION_LOG,
    "principals": PRINCIPALS,
    "procedure_calls": PROCEDURE_CALLS,
}

# What an extract may hold as well: reviews and log entries of earlier runs, and past role memberships.
LOGS: dict[str, StructType] = {
    "certification_release_review": CERTIFICATION_RELEASE_REVIEW,
    "error_log": ERROR_LOG,
    "role_membership_history": ROLE_MEMBERSHIP_HISTORY,
}
