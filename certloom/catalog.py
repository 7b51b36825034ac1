"""Named jobs of the library, for the command line and the tests.

Each job takes ``(spark, root)`` where ``root`` is the folder holding one
extract's Parquet tables, and returns the job's result DataFrame.  ``ORACLE``
names the jobs whose result is also stated as DuckDB SQL over the same tables
(``certloom/plans/sql/<name>.sql``), used to cross-check the Spark plans.
"""

from __future__ import annotations

import datetime as dt
import importlib
import inspect
import typing
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from certloom.plans import workflows
from certloom.plans.runs import RunStore
from certloom.sources.tables import Tables

SQL_DIR = Path(__file__).parent / "plans" / "sql"

# name -> "module:function" of a job taking (spark, root)
JOB_PATHS: dict[str, str] = {
    "score_class_labels": "certloom.plans.reports:score_class_labels_job",
    "employee_training_history": "certloom.plans.reports:employee_training_history_job",
    "search_training_requests": "certloom.plans.reports:search_training_requests_job",
    "training_summary": "certloom.plans.reports:training_summary_job",
    "pending_certifications": "certloom.plans.reports:pending_certifications_job",
    "compliance_report": "certloom.plans.reports:compliance_report_job",
    "department_training_stats": "certloom.plans.reports:department_training_stats_job",
    "current_department": "certloom.plans.reports:current_department_job",
    "eligible_employees": "certloom.plans.reports:eligible_employees_job",
    "latest_notifications": "certloom.plans.reports:latest_notifications_job",
    "employee_directory": "certloom.plans.reports:employee_directory_job",
    "department_headcount": "certloom.plans.reports:department_headcount_job",
    "request_rule_violations": "certloom.plans.quality:request_rule_violations_job",
    "active_uniqueness_violations": "certloom.plans.quality:active_uniqueness_violations_job",
    "row_constraint_violations": "certloom.plans.quality:row_constraint_violations_job",
    "unique_key_violations": "certloom.plans.quality:unique_key_violations_job",
    "foreign_key_violations": "certloom.plans.quality:foreign_key_violations_job",
    "history_interval_anomalies": "certloom.plans.quality:history_interval_anomalies_job",
    "request_department_mismatch": "certloom.plans.quality:request_department_mismatch_job",
    "stale_queue_items": "certloom.plans.quality:stale_queue_items_job",
    "access_audit": "certloom.plans.access:access_audit_job",
    "effective_permissions": "certloom.plans.access:effective_permissions_job",
    "denied_call_summary": "certloom.plans.access:denied_call_summary_job",
    "login_activity_summary": "certloom.plans.access:login_activity_summary_job",
    "call_sessions": "certloom.plans.access:call_sessions_job",
    "approx_top_logins": "certloom.plans.access:approx_top_logins_job",
    "approx_daily_active_logins": "certloom.plans.access:approx_daily_active_logins_job",
    "reviewer_decision_summary": "certloom.plans.access:reviewer_decision_summary_job",
    "course_outcome_summary": "certloom.plans.analytics:course_outcome_summary_job",
    "monthly_enrollment_trend": "certloom.plans.analytics:monthly_enrollment_trend_job",
    "expiry_forecast": "certloom.plans.analytics:expiry_forecast_job",
    "clean_training_requests": "certloom.plans.analytics:clean_training_requests_job",
    "repeat_failures": "certloom.plans.analytics:repeat_failures_job",
    "attempt_history": "certloom.plans.analytics:attempt_history_job",
    "first_attempt_pass_rate": "certloom.plans.analytics:first_attempt_pass_rate_job",
    "time_to_exam_percentiles": "certloom.plans.analytics:time_to_exam_percentiles_job",
    "certification_coverage_spans": "certloom.plans.analytics:certification_coverage_spans_job",
    "valid_certificates_at_month_end": "certloom.plans.analytics:valid_certificates_at_month_end_job",
    "stale_pending_enrollments": "certloom.plans.analytics:stale_pending_enrollments_job",
    "queue_backlog_aging": "certloom.plans.analytics:queue_backlog_aging_job",
    "notification_digest_dedup": "certloom.plans.analytics:notification_digest_dedup_job",
    "notification_volume_daily": "certloom.plans.analytics:notification_volume_daily_job",
    "training_status_rollup": "certloom.plans.analytics:training_status_rollup_job",
    "expiring_soon_digest": "certloom.plans.analytics:expiring_soon_digest_job",
    "approx_distinct_learners": "certloom.plans.analytics:approx_distinct_learners_job",
    "approx_score_quantiles": "certloom.plans.analytics:approx_score_quantiles_job",
    "compliance_history_backfill": "certloom.plans.analytics:compliance_history_backfill_job",
    "enroll_employees": "certloom.plans.workflows:enroll_employees_job",
    "enrollment_rejection_summary": "certloom.plans.workflows:enrollment_rejection_summary_job",
    "record_exam_results": "certloom.plans.workflows:record_exam_results_job",
    "expiry_sweep": "certloom.plans.workflows:expiry_sweep_job",
    "rebuild_queue_history": "certloom.plans.workflows:rebuild_queue_history_job",
    "notify_expiry_queue": "certloom.plans.workflows:notify_expiry_queue_job",
    "notify_department_gaps": "certloom.plans.workflows:notify_department_gaps_job",
    "process_certification_reviews": "certloom.plans.workflows:process_certification_reviews_job",
    "apply_queue_status_updates": "certloom.plans.workflows:apply_queue_status_updates_job",
    "add_department_requirements": "certloom.plans.workflows:add_department_requirements_job",
    "delete_training_requests": "certloom.plans.workflows:delete_training_requests_job",
    "notification_hourly_stream": "certloom.streaming.streams:notification_hourly_stream_job",
    "access_denial_stream": "certloom.streaming.streams:access_denial_stream_job",
    "queue_notification_stream": "certloom.streaming.streams:queue_notification_stream_job",
    "enrollment_stream": "certloom.streaming.streams:enrollment_stream_job",
    "ingest_training_extract": "certloom.plans.ingest:ingest_training_extract_job",
    "serial_review_replay": "certloom.plans.replay:serial_review_replay_job",
    "exam_pass_model": "certloom.plans.model:exam_pass_model_job",
    "chained_workflow_runs": "certloom.plans.runs:chained_workflow_runs_job",
    "request_status_timeline": "certloom.plans.trails:request_status_timeline_job",
    "lapse_follow_up": "certloom.plans.trails:lapse_follow_up_job",
    "workflow_trail_gaps": "certloom.plans.trails:workflow_trail_gaps_job",
    "written_log_violations": "certloom.plans.quality:written_log_violations_job",
    "load_with_quarantine": "certloom.plans.loading:load_with_quarantine_job",
    "access_verdict_drift": "certloom.plans.access:access_verdict_drift_job",
    "enroll_department_gaps": "certloom.plans.workflows:enroll_department_gaps_job",
    "re_enroll_after_review": "certloom.plans.workflows:re_enroll_after_review_job",
    "expiry_sweep_stream": "certloom.streaming.expiry:expiry_sweep_stream_job",
    "call_sessions_stream": "certloom.streaming.streams:call_sessions_stream_job",
    "renewal_horizon_by_department": "certloom.plans.analytics:renewal_horizon_by_department_job",
}


# How option values given as text are read.
PARSERS: dict[type, Callable[[str], object]] = {
    dt.date: dt.date.fromisoformat, dt.datetime: dt.datetime.fromisoformat, int: int, float: float, str: str,
}


def _plan(name: str) -> Callable[..., object]:
    """The function behind a job that takes the tables and the job's parameters."""
    module, func = JOB_PATHS[name].split(":")
    return getattr(importlib.import_module(module), func.removesuffix("_job"))


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, func = JOB_PATHS[name].split(":")
    return getattr(importlib.import_module(module), func)


def options(name: str) -> dict[str, Callable[[str], object]]:
    """The parameters of job ``name`` that can be given as text, such as a date or a course."""
    params = list(inspect.signature(_plan(name), eval_str=True).parameters.values())[1:]
    if any(p.default is p.empty for p in params):
        return {}
    found = {}
    for p in params:
        kinds = typing.get_args(p.annotation) or (p.annotation,)
        found |= {p.name: PARSERS[kind] for kind in kinds if kind in PARSERS}
    return found


def run(name: str, spark: SparkSession, root: str, values: dict[str, str], runs: str | None = None) -> DataFrame:
    """Run a job over one extract with the given parameters instead of its defaults.

    With ``runs`` the job sees the extract as the complete runs stored in that folder
    left it, and a write job adds a run of its own.
    """
    if not values and not runs:
        return job(name)(spark, root)
    known = options(name)
    unknown = sorted(values.keys() - known.keys())
    if unknown:
        raise ValueError(f"{name} has no option {', '.join(unknown)}; it has: {', '.join(known) or 'none'}")
    store = RunStore(spark, root, runs) if runs else None
    tables = store.tables() if store else Tables(spark, root)
    out = _plan(name)(tables, **{k: known[k](v) for k, v in values.items()})
    if not isinstance(out, workflows.WorkflowResult):
        return out
    return store.add(name, tables, out) if store else workflows.write_result(spark, name, out)


def oracle_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem in JOB_PATHS)
