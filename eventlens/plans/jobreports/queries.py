"""Job report queries over the ``job_messages`` table."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.jobreports import health, history, lineage, outcomes, recurring
from eventlens.plans.jobreports.requests import request_details
from eventlens.plans.jobreports.runs import job_runs
from eventlens.plans.jobreports.snapshots import daily_status_counts
from eventlens.plans.jobreports.usage import worker_hours
from eventlens.sources.tables import read_table


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_messages")


def job_request_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's name, size and data paths."""
    return request_details(_read_messages(spark, data_dir))


def project_worker_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's daily worker hours, in total and for failed or cancelled jobs."""
    return worker_hours(_read_messages(spark, data_dir))


def job_lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs with unreliable summaries and the reasons they were flagged."""
    return health.lifecycle_audit(_read_messages(spark, data_dir))


def stalled_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfinished jobs that have been inactive for more than a day."""
    return health.find_stalled_jobs(_read_messages(spark, data_dir))


def noisy_jobs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs with excessive log volume on each day."""
    return health.noisy_jobs(_read_messages(spark, data_dir))


def project_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each project's jobs by outcome, with failure rate and median run time."""
    return outcomes.project_outcomes(job_runs(_read_messages(spark, data_dir)))


def job_run_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate run-time quantiles per project and outcome."""
    return outcomes.run_time_quantiles(job_runs(_read_messages(spark, data_dir)))


def project_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's failure rate over 48-hour windows that slide hourly."""
    return outcomes.failure_windows(job_runs(_read_messages(spark, data_dir)))


def job_concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's peak job concurrency and the time it was first reached."""
    return outcomes.concurrency_peaks(job_runs(_read_messages(spark, data_dir)))


def job_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recurring job's failure streaks and the successful runs that ended them."""
    return recurring.failure_streaks(
        job_runs(_read_messages(spark, data_dir), with_request=True)
    )


def slow_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful runs that took far longer than their recurring job's median."""
    return recurring.slow_runs(
        job_runs(_read_messages(spark, data_dir), with_request=True)
    )


def recurring_job_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return setting changes between consecutive runs of a recurring job, with both outcomes."""
    return recurring.setting_changes(
        job_runs(_read_messages(spark, data_dir), with_request=True)
    )


def job_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each job status."""
    return history.status_intervals(_read_messages(spark, data_dir)).drop("next_status")


def job_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job status transitions and the time spent in each status."""
    return history.status_transitions(
        history.status_intervals(_read_messages(spark, data_dir))
    )


def job_status_at_workflow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job status as of each workflow status event."""
    return history.status_at_workflow_events(_read_messages(spark, data_dir))


def job_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of each final outcome given a workflow status."""
    return history.outcome_probabilities(_read_messages(spark, data_dir))


def workflow_status_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs per workflow status at the end of each day, using events received by then."""
    return daily_status_counts(_read_messages(spark, data_dir))


def job_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs that are connected by shared data paths."""
    return lineage.lineage_groups(_read_messages(spark, data_dir))


def failed_job_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed outputs that were never written successfully, and their downstream paths."""
    return lineage.failure_impact(_read_messages(spark, data_dir))


def job_input_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each job's input at start time and the outcome of the job that wrote it."""
    return lineage.input_freshness(
        job_runs(_read_messages(spark, data_dir), with_request=True)
    )
