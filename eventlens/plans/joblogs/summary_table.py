"""A persistent job summary table, updated incrementally by batch upserts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    equal_null,
    greatest,
    isnotnull,
    least,
    struct,
    when,
)

from eventlens.operators.batches import (
    BATCH_ID_COLUMN,
    iter_batches,
    filter_pending_rows,
)
from eventlens.plans.joblogs.messages import STATUS_KINDS
from eventlens.plans.joblogs.summary import STATE_SCHEMA, as_summaries, job_states
from eventlens.sources.batch_tables import KeyedTable


class SummaryTable:
    """Job summaries over all batches applied so far.

    Each batch is merged with the stored job states, so earlier messages are never reprocessed.
    Late-arriving statuses do not overwrite newer ones, and only changed partitions are written.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{STATE_SCHEMA}, changed_batch bigint"
        self._table = KeyedTable(spark, path, schema, ["job_id"], history=None)

    @property
    def batch_ids(self) -> list[int]:
        """The IDs of the applied batches."""
        return self._table.batch_ids

    def read(self) -> DataFrame:
        """Return the summaries, each with the ID of the last batch that inserted or changed it."""
        return as_summaries(self._table.read())

    def catch_up(self, messages: DataFrame) -> None:
        """Apply all pending batches, one per arrival week. Pass complete weeks only."""
        weekly_states = job_states(
            filter_pending_rows(messages, self.batch_ids), within=[BATCH_ID_COLUMN]
        )
        for batch_id, states in iter_batches(weekly_states):
            self._merge(states, batch_id)

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Upsert one batch, skipping it if already applied."""
        self._merge(job_states(messages), batch_id)

    def _merge(self, states: DataFrame, batch_id: int) -> None:
        stored_states = self._table.read().select("job_id", struct("*").alias("old"))
        merged_state = struct(
            least("old.creation", "creation").alias("creation"),
            *(greatest(f"old.{kind}", kind).alias(kind) for kind in STATUS_KINDS),
        )
        summary_unchanged = _summary_fields("old") == _summary_fields("new")
        changed_batch = when(summary_unchanged, col("old.changed_batch")).otherwise(
            batch_id
        )
        changes = (
            states.join(stored_states, "job_id", "left")
            .withColumn("new", merged_state)
            .filter(~(summary_unchanged & equal_null("old.creation", "new.creation")))
            .select("job_id", "new.*", changed_batch.alias("changed_batch"))
        )
        self._table.upsert(changes, batch_id)


def _summary_fields(state_column: str) -> Column:
    """Return a struct of the state fields exposed in a summary, which omits the creation time."""
    return struct(
        isnotnull(f"{state_column}.creation").alias("has_create"),
        f"{state_column}.creation.project_id",
        *(f"{state_column}.{kind}" for kind in STATUS_KINDS),
    )
