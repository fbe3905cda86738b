"""Tolerances for early and late-arriving events in a stream."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from eventlens.functions.times import HOUR_MS, elapsed_millis


@dataclass(frozen=True)
class ArrivalTolerance:
    """Limits on how early or late a row may arrive relative to its event time.

    Checking each row against its own arrival time makes results independent of batch boundaries,
    and prevents a clock that is years ahead from advancing the watermark past all open windows.
    """

    early_ms: int = HOUR_MS
    late_ms: int = 6 * HOUR_MS

    def on_time(self) -> Column:
        """Check whether a row arrived within the tolerance; false if either timestamp is null."""
        delay_ms = elapsed_millis("timestamp_ms", "received_ms")
        return coalesce(delay_ms.between(-self.early_ms, self.late_ms), lit(False))

    @property
    def watermark_delay_ms(self) -> int:
        """The minimum watermark delay that never drops on-time rows processed in arrival order."""
        return self.early_ms + self.late_ms + 1


DEFAULT_ARRIVAL_TOLERANCE = ArrivalTolerance()
