"""Business calendar settings for the predefined queries. The underlying jobs take these values as arguments."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import timestamp_ntz_literal

# Time of the nightly run, used as the load timestamp.
RUN_TIME = datetime(2026, 1, 8)
# Date range covered by the sales history.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2025, 12, 31)
# Batch start times for the historical load.
THIRD_QUARTER = datetime(2025, 7, 1)
FOURTH_QUARTER = datetime(2025, 10, 1)
# Daily incremental loads since the last full refresh of the monthly summary.
INCREMENT_DAYS = (datetime(2026, 1, 5), datetime(2026, 1, 6), datetime(2026, 1, 7))
# First date for which POS files are delivered to the data lake.
FIRST_DELIVERY_DAY = date(2025, 12, 22)
# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 1000


def build_period_filters(column_name: str, *boundaries: datetime) -> list[Column]:
    """Build filters that split rows into half-open intervals on a timestamp column.

    Includes the unbounded intervals before the first boundary and from the last boundary onward.
    """
    on_or_after = [
        F.col(column_name) >= timestamp_ntz_literal(boundary) for boundary in boundaries
    ]
    return [
        ~on_or_after[0],
        *(started & ~ended for started, ended in zip(on_or_after, on_or_after[1:])),
        on_or_after[-1],
    ]
