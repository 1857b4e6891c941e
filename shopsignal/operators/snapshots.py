"""Point-in-time snapshots of the event log: the history before a midnight cutoff and the purchases after it."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.affinity import decay_factor
from shopsignal.functions.behavior import (
    ITEM_KEYS,
    USER_ITEM_KEYS,
    PURCHASE,
    USER_KEYS,
    has_behavior,
)
from shopsignal.functions.dates import (
    EPOCH,
    consecutive_dates,
    days_between,
    epoch_day,
    is_midnight,
    utc_midnight,
)
from shopsignal.operators.splits import Period

SNAPSHOT_USER = ("as_of", *USER_KEYS)
SNAPSHOT_ITEM = ("as_of", *ITEM_KEYS)
SNAPSHOT_PAIR = ("as_of", *USER_ITEM_KEYS)


@dataclass(frozen=True)
class Snapshots:
    """``count`` consecutive snapshots at UTC midnight, each with a history window before and a label window after.

    Both windows have exclusive bounds. Tagging events with ``as_of`` lets one scan serve all snapshots.
    """

    first: date
    history_days: int
    count: int = 1
    label_days: int = 1

    def __post_init__(self) -> None:
        if min(self.history_days, self.count, self.label_days) < 1:
            raise ValueError(
                f"history_days, count and label_days must be at least 1: {self}"
            )

    @property
    def dates(self) -> tuple[date, ...]:
        """The ``as_of`` date of each snapshot."""
        return consecutive_dates(self.first, self.count)

    @property
    def history_period(self) -> Period:
        """The period spanning all history windows."""
        return Period(self.first - timedelta(days=self.history_days), self.dates[-1])

    @property
    def label_period(self) -> Period:
        """The period spanning all label windows."""
        return Period(self.first, self.dates[-1] + timedelta(days=self.label_days))

    def history(self, events: DataFrame) -> DataFrame:
        """Return each event once per history window that contains it, tagged with that snapshot's ``as_of``."""
        return self._tag(self.history_period.of(events), -self.history_days, 0)

    def purchases(self, events: DataFrame) -> DataFrame:
        """Return each purchase once per label window that contains it, tagged with that snapshot's ``as_of``."""
        purchase_events = self.label_period.of(events).filter(has_behavior(PURCHASE))
        return self._tag(purchase_events, 0, self.label_days)

    def _tag(self, events: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
        """Add ``as_of`` to events strictly between ``start_offset`` and ``end_offset`` days after a snapshot."""
        if self.count == 1:
            # Spark drops a plain literal from join keys but not from grouping keys, which causes an extra shuffle.
            return events.withColumn("as_of", F.explode(F.array(F.lit(self.first))))
        first_day = (self.first - EPOCH.date()).days
        event_day = epoch_day("ts")
        earliest = F.greatest(event_day - end_offset + 1, F.lit(first_day))
        latest = F.least(
            event_day - start_offset - is_midnight("ts").cast("int"),
            F.lit(first_day + self.count - 1),
        )
        tagged = events.filter(earliest <= latest).withColumn(
            "as_of", F.explode(F.sequence(earliest, latest))
        )
        return tagged.withColumn("as_of", F.date_from_unix_date("as_of"))


def with_recency(history: DataFrame) -> DataFrame:
    """Add each event's ``age_days`` relative to its snapshot, and the corresponding ``decay`` factor.

    A compacted run of events (a row with ``moments``) gets its first event's age and the sum of all decay factors.
    """

    def accumulate_decay(acc: Column, moment: Column) -> Column:
        event_ts = F.timestamp_millis(F.unix_millis("ts") + moment.offset_ms)
        return acc + moment.events * decay_factor(
            days_between(event_ts, utc_midnight("as_of"))
        )

    with_age = history.withColumn("age_days", days_between("ts", utc_midnight("as_of")))
    is_compacted = "moments" in history.columns
    return with_age.withColumn(
        "decay",
        (
            F.aggregate("moments", F.lit(0.0), accumulate_decay)
            if is_compacted
            else decay_factor(with_age.age_days)
        ),
    )


def with_labels(
    examples: DataFrame,
    purchases: DataFrame,
    keys: Sequence[str],
    label_col: str = "label",
) -> DataFrame:
    """Add a binary label: 1 if the example's keys match a row in ``purchases``, otherwise 0."""
    positives = purchases.select(*keys).distinct().withColumn(label_col, F.lit(1))
    return examples.join(positives, list(keys), "left").withColumn(
        label_col, F.coalesce(label_col, F.lit(0))
    )


def with_user_labels(examples: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add a ``label`` per snapshot and user, joining on user only to avoid reshuffling data partitioned by user."""
    positive_snapshots = purchases.groupBy(*USER_KEYS).agg(
        F.collect_set("as_of").alias("bought_after")
    )
    label = (
        F.array_contains("bought_after", F.col("as_of")).eqNullSafe(True).cast("int")
    )
    return (
        examples.join(positive_snapshots, list(USER_KEYS), "left")
        .withColumn("label", label)
        .drop("bought_after")
    )
