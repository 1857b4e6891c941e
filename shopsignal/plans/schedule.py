"""Training and scoring dates, all derived from the last day of the log."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from shopsignal.operators.snapshots import Snapshots
from shopsignal.operators.splits import Period
from shopsignal.options import require_choice

# Defaults, in order: the log's last day, the scoring lookback in days, the training lookback (also the number of
# days from the first training snapshot to the prediction date), the buyer model's snapshot count, and the
# fraction of the ratings' time span used to train recommenders.
LAST_DAY = date(2014, 12, 18)
HISTORY_DAYS = 17
TRAINING_DAYS = 15
USER_SNAPSHOTS = 11
TRAINING_RATIO = 0.8

Mode = Literal["backtest", "submission"]


@dataclass(frozen=True)
class TrainingCalendar:
    """A model's training date and lookback windows.

    ``train_on`` is the first training snapshot date, by default ``TRAINING_DAYS`` before the prediction date.
    ``training_days`` is the lookback for training, and ``history_days`` is the lookback for scoring.
    """

    train_on: date | None = None
    training_days: int | None = None
    history_days: int = HISTORY_DAYS


@dataclass(frozen=True)
class Schedule:
    """A model's training snapshots and scoring snapshot."""

    training: Snapshots
    scoring: Snapshots

    def __post_init__(self) -> None:
        labels_end = self.training.label_period.end
        if labels_end > self.scoring.first:
            raise ValueError(
                f"training labels run to {labels_end}, past the prediction at {self.scoring.first}"
            )

    @property
    def period(self) -> Period:
        """The time range spanning all history and label periods."""
        start = min(
            self.training.history_period.start, self.scoring.history_period.start
        )
        return Period(start, self.scoring.label_period.end)


def build_schedule(
    mode: Mode,
    last_day: date = LAST_DAY,
    snapshots: int = 1,
    calendar: TrainingCalendar = TrainingCalendar(),
) -> Schedule:
    """Build the training and scoring schedule for ``mode``.

    A backtest holds out the last day and predicts it. A submission predicts the following day, so it has one more
    day of data, which by default extends its training lookback.
    """
    require_choice("mode", mode, Mode)
    extra_days = int(mode == "submission")
    target_date = last_day + timedelta(days=extra_days)
    train_on = calendar.train_on or target_date - timedelta(days=TRAINING_DAYS)
    training_days = (
        TRAINING_DAYS + extra_days
        if calendar.training_days is None
        else calendar.training_days
    )
    return Schedule(
        Snapshots(train_on, training_days, snapshots),
        Snapshots(target_date, calendar.history_days),
    )
