"""Business rule defaults shared across jobs. Each can be overridden by a job argument."""

from datetime import datetime, timedelta

# A player cannot book two matches that start within this interval of each other (inclusive).
CLASH_GAP = timedelta(hours=4)

# Lookahead window for the schedule.
SCHEDULE_HORIZON = timedelta(days=10)

# Lookback windows for the participation and teammate rankings.
PARTICIPATION_WINDOW = timedelta(weeks=2)
PARTNER_WINDOW = timedelta(weeks=3)

# Matches older than this are archived.
RETENTION = timedelta(weeks=4)

# Most recent period, held out as the test set. Models are trained on earlier matches.
HOLDOUT = timedelta(weeks=4)

# Exclusive upper age limits, in years, for children and minors.
CHILD_AGE = 10
ADULT_AGE = 18

# Default IDs for the single-person reports.
WALK_IN_PLAYER_ID = 17
CHIEF_ORGANISER_ID = 1

_pinned_time: datetime | None = None


def current_time() -> datetime:
    """Return the default ``now`` for jobs: the pinned time if set, otherwise the system time."""
    return _pinned_time or datetime.now().replace(microsecond=0)


def pin_clock(as_of: datetime | None) -> None:
    """Override the current time for jobs in this process, e.g. for a backfill. None resets it."""
    global _pinned_time
    _pinned_time = as_of
