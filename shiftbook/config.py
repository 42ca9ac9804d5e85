"""Run metadata and attendance policy configuration."""

from dataclasses import dataclass, field
from datetime import date
from uuid import uuid4

# Default business date for the ``(spark, data_dir)`` entry points.
AS_OF_DATE = date(2024, 5, 3)

# Default planning and reporting period (both bounds inclusive).
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2024, 4, 30)


@dataclass(frozen=True)
class RunContext:
    """Metadata set once per run and shared by every row the run inserts or logs."""

    run_date: date = field(default_factory=date.today)
    run_id: str = field(default_factory=lambda: str(uuid4()).upper())
    created_by: str = "BE"
    timesheet_status: str = "AUTH"
    assignment_no: int = 1


@dataclass(frozen=True)
class Policy:
    """Opt-in changes to the standard attendance rules.

    The standard rules have known defects, but historical payslips depend on them, so each fix must
    be enabled explicitly.

    Attributes:
        punch_direction: only IN punches can open a day and only OUT punches can close it.
        overnight_shifts: a shift whose end time precedes its start time runs into the next day,
            and punches after midnight are attributed to the shift's start date.
        true_early_leaving: early minutes measure leaving before the shift ends, not staying late.
        open_ended_deviations: a deviation with no end date applies indefinitely from its start date.
        seed_absences: insert an absence row for scheduled employees with no recorded activity.
        overwrite_stale: a reopened row is overwritten with the new values, including nulls.
        legacy_minutes: derive minutes from hours truncated to seven decimals, which can lose a minute.
    """

    punch_direction: bool = False
    overnight_shifts: bool = False
    true_early_leaving: bool = False
    open_ended_deviations: bool = False
    seed_absences: bool = False
    overwrite_stale: bool = False
    legacy_minutes: bool = False


STANDARD_POLICY = Policy()

CORRECTED_POLICY = Policy(
    punch_direction=True,
    overnight_shifts=True,
    true_early_leaving=True,
    open_ended_deviations=True,
    seed_absences=True,
    overwrite_stale=True,
)
