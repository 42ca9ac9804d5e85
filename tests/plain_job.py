"""Pure-Python reference implementation of the timesheet job, used to verify the Spark job.

Computes results day by day under any policy, from punches already validated and cast by the SQL statements.
"""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction

from shiftbook.config import AS_OF_DATE
from shiftbook.schemas import TIMESHEET_SUMMARY
from shiftbook.sources.tables import Tables
from tests.builders import run_statement

ONE_DAY = timedelta(days=1)
HOUR = timedelta(hours=1)


def rstrip_code(code):
    return code and code.rstrip(" ")


def nulls_last_key(*values):
    return [(value is None, value) for value in values]


def parse_time_on_day(day, text):
    for fmt in ("%H:%M", "%H:%M:%S", "%H:%M:%S.%f"):
        try:
            return datetime.combine(
                day, datetime.strptime((text or "").strip(" "), fmt).time()
            )
        except ValueError:
            continue
    return None


class ReferenceJob:
    def __init__(self, spark, data_dir, policy):
        tables = Tables(spark, data_dir)
        self.policy = policy
        self.usable = list(run_statement("stage_punches", data_dir)[1])
        self.failed_files = {
            row[0] for row in run_statement("landed_files", data_dir)[1] if row[3]
        }
        self.stored = tables.timesheet.select(TIMESHEET_SUMMARY.fieldNames()).collect()
        self.assignments = tables.assignments.collect()
        self.deviations = tables.deviations.collect()
        self.shifts = tables.shifts.collect()
        self.holidays = {day for (day,) in tables.holidays.collect()}
        self.roster = defaultdict(list)
        for unit, code, day, shift in tables.roster.collect():
            if None not in (unit, code, day):
                self.roster[unit, rstrip_code(code), day].append(rstrip_code(shift))

    def minutes(self, start, end):
        seconds = int(
            (end.replace(microsecond=0) - start.replace(microsecond=0)).total_seconds()
        )
        hours = Fraction(seconds, 3600)
        return int(
            (
                Fraction(int(hours * 10**7), 10**7)
                if self.policy.legacy_minutes
                else hours
            )
            * 60
        )

    def units(self, employee, day):
        return {
            unit
            for unit, code, status, start_date, end_date in self.assignments
            if (rstrip_code(code), rstrip_code(status)) == (employee, "A")
            if start_date and start_date <= day <= (end_date or day)
        }

    def shift(self, unit, employee, day):
        default_end_date = date.max if self.policy.open_ended_deviations else date.min
        active_deviations = [
            (day - start_date, rstrip_code(shift))
            for deviation_unit, code, start_date, end_date, shift in self.deviations
            if unit is not None
            and (deviation_unit, rstrip_code(code)) == (unit, employee)
            if start_date and start_date <= day <= (end_date or default_end_date)
        ]
        rostered = [
            (0, shift) for shift in self.roster.get((unit, employee, day), [None])
        ]
        return min(
            active_deviations or rostered,
            key=lambda candidate: nulls_last_key(*candidate),
        )[1]

    def hours(self, unit, employee, day):
        """Return the start, end, duration and tolerance of the day's shift."""
        key = (unit, self.shift(unit, employee, day), 1)
        candidates = [
            row[3:]
            for row in self.shifts
            if (row[0], rstrip_code(row[1]), row[2]) == key
        ]
        if None in key or not candidates:
            return None, None, None, None
        *time_strings, tolerance = min(
            candidates, key=lambda candidate: nulls_last_key(*candidate)
        )
        start, end = (parse_time_on_day(day, text) for text in time_strings)
        duration = self.minutes(start, end) if start and end else None
        if self.policy.overnight_shifts and (duration or 0) < 0:
            end, duration = end + ONE_DAY, duration + 1440
        return (
            start or parse_time_on_day(day, "0:00"),
            end or parse_time_on_day(day, "0:00"),
            duration,
            tolerance,
        )

    def timed_shifts(self, employee, day):
        shifts = [self.hours(unit, employee, day) for unit in self.units(employee, day)]
        return [
            (start, end) for start, end, duration, _ in shifts if (duration or 0) > 0
        ]

    def night_ends(self, employee, day):
        return [end for _, end in self.timed_shifts(employee, day) if end.date() > day]

    def ends_a_night(self, employee, day, time, is_out=False):
        if not (
            self.policy.overnight_shifts and self.night_ends(employee, day - ONE_DAY)
        ):
            return False
        cutoff = max(self.night_ends(employee, day - ONE_DAY)) + 4 * HOUR
        starts = [
            start
            for start, end in self.timed_shifts(employee, day)
            if end.date() == day and start < cutoff
        ]
        return time < (min(starts) + (HOUR if is_out else -HOUR) if starts else cutoff)

    def measure(self, key, time_in, time_out, has_punches):
        start, end, duration, tolerance = self.hours(*key)
        out_precedes_in = (
            self.policy.punch_direction and time_in and time_out and time_out < time_in
        )
        valid_out = None if out_precedes_in else time_out
        regular = self.minutes(time_in, valid_out or time_in) if time_in else None
        overtime = (
            regular - duration
            if None not in (regular, duration) and regular > duration
            else None
        )
        late = early = None
        if tolerance is not None:
            grace = timedelta(minutes=tolerance)
            if time_in and time_in > start + grace:
                late = self.minutes(start, time_in)
            if self.policy.true_early_leaving:
                flagged_early = (
                    time_in
                    and valid_out
                    and (duration or 0) > 0
                    and time_in < valid_out < end - grace
                )
            else:
                flagged_early = valid_out and valid_out > end + grace
            early = self.minutes(valid_out, end) if flagged_early else None
        if key[2] in self.holidays:
            regular, overtime = 0, regular
        status = (
            "EXMO" if valid_out in (None, time_in) else "EXOK" if time_in else "EXMI"
        )
        if not (has_punches or time_in or valid_out):
            status = (
                "EXOK"
                if self.shift(*key) in (None, "OFF") or key[2] in self.holidays
                else "EXAB"
            )
        return (
            time_in,
            valid_out,
            self.shift(*key),
            regular,
            overtime,
            late,
            early,
            status,
        )

    def days(self, punches):
        """Return recomputed metrics by (unit, employee, date), and the employee-days with overnight corrections."""
        punched_keys = set()
        in_times = defaultdict(set)
        out_times = defaultdict(set)
        for employee, day, time, flag, _ in punches:
            key = (
                employee,
                day - ONE_DAY * self.ends_a_night(employee, day, time, flag == "OUT"),
            )
            punched_keys.add(key)
            for times, direction in ((in_times, "IN"), (out_times, "OUT")):
                if flag == direction or not self.policy.punch_direction:
                    times[key].add(time)
        linked_day_pairs = []
        for unit, code, day, time_in, time_out, *_ in self.stored:
            employee = rstrip_code(code)
            overnight_times = [
                time
                for is_out, time in enumerate([time_in, time_out])
                if time
                and time.date() == day
                and self.ends_a_night(employee, day, time, is_out)
            ]
            if overnight_times:
                if unit is not None and unit in self.units(employee, day):
                    in_times[employee, day - ONE_DAY] |= {
                        min({time_in, time_out} - {None})
                    } - {max(overnight_times)}
                    out_times[employee, day - ONE_DAY].add(max(overnight_times))
                    linked_day_pairs.append(
                        {(employee, day - ONE_DAY), (employee, day)}
                    )
                time_in, time_out = (
                    time if time and time > max(overnight_times) else None
                    for time in (time_in, time_out)
                )
                if self.night_ends(employee, day):
                    time_in, time_out = time_out or time_in, None
            in_times[employee, day].add(time_in)
            out_times[employee, day].add(time_out)
        corrected_keys = set()
        while pending_pairs := [
            pair
            for pair in linked_day_pairs
            if pair & (punched_keys | corrected_keys) and not pair <= corrected_keys
        ]:
            corrected_keys.update(*pending_pairs)
        bounds = {
            key: (
                min(in_times[key] - {None}, default=None),
                max(out_times[key] - {None}, default=None),
            )
            for key in punched_keys | corrected_keys
        }
        daily_metrics = {
            (unit, *key): self.measure((unit, *key), *times, key in punched_keys)
            for key, times in bounds.items()
            for unit in self.units(*key)
        }
        return daily_metrics, corrected_keys

    def timesheet(self):
        """Return the multiset of timesheet rows after one run, in ``TIMESHEET_SUMMARY`` column order."""
        daily_metrics, corrected_keys = self.days(
            [row for row in self.usable if row[4] not in self.failed_files]
        )
        rows = []
        for unit, code, day, *old in self.stored:
            new = (
                old
                if unit is None
                else daily_metrics.get((unit, rstrip_code(code), day), old)
            )
            coalesced = [
                before if after is None else after
                for before, after in zip(old, new, strict=True)
            ]
            should_overwrite = (
                self.policy.overwrite_stale
                or (rstrip_code(code), day) in corrected_keys
            )
            rows.append((unit, code, day, *(new if should_overwrite else coalesced)))
        existing_keys = {
            (unit, rstrip_code(code), day)
            for unit, code, day, *_ in rows
            if unit is not None
        }
        rows += [
            (*key, *values)
            for key, values in daily_metrics.items()
            if key not in existing_keys
        ]
        if self.policy.seed_absences:
            attended_keys = {
                (rstrip_code(row[1]), row[2]) for row in rows if row[3] or row[4]
            }
            attended_keys |= {
                row[:2] for row in self.usable if row[4] in self.failed_files
            }
            rows += [
                (*key, None, None, self.shift(*key), None, None, None, None, "EXAB")
                for key in self.roster.keys() - existing_keys - daily_metrics.keys()
                if key[1:] not in attended_keys
                and key[2] < AS_OF_DATE
                and key[2] not in self.holidays
                if self.shift(*key) not in (None, "OFF")
                and key[0] in self.units(*key[1:])
            ]
        return Counter(rows)
