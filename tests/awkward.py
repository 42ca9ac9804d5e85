"""Generate random tables with many nulls, ties, duplicates and boundary values.

All data is synthetic, including the malformed strings. Values are drawn from small pools,
so that key collisions are frequent.
"""

import random
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from shiftbook.sources.exports import HEADER

EMPLOYEES = [
    "A",
    "A ",
    "a",
    " A",
    "B",
    "B",
    "C",
    "D  ",
    "",
    "\u00e9",
    "e\u0301",
    "\uff21",
    "\U0001f600",
]
UNITS = [1, 1, 1, 2, 2**40]
SHIFT_CODES = ["GEN", "MOR", "NGT"] * 4 + [
    "GEN ",
    "OFF",
    "OFF ",
    "FLEX",
    "gen",
    "NEW",
    "",
]
FLAGS = ["IN"] * 5 + ["OUT"] * 5 + ["IN  ", "OUT      ", "in", " IN", "BRK", ""]
STATUSES = ["EXOK", "EXOK", "EXOK ", "EXMO", "EXMO ", "EXMI", "EXAB", "exok"]

# Twelve days around a daylight saving time transition, plus the boundaries of the date ranges that jobs use.
DAYS = [date(2024, 3, 3) + timedelta(offset) for offset in range(12)] + [
    date.fromisoformat(text)
    for text in "1960-06-01 2024-01-01 2024-02-29 2024-04-30 2024-05-02 2024-05-03 2024-05-04".split()
]

# Punch times fall on or near the boundaries of shifts, matching windows and gaps.
HOURS = [0, 2, 2, 6, 8, 9, 9, 10, 14, 18, 18, 22]
MILLISECONDS = [0] * 6 + [
    -1,
    1,
    900,
    5000,
    5001,
    60_000,
    60_001,
    600_000,
    600_001,
    -600_001,
]

BAD_DATES = [
    "",
    "2024-02-30",
    "2024-3-04",
    "1752-12-31",
    "04/03/2024",
    "31/02/2024",
    " 20240304",
]
BAD_DATES += [
    "2024-03-04\n",
    "\t2024-03-04",
    "2024-03-04T",
    "2024-03-04 24:00",
    "\uff12024-03-04",
]
BAD_TIMES = [
    "24:00",
    "9:5",
    "09:00:60",
    "09:00:00.",
    "09:00:00.1234",
    "09:00:00Z",
    "09:00\n",
    "\t",
]
BAD_TIMES += [
    "12:00:01 AM",
    "12:30:00 PM",
    " 1:05:00 PM",
    "0:30:00 AM",
    "1:05:00 pm",
    "1:05 PM",
]
SHIFT_TIMES = {
    "GEN": [("09:00:00", "18:00:00"), ("09:00:00", "18:10:00"), ("9:00", "18:00:00.5")],
    "MOR": [("06:00:00", "14:00:00"), (" 02:00:00", "10:00:00")],
    "NGT": [("22:00:00", "06:00:00"), ("02:00:00", "00:00:00")],
    "OFF": [("00:00:00", "00:00:00")],
    "FLEX": [(None, None), ("25:00:00", "14:00:00"), ("08:00:00", "")],
}
CSV_LINES = [
    HEADER,
    "",
    " ",
    ",,,",
    "A,2024-03-04,09:00,IN",
    ' A ,"","9:00",OUT',
    "A;x;y;z",
    "A,b,c",
]
CSV_LINES += [
    '"A,1","say ""hi""","""",x',
    'A"B,b,c,d',
    '"A"x,b,c,d',
    '"A,b,c,d',
    "a,b,c,d,e",
]
CSV_LINES += [
    "a\rb,c,d,e\r",
    "\ufeff" + HEADER,
    '"' + '""x' * 5000 + '",b,c,d',
    "a\u2028,b,c,d\x85",
]


class _RandomRowGenerator(random.Random):
    def maybe(self, value, null_share=0.04):
        return None if self.random() < null_share else value

    def pick(self, values, null_share=0.04):
        return self.maybe(self.choice(values), null_share)

    def moment(self, day):
        hour_start = datetime.combine(day, time(self.choice(HOURS)))
        return hour_start + timedelta(milliseconds=self.choice(MILLISECONDS))

    def repeated(self, rows):
        return rows + self.choices(rows, k=len(rows) // 10)

    def period(self):
        start = self.choice(DAYS)
        end = start + timedelta(self.choice([-1, 0, 0, 1, 2, 5, 70]))
        return self.maybe(start), self.pick([end] * 12 + [date.max], null_share=0.1)

    def punch(self, file):
        timestamp = self.moment(self.choice(DAYS))
        date_str = str(timestamp.date())
        time_str = timestamp.time().isoformat("milliseconds")
        times = [time_str] * 8 + [
            f" {time_str} ",
            time_str[:8],
            time_str[:5],
            time_str[:10].removeprefix("0"),
            " ",
        ]
        dates = [date_str] * 8 + [
            f" {date_str}  ",
            f"{date_str}T7:30",
            f"{date_str} 23:59:59.999",
        ]
        return (
            self.pick(EMPLOYEES),
            self.pick(dates),
            self.pick(times),
            self.pick(FLAGS),
            file,
        )

    def timesheet_row(self, row_index):
        day = self.choice(DAYS)
        time_in = self.moment(day)
        time_out = self.moment(day + timedelta(self.choice([0, 0, 0, 1])))
        if self.random() < 0.6:
            time_out = time_in + timedelta(minutes=self.choice([0, 480, 481, 500]))
        time_in = self.maybe(time_in, 0.15)
        time_out = self.maybe(time_out, 0.15)
        return {
            "prim_guid": f"{self.getrandbits(16):04X}-{row_index}",
            "row_version": self.pick([0, 1], 0.2),
            "employee_code": self.pick(EMPLOYEES[:6]),
            "master_ou": self.pick(UNITS),
            "tmsht_date": self.maybe(day),
            "tmsht_from_date": time_in,
            "rounded_from_date": self.maybe(time_in),
            "clock_in_date": time_in,
            "tmsht_to_date": time_out,
            "rounded_to_date": time_out,
            "clock_out_date": self.maybe(time_out),
            "exception_status": self.pick(STATUSES),
            "timesheet_status": self.pick(["AUTH", "AUTH ", "PA", "auth"]),
            "regular_hours": self.pick([0, 480, 500, -5], 0.2),
            "ot_hours": self.pick([Decimal(0), Decimal("12.5")], 0.6),
            "late_hours": self.pick([0, 7, 7, 30, -3], 0.5),
            "early_hours": self.pick([-20], 0.7),
            "shift": self.pick(SHIFT_CODES, 0.1),
        }


def _malformed_punches():
    rows = [("A", text, "09:00", "IN", "bad-date") for text in BAD_DATES]
    rows += [
        ("B", day, text, "OUT", "bad-time")
        for text in BAD_TIMES
        for day in ("2024-03-04", None)
    ]
    return rows + [
        ("B", "20240304", "11:59:59 PM", "SIXSIX", "bad-date"),
        ("B", "2024-03-04", "09:00", "SIXSIX", "bad-flag"),
        ("x" * 61, "2024-03-04", None, None, "bad-code"),
        ("\U0001f600" * 60 + "  ", "1753-01-01", "0:00", "\U0001f600" * 5, "f1"),
    ]


def _chained_arrival_punches():
    """Return IN punches five seconds apart, so that only consecutive badges count as arriving together."""
    return [
        (badge, str(day), f"07:00:{5 * index:02d}", "IN", "gate")
        for index, badge in enumerate(["R3", "R1", "R4", "R2", "R5"])
        for day in DAYS[: 7 if badge == "R5" else 9]
    ]


def _valid_exports(punches):
    """Build one export per employee, so daily results do not depend on file order. Emit each under two names."""
    employee_lines = defaultdict(list)
    for *values, _ in punches[:300]:
        employee_lines[(values[0] or "").rstrip(" ")].append(
            ",".join(value or "" for value in values)
        )
    return [
        (f"{prefix} {employee}", "\n".join(lines))
        for employee, lines in employee_lines.items()
        for prefix in ("sent", "resent")
    ]


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomRowGenerator(seed)
    registered_files = [f"f{index}" for index in range(12)] + [
        "bad-date",
        "bad-time",
        "bad-code",
    ]
    files = [*registered_files, "f1 ", "F1", "", "bad-flag", None]
    punches = [rng.punch(rng.choice(files)) for _ in range(700)] + _malformed_punches()
    punches = rng.repeated(punches)
    original_rows = [row[:4] for row in punches if row[4] == "f2"]
    punches += [
        (*row, name) for row in original_rows for name in ("again", "again and more")
    ]
    punches += [(*original_rows[0], "again and more"), *_chained_arrival_punches()]
    failed_punches = [
        rng.punch(rng.pick(registered_files, 0.2)) for _ in range(80)
    ] + _malformed_punches()
    return {
        "punches": punches,
        "punch_files": [("gate", "S1", datetime(2024, 3, 5), None)]
        + [
            (name, rng.pick(["S1", "S2"], 0.2), landed_at, rng.maybe(landed_at, 0.7))
            for name in [*registered_files, "never landed"]
            for landed_at in [rng.moment(rng.choice(DAYS[5:9]))]
        ],
        "punch_exports": [("null", None), ("empty", "")]
        + [
            (f"export-{index}", bom + line_ending.join(rng.sample(CSV_LINES, 12)))
            for index, (bom, line_ending) in enumerate(
                [("", "\n"), ("\ufeff", "\r\n")] * 3
            )
        ]
        + _valid_exports(punches),
        "assignments": rng.repeated(
            [
                (
                    rng.pick(UNITS, 0.15),
                    rng.pick(EMPLOYEES),
                    rng.pick(["A", "A", "A ", "P", "a"]),
                )
                + rng.period()
                for _ in range(140)
            ]
        ),
        "roster": rng.repeated(
            [
                (
                    rng.pick(UNITS),
                    rng.pick(EMPLOYEES),
                    rng.pick(DAYS),
                    rng.pick(SHIFT_CODES, 0.1),
                )
                for _ in range(500)
            ]
        ),
        "deviations": rng.repeated(
            [
                (
                    rng.pick(UNITS),
                    rng.pick(EMPLOYEES),
                    *rng.period(),
                    rng.pick(SHIFT_CODES, 0.2),
                )
                for _ in range(50)
            ]
        ),
        "shifts": rng.repeated(
            [
                (
                    rng.maybe(unit),
                    code + padding,
                    rng.pick([1] * 6 + [2]),
                    *rng.choice(times),
                )
                + (rng.pick([0, 10, 10], 0.1),)
                for unit in sorted(set(UNITS))
                for code, times in SHIFT_TIMES.items()
                for padding in ("", " ")
            ]
        ),
        "holidays": [(DAYS[2],), (DAYS[2],), (date(2024, 2, 29),), (None,)],
        "timesheet": [rng.timesheet_row(index) for index in range(160)],
        "failures": rng.repeated(
            [
                (*row, rng.choice(DAYS[:2]), "F", rng.choice([1, 90]), "text")
                for row in failed_punches
            ]
        ),
    }
