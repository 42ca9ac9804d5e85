"""Declared schemas of the input tables, and the join keys shared by the jobs.

Timestamps are wall-clock times without a time zone. Every ``*_hours`` column holds minutes.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
OVERTIME = DecimalType(15, 4)
OVERTIME_TOTAL = DecimalType(25, 4)

UNIT_EMPLOYEE = ["master_ou", "employee_code"]
EMPLOYEE_DAY = ["employee_code", "attendance_date"]
WORK_DAY = ["master_ou", "employee_code", "attendance_date"]


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable fields of the given types."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


PUNCH_VALUES = columns(
    employee_code=TEXT, attendance_date=TEXT, attendance_time=TEXT, io_flag=TEXT
)

PUNCHES = columns(PUNCH_VALUES, file_name1=TEXT)

PUNCH_FILES = columns(file_name1=TEXT, site_code=TEXT, landed_at=TIME, consumed_at=TIME)

PUNCH_EXPORTS = columns(file_name1=TEXT, file_text=TEXT)

ASSIGNMENTS = columns(
    master_ou_code=LONG,
    employee_code=TEXT,
    assignment_auth_status=TEXT,
    assignment_effective_from_date=DATE,
    assignment_effective_to_date=DATE,
)

ROSTER = columns(
    master_ou=LONG, employee_code=TEXT, schedule_date=DATE, shift_code=TEXT
)

DEVIATIONS = columns(
    master_ou=LONG,
    employee_code=TEXT,
    eff_from_date=DATE,
    eff_to_date=DATE,
    deviate_shift_to=TEXT,
)

SHIFTS = columns(
    master_ou=LONG,
    shift_code=TEXT,
    language_code=INT,
    shift_start_time=TEXT,
    shift_end_time=TEXT,
    shift_tolerance_limit=INT,
)

HOLIDAYS = columns(holiday_date=DATE)

TIMESHEET = columns(
    prim_guid=TEXT,
    row_version=INT,
    guid=TEXT,
    employee_code=TEXT,
    assignment_no=INT,
    tmsht_date=DATE,
    tmsht_from_date=TIME,
    rounded_from_date=TIME,
    tmsht_to_date=TIME,
    rounded_to_date=TIME,
    exception_status=TEXT,
    timesheet_status=TEXT,
    master_ou=LONG,
    empng_ou=LONG,
    empin_ou=LONG,
    tmprc_ou=LONG,
    tmsch_ou=LONG,
    createdby=TEXT,
    createddate=DATE,
    clock_in_date=TIME,
    clock_out_date=TIME,
    regular_hours=INT,
    ot_hours=OVERTIME,
    late_hours=INT,
    early_hours=INT,
    shift=TEXT,
)

# The timesheet stores the clock-in and clock-out times in three columns each.
IN_COLUMNS = ["tmsht_from_date", "rounded_from_date", "clock_in_date"]
OUT_COLUMNS = ["tmsht_to_date", "rounded_to_date", "clock_out_date"]
METRIC_COLUMNS = ["regular_hours", "ot_hours", "late_hours", "early_hours"]

# A timesheet row without its IDs, redundant columns and audit fields.
TIMESHEET_SUMMARY = columns(
    master_ou=LONG,
    employee_code=TEXT,
    tmsht_date=DATE,
    tmsht_from_date=TIME,
    tmsht_to_date=TIME,
    shift=TEXT,
    regular_hours=INT,
    ot_hours=OVERTIME,
    late_hours=INT,
    early_hours=INT,
    exception_status=TEXT,
)

FAILURES = columns(
    empcode=TEXT,
    attendance_date=TEXT,
    attendance_time=TEXT,
    io_flag=TEXT,
    file_name1=TEXT,
    run_date=DATE,
    status=TEXT,
    err_id=INT,
    err_desc=TEXT,
)
