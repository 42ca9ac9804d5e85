"""Parse and validate raw punches, and summarise the validation results for each landed file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.config import STANDARD_POLICY, Policy, RunContext
from shiftbook.functions import punch_text
from shiftbook.functions.columns import total
from shiftbook.schemas import EMPLOYEE_DAY, PUNCHES

MAX_FLAG_LENGTH = 5
MAX_CODE_LENGTH = 60

# Failure log error codes. If several apply, the lowest is reported.
ERR_INVALID_DATE = 1
ERR_INVALID_TIME = 2
ERR_FLAG_TOO_LONG = 3
ERR_CODE_TOO_LONG = 4
ERR_RUN_FAILED = 90

# The row's delivery has a missing or mistyped column. Its values cannot be trusted, so it is never recovered.
ERR_SCHEMA_MISMATCH = 91

ERROR_MESSAGES = {
    ERR_INVALID_DATE: "date is not valid",
    ERR_INVALID_TIME: "time is not valid",
    ERR_FLAG_TOO_LONG: f"flag is longer than {MAX_FLAG_LENGTH} characters",
    ERR_CODE_TOO_LONG: f"employee code is longer than {MAX_CODE_LENGTH} characters",
}

# The status of every row in the failure log.
FAILED_STATUS = "F"

# Reasons a punch is invalid.
MALFORMED = "malformed"
INCOMPLETE = "incomplete"


def punch_error_code() -> Column:
    """Return the error code of a malformed raw row, otherwise null. Null values are not errors."""
    return (
        F.when(~punch_text.is_valid_date(F.col("attendance_date")), ERR_INVALID_DATE)
        .when(
            ~punch_text.is_valid_time_or_blank(F.col("attendance_time")),
            ERR_INVALID_TIME,
        )
        .when(F.length(F.rtrim("io_flag")) > MAX_FLAG_LENGTH, ERR_FLAG_TOO_LONG)
        .when(F.length(F.rtrim("employee_code")) > MAX_CODE_LENGTH, ERR_CODE_TOO_LONG)
    )


def error_message(err_id: Column) -> Column:
    """Look up the message for a `punch_error_code`."""
    return F.create_map(
        *[F.lit(part) for entry in ERROR_MESSAGES.items() for part in entry]
    )[err_id]


def _is_complete() -> Column:
    return F.col("employee_code").isNotNull() & F.col("attendance_date").isNotNull()


def invalid_reason() -> Column:
    """Return the reason a raw row cannot be staged, or null if it is valid."""
    return F.when(punch_error_code().isNotNull(), MALFORMED).when(
        ~_is_complete(), INCOMPLETE
    )


def validate_punches(punches: DataFrame) -> DataFrame:
    """Add ``err_id`` to every raw row."""
    return punches.withColumn("err_id", punch_error_code())


def parse_punch_columns() -> dict[str, Column]:
    """Return expressions for the trimmed codes, date and timestamp of a valid punch."""
    day = F.col("attendance_date")
    time = F.col("attendance_time")
    return {
        "employee_code": F.rtrim("employee_code"),
        "attendance_date": punch_text.cast_date(day),
        "attendance_date_time": punch_text.combine_date_time(
            punch_text.extract_date_text(day), time
        ),
        "io_flag": F.rtrim("io_flag"),
    }


def stage_punches(punches: DataFrame) -> DataFrame:
    """Return the valid punches, parsed with `parse_punch_columns`. Duplicates are kept."""
    parsed_columns = [
        value.alias(name) for name, value in parse_punch_columns().items()
    ]
    return punches.where(_is_complete() & punch_error_code().isNull()).select(
        *parsed_columns, "file_name1"
    )


def summarise_file_validation(punches: DataFrame) -> DataFrame:
    """Return the row count, malformed row count and lowest error code per file. Null names form one group."""
    return (
        validate_punches(punches)
        .groupBy("file_name1")
        .agg(
            F.count("*").alias("row_count"),
            F.count("err_id").alias("malformed_rows"),
            F.min("err_id").alias("err_id"),
        )
    )


def preaggregate_punches(
    punches: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Pre-aggregate raw punches for the timesheet job to reduce the data shuffled.

    Computes ``row_count``, ``first_punch`` and ``last_punch`` per file, employee and date.
    Invalid rows are grouped by file and ``err_id``, with null times. Policies that use punch direction
    also group by flag. Overnight reassignment needs every timestamp, so grouping would shuffle all
    rows for almost no reduction; under that policy, each input row produces one output row.
    """
    day = F.col("attendance_date")
    flag = F.rtrim("io_flag")
    parsed_columns = {
        "employee_code": F.rtrim("employee_code"),
        "attendance_date": punch_text.cast_date(day),
        "io_flag": (
            flag
            if policy.punch_direction or policy.overnight_shifts
            else F.lit(None).cast("string")
        ),
        "time": punch_text.combine_date_time(
            punch_text.extract_date_text(day), F.col("attendance_time")
        ),
    }
    is_valid = F.col("err_id").isNull() & _is_complete()
    parsed = validate_punches(punches).withColumns(
        {name: F.when(is_valid, value) for name, value in parsed_columns.items()}
    )
    keys = ["file_name1", "err_id", *EMPLOYEE_DAY, "io_flag"]
    time = F.col("time")
    if policy.overnight_shifts:
        preaggregated = parsed.select(*keys, F.lit(1).cast("long"), time, time)
    else:
        preaggregated = parsed.groupBy(keys).agg(F.count("*"), F.min(time), F.max(time))
    return preaggregated.toDF(*keys, "row_count", "first_punch", "last_punch")


def get_boundary_punches(preaggregated: DataFrame) -> DataFrame:
    """Return each group's first and last punch as staged punches. The others do not affect daily results."""
    first = F.col("first_punch")
    last = F.col("last_punch")
    time = F.explode(
        F.when(first == last, F.array(first)).otherwise(F.array(first, last))
    )
    time = time.alias("attendance_date_time")
    return preaggregated.where(first.isNotNull()).select(
        *EMPLOYEE_DAY, time, "io_flag", "file_name1"
    )


def summarise_preaggregated_files(preaggregated: DataFrame) -> DataFrame:
    """Compute the `summarise_file_validation` result from pre-aggregated punches, adding each file's ``dates``."""
    return (
        preaggregated.groupBy("file_name1", "attendance_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            total(F.when(F.col("err_id").isNotNull(), F.col("row_count"))).alias(
                "malformed_rows"
            ),
            F.min("err_id").alias("err_id"),
        )
        .groupBy("file_name1")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("malformed_rows").alias("malformed_rows"),
            F.min("err_id").alias("err_id"),
            F.collect_list("attendance_date").alias("dates"),
        )
    )


def get_consumed_files(punch_files: DataFrame) -> DataFrame:
    """Return the names of the files marked as consumed in the loader's tracking table."""
    return punch_files.where(F.col("consumed_at").isNotNull()).select("file_name1")


def build_failure_records(
    punches: DataFrame, err_id: Column, err_desc: Column, run: RunContext
) -> DataFrame:
    """Build failure log records, preserving the raw values so that they can be reprocessed."""
    return punches.select(
        *PUNCHES.fieldNames(),
        F.lit(run.run_date).alias("run_date"),
        F.lit(FAILED_STATUS).alias("status"),
        err_id.alias("err_id"),
        err_desc.alias("err_desc"),
    ).withColumnRenamed("employee_code", "empcode")


def failures_to_punches(failures: DataFrame) -> DataFrame:
    """Return the failure log rows with the column names of raw punches."""
    return failures.withColumnRenamed("empcode", "employee_code")


def summarise_new_failures(
    failures: DataFrame, previous_failures: DataFrame
) -> DataFrame:
    """Return the row count, file count and minimum description of newly logged failures, per error code."""
    signed = failures.withColumn("sign", F.lit(1)).unionByName(
        previous_failures.withColumn("sign", F.lit(-1))
    )
    net_counts = signed.groupBy("err_id", "file_name1", "err_desc").agg(
        F.sum("sign").alias("rows")
    )
    return (
        net_counts.where(F.col("rows") > 0)
        .groupBy("err_id")
        .agg(
            F.sum("rows").alias("logged_rows"),
            F.count_distinct(F.struct("file_name1")).alias("files"),
            F.min("err_desc").alias("err_desc"),
        )
    )
