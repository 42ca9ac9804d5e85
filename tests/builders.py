"""Helpers for building small input tables and collecting results for comparison."""

from collections import Counter
from datetime import date, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shiftbook import schemas
from shiftbook.statements import load_statement

SCHEMAS = {
    "punches": schemas.PUNCHES,
    "punch_files": schemas.PUNCH_FILES,
    "punch_exports": schemas.PUNCH_EXPORTS,
    "assignments": schemas.ASSIGNMENTS,
    "roster": schemas.ROSTER,
    "deviations": schemas.DEVIATIONS,
    "shifts": schemas.SHIFTS,
    "holidays": schemas.HOLIDAYS,
    "timesheet": schemas.TIMESHEET,
    "failures": schemas.FAILURES,
}

DAY = date(2024, 3, 4)
UNIT = 1

SHIFTS = [
    (unit, code, 1, start, end, tolerance)
    for unit in (1, 2)
    for code, start, end, tolerance in [
        ("GEN", "09:00:00", "18:00:00", 10),
        ("MOR", "06:00:00", "14:00:00", 5),
        ("NGT", "22:00:00", "06:00:00", 10),
        ("OFF", "00:00:00", "00:00:00", None),
    ]
]

_id_counter = count(1)


def add_rows(
    folder,
    table,
    rows,
    file_prefix="part",
    alter=lambda arrow_table: arrow_table,
    **options,
):
    """Append a Parquet file to a table and return its path. Rows are tuples, or dicts that may omit null columns."""
    column_names = SCHEMAS[table].fieldNames()
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    path = (
        Path(folder) / f"{table}.parquet" / f"{file_prefix}-{next(_id_counter)}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        alter(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table]))),
        path,
        **options,
    )
    return path


def make_column_renamer(column):
    """Return a transform that causes a schema mismatch by renaming a column."""
    return lambda table: table.rename_columns({column: "another_name"})


def make_column_retyper(column, data_type=pa.int32()):
    """Return a transform that causes a schema mismatch by replacing a column with 7s cast to ``data_type``."""
    return lambda table: table.drop_columns(column).append_column(
        column, pa.array(["7"] * len(table)).cast(data_type)
    )


def corrupt_row_group(path, row_group=0, offset=0):
    """Overwrite four bytes of a row group's first column chunk to simulate corruption."""
    chunk = pq.read_metadata(path).row_group(row_group).column(0)
    with open(path, "r+b") as file:
        file.seek((chunk.dictionary_page_offset or chunk.data_page_offset) + offset)
        file.write(b"\xff" * 4)
    return path


def write_tables(folder, **rows):
    """Write all input tables, leaving unspecified ones empty."""
    assert rows.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        add_rows(folder, table, rows.get(table, []))
    return str(folder)


def at(time, day=DAY):
    return time and datetime.fromisoformat(f"{day} {time}")


def punch(employee, time, flag="IN", day=DAY, file="a.csv"):
    return (employee, str(day), time, flag, file)


def assigned(employee, unit=UNIT):
    return (unit, employee, "A", date(2020, 1, 1), None)


def rostered(employee, shift="GEN", day=DAY):
    return (UNIT, employee, day, shift)


def build_master_tables(*employees):
    """Build master tables that roster the given employees on the general shift on `DAY`."""
    return {
        "assignments": [assigned(employee) for employee in employees],
        "roster": [rostered(employee) for employee in employees],
        "shifts": SHIFTS,
    }


def stored(employee, time_in, time_out, day=DAY, **overrides):
    return {
        "prim_guid": f"row-{next(_id_counter)}",
        "master_ou": UNIT,
        "employee_code": employee,
        "tmsht_date": day,
        **dict.fromkeys(schemas.IN_COLUMNS, at(time_in, day)),
        **dict.fromkeys(schemas.OUT_COLUMNS, at(time_out, day)),
        **overrides,
    }


def _to_hashable(value):
    if isinstance(value, float):
        return f"{value:.9g}"
    return tuple(value) if isinstance(value, list) else value


def _to_multiset(rows):
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def collect_multiset(df, *columns):
    """Collect the given columns (all by default) as a multiset of tuples."""
    return _to_multiset(df.select(*columns or "*").collect())


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a list of tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_statement(name, folder):
    """Run a named SQL statement in DuckDB on the tables in ``folder``; return column names and a row multiset."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(load_statement(name))
        return [column[0] for column in result.description], _to_multiset(
            result.fetchall()
        )
