"""Tests for Spark catalog tables, which the job uses for dynamic partition pruning and bucketed joins."""

from datetime import timedelta
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from shiftbook.plans.steps import daily_measures
from shiftbook.schemas import PUNCHES, ROSTER
from shiftbook.sources.namespace import Namespace
from shiftbook.sources.parquet import SchemaMismatch
from shiftbook.sources.store import Table
from tests.builders import DAY, punch, rostered, collect_sorted_rows, stored

WEEK = [DAY + timedelta(offset) for offset in range(7)]


def create_namespace(spark):
    name = f"hr_{uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {name}")
    return name


def find_large_table_scans(df):
    """Return each roster or timesheet scan with the plan node names between it and the nearest sort-merge join."""

    def walk(node, ancestors):
        if node.nodeName().strip().endswith((".roster", ".timesheet")):
            yield node, ancestors
        ancestors = (
            []
            if node.nodeName() == "SortMergeJoin"
            else ancestors if ancestors is None else [*ancestors, node.nodeName()]
        )
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i), ancestors)

    return list(walk(df._jdf.queryExecution().executedPlan(), None))


@pytest.fixture
def static_plans(settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def test_read_conforms_compatible_schemas_and_rejects_incompatible_ones(spark):
    namespace = Namespace(spark, create_namespace(spark))
    schema = "SHIFT_CODE string, master_ou int, employee_code string, schedule_date date, extra int"
    df = spark.createDataFrame([("GEN", 1, "A ", DAY, 0)], schema)
    namespace.save("narrow", df)
    namespace.save("lacking", df.drop("master_ou"))
    namespace.save("mistyped", df.withColumn("schedule_date", df["extra"]))

    conformed_df = namespace.read("narrow", ROSTER)
    assert (conformed_df.schema, collect_sorted_rows(conformed_df)) == (
        ROSTER,
        [rostered("A ")],
    )
    for table in ("lacking", "mistyped"):
        with pytest.raises(SchemaMismatch, match=table):
            namespace.read(table, ROSTER)


def test_bucketed_table_read_rejects_codes_with_trailing_spaces(spark):
    namespace = Namespace(spark, create_namespace(spark))
    df = spark.createDataFrame([rostered("A ")], ROSTER)
    namespace.save_bucketed("roster", df, "schedule_date", 2)
    df.select(spark.table(f"{namespace.name}.roster").columns).write.insertInto(
        f"{namespace.name}.roster"
    )
    with pytest.raises(PySparkException, match="trailing spaces"):
        namespace.read("roster", ROSTER).collect()
