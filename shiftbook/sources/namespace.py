"""Access to the input tables through the Spark catalog.

The roster and the timesheet grow with employees and days. Partitioning them by date enables dynamic
partition pruning. Bucketing them by employee means that joins shuffle only the incoming batch.
"""

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftbook.functions.columns import BUCKET_COUNT_KEY, code
from shiftbook.sources.landing import PERIOD_PREFIX
from shiftbook.sources.parquet import SchemaMismatch, check_schema
from shiftbook.sources.settings import with_settings

# Where a folder of tables is expected, ``catalog:hr`` refers to the tables in the namespace ``hr``.
CATALOG_PREFIX = "catalog:"

# Column metadata key that marks a partition column.
PARTITIONED = "partitioned"

# Table property declaring that employee codes have no trailing spaces. Joins then use the codes as
# they are, since trimming the join key would stop Spark from using the table's bucketing.
TRIMMED_PROPERTY = "shiftbook.trimmed_employee_codes"


class Namespace:
    """A catalog namespace that holds the input tables by name."""

    def __init__(self, spark: SparkSession, name: str):
        # Let joins on unit, employee and date also use the bucketing by employee.
        self.spark = with_settings(
            spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        )
        self.name = name

    @property
    def home(self) -> str:
        """The path of the store whose published tables override those in the catalog."""
        return (
            f"{self.spark.catalog.getDatabase(self.name).locationUri}/shiftbook_store"
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def path(self, table: str) -> str:
        """Return the location of a table whose files are read as deliveries, and so must contain complete rows."""
        metadata = self._describe(table)
        partition_prefixes = {
            f"{name}=" for name in metadata.get("partition_columns", ())
        }
        if metadata.get("provider", "").lower() != "parquet" or partition_prefixes - {
            PERIOD_PREFIX
        }:
            raise SchemaMismatch(
                f"{self.name}.{table} should be Parquet, in no partitions but {PERIOD_PREFIX}*"
            )
        return metadata["location"]

    def places(self, table: str) -> list[str]:
        """Return the table's location in a list, which is empty if the table is missing or has no location."""
        location = self.has(table) and self._describe(table).get("location")
        return [location] if location else []

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table and conform it to ``schema``, selecting columns by name and widening types where safe."""
        qualified_name = f"{self.name}.{table}"
        metadata = self._describe(table)
        df = self.spark.table(qualified_name)
        column_names = {name.lower() for name in df.columns}
        check_schema(
            StructType([field for field in schema if field.name in column_names]),
            schema,
            qualified_name,
        )
        try:
            df = df.to(schema)
        except AnalysisException as error:
            raise SchemaMismatch(f"{qualified_name}: {error}") from error
        for name in set(metadata.get("partition_columns", ())) & set(df.columns):
            df = df.withMetadata(name, {PARTITIONED: True})
        is_bucketed = metadata.get("bucket_columns") == ["employee_code"]
        if not (
            is_bucketed and TRIMMED_PROPERTY in metadata.get("table_properties", {})
        ):
            return df
        is_trimmed = F.col("employee_code").eqNullSafe(F.rtrim("employee_code"))
        trim_check = F.assert_true(
            is_trimmed, f"{qualified_name} has an employee code with trailing spaces"
        ).isNull()
        return df.where(trim_check).withMetadata(
            "employee_code", {BUCKET_COUNT_KEY: int(metadata["num_buckets"])}
        )

    def save(self, table: str, df: DataFrame) -> None:
        """Create a Parquet table without partitioning or bucketing."""
        df.write.format("parquet").saveAsTable(f"{self.name}.{table}")

    def save_bucketed(
        self, table: str, df: DataFrame, date_column: str, num_buckets: int
    ) -> None:
        """Create a table partitioned by date and bucketed by trimmed employee code, one file per date and bucket."""
        trimmed = df.withColumn("employee_code", code("employee_code"))
        repartitioned = trimmed.repartition(
            F.col(date_column), F.pmod(F.hash("employee_code"), F.lit(num_buckets))
        )
        writer = (
            repartitioned.write.format("parquet")
            .partitionBy(date_column)
            .bucketBy(num_buckets, "employee_code")
        )
        writer.sortBy("employee_code").saveAsTable(f"{self.name}.{table}")
        set_property_sql = (
            f"ALTER TABLE IDENTIFIER(?) SET TBLPROPERTIES ('{TRIMMED_PROPERTY}' = true)"
        )
        self.spark.sql(set_property_sql, [f"{self.name}.{table}"])

    def _describe(self, table: str) -> dict:
        [(json_text,)] = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?) AS JSON", [f"{self.name}.{table}"]
        ).collect()
        return json.loads(json_text)
