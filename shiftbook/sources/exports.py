"""Parsing of the CSV files exported by the time clocks.

Spark's CSV reader silently repairs a truncated line or a stray quote, which would produce an incorrect
punch. Lines are therefore validated against a strict pattern, and malformed ones are returned unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.functions.columns import content_checksum
from shiftbook.operators.joins import prepare_for_skew_join
from shiftbook.schemas import PUNCH_VALUES
from shiftbook.sources.parquet import file_path

HEADER = ",".join(PUNCH_VALUES.fieldNames())

# Time clocks reuse file names, so a file is identified by its name and content digest.
FILE_KEY = ["file_name1", "digest"]

_LEADING_BYTE_ORDER_MARK = r"\A\x{FEFF}"

# Possessive quantifiers prevent a stack overflow in the regex engine on very long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(PUNCH_VALUES)) + r"\z"


def text_digest() -> Column:
    """Return the SHA-256 digest of an export's ``file_text``, treating null as an empty string."""
    return F.sha2(F.coalesce("file_text", F.lit("")), 256)


def explode_export_lines(exports: DataFrame) -> DataFrame:
    """Explode a table with one row per file into one row per line: ``file_name1``, ``digest`` and ``line``.

    Files are deduplicated by name and content. In a streaming query, this uses Spark's state store.
    Lines are repartitioned so that a large file is not parsed by a single task.
    """
    deduplicated = exports.withColumn("digest", text_digest()).dropDuplicates(FILE_KEY)
    text = F.regexp_replace("file_text", _LEADING_BYTE_ORDER_MARK, "")
    lines = deduplicated.select(
        *FILE_KEY, F.posexplode(F.split(text, r"\r?\n")).alias("place", "line")
    )
    return lines.repartition("digest", F.shiftright("place", 12)).drop("place")


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines at ``path`` with file name and digest. Large files are split, so the digest ignores line order."""
    file_name = F.substring_index(file_path(), "/", -1)
    line = F.regexp_replace("value", r"\r\z", "")
    lines = spark.read.text(path, lineSep="\n").select(
        file_name.alias("file_name1"), line.alias("line")
    )
    digests = lines.groupBy("file_name1").agg(
        content_checksum(["line"]).cast("string").alias("digest")
    )
    return lines.join(prepare_for_skew_join(digests), "file_name1")


def _unquote(field: Column) -> Column:
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))


def _split_fields(line: Column) -> Column:
    """Split a line into fields, or return null if its quoting is malformed. Only lines with quotes need the regex."""
    fields = [
        _unquote(F.regexp_extract(line, _LINE_PATTERN, index + 1))
        for index in range(len(PUNCH_VALUES))
    ]
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), F.array(fields)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into landing rows, skipping empty lines and headers. Values are not validated or trimmed.

    A line without exactly four fields gets null values, with its raw text in ``bad_line``.
    """
    line, fields = F.col("line"), F.col("fields")
    is_well_formed = F.array_size(fields).eqNullSafe(len(PUNCH_VALUES))
    values = [
        F.when(is_well_formed, F.nullif(F.get(fields, index), F.lit(""))).alias(name)
        for index, name in enumerate(PUNCH_VALUES.fieldNames())
    ]
    return (
        lines.where(~line.isin("", HEADER))
        .withColumn("fields", _split_fields(line))
        .select(*values, *FILE_KEY, F.when(~is_well_formed, line).alias("bad_line"))
    )
