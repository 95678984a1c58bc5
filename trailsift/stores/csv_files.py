"""Spreadsheet-compatible UTF-8 CSV that round-trips every value unchanged."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Spark reads a field as null if it is unquoted and empty or if it equals ``nullValue``. A
# sentinel of Unicode noncharacters leaves only the first case, so "" stays an empty string.
_NULL_SENTINEL = "\ufdd0\ufdef"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(**_CSV_OPTIONS)


def csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a reader that fails on any file whose header does not match the schema."""
    reader = spark.read.format("csv").schema(schema)
    return reader.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=_NULL_SENTINEL
    )
