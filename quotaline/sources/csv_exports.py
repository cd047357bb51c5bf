"""The four exports read from CSV files into their column types, with unreadable records told apart.

A folder of files per export is best at scale: texts may hold line breaks, so one
file is read by one task.  Files have a header line; every file of an export must
have the same columns in the same order, in whatever order that is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotaline.sources.exports import DECLARED_COLUMNS, MissingColumnError, export_path

UNPARSED = "unparsed_record"
# Marks an empty field without quotes, which is NULL; "" is an empty text.
NO_VALUE = "\x00no value\x00"


def column_type(name: str) -> str:
    """Type of an export's column, by its name."""
    endings = {"_id": "bigint", "_date": "date", "amount": "decimal(18,2)", "_at": "timestamp"}
    return next((kind for ending, kind in endings.items() if name.endswith(ending)), "string")


def fits(value: Column, kind: str) -> Column:
    """Whether a text can be read as ``kind`` without losing anything; NULL can."""
    read = value.try_cast(kind)
    good = read.isNotNull()
    if kind.startswith("decimal"):
        good &= read == value.try_cast("decimal(38,12)")
    elif kind == "date":
        good &= value.rlike(r"^\s*\d{4,}-\d\d-\d\d\s*$")
    elif kind == "timestamp":
        good &= value.rlike(r"^\s*\d{4,}-\d\d-\d\d[T ]\d\d:\d\d")
    return value.isNull() | F.coalesce(good, F.lit(False))


def read_csv_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All records of an export as texts; one with too many or too few fields has its text in ``UNPARSED``."""
    reader = spark.read.options(
        header=True, multiLine=True, lineSep="\n", escape='"', nullValue=NO_VALUE, enforceSchema=False,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, columnNameOfCorruptRecord=UNPARSED,
    )
    path = export_path(data_dir, name, "csv")
    columns = reader.csv(path).columns
    if missing := [c for c in DECLARED_COLUMNS[name] if c not in columns]:
        raise MissingColumnError(f"export {name!r} lacks declared column(s) {missing}")
    return reader.schema(StructType([StructField(c, StringType()) for c in [*columns, UNPARSED]])).csv(path)


def file_of(records: DataFrame) -> Column:
    """The file that a record of ``read_csv_records`` stands in; a filter on it leaves the other files unread."""
    return records.metadataColumn("_metadata")["file_path"]


def is_readable(name: str) -> Column:
    """Whether a record of ``read_csv_records`` has a fitting value in every declared column."""
    good = F.col(UNPARSED).isNull()
    for c in DECLARED_COLUMNS[name]:
        if column_type(c) != "string":
            good &= fits(F.col(c), column_type(c))
    return good


def typed(records: DataFrame, name: str) -> DataFrame:
    """The declared columns of readable records in their types."""
    return records.select(*[F.col(c).cast(column_type(c)).alias(c) for c in DECLARED_COLUMNS[name]])
