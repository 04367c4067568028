"""Readers for manually maintained lookup files: CSV with a header, and JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffmill.schemas import LOOKUP_HEADERS

_LINE_NUMBER_COLUMN = "ordinal"


def read_csv_list(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a UTF-8 CSV file into the declared ``schema``, without type inference.

    Columns are matched by English name or Japanese header, in any order; extra columns are
    ignored. If the schema has an ``ordinal`` and the file does not, it is derived from line order.
    """
    raw_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    if _LINE_NUMBER_COLUMN not in raw_df.columns:
        # A multi-line CSV file is not splittable, so these IDs increase in line order.
        raw_df = raw_df.withColumn(
            _LINE_NUMBER_COLUMN, F.monotonically_increasing_id() + 1
        )
    columns = []
    for field in StructType.fromDDL(schema):
        header = (
            field.name
            if field.name in raw_df.columns
            else LOOKUP_HEADERS.get(field.name)
        )
        if header not in raw_df.columns:
            raise ValueError(f"{path} has no column for {field.name}")
        columns.append(raw_df[header].cast(field.dataType).alias(field.name))
    return raw_df.select(*columns)


def read_month_codes_json(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON object like ``{"01": "613,612"}`` as rows of ``month_codes``."""
    entries = F.from_json("value", "map<string,string>", {"mode": "FAILFAST"})
    document = spark.read.text(path, wholetext=True)
    return document.select(F.explode(entries).alias("month_key", "measure_codes"))
