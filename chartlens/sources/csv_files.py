"""Chart deliveries in CSV files, with broken records set apart.

A record belongs to the charts table if it has exactly its fields.  Any other is kept
as it was written, so that nothing is lost and no field moves into a wrong column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chartlens.sources.tables import CHARTS_SCHEMA

BROKEN = "broken_record"

#: UTF-8 with a header line; quotes inside quoted fields are doubled, and records may hold
#: line breaks.  An unquoted empty field is NULL, a quoted one the empty string: the parser
#: reports the former as ``nullValue``, so a character that texts don't hold stands for it.
OPTIONS = {
    "header": "true", "enforceSchema": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
    "lineSep": "\n", "nullValue": "\u0000", "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN, "columnPruning": "false",
}


def read_charts_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files in a folder: the columns of the charts table and
    ``broken_record``.  One of both is NULL.

    A task reads whole files, as only the start of a file tells whether a line break is
    part of a field; so deliver many files of moderate size, not one large one.
    """
    text = StructType([StructField(f.name, StringType()) for f in CHARTS_SCHEMA] + [StructField(BROKEN, StringType())])
    rows = spark.read.schema(text).options(**OPTIONS).csv(path)
    return rows.select(*[F.when(F.col(BROKEN).isNull(), F.col(f.name)).cast(f.dataType).alias(f.name) for f in CHARTS_SCHEMA], BROKEN)
