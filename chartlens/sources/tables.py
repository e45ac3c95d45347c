"""Readers for the raw inputs of the chart job, with declared schemas.

Numeric fields of charts and track metadata arrive as text and stay text here;
the cleaning operators parse them.  Optional inputs that are absent become empty
DataFrames of the declared schema, so downstream plans keep a stable shape.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    LongType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SIMPLE: dict[str, DataType] = {
    "STRING": StringType(),
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "ARRAY<STRING>": ArrayType(StringType()),
}


def schema_of(ddl: str) -> StructType:
    """A flat schema from ``name TYPE, ...`` text (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _SIMPLE[type_name.strip().upper()], True))
    return StructType(fields)

CHARTS_SCHEMA = schema_of(
    "title STRING, artist STRING, rank STRING, date STRING, url STRING, region STRING, "
    "chart STRING, trend STRING, streams STRING, ord BIGINT"
)

TRACK_META_SCHEMA = schema_of(
    "Uri STRING, Country STRING, Title STRING, Artist STRING, Genre STRING, "
    "danceability STRING, energy STRING, acoustics STRING, valence STRING, tempo STRING, "
    "speechiness STRING, instrumentalness STRING, liveliness STRING, Popularity STRING, "
    "Artist_followers STRING, Top10_dummy STRING, Top50_dummy STRING, Release_date STRING, "
    "ord BIGINT"
)

EXTRA_AUDIO_SCHEMA = schema_of(
    "track_id STRING, artists STRING, album_name STRING, track_name STRING, popularity BIGINT, "
    "duration_ms BIGINT, explicit BOOLEAN, danceability DOUBLE, energy DOUBLE, tempo DOUBLE, "
    "track_genre STRING"
)

GENRE_RULES_SCHEMA = schema_of("priority INT, key STRING, category STRING")

KEYWORD_RULES_SCHEMA = schema_of(
    "priority INT, category STRING, keywords ARRAY<STRING>"
)

RAW_FEED_SCHEMA = schema_of(
    "fetch_id BIGINT, source STRING, market STRING, fetched_at TIMESTAMP, payload STRING"
)

SCHEMAS: dict[str, StructType] = {
    "charts": CHARTS_SCHEMA,
    "track_meta": TRACK_META_SCHEMA,
    "extra_audio": EXTRA_AUDIO_SCHEMA,
    "genre_rules": GENRE_RULES_SCHEMA,
    "keyword_rules": KEYWORD_RULES_SCHEMA,
    "raw_feed": RAW_FEED_SCHEMA,
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system, so any cluster store works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: bool = True,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one input with a declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (header CSV with doubled quotes).  A missing
    required input raises; a missing optional one is an empty typed DataFrame.
    """
    if not path_exists(spark, path):
        if required:
            raise FileNotFoundError(f"required input is missing: {path}")
        return spark.createDataFrame([], schema)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .csv(path)
        )
    df = spark.read.parquet(path)
    # Keep only declared columns, cast to the declared types.
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(df[field.name].cast(field.dataType).alias(field.name))
    out = df.select(*cols)
    missing = [f for f in schema.fields if f.name not in present]
    if missing:
        from pyspark.sql import functions as F

        out = out.select(
            *out.columns,
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing],
        )
    return out


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str, required: bool = True) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema of ``name``."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS[name], required=required)


class ChartInputs:
    """Lazily loaded raw inputs of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def charts(self) -> DataFrame:
        return load(self.spark, self.data_dir, "charts", required=True)

    @property
    def track_meta(self) -> DataFrame:
        return load(self.spark, self.data_dir, "track_meta", required=False)

    @property
    def extra_audio(self) -> DataFrame:
        return load(self.spark, self.data_dir, "extra_audio", required=False)

    @property
    def genre_rules(self) -> DataFrame:
        return load(self.spark, self.data_dir, "genre_rules")

    @property
    def keyword_rules(self) -> DataFrame:
        return load(self.spark, self.data_dir, "keyword_rules")

    @property
    def raw_feed(self) -> DataFrame:
        return load(self.spark, self.data_dir, "raw_feed", required=True)
