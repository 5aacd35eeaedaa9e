"""Helpers for full-refresh Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markwise.sources import files

# Unlike Spark's default codec, zstd also compresses hexadecimal IDs and dictionary indices.
COMPRESSION = "zstd"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def overwrite_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table at `<folder>/<name>` and read it back."""
    spark = df.sparkSession
    location = f"{folder}/{name}"
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(location)
    files.register_owned_folder(spark, location)
    return spark.read.schema(df.schema).parquet(location)
