"""Readers that handle schema drift across sample directories."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from paceline.functions.numbers import to_number
from paceline.runtime import filesystem
from paceline.runtime.sizing import create_small_df
from paceline.schemas import SAMPLES


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast columns to `schema` by name. Missing columns and uncastable values become null."""

    def cast_field(field: StructField) -> Column:
        if field.name not in df.columns:
            return lit(None).cast(field.dataType)
        if isinstance(field.dataType, DoubleType):
            return to_number(col(field.name))
        return col(field.name).try_cast(field.dataType)

    return df.select(
        *(cast_field(field).alias(field.name) for field in StructType.fromDDL(schema))
    )


def union_batches(
    spark: SparkSession, paths: Sequence[str], schema: str = SAMPLES
) -> DataFrame:
    """Union Parquet directories with different schemas, adding each one's index as `batch`.

    Spark's schema merging fails when a column is an integer in one directory and a double or
    string in another. Missing and empty directories are skipped.
    """
    batch_dfs = [
        conform_to_schema(spark.read.parquet(path), schema).withColumn(
            "batch", lit(index)
        )
        for index, path in enumerate(paths)
        if any(name[0] not in "._" for name in filesystem.list_names(spark, path))
    ]
    return reduce(
        DataFrame.unionByName,
        batch_dfs,
        create_small_df(spark, [], f"{schema}, batch int"),
    )
