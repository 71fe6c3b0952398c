"""Small frames of literal rows built inside the plan.

A handful of rows computed on the driver (one aggregate row, a check
result) become a single-partition plan of literals, instead of a parallelized
Python RDD: no Python workers start, and joining such frames never produces
a cartesian product of many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def literal(value, data_type: DataType) -> Column:
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, MapType):
        if not value:
            return F.create_map().cast(data_type)
        pairs = []
        for k, v in value.items():
            pairs += [literal(k, data_type.keyType), literal(v, data_type.valueType)]
        return F.create_map(*pairs).cast(data_type)
    if isinstance(data_type, ArrayType):
        if not value:
            return F.array().cast(data_type)
        return F.array(*[literal(v, data_type.elementType) for v in value]).cast(data_type)
    if isinstance(data_type, StructType):
        return F.struct(*[literal(value[f.name], f.dataType).alias(f.name) for f in data_type.fields])
    return F.lit(value).cast(data_type)


def literal_frame(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """A DataFrame of ``rows`` (tuples, dicts or Rows) with ``schema``, one partition.

    All rows become one array of structs exploded by ``inline``: a single
    plan node however many rows there are.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    seed = spark.range(0, 1, 1, 1)
    structs = []
    for row in rows:
        values = row.asDict() if hasattr(row, "asDict") else (row if isinstance(row, dict) else dict(zip(schema.names, row)))
        structs.append(F.struct(*[literal(values[f.name], f.dataType).alias(f.name) for f in schema.fields]))
    if not structs:
        return seed.where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return seed.select(F.inline(F.array(*structs))).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row of ``df``.

    The one-row side is broadcast: its size is one row however large the
    data, so every task gets it without a shuffle of ``df``.
    """
    return df.crossJoin(F.broadcast(one_row))
