"""Create DataFrames from small, fixed-size model artifacts."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, schema: str, *columns: Sequence
) -> DataFrame:
    """Create a DataFrame from the given column values, or an empty DataFrame if none are given.

    Using Arrow embeds the data in the query plan, so no Python worker is needed.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.table(list(columns) or [[]] * len(arrow_schema), schema=arrow_schema)
    )
