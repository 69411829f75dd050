"""Build child tables from array columns that remain nested after one-level flattening."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unnest(df: DataFrame, array_column: str, position_column: str) -> DataFrame:
    """Explode an array of structs into rows, with a 1-based position and one column per field.

    A row with a null or empty array yields a single row with position 0 and null fields.
    """
    parent_columns = [name for name in df.columns if name != array_column]
    exploded_df = df.select(
        *parent_columns, F.posexplode_outer(array_column).alias("_place", "_item")
    )
    position = F.coalesce(F.col("_place") + 1, F.lit(0)).alias(position_column)
    return exploded_df.select(*parent_columns, position, "_item.*")
