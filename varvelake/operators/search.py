"""Per-row binary search over a small sorted list, without a join or a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from varvelake.functions.arrays import prevent_inlining


def with_count_at_most(
    df: DataFrame, input_col: str, sorted_json_values: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the number of given values less than or equal to ``input_col``.

    The values must be in ascending order and JSON-encoded. The binary search is unrolled into one
    projection per tree level. Spark compiles these with whole-stage code generation, whereas it
    would interpret a loop for every row.
    """
    level_type = ArrayType(df.schema[input_col].dataType)
    node_index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for height in reversed(range(len(sorted_json_values).bit_length())):
        level_values = sorted_json_values[2**height - 1 :: 2 ** (height + 1)]
        pivots = F.from_json(F.lit(f"[{','.join(level_values)}]"), level_type)
        branch_bit = F.when(F.get(pivots, node_index) <= F.col(input_col), 1).otherwise(
            0
        )
        df = df.withColumn(output_col, node_index * 2 + branch_bit)
    return df.withColumn(output_col, prevent_inlining(node_index))
