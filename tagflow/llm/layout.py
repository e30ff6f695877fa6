"""Task output schemas, declared once for both Spark and Arrow."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema


class BatchSchema:
    def __init__(self, **columns: pa.DataType) -> None:
        self.arrow = pa.schema(columns)
        self.spark = from_arrow_schema(self.arrow)

    def batch(self, rows: Sequence[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(self.arrow)))
