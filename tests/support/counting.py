"""Count how often rows are computed."""

from pyspark.sql import DataFrame, SparkSession


class RowCounter:
    """Count the rows that tasks read from instrumented DataFrames, using an accumulator."""

    def __init__(self, spark: SparkSession):
        self._seen = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._seen.value

    def watch(self, df: DataFrame) -> DataFrame:
        """Wrap ``df`` so that its rows are counted every time it is evaluated."""
        accumulator = self._seen

        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)
