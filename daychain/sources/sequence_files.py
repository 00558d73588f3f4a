"""Read and write SequenceFiles of report ids and payloads. Spark supports them only via RDDs."""

from pyspark.sql import DataFrame, SparkSession

from daychain.schemas import REPORTS

SNAPPY_CODEC = "org.apache.hadoop.io.compress.SnappyCodec"

_TEXT = "org.apache.hadoop.io.Text"
_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
_COMPRESS = "mapreduce.output.fileoutputformat.compress"


def write_sequence_files(
    reports_df: DataFrame, path: str, *, codec: str = SNAPPY_CODEC
) -> None:
    """Write ``id`` and ``val`` as text keys and values to the new directory ``path``.

    Block compression keeps the files splittable. The format does not support nulls, so they are
    written as empty strings; all other values are preserved exactly.
    """
    records_rdd = reports_df.selectExpr(
        "coalesce(id, '')", "coalesce(val, '')"
    ).rdd.map(tuple)
    records_rdd.saveAsNewAPIHadoopFile(
        path,
        _OUTPUT_FORMAT,
        keyClass=_TEXT,
        valueClass=_TEXT,
        conf={
            _COMPRESS: "true",
            f"{_COMPRESS}.codec": codec,
            f"{_COMPRESS}.type": "BLOCK",
        },
    )


def read_sequence_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory or glob of SequenceFiles with text keys and values as ``id`` and ``val``."""
    sc = spark.sparkContext
    records_rdd = sc.sequenceFile(path, _TEXT, _TEXT, minSplits=sc.defaultParallelism)
    return spark.createDataFrame(records_rdd, REPORTS, verifySchema=False)
