"""Input table readers. Declared schemas are always applied so that codes are read as strings."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.schemas import INPUT_SCHEMAS
from marketframe.sources.folders import Folder


def input_path(data_dir: str, name: str) -> str:
    """Return the path of input table ``name``, which may be a single Parquet file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables from ``data_dir``, in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read one input table as a stream, picking up new files as they arrive.

    The table may be partitioned. If a partition column is in the declared schema, at least one
    partition must exist when the stream starts.
    """
    # A streaming source must be a folder or a glob; the glob {name} also matches a single file.
    pattern = input_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    table_folder = Folder(spark, input_path(data_dir, name))
    if table_folder.glob("*=*/*"):
        # With a glob and no basePath, Spark expects the partition columns but omits them from each batch.
        reader = reader.option("basePath", table_folder.path)
    return reader.parquet(pattern).select(*INPUT_SCHEMAS[name].names)
