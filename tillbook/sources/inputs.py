"""Read-only input directory with config, history and landing tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillbook.sources import schemas
from tillbook.sources.files import Location


class InputFolder:
    """Reads input tables with their declared schemas. A table is a single Parquet file or a directory of them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Location(spark, str(path))
        if not self._root.exists():
            raise FileNotFoundError(f"The input folder {path} does not exist.")

    def has(self, name: str) -> bool:
        """Return whether the table exists in the input directory."""
        return self._location(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read a full table. A missing history table, as in a new installation, is read as empty."""
        if name in schemas.HISTORY_SCHEMAS and not self.has(name):
            return schemas.empty(self.spark, schemas.HISTORY_SCHEMAS[name])
        return self.spark.read.schema(
            schemas.to_ddl(schemas.INPUT_SCHEMAS[name])
        ).parquet(self._location(name).path)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest file first."""
        reader = create_stream_reader(
            self.spark, schemas.INPUT_SCHEMAS[name], files_per_batch
        )
        # A plain stream path must be an existing directory, whereas a glob can match a single file or nothing yet.
        return reader.parquet(self._root.pattern(f"{{{name}.parquet}}"))

    def _location(self, name: str) -> Location:
        return self._root / f"{name}.parquet"


def create_stream_reader(
    spark: SparkSession, schema: schemas.Schema, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that processes every file once. By default, Spark skips files a week older than the newest."""
    reader = spark.readStream.schema(schemas.to_ddl(schema)).option(
        "maxFileAge", "36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
