"""Access to a folder of source tables as a mapping from table name to DataFrame."""

from abc import abstractmethod
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbench.parallel import map_concurrently
from peerbench.sources.csv_files import read_csv, write_csv
from peerbench.sources.schemas import RAW_SCHEMAS, SCHEMAS


class Sources(Mapping[str, DataFrame]):
    """The source tables in `folder`, loaded lazily on access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def path(self, name: str) -> str:
        """Return the path of a table's file or folder."""

    def fingerprint(self) -> str:
        """Hash the four raw tables' file metadata to detect changes without opening any file."""
        files_df = self.spark.read.format("binaryFile").load(
            [self.path(name) for name in RAW_SCHEMAS], recursiveFileLookup=True
        )
        combined_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return str(files_df.agg(combined_hash).first()[0])

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


class ParquetSources(Sources):
    """Sources such as `raw_learners.parquet`, each a file or a folder of files."""

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))


class CsvSources(Sources):
    """The programme's exports, such as `learners.csv`, each a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def export(cls, sources: Sources, folder: str) -> "CsvSources":
        """Export the four raw tables of `sources` to `folder` as CSV, with values unchanged."""
        exported = cls(sources.spark, folder)
        map_concurrently(
            sources.spark,
            lambda name: write_csv(sources[name], exported.path(name)),
            RAW_SCHEMAS,
        )
        return exported

    def path(self, name: str) -> str:
        return f"{self.folder}/{name.removeprefix('raw_')}.csv"

    def __getitem__(self, name: str) -> DataFrame:
        # Reuse the DataFrame, because opening a table scans its files.
        if name not in self._opened:
            self._opened[name] = read_csv(self.spark, self.path(name), SCHEMAS[name])
        return self._opened[name]
