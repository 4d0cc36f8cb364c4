"""The application's tables as lazily loaded, schema-validated DataFrames."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.groups import union_by_name
from tripmart.session import run_concurrently, split_skewed_joins
from tripmart.sources.csv_files import read_files, stream_files
from tripmart.sources.schemas import LOOKUP_KINDS, SOURCE_SCHEMAS, conform
from tripmart.sources.warehouse import Warehouse, is_warehouse
from tripmart.storage import Folder

Tables = Mapping[str, DataFrame]

# By default, Spark ignores files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"
_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"
_RAW_FILES_FOLDER = "collected"


class Source(Tables):
    """Source tables by name. Each is validated against its declared schema on first access."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}
        split_skewed_joins(spark)

    @abstractmethod
    def _has(self, name: str) -> bool:
        """Return whether the table exists in the source."""

    @abstractmethod
    def _read(self, name: str) -> DataFrame:
        """Read the raw table from the source."""

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform(self._read_or_derive(name), name)
        return self._opened[name]

    def _read_or_derive(self, name: str) -> DataFrame:
        """Read a table. If absent, derive ``lookups`` from the four lookup tables or vice versa."""
        if name in LOOKUP_KINDS and not self._has(name) and self._has("lookups"):
            return (
                self["lookups"].where(F.col("kind") == LOOKUP_KINDS[name]).drop("kind")
            )
        if name == "lookups" and not self._has(name):
            return union_by_name(
                self[table].withColumn("kind", F.lit(kind))
                for table, kind in LOOKUP_KINDS.items()
            )
        return self._read(name)

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)

    def snapshot(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Eagerly validate the named tables and pin their contents for downstream queries."""
        return run_concurrently(self.spark, self.__getitem__, dict.fromkeys(names))


class ParquetSource(Source):
    """A directory with one Parquet file or directory per table, named ``NAME.parquet`` or ``NAME``.

    Raw CSV files in a ``collected`` directory may be used instead of the ``collected_files`` table.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.folder = Folder(spark, path)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's existing and new files, regardless of file age."""
        reader = self.spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._is_loose_files(name):
            return stream_files(reader, self.folder / _RAW_FILES_FOLDER)
        try:
            schema = self._read(name).schema
        except AnalysisException as error:
            if error.getCondition() != _SCHEMA_INFERENCE_ERROR:
                raise
            schema = SOURCE_SCHEMAS[name]
        # Use a glob pattern so that the path can be either a single file or a directory.
        pattern = self.folder / f"{{{self._entry(name)}}}"
        return conform(reader.schema(schema).parquet(pattern), name)

    def _has(self, name: str) -> bool:
        return self._entry(name) is not None

    def _read(self, name: str) -> DataFrame:
        if entry := self._entry(name):
            return self.spark.read.parquet(self.folder / entry)
        if self._is_loose_files(name):
            return read_files(self.spark, self.folder / _RAW_FILES_FOLDER)
        raise FileNotFoundError(f"{self.folder.path} holds no table {name}")

    def _entry(self, name: str) -> str | None:
        return next(filter(self.folder.has, (f"{name}.parquet", name)), None)

    def _is_loose_files(self, name: str) -> bool:
        return (
            name == "collected_files"
            and not self._entry(name)
            and self.folder.has(_RAW_FILES_FOLDER)
        )


class FrameSource(Source):
    """A source backed by caller-provided DataFrames, such as catalog tables."""

    def __init__(self, spark: SparkSession, tables: Tables):
        super().__init__(spark)
        self._frames = tables

    def _has(self, name: str) -> bool:
        return name in self._frames

    def _read(self, name: str) -> DataFrame:
        return self._frames[name]


SourceLike = str | PathLike | Tables


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Resolve a Parquet directory, staged extract, DataFrame mapping or source to a ``Source``."""
    if isinstance(source, Source):
        return source
    if isinstance(source, Mapping):
        return FrameSource(spark, source)
    parquet_source = ParquetSource(spark, str(source))
    if is_warehouse(parquet_source.folder) and not any(
        map(parquet_source._has, SOURCE_SCHEMAS)
    ):
        return FrameSource(spark, Warehouse(spark, str(source)).snapshot())
    return parquet_source
