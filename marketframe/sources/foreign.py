"""Read and write file-based or database tables that are shared with other tools.

Tables are validated up front: a missing table, a missing column or an incompatible column type
raises an error before any row is read, and never produces an empty result.
"""

import uuid
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    NullType,
    NumericType,
    StructField,
    StructType,
)

from marketframe.functions.parsing import parse_integer
from marketframe.sources import csv_dumps, database
from marketframe.sources.folders import Folder

# Supported file formats and their optional file extensions.
FILE_FORMATS = {
    "parquet": [".parquet"],
    "orc": [".orc"],
    "csv": [".csv", ".csv.gz", ".csv.bz2"],
}

# Metadata file holding the attempt ID of the last replacement whose tables were all staged.
_STAGED_REPLACEMENT = "written_replacement"


class SchemaError(ValueError):
    """Raised when a column is missing or cannot be cast to the expected type without data loss."""


class ForeignTables(Protocol):
    """A place that holds tables under names such as ``stock_code.kospi``."""

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the table and apply ``conform_to_schema``."""

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the schema and data of each table, in the order given."""


@dataclass(frozen=True)
class TableFolder:
    """Tables in one of the ``FILE_FORMATS``, each a single file or an optionally partitioned folder."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def __post_init__(self):
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"a file format is one of {', '.join(FILE_FORMATS)}, not {self.file_format!r}"
            )

    def find(self, name: str) -> Folder | None:
        """Locate the table using the common path conventions for ``schema.table``, or return None."""
        name_variants = dict.fromkeys(
            [name, name.replace(".", "/", 1), name.replace(".", ".db/", 1)]
        )
        root = Folder(self.spark, self.path)
        suffixes = ["", *FILE_FORMATS[self.file_format]]
        candidates = (
            root / (variant + suffix)
            for variant in name_variants
            for suffix in suffixes
        )
        attempt_id = (
            uuid.UUID(attempt_hex)
            if (attempt_hex := root.note(_STAGED_REPLACEMENT))
            else None
        )
        matches = [
            location
            for location in candidates
            if location.finish_replacement(attempt_id)
        ]
        if len(matches) > 1:
            raise ValueError(
                f"the table {name} is both {matches[0].path} and {matches[1].path}"
            )
        return matches[0] if matches else None

    def read(self, name: str, schema: StructType) -> DataFrame:
        location = self.find(name)
        if location is None:
            raise FileNotFoundError(f"{self.path} has no table {name}")
        reader = self._reader(location)
        try:
            df = reader.load(location.path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            raise FileNotFoundError(
                f"the table {location.path} has no files"
            ) from error
        # Use the declared types for partition columns; Spark would infer code=005930 as a number.
        partition_cols = {
            part.partition("=")[0]
            for part in df.inputFiles()[0].split("/")
            if "=" in part
        }
        declared_cols = partition_cols.intersection(schema.names)
        read_schema = StructType(
            [
                schema[col.name] if col.name in declared_cols else col
                for col in df.schema
            ]
        )
        df = reader.schema(read_schema).load(location.path)
        return conform_to_schema(
            df, schema, location.path, from_text=self.file_format == "csv"
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage all tables before swapping any in, so a failed write leaves them all unchanged.

        If interrupted between swaps, ``find`` completes them, so ``read`` never mixes two versions.
        """
        root = Folder(self.spark, self.path)
        attempt_id = uuid.uuid4()
        options = csv_dumps.DIALECT if self.file_format == "csv" else {}
        locations = [self.find(name) or root / name for name in tables]
        with ExitStack() as stack:
            for location, df in zip(locations, tables.values(), strict=True):
                staging_folder = stack.enter_context(location.staging(attempt_id))
                df.write.save(staging_folder.path, self.file_format, **options)
        root.write_note(_STAGED_REPLACEMENT, attempt_id.hex)
        for location in locations:
            location.finish_replacement(attempt_id)

    def _reader(self, location: Folder) -> DataFrameReader:
        if self.file_format == "csv":
            return csv_dumps.build_reader(self.spark, location.path)
        return self.spark.read.format(self.file_format).option("mergeSchema", True)


@dataclass(frozen=True)
class TableDatabase:
    """JDBC tables, each read in up to ``n_slices`` partitions based on its ``code`` column."""

    spark: SparkSession
    connection: Mapping[str, str]
    n_slices: int = database.DEFAULT_CONNECTIONS

    def read(self, name: str, schema: StructType) -> DataFrame:
        conform_to_schema(
            database.read_table(self.spark, self.connection, name), schema, name
        )
        predicates = database.build_code_predicates(
            self.spark, self.connection, name, self.n_slices
        )
        return conform_to_schema(
            database.read_table(self.spark, self.connection, name, predicates),
            schema,
            name,
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        for name, df in tables.items():
            database.overwrite_and_verify(df, self.connection, name)


def conform_to_schema(
    df: DataFrame, schema: StructType, table: str, from_text: bool = False
) -> DataFrame:
    """Select and cast the columns of ``schema``, matching names case-insensitively and dropping extras.

    Integer columns accept any numeric type, since pandas stores integers with missing values as floats.
    NaN becomes null, and a fractional or out-of-range value raises an error when read. With
    ``from_text``, for untyped formats, strings such as ``7`` or ``7.0`` are also accepted.
    """
    source_fields = {column.name.lower(): column for column in df.schema}
    if missing := [name for name in schema.names if name.lower() not in source_fields]:
        raise SchemaError(
            f"{table} lacks {', '.join(missing)}; it has {', '.join(df.columns)}"
        )
    columns = (
        _cast_column(source_fields[target.name.lower()], target, table, from_text)
        for target in schema
    )
    return df.select(*columns)


def _cast_column(
    source: StructField, target: StructField, table: str, from_text: bool
) -> Column:
    value = F.col(source.name)
    target_type = target.dataType
    if source.dataType in (target_type, NullType()):
        return value.cast(target_type).alias(target.name)
    is_numeric = isinstance(source.dataType, NumericType)
    if not (isinstance(target_type, IntegralType) and (is_numeric or from_text)):
        source_type = source.dataType.simpleString()
        raise SchemaError(
            f"{table} has {source.name} as {source_type}, where {target_type.simpleString()} is needed"
        )
    if is_numeric:
        int_value = value.try_cast(target_type)
        is_valid = int_value.eqNullSafe(value) | F.isnan(value)
    else:
        int_value = parse_integer(
            f"regexp_replace(`{source.name}`, '[.]0*$', '')"
        ).try_cast(target_type)
        is_valid = int_value.isNotNull() | value.isNull()
    message = F.concat(
        F.lit(f"{table} has no whole number in {source.name}: "), value.cast("string")
    )
    return (
        F.when(is_valid, int_value).otherwise(F.raise_error(message)).alias(target.name)
    )
