"""Partitioned Parquet tables, readable by any Parquet reader, with append, upsert and full overwrite.

New rows are appended. Upserts use dynamic partition overwrite to rewrite only the affected partitions.
A full overwrite is staged and then swapped in. Appends and upserts are not atomic across partitions,
so jobs compare against the stored data to make reruns idempotent. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from marketframe.operators.pruning import (
    Prefilter,
    build_key_filter,
    build_range_filter,
)
from marketframe.operators.skew import bucket_join
from marketframe.schemas import INT, LONG, STRING, TIMESTAMP, struct_of
from marketframe.session import materialize
from marketframe.sources.folders import Folder

# A table's bucket count is fixed at each full overwrite and defaults to one bucket per core.
BUCKETS_SETTING = "spark.marketframe.buckets"
LINEAGE_COLUMNS = ["write_mode", "load_id"]

_BINARY_FILE_SCHEMA = struct_of(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)


@dataclass(frozen=True)
class TableSpec:
    """A table's folder name, schema and physical layout.

    Inserts and upserts match on ``key``. A write may omit the ``optional`` columns, which default to
    null; columns not in the schema are ignored. ``periods`` maps additional partition columns to the
    integer SQL expressions that derive them. Upserts require the key to determine the partition. With
    ``has_origin``, each row also stores the lineage columns ``write_mode`` and ``load_id``.
    """

    name: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    optional: Sequence[str] = ()
    periods: Mapping[str, str] = field(default_factory=dict)
    bucket_by: Sequence[str] = ()
    has_origin: bool = False

    @property
    def partitions(self) -> list[str]:
        return [*self.partition_by, *self.periods]

    @property
    def stored_schema(self) -> StructType:
        """The full stored schema, with partition columns last to match Spark's column order."""
        lineage_types = dict.fromkeys(
            LINEAGE_COLUMNS if self.has_origin else (), STRING
        )
        full_schema = struct_of(
            self.schema, **lineage_types, **dict.fromkeys(self.periods, INT)
        )
        data_fields = [
            column for column in full_schema if column.name not in self.partitions
        ]
        return StructType(data_fields + [full_schema[name] for name in self.partitions])


def by_month(timestamp_col: str) -> dict[str, str]:
    """Return a ``periods`` mapping that partitions by the UTC month of a timestamp column, as yyyymm."""
    utc_date = f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    return {"month": f"year({utc_date}) * 100 + month({utc_date})"}


def by_id_range(id_col: str) -> dict[str, str]:
    """Return a ``periods`` mapping that assigns ranges of consecutive IDs to at most 64 partitions."""
    return {"id_range": f"int(pmod(shiftright({id_col}, 16), 64))"}


class Table:
    """A Parquet table at ``path``, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table exists, first completing any interrupted commit."""
        if not self.folder.finish_replacement():
            return False
        if self.spec.partitions:
            self.folder.finish_overwrite(len(self.spec.partitions))
        return True

    def scan(self) -> DataFrame:
        """Read all rows, including lineage and derived partition columns. Supports partition pruning.

        A missing table reads as empty. Scan again after a write, which may have removed old files.
        """
        if self.exists():
            return self._with_empty_names(self._files())
        nulls = (
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in self.spec.stored_schema
        )
        return self.spark.range(0).limit(0).select(*nulls)

    def read(self, prefilter: Prefilter | None = None) -> DataFrame:
        """Scan the table, apply ``prefilter`` if given, and select the declared columns."""
        df = self.scan()
        return (prefilter(df) if prefilter else df).selectExpr(
            *_quote_identifiers(self.spec.schema.names)
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows last written by ``load_id``."""
        return self.read(lambda df: df.filter(F.col("load_id") == load_id))

    def read_without(self, load_id: str) -> DataFrame:
        """Read all rows except those last written by ``load_id``."""
        return self.read(lambda df: df.filter(F.col("load_id") != load_id))

    def create(self, reset: bool = False) -> None:
        """Create an empty table if none exists. With ``reset``, also truncate an existing one."""
        if reset or not self.exists():
            self.replace(self.spark.createDataFrame([], self.spec.schema).limit(0))

    def replace(self, df: DataFrame, load_id: str | None = None) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        self._write(self._laid_out(df, "replace", load_id), "replace")

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows without deduplication. The caller must ensure that their keys are new."""
        self._write(self._laid_out(df, "append", load_id), "append")

    def insert_new(self, df: DataFrame, load_id: str | None = None) -> None:
        """Deduplicate ``df`` by key and insert only new keys, so that reruns are idempotent."""
        key = list(self.spec.key)
        df = self._laid_out(df, "append", load_id)
        new_df = df.dropDuplicates(key)
        if self.exists():
            new_df = self._with_other_keys(
                new_df,
                build_key_filter(df, key)(self.read(build_range_filter(df, key[0]))),
            )
        self._write(new_df, "append")

    def upsert(self, df: DataFrame, load_id: str | None = None) -> None:
        """Upsert ``df``, replacing all rows with matching keys and rewriting only the affected partitions."""
        if not self.spec.partitions:
            raise ValueError(
                f"{self.spec.name} has no partitions, so it can only be replaced as a whole"
            )
        source_df = self._laid_out(df, "upsert", load_id)
        if not self.exists():
            self._write(source_df, "replace")
            return
        source_df = materialize(source_df)
        if (partition_filter := self._partitions_of(source_df)) is not None:
            unchanged_df = self._with_other_keys(
                self.scan().filter(partition_filter), source_df
            )
            self._write(source_df.unionByName(unchanged_df), "overwrite")

    def merge(
        self, df: DataFrame, match_condition: str, load_id: str | None = None
    ) -> None:
        """Upsert the rows that the SQL ``match_condition`` marks as already stored, and append the rest.

        ``df`` must be materialized. Partitions that only receive inserts are not rewritten.
        """
        self.append(df.filter(f"NOT ({match_condition})"), load_id)
        updates_df = df.filter(match_condition)
        if not updates_df.isEmpty():
            self.upsert(updates_df, load_id)

    def compact(self, max_writes: int = 1) -> None:
        """Compact the partitions that contain files from more than ``max_writes`` writes."""
        if not self.spec.partitions or not self.exists():
            return
        # The binaryFile source returns one row per file and opens files only if content is selected.
        listing_schema = struct_of(
            _BINARY_FILE_SCHEMA, self.spec.stored_schema[-len(self.spec.partitions) :]
        )
        files_df = self._with_empty_names(
            self.spark.read.format("binaryFile").schema(listing_schema).load(self.path)
        )
        n_writes = F.count_distinct(
            F.regexp_extract("path", r"/part-\d+-([0-9a-f-]{36})[^/]*$", 1)
        )
        counts_df = files_df.groupBy(*self.spec.partitions).agg(
            n_writes.alias("n_writes")
        )
        if (
            partition_filter := self._partitions_of(
                counts_df.filter(F.col("n_writes") > max_writes)
            )
        ) is not None:
            self._write(self.scan().filter(partition_filter), "overwrite")

    def _laid_out(
        self, df: DataFrame, write_mode: str, load_id: str | None
    ) -> DataFrame:
        added_columns = {
            name: F.lit(None) for name in self.spec.optional if name not in df.columns
        }
        added_columns |= {
            name: F.expr(expression) for name, expression in self.spec.periods.items()
        }
        if self.spec.has_origin:
            added_columns |= {
                "write_mode": F.lit(write_mode),
                "load_id": F.lit(load_id or ""),
            }
        schema = self.spec.stored_schema
        return (
            df.withColumns(added_columns)
            .selectExpr(*_quote_identifiers(schema.names))
            .to(schema)
        )

    def _with_other_keys(self, df: DataFrame, exclude_df: DataFrame) -> DataFrame:
        if self.spec.bucket_by:
            return bucket_join(
                df, exclude_df, self.spec.key, self.spec.bucket_by, "left_anti"
            )
        keys_df = exclude_df.selectExpr(
            *(f"{name} AS other_{name}" for name in self.spec.key)
        )
        return df.join(
            keys_df,
            [F.expr(f"{name} <=> other_{name}") for name in self.spec.key],
            "left_anti",
        )

    def _partitions_of(self, df: DataFrame) -> Column | None:
        """Return a filter matching the partitions present in ``df``, or None if it is empty."""
        partition_key = F.concat_ws("/", *self.spec.partitions)
        partition_values = df.agg(F.collect_set(partition_key)).first()[0]
        return partition_key.isin(partition_values) if partition_values else None

    def _with_empty_names(self, df: DataFrame) -> DataFrame:
        """Restore empty-string partition values, which Spark reads back as null."""
        return (
            df.fillna("", list(self.spec.partition_by))
            if self.spec.partition_by
            else df
        )

    def _files(self) -> DataFrame:
        return self.spark.read.schema(self.spec.stored_schema).parquet(self.path)

    def _write(self, df: DataFrame, mode: str) -> None:
        if mode == "replace" or not self.exists():
            self._write_whole(df)
        else:
            self.folder.clear_for_writing()
            self._write_into(df, mode)

    def _write_whole(self, df: DataFrame) -> None:
        with self.folder.replacement() as staging_folder:
            self._in_file_order(df).write.parquet(
                staging_folder.path, partitionBy=self.spec.partitions
            )
            staging_folder.write_note("schema", self.spec.schema.json())

    def _write_into(self, df: DataFrame, mode: str) -> None:
        writer = self._in_file_order(df).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode, self.spec.partitions)

    def _in_file_order(self, df: DataFrame) -> DataFrame:
        if not self.spec.key:
            return df
        if self.spec.partitions:
            # Rebalance to avoid a small file per task in every partition. Spark splits large partitions.
            df = df.hint("rebalance", *self.spec.partitions)
        # Sort so that Parquet statistics enable data skipping for selective key lookups.
        return df.sortWithinPartitions(
            *dict.fromkeys([*self.spec.partitions, *self.spec.key])
        )


class NamedTable(Table):
    """A partitioned table registered in the Spark catalog, which enables bucketing and SQL access.

    ``<namespace>.<name>_files`` is an external table with all stored columns, and ``<namespace>.<name>``
    is a view of the declared columns. Both can be recreated from the folder, so no persistent metastore
    is required.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec, namespace: str):
        super().__init__(spark, path, spec)
        self.namespace = namespace
        self.name = f"`{namespace}`.{spec.name}"
        self._registered, self._lock = None, RLock()

    def version(self) -> str:
        """Return a version token that changes whenever a write begins or ends."""
        return self.folder.note("version")

    def register(self) -> None:
        """Sync the catalog with the table folder, which another session may have modified."""
        with self._lock:
            version = self.version()
            external_table = f"{self.name}_files"
            if version == self._registered:
                return
            self._declare(external_table, self.folder)
            self.spark.sql(f"MSCK REPAIR TABLE {external_table} SYNC PARTITIONS")
            view_columns = (
                (
                    f"coalesce({name}, '') AS {name}"
                    if name in self.spec.partition_by
                    else name
                )
                for name in self.spec.schema.names
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} AS SELECT {', '.join(view_columns)} FROM {external_table}"
            )
            self._registered = version

    def _declare(self, name: str, folder: Folder) -> None:
        """Register ``name`` as an external table at ``folder``. Dropping it does not delete its files."""
        location = folder.absolute().path
        n_buckets = folder.note("buckets")
        layout = f"{n_buckets}:{location}"
        if self.spark.catalog.tableExists(name):
            existing_layout = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
            ).get("layout")
            if existing_layout is None:
                raise ValueError(
                    f"the catalog has a table {name} that belongs to no store"
                )
            if existing_layout == layout:
                return
            self.spark.sql(f"DROP TABLE {name}")
        database_location = _quote_literal((self.folder.parent / "_namespace").path)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION {database_location}"
        )
        bucket_cols = ", ".join(self.spec.bucket_by)
        self.spark.sql(
            f"""CREATE TABLE {name} ({self.spec.stored_schema.toDDL()})
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY ({", ".join(self.spec.partitions)})
            {f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {n_buckets} BUCKETS" if n_buckets else ""}
            LOCATION {_quote_literal(location)} TBLPROPERTIES (layout {_quote_literal(layout)})"""
        )

    def _files(self) -> DataFrame:
        self.register()
        return self.spark.table(f"{self.name}_files")

    def _write_whole(self, df: DataFrame) -> None:
        with self.folder.replacement() as staging_folder:
            staging_folder.write_note("version", uuid.uuid4().hex)
            if self.spec.bucket_by:
                n_cores = self.spark.sparkContext.defaultParallelism
                staging_folder.write_note(
                    "buckets", self.spark.conf.get(BUCKETS_SETTING, str(n_cores))
                )
                # Spark supports bucketed writes only for catalog tables.
                staging_table = f"{self.name}_{uuid.uuid4().hex}"
                self._declare(staging_table, staging_folder)
                try:
                    self._in_buckets(df, staging_folder).write.insertInto(staging_table)
                finally:
                    self.spark.sql(f"DROP TABLE {staging_table}")
            else:
                self._in_file_order(df).write.parquet(
                    staging_folder.path, "append", self.spec.partitions
                )
        self.register()

    def _write_into(self, df: DataFrame, mode: str) -> None:
        self.register()
        self._renew_version()
        try:
            self._in_buckets(df, self.folder).write.insertInto(
                f"{self.name}_files", mode == "overwrite"
            )
        except BaseException:
            self._registered = None
            raise
        # Streaming queries write through a cloned session, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(f"{self.name}_files")
        self._renew_version()

    def _renew_version(self) -> None:
        with self._lock:
            self._registered = uuid.uuid4().hex
            self.folder.write_note("version", self._registered)

    def _in_buckets(self, df: DataFrame, folder: Folder) -> DataFrame:
        n_buckets = folder.note("buckets")
        if not n_buckets:
            return self._in_file_order(df)
        return df.repartition(int(n_buckets), *self.spec.bucket_by)


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in names]


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
