"""The data store: a folder containing the symbol master, the bars, and the quarantine and result tables.

Each is a plain Parquet table::

    symbols/market=kospi/part-....parquet
    bars/market=kospi/trade_year=2024/part-..._00003.parquet

The symbol master and the bars are also registered in the Spark catalog. Bars are bucketed by code and
date, so a load can check for existing bars without shuffling them.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketframe import schemas
from marketframe.schemas import BAR_BUCKET_KEY, BAR_KEY, SYMBOL_KEY
from marketframe.sources.folders import REPLACED, STAGING_PREFIX, Folder
from marketframe.sources.tables import NamedTable, Table, TableSpec

BY_YEAR = {"trade_year": "year(trade_date)"}
SYMBOLS = TableSpec(
    "symbols",
    schemas.SYMBOLS,
    SYMBOL_KEY,
    ["market"],
    optional=["first_date", "last_date"],
    has_origin=True,
)
BARS = TableSpec(
    "bars",
    schemas.BARS,
    BAR_KEY,
    ["market"],
    periods=BY_YEAR,
    bucket_by=BAR_BUCKET_KEY,
    has_origin=True,
)


def new_load_id() -> str:
    """Generate a random load ID, for use when the caller does not supply one."""
    return uuid.uuid4().hex[:12]


def validate_name(name: str) -> str:
    """Validate that ``name`` is safe to use in a table name (no path traversal) and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name, re.ASCII):
        raise ValueError(
            f"a load id or table name may hold only letters, digits and _.- but is {name!r}"
        )
    return name


class Store:
    """The data store at ``root``, queryable in SQL as ``<namespace>.symbols`` and ``<namespace>.bars``.

    The default ``namespace`` is derived from the root path. Opening a store does not load any data.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path
        path_hash = hashlib.sha256(self.folder.absolute().path.encode()).hexdigest()
        self.namespace = namespace or f"store_{path_hash[:12]}"
        if not re.fullmatch(r"\w+", self.namespace, re.ASCII):
            raise ValueError(
                f"a namespace may hold only letters, digits and _ but is {namespace!r}"
            )
        if self.folder.glob("{symbols,bars}/write=*"):
            raise ValueError(
                f"{self.root} has the numbered write folders of a version before 0.3"
            )
        self.symbols, self.bars = (
            NamedTable(spark, f"{self.root}/{spec.name}", spec, self.namespace)
            for spec in (SYMBOLS, BARS)
        )
        self.refresh()

    def table(self, spec: TableSpec) -> Table:
        """Return the table described by ``spec``, which may not exist yet."""
        catalog_tables = {SYMBOLS.name: self.symbols, BARS.name: self.bars}
        return catalog_tables.get(spec.name) or Table(
            self.spark, f"{self.root}/{spec.name}", spec
        )

    def create(self, reset: bool = False) -> None:
        """Create the symbols and bars tables if missing, or truncate both with ``reset``."""
        self.bars.create(reset)
        self.symbols.create(reset)

    def refresh(self) -> None:
        """Refresh the catalog to pick up other sessions' writes. This session's are always visible."""
        for table in (self.symbols, self.bars):
            if table.exists():
                table.register()

    def sql(self, statement: str) -> DataFrame:
        """Refresh the catalog and run a SQL statement, replacing ``{store}`` with the namespace."""
        self.refresh()
        return self.spark.sql(statement.replace("{store}", f"`{self.namespace}`"))

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the result table ``name`` with ``df`` and read it back."""
        if name in (SYMBOLS.name, BARS.name):
            raise ValueError(f"a result may not take the place of the store's {name}")
        table = self.table(
            TableSpec(name, df.schema.toNullable(), partition_by=partition_by)
        )
        table.replace(df)
        return table.read()

    def published(self, name: str) -> DataFrame:
        """Read the latest published version of the result table ``name``."""
        folder = self.folder / name
        if not folder.finish_replacement():
            raise FileNotFoundError(f"nothing has been published as {folder.path}")
        schema = StructType.fromJson(json.loads(folder.note("schema")))
        return self.spark.read.schema(schema).parquet(folder.path)

    def obsolete_folders(self) -> list[str]:
        """List replaced tables and leftover staging folders, which can be deleted while no job is running."""
        patterns = (
            prefix + suffix
            for prefix in ("", "*/")
            for suffix in (f"{REPLACED}/*", f"{STAGING_PREFIX}*")
        )
        return sorted(
            folder.path for pattern in patterns for folder in self.folder.glob(pattern)
        )
