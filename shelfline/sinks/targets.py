"""Target tables for append loads, backed by a database or a store on shared storage."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from shelfline.config import Config
from shelfline.operators.frames import write_with_counts
from shelfline.sinks.database import Database, DatabaseTable, DerbyTable
from shelfline.storage import files
from shelfline.storage.store import Store


class Target(Protocol):
    @property
    def address(self) -> str:
        """The table location, suitable for logging."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def append(self, rows: DataFrame) -> int:
        """Atomically append rows by column name, creating the table if needed. Return the number of rows written."""

    def read(self) -> DataFrame:
        """Read all rows of the table."""


class StoreTable:
    """A store-backed target for loads that are too large for a database server."""

    def __init__(self, store: Store, name: str):
        self.store, self.name = store, name

    @property
    def address(self) -> str:
        return files.join(self.store.root, self.name)

    def exists(self) -> bool:
        return self.name in self.store.snapshot().tables

    def append(self, rows: DataFrame) -> int:
        with self.store.transaction() as transaction:
            return write_with_counts(
                rows, lambda df: transaction.append(self.name, df)
            )[1]["rows"]

    def read(self) -> DataFrame:
        return self.store.read(self.name)


def open_target(spark: SparkSession, config: Config) -> Target:
    """Open ``DB_TABLE`` using, in order of precedence, ``TARGET_PATH`` (store), ``JDBC_URL`` or ``DB_HOST`` (PostgreSQL)."""
    table = config["DB_TABLE"]
    if config.get("TARGET_PATH"):
        return StoreTable(Store(spark, config["TARGET_PATH"]), table)
    url = config.get("JDBC_URL")
    n_connections = int(config["DB_CONNECTIONS"])
    if not url:
        settings = [
            config[key]
            for key in ("DB_HOST", "DB_NAME", "DB_USER", "DB_PASSWORD", "DB_PORT")
        ]
        return DatabaseTable(spark, Database.postgres(*settings), table, n_connections)
    option_keys = {"user": "DB_USER", "password": "DB_PASSWORD", "driver": "JDBC_CLASS"}
    database = Database(
        url,
        {option: config[key] for option, key in option_keys.items() if config.get(key)},
    )
    return (DerbyTable if url.startswith("jdbc:derby:") else DatabaseTable)(
        spark, database, table, n_connections
    )


def local_target_config(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the config for a target inside ``folder``, for runs without a database server.

    Local mode uses an embedded Derby database, which exercises the JDBC path. Remote executors
    cannot access an embedded database, so clusters use a store instead.
    """
    master = spark.sparkContext.master
    folder_uri = files.qualify_uri(spark, folder)
    if master.partition("[")[0] != "local" or not folder_uri.startswith("file:"):
        return {"TARGET_PATH": files.join(folder, "tables")}
    # Discard Derby's log output; by default it creates a log file in the working directory.
    java_system = getattr(spark._jvm, "java.lang.System")
    java_system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return {
        "JDBC_URL": f"jdbc:derby:{files.join(folder_uri.removeprefix('file:'), 'database')};create=true"
    }
