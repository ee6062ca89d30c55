"""Storage for a job's tables, exports and checkpoints."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakewright.session import configure, get_shared_scratch_dir
from lakewright.sources.tables import Table, align_columns, sql_literal, sql_name


class Lake:
    """A catalog database for tables, and a directory for exports and streaming checkpoints.

    Jobs take a lake and write tables with fixed names into it. Rerunning a job on the same
    lake resumes from the state that previous runs stored.
    """

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = configure(spark)
        self.database = database
        self.root = root.rstrip("/")
        location = sql_literal(self.folder("tables"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(database)} LOCATION {location}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory."""
        database = f"{prefix}_{uuid.uuid4().hex[:12]}"
        return cls(spark, database, f"{get_shared_scratch_dir(spark)}/{database}")

    def folder(self, name: str) -> str:
        """Return the path of a directory under the lake root."""
        return f"{self.root}/{name}"

    def table_folder(self, name: str) -> str:
        """Return the directory that holds a table's files."""
        return self.folder(f"tables/{name}")

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.database}.{name}"

    def table(self, name: str, **table_options) -> Table:
        """Open a table for writing, completing any rewrite left by an interrupted run."""
        table = Table(self.spark, self.qualified(name), **table_options)
        table.recover()
        return table

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table or view."""
        return Table(self.spark, self.qualified(name)).read()

    def save(self, name: str, df: DataFrame, **table_options) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows."""
        table = self.table(name, **table_options)
        table.overwrite(df)
        return align_columns(table.read(), df.columns)
