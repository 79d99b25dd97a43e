"""Keyed tables with change tracking: the last batch to modify each row and the change type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cartlens.schemas import build_schema
from cartlens.sources.versioned import KeyedTable


class TrackedTable(KeyedTable):
    """A keyed table with the tracking columns ``changed_by`` (batch name) and ``change``."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ):
        tracked_schema = build_schema(
            schema, changed_by=StringType(), change=StringType()
        )
        super().__init__(spark, root, tracked_schema, keys)
        self.columns = schema.names

    def values(self) -> DataFrame:
        """Return the current rows without the tracking columns."""
        return self.read().select(*self.columns)

    def with_status(self, batch: str) -> DataFrame:
        """Return the current rows marked 'inserted', 'updated' or 'unchanged' by the last batch."""
        status = F.when(F.col("changed_by") == batch, F.col("change")).otherwise(
            "unchanged"
        )
        return self.read().select(*self.columns, status.alias("status"))

    @staticmethod
    def tracking(batch: str, is_new: Column) -> dict[str, Column]:
        """Build the tracking columns for the rows that a batch inserts or updates."""
        change_type = F.when(is_new, "inserted").otherwise("updated")
        return {"changed_by": F.lit(batch), "change": change_type}
