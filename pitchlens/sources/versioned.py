"""Stored tables whose partitions can be replaced while others read them.

A table lies under one root. Every change writes its rows to a folder of its
own (``data/version=N/<partition>=<value>``), then publishes a new list of the
folders that make up the table. Readers take the newest list, so they see the
table before a change or after it, and never a mix. Partitions that a change
doesn't touch keep their files. One job at a time may change a table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.sources.sinks import current_generation, publish_generation, read_current

#: How Spark names the folder of rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    """A table of ``schema``, stored by the string column ``partition`` that is added to its rows."""

    def __init__(self, spark: SparkSession, root: str, schema: str, partition: str) -> None:
        self.spark, self.root, self.schema, self.partition = spark, root, schema, partition
        self._own: set[int] = set()

    def folders(self) -> set[tuple[str, int]]:
        """The (partition value, version) folders that make up the table: one per partition, and one more for each load since its merge."""
        listed = read_current(self.spark, f"{self.root}/folders", "value string, version bigint")
        return set() if listed is None else {(r.value, r.version) for r in listed.collect()}

    def _read(self, folders: Iterable[tuple[str, int]]) -> DataFrame:
        schema = f"{self.schema}, {self.partition} string, version bigint"
        paths = [f"{self.root}/data/version={version}/{self.partition}={value}" for value, version in sorted(folders)]
        if not paths:
            return self.spark.createDataFrame([], schema).drop("version")
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(*paths).drop("version")

    def read(self, values: Iterable[str] | None = None) -> DataFrame:
        """The table's rows, or those of some partitions."""
        wanted = None if values is None else set(values)
        return self._read(f for f in self.folders() if wanted is None or f[0] in wanted)

    def append(self, rows: DataFrame) -> None:
        """Add rows, which need the partition column."""
        self._change(rows, set())

    def replace(self, rows: DataFrame | None, values: Iterable[str]) -> None:
        """Put ``rows`` in the place of the partitions ``values``; those without new rows go."""
        self._change(rows, set(values))

    def _change(self, rows: DataFrame | None, replaced: set[str]) -> None:
        before = current_generation(self.spark, f"{self.root}/folders")
        version = 0 if before is None else before + 1
        folders = {f for f in self.folders() if f[0] not in replaced}
        if rows is not None:
            path = f"{self.root}/data/version={version}"
            rows.write.mode("overwrite").partitionBy(self.partition).parquet(path)
            self._own.add(version)
            written = self.spark.read.schema(f"{self.schema}, {self.partition} string").parquet(path)
            folders |= {(NO_VALUE if r[0] is None else r[0], version) for r in written.select(self.partition).distinct().collect()}
        listed = self.spark.createDataFrame(sorted(folders), "value string, version bigint")
        publish_generation(listed.coalesce(1), f"{self.root}/folders", version)

    def files(self) -> DataFrame:
        """Rows, files and bytes of every partition, from the files' own counts."""
        file = (self._read(self.folders()).select(F.coalesce(self.partition, F.lit(NO_VALUE)).alias("value"),
                                                  F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
                .groupBy("value", "path").agg(F.count("*").alias("rows"), F.max("size").alias("bytes")))
        return file.groupBy("value").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))

    def clear_replaced(self, was: set[tuple[str, int]]) -> list[str]:
        """Empty the folders in ``was`` that are no longer part of the table; returns those that it leaves.

        Only folders that this object wrote are emptied. Others may be in use
        by the job that made them; remove them with the storage's own tools.
        Call this when no reader can still hold an older list.
        """
        left = []
        for value, version in sorted(was - self.folders()):
            path = f"{self.root}/data/version={version}/{self.partition}={value}"
            if version in self._own:
                self.spark.createDataFrame([], self.schema).coalesce(1).write.mode("overwrite").parquet(path)
            else:
                left.append(path)
        return left
