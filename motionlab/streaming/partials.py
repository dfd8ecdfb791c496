"""Mergeable results of micro-batches, kept small by merging them now and then.

Each batch writes its partial result to a folder of its own, named by the batch's number, so a
batch that runs again after a stop replaces its own folder.  Every few batches all partial
results so far are merged into one; readers take the newest merged folder and the batches after it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# Batches between two merges.
MERGE_EVERY = 20


class Partials:
    """Partial results under ``path``; ``merge`` turns a union of them into one of the same form."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], every: int = MERGE_EVERY):
        self.spark, self.path, self.merge, self.every = spark, path.rstrip("/"), merge, every
        self.made: set[str] = set()

    def _folder(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _finished(self, kind: str) -> list[int]:
        """Numbers of the completely written folders of one kind."""
        root, files = self._folder("")
        names = [s.getPath().getName() for s in files.listStatus(root)] if files.exists(root) else []
        numbers = sorted(int(n.split("-")[1]) for n in names if n.startswith(f"{kind}-"))
        return [n for n in numbers if files.exists(self._folder(f"{kind}-{n}/_SUCCESS")[0])]

    def _parts(self, before: int | None = None, up_to: int | None = None) -> list[str]:
        merged = max([n for n in self._finished("merged") if before is None or n < before], default=-1)
        batches = [n for n in self._finished("batch") if n > merged and (up_to is None or n <= up_to)]
        return [f"merged-{merged}"] * (merged >= 0) + [f"batch-{n}" for n in batches]

    def _read(self, names: list[str]) -> DataFrame:
        return self.merge(reduce(DataFrame.unionByName, [self.spark.read.parquet(f"{self.path}/{n}") for n in names]))

    def add(self, partial: DataFrame, batch: int) -> None:
        """Write a batch's partial result, and merge all so far if it is time."""
        partial.write.mode("overwrite").parquet(f"{self.path}/batch-{batch}")
        self.made.add(f"batch-{batch}")
        if (batch + 1) % self.every == 0:
            parts = self._parts(before=batch, up_to=batch)
            self._read(parts).write.mode("overwrite").parquet(f"{self.path}/merged-{batch}")
            # This batch may run again and would then need these parts, so they go after the next merge.
            for name in sorted(self.made - {*parts, f"merged-{batch}"}):
                folder, files = self._folder(name)
                files.delete(folder, True)
                self.made.discard(name)
            self.made.add(f"merged-{batch}")

    def current(self) -> DataFrame:
        """All partial results merged."""
        return self._read(self._parts())
