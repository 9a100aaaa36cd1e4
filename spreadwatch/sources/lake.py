"""Access to a deployment's tables, stored under a single root directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from spreadwatch import schemas
from spreadwatch.schemas import TableSpec
from spreadwatch.sources.tables import Export, Table


@dataclass(frozen=True)
class Lake:
    """A data lake that stores each table at ``<root>/<name>/``.

    Each table is seeded from the table of the same name in the ``parent`` lake or, without a
    parent, from the export ``<root>/<name>.parquet`` if it exists. Parents and exports are
    read-only. Tables listed in ``fresh`` do not inherit from the parent.
    """

    spark: SparkSession
    root: str
    parent: Lake | None = None
    fresh: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("a lake needs a root folder")

    def table(self, spec: TableSpec) -> Table:
        path = f"{self.root}/{spec.name}"
        if self.parent and spec.name not in self.fresh:
            return Table(self.spark, spec, path, self.parent.table(spec))
        return Table(
            self.spark, spec, path, Export(self.spark, spec, f"{path}.parquet")
        )

    @property
    def raw(self) -> Table:
        return self.table(schemas.RAW_TICKS)

    @property
    def prices(self) -> Table:
        return self.table(schemas.PRICES)

    @property
    def opportunities(self) -> Table:
        return self.table(schemas.OPPORTUNITIES)

    @property
    def run_log(self) -> Table:
        return self.table(schemas.RUN_LOG)
