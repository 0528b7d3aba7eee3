"""A folder of published tables with atomic switching and a load audit.

Layout below the root:

    <layer>/<table>/run=v-<run_id>/   one complete version of the table per run
    _commits/                         one row per published version (layer, table, run_id, seq, rows, schema)
    _audit/                           one row per table load and per layer load

A version is written completely (Spark's output committer moves task files into place only when the
job succeeds) before its commit row is appended, and readers open the version of the newest commit.
So a reader never sees a half-written table, the previous contents stay readable while a load runs,
and a load that fails leaves them in place. Tables that belong together are published together: their
commit rows are one file, which a reader finds whole or not at all.

A restart with the same run id rewrites the unfinished versions and keeps the published ones, also
where a later run has replaced them. Replaced versions stay until `drop_replaced` is called.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from hashlib import sha256
from types import SimpleNamespace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.schemas import LOAD_AUDIT
from tierhouse.sinks.staging import remove_own_folder

_COMMIT_SCHEMA = StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": "layer", "type": "string", "nullable": True, "metadata": {}},
        {"name": "table_name", "type": "string", "nullable": True, "metadata": {}},
        {"name": "run_id", "type": "string", "nullable": True, "metadata": {}},
        {"name": "seq", "type": "long", "nullable": True, "metadata": {}},
        {"name": "rows", "type": "long", "nullable": True, "metadata": {}},
        {"name": "schema_json", "type": "string", "nullable": True, "metadata": {}},
    ],
})


class SchemaMismatch(ValueError):
    """A table was about to be written with columns or types other than its declared ones."""


def _check_schema(df: DataFrame, declared: StructType, name: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in df.schema]
    want = [(f.name, f.dataType.simpleString()) for f in declared]
    if got != want:
        raise SchemaMismatch(f"{name}: columns {got} differ from the declared {want}")


class Version(NamedTuple):
    """A complete table of one run, published or not."""

    layer: str
    table_name: str
    run_id: str
    seq: int
    rows: int
    schema_json: str


class Warehouse:
    """Published tables below `root`, a folder every executor can reach.

    The commit log is read once, when first needed, and then kept up to date with this object's own
    publishes; `reload()` picks up commits made elsewhere. Pass `new=True` for a root this run has just
    chosen, so nothing is looked up there.
    """

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions per table, oldest first.
        self._published: dict[tuple[str, str], list[Version]] = {}
        self._loaded = new
        self._own: set[str] = set()
        self._named: set[str] = set()
        self._pending: list[tuple] = []
        self._audited_error: Exception | None = None

    def _path(self, version: Version) -> str:
        # With letters in front no run id is taken for a number or a date.
        return f"{self.root}/{version.layer}/{version.table_name}/run=v-{version.run_id}"

    def _add(self, versions: Iterable[Version]) -> None:
        published = dict(self._published)
        for v in versions:
            published[v.layer, v.table_name] = [*published.get((v.layer, v.table_name), []), v]
        self._published = published

    def reload(self) -> None:
        """Read the commit log again: the newest commit per table wins."""
        try:
            rows = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits").collect()
        except Exception as err:  # nothing committed below this root yet
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            rows = []
        self._published = {}
        self._add(sorted((Version(*r) for r in rows), key=lambda v: v.seq))
        self._loaded = True

    def _version(self, layer: str, table: str, run_id: str | None = None) -> Version | None:
        """The newest published version of a table, or the newest one that `run_id` has published."""
        if not self._loaded:
            self.reload()
        versions = [v for v in self._published.get((layer, table), []) if run_id in (None, v.run_id)]
        return versions[-1] if versions else None

    def _existing(self, layer: str, table: str, run_id: str | None) -> Version:
        version = self._version(layer, table, run_id)
        if version is None:
            raise FileNotFoundError(f"{layer}.{table} has no published version{f' of run {run_id}' if run_id else ''} in {self.root}")
        return version

    def runs(self, layer: str, table: str) -> list[str]:
        """The runs that have published this table, oldest first."""
        if not self._loaded:
            self.reload()
        return [v.run_id for v in self._published.get((layer, table), [])]

    def is_committed(self, layer: str, table: str, run_id: str) -> bool:
        """True when `run_id` has already published this table, even if a later run has replaced it."""
        return self._version(layer, table, run_id) is not None

    def write(self, df: DataFrame, layer: str, table: str, run_id: str, schema: StructType | None = None) -> Version:
        """Write `df` as the `run_id` version of the table. Readers don't see it before it is published."""
        if schema is not None:
            _check_schema(df, schema, f"{layer}.{table}")
        version = Version(layer, table, run_id, 0, 0, df.schema.json())
        counted = Observation()
        self.spark.sparkContext.setJobDescription(f"write {layer}.{table}")
        try:
            df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(self._path(version))
        finally:
            self.spark.sparkContext.setJobDescription(None)
        self._own.add(self._path(version))
        return version._replace(rows=int(counted.get["rows"]))

    def open(self, version: Version) -> DataFrame:
        """The table of a version, published or not."""
        return self.spark.read.schema(StructType.fromJson(json.loads(version.schema_json))).parquet(self._path(version))

    def publish_together(self, versions: Iterable[Version]) -> None:
        """Switch readers to all these versions at once."""
        seq = time.time_ns()
        versions = [v._replace(seq=seq) for v in versions]
        if not self._loaded:
            self.reload()
        if versions:
            self.spark.createDataFrame(versions, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
            self._add(versions)

    def publish(
        self, df: DataFrame, layer: str, table: str, run_id: str, schema: StructType | None = None
    ) -> int:
        """Write `df` as the `run_id` version of the table, then switch readers to it. Returns rows."""
        version = self.write(df, layer, table, run_id, schema)
        self.publish_together([version])
        return version.rows

    def read(self, layer: str, table: str, run_id: str | None = None) -> DataFrame:
        """The table's newest published version, or that of `run_id`."""
        return self.open(self._existing(layer, table, run_id))

    def rows(self, layer: str, table: str, run_id: str | None = None) -> int:
        """Row count of the newest published version, or that of `run_id`, from its commit row."""
        return self._existing(layer, table, run_id).rows

    def name_in_sql(self, layer: str, tables: list[str]) -> None:
        """Let SQL users of the session's catalog read `tables`, published together, as `<layer>.<table>`.

        The names are views that look up their run in one more view. A later call for the same warehouse
        only changes that one, so a query that joins the tables finds all of them in one run.
        """
        versions = [self._existing(layer, t, None) for t in tables]
        if len({v.run_id for v in versions}) != 1:
            raise ValueError(f"the newest versions of {tables} come from several runs")
        pointer = f"`{layer}`.`published_{sha256(self.root.encode()).hexdigest()[:12]}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        run = "v-" + versions[0].run_id.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE OR REPLACE VIEW {pointer} AS SELECT '{run}' AS published_run")
        for v in versions:
            columns = ", ".join(f"`{f['name']}`" for f in json.loads(v.schema_json)["fields"])
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{layer}`.`{v.table_name}` AS SELECT {columns} "
                f"FROM {pointer} JOIN parquet.`{self.root}/{layer}/{v.table_name}` ON run = published_run")
        self._named = {self._path(v) for v in versions}

    def drop_replaced(self, keep: int = 1) -> list[str]:
        """Delete replaced versions, except the `keep` newest of each table and those that SQL names show.

        Only what this object has written is deleted. The folders of other replaced versions are returned,
        for the owner of the warehouse to decide on.
        """
        if keep < 1:
            raise ValueError("the newest version can't be dropped")
        if not self._loaded:
            self.reload()
        left = []
        for versions in self._published.values():
            newest_first = list(dict.fromkeys(self._path(v) for v in reversed(versions)))
            for path in newest_first[keep:]:
                if path in self._own and path not in self._named:
                    remove_own_folder(self.spark, path)
                    self._own.remove(path)
                else:
                    left.append(path)
        return left

    def record(
        self,
        run_id: str,
        layer: str,
        table: str | None,
        rows: int | None,
        seconds: float,
        status: str,
        error: str | None = None,
        started_at: dt.datetime | None = None,
    ) -> None:
        """Add one audit row. Rows are appended in batches: a layer row or a failure writes them out."""
        self._pending.append(
            (run_id, layer, table, rows, float(seconds), status, error, started_at or dt.datetime.now())
        )
        if table is None or status != "ok":
            self.flush_audit()

    @contextmanager
    def audited(self, run_id: str, layer: str, table: str | None = None) -> Iterator[SimpleNamespace]:
        """Audit the load of a table, or of a layer: the block sets `rows` of what it is given.

        An error is recorded as a failed load and raised again. One that passes through the load of a table
        and then that of its layer is recorded once, for the table.
        """
        start, started_at, load = time.monotonic(), dt.datetime.now(), SimpleNamespace(rows=None)
        try:
            yield load
        except Exception as err:
            if err is not self._audited_error:
                self._audited_error = err
                self.record(run_id, layer, table, None, time.monotonic() - start, "failed", repr(err), started_at)
            raise
        self.record(run_id, layer, table, load.rows, time.monotonic() - start, "ok", None, started_at)

    def flush_audit(self) -> None:
        """Append the audit rows recorded since the last flush."""
        if not self._pending:
            return
        rows, self._pending = self._pending, []
        self.spark.createDataFrame(rows, LOAD_AUDIT).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_audit"
        )

    def audit(self) -> DataFrame:
        """Every audit row recorded so far."""
        self.flush_audit()
        return self.spark.read.schema(LOAD_AUDIT).parquet(f"{self.root}/_audit")
