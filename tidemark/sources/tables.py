"""Reading, writing and copying Parquet tables.

Writes never replace data in place. A table version is written to a new,
uniquely named directory, and becomes visible only through a record written
after the data is complete (see :class:`StepLog`). A failed or interrupted write
therefore leaves, at worst, an unreferenced directory, and readers always see a
table either before or after a step.
"""

from __future__ import annotations

import json
import re
import tempfile
import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables.

    It is the session's ``spark.checkpoint.dir`` (a folder every executor can
    reach). Only a local session may name none: a new local folder is then made
    and set as the checkpoint folder. On a cluster that folder would be another
    one on every machine, so a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[[^]]*\])?$", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one job run."""
    return f"{work_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table ``<folder>/<name>.parquet`` (or a directory of that name)."""
    path = f"{folder.rstrip('/')}/{name}"
    if not name.endswith(".parquet"):
        path += ".parquet"
    return spark.read.parquet(path)


def write_version(df: DataFrame, base: str, partition_by: list[str] | None = None, prefix: str = "v-") -> str:
    """Write ``df`` to a new directory under ``base`` and return its path.

    The directory name is unique, so nothing existing is overwritten. With a
    ``prefix`` such as ``run=``, several versions can be read as one table. Since
    daily steps keep every version, files are compressed with Zstandard.
    """
    path = f"{base.rstrip('/')}/{prefix}{uuid.uuid4().hex[:16]}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


@dataclass
class StepLog:
    """Per-run-date record of completed job steps.

    Each completed step writes one small JSON record naming the table versions
    it produced. A step whose record exists is complete and is not run again;
    a record is written only after everything it names is fully written.
    Records found are remembered by this instance (they never change once
    written), so repeated lookups cost nothing.
    """

    spark: SparkSession
    root: str
    _known: dict = field(default_factory=dict, repr=False)

    def _path(self, run_date: str, step: str) -> str:
        return f"{self.root}/_steps/run_date={run_date}/step={step}"

    def get(self, run_date: str, step: str) -> dict | None:
        key = (run_date, step)
        if key in self._known:
            return self._known[key]
        try:
            lines = self.spark.read.text(f"{self._path(run_date, step)}/r-*").collect()
        except AnalysisException:
            return None
        if not lines:
            return None
        record = json.loads(lines[0].value)
        self._known[key] = record
        return record

    def put(self, run_date: str, step: str, info: dict) -> None:
        record = {k: (None if v is None else str(v)) for k, v in info.items()}
        record["step"] = step
        record["run_date"] = run_date
        line = json.dumps(record)
        df = self.spark.createDataFrame([(line,)], "value string")
        # a new file per record: nothing is ever overwritten, and an
        # interrupted write leaves no committed file for readers to see
        df.coalesce(1).write.mode("errorifexists").text(f"{self._path(run_date, step)}/r-{uuid.uuid4().hex[:12]}")
        self._known[(run_date, step)] = record

    def completed(self, run_date: str) -> list[str]:
        try:
            lines = self.spark.read.text(f"{self.root}/_steps/run_date={run_date}/step=*/r-*").collect()
        except AnalysisException:
            return []
        return sorted({json.loads(r.value)["step"] for r in lines})


MANIFEST = "set_name string, table_name string, path string, n_rows bigint, written_at_ns bigint"


def copy_tables(spark: SparkSession, tables: dict[str, DataFrame], dest: str, set_name: str) -> DataFrame:
    """Copy each table to a named copy set ``dest/<set_name>`` (a backup, a
    development copy or a restore).

    Every table is written to a new directory, its rows counted while writing
    (``observe``) and again from the copy; a count mismatch raises before the
    set is published. The set becomes visible only when its manifest record is
    written, so a reader sees the previous copy set or the new one, never a
    partial one. Writing a set of the same name again replaces it.
    Returns ``(table_name, n_rows)``.
    """
    base = f"{dest.rstrip('/')}/{set_name}"
    entries = []
    for name, df in tables.items():
        seen = Observation(f"copy_{name}_{uuid.uuid4().hex[:8]}")
        path = write_version(df.observe(seen, F.count(F.lit(1)).alias("n")), f"{base}/{name}")
        written = seen.get["n"]
        n = spark.read.parquet(path).count()
        if n != written:
            raise RuntimeError(f"copy of {name} has {n} rows, its source {written}")
        entries.append((set_name, name, path, n))
    manifest = spark.createDataFrame(
        entries, "set_name string, table_name string, path string, n_rows bigint"
    ).withColumn("written_at_ns", F.lit(time.time_ns()).cast("bigint"))
    manifest.coalesce(1).write.mode("errorifexists").json(
        f"{base}/_manifest/m-{time.time_ns()}-{uuid.uuid4().hex[:8]}")
    return spark.createDataFrame([(name, n) for _, name, _, n in entries], "table_name string, n_rows bigint")


def retire_copy_set(spark: SparkSession, dest: str, set_name: str) -> None:
    """Make the copy set ``dest/<set_name>`` absent, in one step, by a manifest
    that names no table. Its files stay; storage rules may expire them."""
    gone = spark.createDataFrame([(set_name, time.time_ns())], "set_name string, written_at_ns bigint")
    gone.coalesce(1).write.mode("errorifexists").json(
        f"{dest.rstrip('/')}/{set_name}/_manifest/m-{time.time_ns()}-{uuid.uuid4().hex[:8]}")


def copy_sets(spark: SparkSession, dest: str) -> DataFrame:
    """``set_name, table_name, n_rows`` of all copy sets there are under ``dest``."""
    rows = spark.read.schema(MANIFEST).json(
        f"{dest.rstrip('/')}/*/_manifest/*")
    latest = rows.groupBy("set_name").agg(F.max("written_at_ns").alias("written_at_ns"))
    return rows.join(latest, ["set_name", "written_at_ns"]).filter("table_name IS NOT NULL").select(
        "set_name", "table_name", "n_rows")


def read_copy_set(spark: SparkSession, dest: str, set_name: str) -> dict[str, DataFrame]:
    """The tables of the latest published copy set ``dest/<set_name>``.

    A table that no longer has the rows recorded when it was copied raises.
    """
    manifests = spark.read.schema(MANIFEST).json(f"{dest.rstrip('/')}/{set_name}/_manifest/*")
    latest = manifests.agg(F.max("written_at_ns")).first()[0]
    rows = manifests.filter((F.col("written_at_ns") == latest) & F.col("path").isNotNull()).collect()
    if not rows:
        raise FileNotFoundError(f"the copy set {set_name} was dropped")
    tables = {r.table_name: spark.read.parquet(r.path) for r in sorted(rows, key=lambda r: r.table_name)}
    for r in rows:
        found = tables[r.table_name].count()
        if found != r.n_rows:
            raise RuntimeError(f"the copy of {r.table_name} in {set_name} has {found} rows, {r.n_rows} were written")
    return tables
