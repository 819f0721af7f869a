"""Versioned step tables of a cleaning session, with a manifest and an audit log.

A session folder holds one Parquet table per step (``01_original_<name>``,
``02_<label>``, …), a JSON manifest naming the current step and the history,
and an append-only audit table (time, step, action, details, metrics).
Every step is written before the manifest that points to it, so a reader never
sees a manifest naming a step that does not exist yet. Jumping back deletes only
step tables written in the same run, also through a reopened session; older ones
leave the history but stay on storage. Files go through Hadoop's FileSystem, so the folder may
live on any storage the cluster can reach.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFEST = ".session.json"
AUDIT = "_audit"
MANIFEST_VERSION = "0.1.0"
REQUIRED_KEYS = ("original_path", "step", "current_file", "history")

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("details", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.LongType())),
    ]
)


#: Step tables written since this process started; only these are ever deleted.
_MADE: set[str] = set()


def slug(label: str) -> str:
    """Lower-cased with spaces as '_' (the naming rule for folders and steps)."""
    return label.strip().lower().replace(" ", "_")


def step_name(step: int, label: str) -> str:
    return f"{step:02d}_{slug(label)}"


class Files:
    """Small file operations through the JVM's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return self._fs(p).exists(self._path(p))

    def write_text(self, p: str, text: str) -> None:
        out = self._fs(p).create(self._path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        fs = self._fs(p)
        stream = fs.open(self._path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def delete(self, p: str) -> None:
        self._fs(p).delete(self._path(p), True)

    def rename(self, p: str, to: str) -> None:
        if not self._fs(p).rename(self._path(p), self._path(to)):
            raise OSError(f"can't rename {p} to {to}")

    def list(self, p: str) -> list[str]:
        return sorted(f.getPath().getName() for f in self._fs(p).listStatus(self._path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs(p).mkdirs(self._path(p))


class StepStore:
    """A session: a chain of step tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str, manifest: dict):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.manifest = manifest
        self._fs = Files(spark)

    # -- creation and reopening -------------------------------------------------
    @classmethod
    def create(
        cls,
        df: DataFrame,
        parent: str,
        session_name: str,
        original_path: str,
        original_name: str | None = None,
    ) -> "StepStore":
        """Start a session: step 1 is a copy of ``df`` named ``01_original_<name>``.

        Rows keep their order through the table's own order key (``row_id``, or the
        position that the CSV reader attaches), so copying needs no shuffle."""
        spark = df.sparkSession
        stamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
        folder = f"{parent.rstrip('/')}/{slug(session_name)}_{stamp}"
        original_name = original_name or original_path.rstrip("/").split("/")[-1]
        now = time.time()
        first = f"01_original_{re.sub(r'[.](csv|parquet)$', '', original_name)}"
        manifest = {
            "version": MANIFEST_VERSION,
            "session_name": session_name,
            "original_path": original_path,
            "original_name": original_name,
            "created_at": now,
            "updated_at": now,
            "step": 1,
            "current_file": first,
            "history": [first],
        }
        store = cls(spark, folder, manifest)
        store._fs.mkdirs(folder)
        df.write.mode("errorifexists").parquet(store.path(first))
        _MADE.add(store.path(first))
        store._write_manifest()
        store.log("Session started", {"session": session_name, "loaded": original_name})
        return store

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "StepStore":
        """Resume a session; raises ``ValueError`` with the reason when it cannot."""
        fs = Files(spark)
        path = f"{folder.rstrip('/')}/{MANIFEST}"
        if not fs.exists(path):
            raise ValueError("missing_manifest")
        try:
            manifest = json.loads(fs.read_text(path))
        except json.JSONDecodeError as e:
            raise ValueError("invalid_manifest") from e
        if not isinstance(manifest, dict):
            raise ValueError("invalid_manifest")
        for key in REQUIRED_KEYS:
            if key not in manifest:
                raise ValueError(f"missing_key:{key}")
        store = cls(spark, folder, manifest)
        if not fs.exists(store.path(manifest["current_file"])):
            raise ValueError("missing_current_file")
        store.log("Session Resumed", {})
        return store

    # -- steps ----------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @property
    def step(self) -> int:
        return int(self.manifest["step"])

    @property
    def current_name(self) -> str:
        return self.manifest["current_file"]

    def current(self) -> DataFrame:
        return self.spark.read.parquet(self.path(self.current_name))

    def history(self) -> list[str]:
        """Steps before the current one (those one may jump back to)."""
        return list(self.manifest["history"][:-1])

    def save(self, df: DataFrame, label: str, details: dict | None = None, metrics=None) -> DataFrame:
        """Write ``df`` as the next step and make it current; returns the step read back.

        ``metrics`` is a dict, or a function called after the write (so values
        observed on the write itself can be logged without another pass)."""
        name = step_name(self.step + 1, label)
        while self._fs.exists(self.path(name)):
            # a step of this number left by an earlier run after a jump back
            name += "_"
        df.write.mode("errorifexists").parquet(self.path(name))
        self._advance(name, label, details, metrics)
        return self.current()

    def _advance(self, name: str, label: str, details: dict | None, metrics) -> None:
        """Make the written table ``name`` the current step, then log it."""
        _MADE.add(self.path(name))
        self.manifest["step"] = self.step + 1
        self.manifest["current_file"] = name
        self.manifest["history"] = list(self.manifest["history"]) + [name]
        self.manifest["updated_at"] = time.time()
        self._write_manifest()
        values = metrics() if callable(metrics) else metrics
        self.log(label, details or {}, values or {})

    def save_many(self, steps, max_parallel: int = 4) -> DataFrame:
        """Save consecutive steps ``[(df, label, details, metrics), ...]`` whose
        DataFrames are already composed one on the other. Their tables are written
        concurrently (independent Spark jobs); the manifest and the log advance in
        order, each as soon as its table and all earlier ones are written.
        Returns the last step read back."""
        from concurrent.futures import ThreadPoolExecutor

        planned = []
        for i, (df, label, details, metrics) in enumerate(steps, start=1):
            name = step_name(self.step + i, label)
            while self._fs.exists(self.path(name)):
                name += "_"
            planned.append((df, name, label, details, metrics))
        with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(planned)))) as pool:
            futures = [pool.submit(df.write.mode("errorifexists").parquet, self.path(name)) for df, name, *_ in planned]
            for future, (_, name, label, details, metrics) in zip(futures, planned, strict=True):
                future.result()
                self._advance(name, label, details, metrics)
        return self.current()

    def write_side(self, df: DataFrame, name: str) -> DataFrame:
        """Write a side output (removed rows, originals, reports) next to the steps."""
        path = self.path(f"{self.step:02d}_{slug(name)}")
        df.write.mode("errorifexists").parquet(path)
        _MADE.add(path)
        return self.spark.read.parquet(path)

    def write_sides(self, sides: dict, max_parallel: int = 4) -> dict:
        """Write several independent side outputs as concurrent Spark jobs; returns
        each one read back, by name."""
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(sides)))) as pool:
            futures = {name: pool.submit(self.write_side, df, name) for name, df in sides.items()}
            return {name: f.result() for name, f in futures.items()}

    def jump_to(self, index: int) -> None:
        """Make the step at 0-based history ``index`` current; later steps are deleted."""
        hist = list(self.manifest["history"])
        if self.step < 2:
            raise ValueError("no earlier step to jump back to")
        if not 0 <= index < len(hist) - 1:
            raise ValueError(f"step index {index} is not an earlier step")
        later = hist[index + 1:]
        self.manifest["history"] = hist[: index + 1]
        self.manifest["step"] = index + 1
        self.manifest["current_file"] = hist[index]
        self.manifest["updated_at"] = time.time()
        self._write_manifest()
        deleted = [n for n in later if self.path(n) in _MADE]
        for name in deleted:
            self._fs.delete(self.path(name))
            _MADE.discard(self.path(name))
        details = {"to": hist[index], "deleted": ", ".join(deleted), "dropped": ", ".join(later)}
        self.log("Jump Back", details, {"steps_deleted": len(deleted), "steps_dropped": len(later)})

    def erase(self, where, label: str, details: dict | None = None) -> dict[str, int]:
        """Take rows out of every table of the session, earlier steps and side outputs included.

        ``where`` turns a table into the one that remains. History and names stay as they are. The old
        data are deleted, so only a session whose tables were all written in this run can be changed;
        another one is refused before anything happens. Returns the rows erased by table, as logged."""
        names = [n for n in self._fs.list(self.folder) if n not in (MANIFEST, AUDIT)]
        foreign = [n for n in names if self.path(n) not in _MADE]
        if foreign:
            raise ValueError(f"not written in this run: {', '.join(foreign)}")
        erased = {}
        for name in names:
            path, new, old = self.path(name), self.path(f"{name}.new"), self.path(f"{name}.old")
            table = self.spark.read.parquet(path)
            where(table).write.mode("errorifexists").parquet(new)
            erased[name] = table.count() - self.spark.read.parquet(new).count()
            # The table is complete under its name at every moment but between these two.
            self._fs.rename(path, old)
            self._fs.rename(new, path)
            self._fs.delete(old)
        self.log(label, details or {}, erased)
        return erased

    # -- manifest and audit ---------------------------------------------------
    def _write_manifest(self) -> None:
        self._fs.write_text(self.path(MANIFEST), json.dumps(self.manifest, indent=2))

    def log(self, action: str, details: dict, metrics: dict | None = None) -> None:
        """Append one audit entry: a small JSON file of its own (no Spark job)."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        entry = {
            "ts": now.strftime("%Y-%m-%dT%H:%M:%S.%f"),
            "step": self.step,
            "action": action,
            "details": {str(k): str(v) for k, v in details.items()},
            "metrics": {str(k): int(v) for k, v in (metrics or {}).items() if v is not None},
        }
        name = f"{now.strftime('%Y%m%d%H%M%S%f')}_{self.step:04d}_{uuid.uuid4().hex[:8]}.json"
        self._fs.write_text(f"{self.path(AUDIT)}/{name}", json.dumps(entry) + "\n")

    def audit(self) -> DataFrame:
        """The audit table: ts, step, action, details, metrics."""
        return self.spark.read.schema(AUDIT_SCHEMA).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(self.path(AUDIT))
