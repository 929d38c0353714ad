"""Raw trip archives: ZIP files holding monthly CSV files.

An archive row is ``path, modification_time, content`` (the shape of Spark's
``binaryFile`` source, or of a table of uploads). Archives are unpacked on
the executors with ``mapInArrow``, one archive at a time, streaming each CSV
member and yielding Arrow batches of bounded size, so neither a large archive
nor a large month passes through the driver. Only top-level ``*.csv`` members
count; ``__MACOSX`` entries, READMEs and nested files are skipped. Each data
line becomes a map from header name to field text (empty fields are null),
so later steps align columns by name whatever their order. Lines equal to the
header (a repeated header) are not rows.

An archive that cannot be opened yields one row with ``problem`` set and no
fields, so callers can log it instead of failing the whole load.
"""

from __future__ import annotations

import csv
import hashlib
import io
import zipfile
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_SCHEMA = ("path string, modification_time timestamp_ntz, member string, "
              "row_number bigint, fields map<string,string>, problem string")
BATCH_ROWS = 4096


def _archive_reader(batch_rows: int = BATCH_ROWS):
    """The executor-side unpacking function.

    Everything it needs is defined inside it (standard library and pyarrow
    only), so executors can run it without this package installed.
    """

    def top_level_csv(name):
        return "/" not in name.strip("/") and name.lower().endswith(".csv")

    def archive_records(content):
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            members = [i for i in zf.infolist() if not i.is_dir() and top_level_csv(i.filename)]
            if zf.testzip() is not None:
                raise zipfile.BadZipFile("a member fails its checksum")
        except (zipfile.BadZipFile, zlib.error, RuntimeError, OSError, EOFError, ValueError) as exc:
            yield (None, None, None, f"unreadable archive: {type(exc).__name__}")
            return
        csv.field_size_limit(2**31 - 1)
        for info in members:
            with zf.open(info) as raw:
                text = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="")
                reader = csv.reader(text)
                header = next(reader, None)
                if header is None:
                    continue
                n = 0
                for row in reader:
                    if row == header or not row:
                        continue
                    n += 1
                    # A short line lacks its last fields; what exceeds the header has no name.
                    row += [""] * (len(header) - len(row))
                    fields = [(h, v if v != "" else None) for h, v in zip(header, row)]
                    yield (info.filename, n, fields, None)

    def unpack(batches):
        import pyarrow as pa
        schema = pa.schema([
            ("path", pa.string()), ("modification_time", pa.timestamp("us")),
            ("member", pa.string()), ("row_number", pa.int64()),
            ("fields", pa.map_(pa.string(), pa.string())), ("problem", pa.string()),
        ])
        for batch in batches:
            paths = batch.column("path").to_pylist()
            times = batch.column("modification_time").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, mtime, content in zip(paths, times, contents):
                cols = {name: [] for name in schema.names}
                for member, row_number, fields, problem in archive_records(content or b""):
                    for name, value in zip(schema.names,
                                           (path, mtime, member, row_number, fields, problem)):
                        cols[name].append(value)
                    if len(cols["path"]) >= batch_rows:
                        yield pa.RecordBatch.from_pydict(cols, schema=schema)
                        cols = {name: [] for name in schema.names}
                if cols["path"]:
                    yield pa.RecordBatch.from_pydict(cols, schema=schema)

    return unpack


def zip_trip_scan(archives: DataFrame, spread: bool = False) -> DataFrame:
    """Raw CSV records of every archive row (each version of a path).

    Spark's ``binaryFile`` source already gives each archive its own task.
    ``spread=True`` hash-partitions the archives by path and version first,
    which moves their bytes once but lets a table that packs many archives
    into few files be unpacked by many tasks.
    """
    src = archives.select("path", F.col("modification_time").cast("timestamp_ntz"), "content")
    if spread:
        src = src.repartition("path", "modification_time")
    return src.mapInArrow(_archive_reader(), RAW_SCHEMA)


def unreadable_archives(raw: DataFrame) -> DataFrame:
    """``path, modification_time, problem`` of archives that could not be read."""
    return raw.where(F.col("problem").isNotNull()).select("path", "modification_time", "problem")


def records(raw: DataFrame) -> DataFrame:
    """The data lines of a raw scan, without the problem rows."""
    return raw.where(F.col("problem").isNull()).drop("problem")


def latest_versions(archives: DataFrame) -> DataFrame:
    """``path, modification_time, length`` of the newest upload of each path.

    Only the listing columns are aggregated; archive contents never shuffle.
    """
    newest = F.max(F.struct("modification_time", "length"))
    return (archives.groupBy("path").agg(newest.alias("v"))
            .select("path", "v.modification_time", "v.length"))


def extract_csv_members(archives: DataFrame, out_dir: str, spread: bool = False) -> DataFrame:
    """Unpack the top-level CSV members of each archive as files under ``out_dir``.

    Each archive gets its own folder, named after its path, so members with the
    same name in different archives do not collide. Files are written from the
    executors through ``pyarrow.fs``, so ``out_dir`` may be a local, HDFS or
    object-store URI that every executor can reach. Writing again replaces the
    same files. Returns ``path, member, file`` for every file written.
    """
    out_dir = out_dir.rstrip("/")

    def top_level_csv(name):
        return "/" not in name.strip("/") and name.lower().endswith(".csv")

    def safe_folder(path):
        # The hash keeps paths apart that differ in replaced characters only.
        plain = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in path)
        return f"{plain}-{hashlib.sha256(path.encode()).hexdigest()[:16]}"

    def write(batches):
        import pyarrow as pa
        from pyarrow import fs as pafs
        filesystem, root = pafs.FileSystem.from_uri(out_dir if "://" in out_dir
                                                    else f"file://{out_dir}")
        schema = pa.schema([("path", pa.string()), ("member", pa.string()), ("file", pa.string())])
        for batch in batches:
            rows = {"path": [], "member": [], "file": []}
            for path, content in zip(batch.column("path").to_pylist(),
                                     batch.column("content").to_pylist()):
                try:
                    zf = zipfile.ZipFile(io.BytesIO(content or b""))
                    members = [i for i in zf.infolist()
                               if not i.is_dir() and top_level_csv(i.filename)]
                    readable = zf.testzip() is None
                except (zipfile.BadZipFile, zlib.error, RuntimeError, OSError, EOFError, ValueError):
                    readable = False
                if not readable:
                    continue
                folder = f"{root}/{safe_folder(path)}"
                filesystem.create_dir(folder, recursive=True)
                for info in members:
                    target = f"{folder}/{info.filename}"
                    with zf.open(info) as src, filesystem.open_output_stream(target) as dst:
                        while chunk := src.read(1 << 20):
                            dst.write(chunk)
                    rows["path"].append(path)
                    rows["member"].append(info.filename)
                    rows["file"].append(f"{out_dir}/{safe_folder(path)}/{info.filename}")
            yield pa.RecordBatch.from_pydict(rows, schema=schema)

    src = archives.select("path", "content")
    if spread:
        src = src.repartition("path")
    return src.mapInArrow(write, "path string, member string, file string")
