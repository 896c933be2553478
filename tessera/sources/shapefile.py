"""Polygon Shapefiles as a Spark data source (format name ``shapefile``).

Written from the ESRI Shapefile Technical Description (1998) and the dBASE III
table layout. Supported shapes: null and polygon (type 5), which covers zone
layers; a polygon reads as ``array<array<struct<x, y>>>``, its rings in stored
order and each ring's points as stored. Ring direction is not changed on
either side, so a round trip returns the rings point for point.

Reading: the driver only lists files and reads the 100-byte ``.shx`` headers
to count records; each input partition is a range of records of one file set,
decoded on an executor with the ``.shx`` offsets. A file set may be plain files
(``x.shp``, ``x.shx``, ``x.dbf``) or members of a ``.zip``; inside a zip a
member is inflated from its start, so ranges are kept coarse
(``recordsPerPartition``, default 20000).

Writing: every task writes its own complete file set (``.shp``, ``.shx``,
``.dbf``, ``.prj``, ``.cpg``), optionally zipped. A Shapefile header needs the
record count and bounding box of its whole file, which is why sets are per
task; ``single_file`` gathers the rows into one task. Attribute names are cut
to 10 characters and a collision is an error. The job commits by writing a
``_SUCCESS`` manifest that lists its parts; readers of a folder with a manifest
read only the listed parts.

Files are opened through ``pyarrow.fs``, so any path the executors can reach
through it works (local or mounted shared storage, and object stores that
pyarrow supports).
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import io
import json
import os
import struct
import uuid
import zipfile
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from tessera.sources.files import filesystem

FORMAT = "shapefile"
GEOMETRY = "geometry"
RINGS = ArrayType(ArrayType(StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])))
NULL_SHAPE, POLYGON = 0, 5
# Geographic coordinates on the WGS 84 datum, as written to the .prj member.
WGS84_WKT = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)
MAX_NAME = 10
MAX_CHAR = 254


# --------------------------------------------------------------------------- files

def _read_bytes(path: str) -> bytes:
    fs, p = filesystem(path)
    with fs.open_input_file(p) as f:
        return f.read()


class _FileSet:
    """One Shapefile set: members .shp, .shx, .dbf in a folder or a zip."""

    def __init__(self, container: str, stem: str, zipped: bool):
        self.container, self.stem, self.zipped = container, stem, zipped

    def key(self) -> tuple:
        return (self.container, self.stem, self.zipped)

    @contextlib.contextmanager
    def open(self, ext: str):
        """A member as a seekable binary file; the archive and file are closed on exit."""
        fs, p = filesystem(self.container)
        if self.zipped:
            with fs.open_input_file(p) as raw, zipfile.ZipFile(raw) as zf:
                names = {n.lower(): n for n in zf.namelist()}
                with zf.open(names[(self.stem + ext).lower()]) as member:
                    yield member
        else:
            with fs.open_input_file(os.path.join(p, self.stem + ext)) as f:
                yield f


def _discover(path: str) -> list[_FileSet]:
    """File sets under a path: a .zip, a .shp, or a folder of either."""
    fs, p = filesystem(path)
    import pyarrow.fs as pafs

    info = fs.get_file_info(p)
    if info.type == pafs.FileType.File:
        files = [p]
    else:
        manifest = os.path.join(p, "_SUCCESS")
        if fs.get_file_info(manifest).type == pafs.FileType.File:
            with fs.open_input_file(manifest) as f:
                text = f.read().decode("utf-8").strip()
            listed = json.loads(text)["parts"] if text else []
            files = [os.path.join(p, n) for n in listed]
        else:
            sel = pafs.FileSelector(p, recursive=False)
            files = sorted(i.path for i in fs.get_file_info(sel) if i.type == pafs.FileType.File)
    prefix = "" if "://" not in path else path.split("://", 1)[0] + "://"
    sets = []
    for f in files:
        low = f.lower()
        full = prefix + f if prefix and not f.startswith(prefix) else f
        if low.endswith(".zip"):
            with fs.open_input_file(f) as raw, zipfile.ZipFile(raw) as zf:
                for n in sorted(zf.namelist()):
                    if n.lower().endswith(".shp"):
                        sets.append(_FileSet(full, n[:-4], True))
        elif low.endswith(".shp"):
            sets.append(_FileSet(os.path.dirname(full), os.path.basename(f)[:-4], False))
    return sets


# --------------------------------------------------------------------------- dBASE

@dataclass
class _Field:
    name: str
    kind: str
    length: int
    decimals: int


def _parse_dbf_header(head: bytes) -> tuple[int, int, int, list[_Field]]:
    n_records, header_len, record_len = struct.unpack("<IHH", head[4:12])
    fields = []
    pos = 32
    while pos + 32 <= header_len and head[pos] != 0x0D:
        d = head[pos:pos + 32]
        name = d[:11].split(b"\x00", 1)[0].decode("ascii", "replace").strip()
        fields.append(_Field(name, chr(d[11]), d[16], d[17]))
        pos += 32
    return n_records, header_len, record_len, fields


def _field_type(f: _Field):
    if f.kind == "C":
        return StringType()
    if f.kind in ("N", "F"):
        return LongType() if f.kind == "N" and f.decimals == 0 else DoubleType()
    if f.kind == "L":
        return BooleanType()
    if f.kind == "D":
        return DateType()
    return StringType()


def _decode_value(raw: bytes, f: _Field, encoding: str):
    if f.kind == "C":
        return raw.rstrip(b" \x00").decode(encoding)
    text = raw.strip(b" \x00").decode("ascii", "replace")
    if f.kind in ("N", "F"):
        if not text or text.startswith("*"):
            return None
        if f.kind == "N" and f.decimals == 0:
            try:
                return int(text)
            except ValueError:
                return int(float(text))
        return float(text)
    if f.kind == "L":
        return {"T": True, "Y": True, "F": False, "N": False}.get(text[:1].upper())
    if f.kind == "D":
        return _dt.date(int(text[:4]), int(text[4:6]), int(text[6:8])) if len(text) == 8 else None
    return raw.decode(encoding, "replace").strip()


# --------------------------------------------------------------------------- shapes

def _decode_shape(content: bytes):
    (kind,) = struct.unpack("<i", content[:4])
    if kind == NULL_SHAPE:
        return None
    if kind not in (POLYGON, 3):
        raise ValueError(f"shape type {kind} is not supported (null and polygon only)")
    n_parts, n_points = struct.unpack("<ii", content[36:44])
    parts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts]))
    start = 44 + 4 * n_parts
    coords = struct.unpack(f"<{2 * n_points}d", content[start:start + 16 * n_points])
    bounds = parts + [n_points]
    return [
        [(coords[2 * i], coords[2 * i + 1]) for i in range(bounds[r], bounds[r + 1])]
        for r in range(n_parts)
    ]


def _encode_shape(rings) -> bytes:
    if rings is None:
        return struct.pack("<i", NULL_SHAPE)
    pts = [(float(p[0]), float(p[1])) for ring in rings for p in ring]
    if not pts:
        return struct.pack("<i", NULL_SHAPE)
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    parts, acc = [], 0
    for ring in rings:
        parts.append(acc)
        acc += len(ring)
    out = struct.pack("<i4dii", POLYGON, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
    out += struct.pack(f"<{len(parts)}i", *parts)
    out += struct.pack(f"<{2 * len(pts)}d", *[c for p in pts for c in p])
    return out


def _file_header(kind: int, length_words: int, bbox) -> bytes:
    return (
        struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length_words)
        + struct.pack("<2i", 1000, kind)
        + struct.pack("<8d", *bbox, 0.0, 0.0, 0.0, 0.0)
    )


# --------------------------------------------------------------------------- reader

class _Range(InputPartition):
    def __init__(self, container: str, stem: str, zipped: bool, start: int, stop: int):
        super().__init__((container, stem, zipped, start, stop))
        self.container, self.stem, self.zipped, self.start, self.stop = container, stem, zipped, start, stop


def _record_count(fs_: _FileSet) -> int:
    with fs_.open(".shx") as f:
        head = f.read(100)
    (length_words,) = struct.unpack(">i", head[24:28])
    return (length_words * 2 - 100) // 8


def _encoding(fs_: _FileSet, default: str) -> str:
    try:
        with fs_.open(".cpg") as f:
            name = f.read().decode("ascii").strip()
        return name or default
    except Exception:
        return default


class _Reader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, per_partition: int, encoding: str):
        self.path, self.schema, self.per_partition, self.encoding = path, schema, per_partition, encoding

    def partitions(self):
        parts = []
        for s in _discover(self.path):
            n = _record_count(s)
            for start in range(0, n, self.per_partition):
                parts.append(_Range(s.container, s.stem, s.zipped, start, min(n, start + self.per_partition)))
        return parts or [_Range("", "", False, 0, 0)]

    def read(self, partition: _Range):
        if partition.stop <= partition.start:
            return
        s = _FileSet(partition.container, partition.stem, partition.zipped)
        encoding = _encoding(s, self.encoding)
        with s.open(".shx") as f:
            f.seek(100 + 8 * partition.start)
            index = f.read(8 * (partition.stop - partition.start))
        offsets = [struct.unpack(">ii", index[8 * i:8 * i + 8]) for i in range(partition.stop - partition.start)]
        with s.open(".dbf") as f:
            head = f.read(32)
            _, header_len, record_len = struct.unpack("<IHH", head[4:12])
            head += f.read(header_len - 32)
            _, _, _, fields = _parse_dbf_header(head)
            f.seek(header_len + record_len * partition.start)
            table = f.read(record_len * (partition.stop - partition.start))
        wanted = [c.name for c in self.schema.fields]
        by_name = {fd.name: i for i, fd in enumerate(fields)}
        slices, pos = [], 1
        for fd in fields:
            slices.append((pos, pos + fd.length))
            pos += fd.length
        with s.open(".shp") as shp:
            for i, (offset_words, length_words) in enumerate(offsets):
                shp.seek(offset_words * 2 + 8)
                content = shp.read(length_words * 2)
                rec = table[i * record_len:(i + 1) * record_len]
                if rec[:1] == b"*":
                    continue
                row = []
                for name in wanted:
                    if name == GEOMETRY:
                        row.append(_decode_shape(content))
                    else:
                        j = by_name.get(name)
                        if j is None:
                            row.append(None)
                        else:
                            a, b = slices[j]
                            row.append(_decode_value(rec[a:b], fields[j], encoding))
                yield tuple(row)


# --------------------------------------------------------------------------- writer

def short_names(columns: list[str]) -> dict[str, str]:
    """Attribute names cut to 10 characters; two names that end up equal are an error."""
    out, seen = {}, {}
    for c in columns:
        short = c[:MAX_NAME]
        if short.upper() in seen:
            raise ValueError(f"columns {seen[short.upper()]!r} and {c!r} both become {short!r} in a Shapefile")
        seen[short.upper()] = c
        out[c] = short
    return out


def _dbf_kind(dtype) -> tuple[str, int, int]:
    if isinstance(dtype, (LongType, IntegerType, ShortType)):
        return "N", 20, 0
    if isinstance(dtype, (DoubleType, FloatType)):
        return "N", 24, 15
    if isinstance(dtype, BooleanType):
        return "L", 1, 0
    if isinstance(dtype, DateType):
        return "D", 8, 0
    return "C", 0, 0


def _encode_value(v, kind: str, length: int, encoding: str) -> bytes:
    if kind == "C":
        b = b"" if v is None else str(v).encode(encoding)
        return b.ljust(length, b" ")
    if kind == "N":
        if v is None or (isinstance(v, float) and v != v):
            return b" " * length
        text = str(int(v)) if isinstance(v, int) and not isinstance(v, bool) else repr(float(v))
        if len(text) > length:
            raise ValueError(f"value {v!r} does not fit a {length}-character number field")
        return text.rjust(length).encode("ascii")
    if kind == "L":
        return b"?" if v is None else (b"T" if v else b"F")
    if kind == "D":
        return b" " * 8 if v is None else v.strftime("%Y%m%d").encode("ascii")
    raise ValueError(kind)


def _build_set(rows: list, schema: StructType, names: dict[str, str], encoding: str) -> dict[str, bytes]:
    attrs = [f for f in schema.fields if f.name != GEOMETRY]
    gi = schema.fieldNames().index(GEOMETRY) if GEOMETRY in schema.fieldNames() else None
    kinds = []
    for f in attrs:
        kind, length, dec = _dbf_kind(f.dataType)
        if kind == "C":
            idx = schema.fieldNames().index(f.name)
            widest = max((len(str(r[idx]).encode(encoding)) for r in rows if r[idx] is not None), default=1)
            if widest > MAX_CHAR:
                raise ValueError(f"text in {f.name!r} is {widest} bytes, over the {MAX_CHAR}-byte field limit")
            length = max(1, widest)
        kinds.append((f, kind, length, dec))
    # .shp and .shx
    shp, shx = io.BytesIO(), io.BytesIO()
    offset = 50
    xmin = ymin = float("inf")
    xmax = ymax = float("-inf")
    for n, r in enumerate(rows, start=1):
        rings = r[gi] if gi is not None else None
        content = _encode_shape(rings)
        if rings:
            for ring in rings:
                for p in ring:
                    xmin, xmax = min(xmin, p[0]), max(xmax, p[0])
                    ymin, ymax = min(ymin, p[1]), max(ymax, p[1])
        words = len(content) // 2
        shp.write(struct.pack(">ii", n, words) + content)
        shx.write(struct.pack(">ii", offset, words))
        offset += 4 + words
    bbox = (xmin, ymin, xmax, ymax) if xmin != float("inf") else (0.0, 0.0, 0.0, 0.0)
    shp_bytes = _file_header(POLYGON, 50 + len(shp.getvalue()) // 2, bbox) + shp.getvalue()
    shx_bytes = _file_header(POLYGON, 50 + len(shx.getvalue()) // 2, bbox) + shx.getvalue()
    # .dbf
    today = _dt.date.today()
    header_len = 32 + 32 * len(kinds) + 1
    record_len = 1 + sum(k[2] for k in kinds)
    dbf = io.BytesIO()
    dbf.write(struct.pack("<4BIHH20x", 3, today.year - 1900, today.month, today.day, len(rows), header_len, record_len))
    for f, kind, length, dec in kinds:
        dbf.write(names[f.name].encode("ascii").ljust(11, b"\x00") + kind.encode("ascii") + b"\x00" * 4
                  + bytes([length, dec]) + b"\x00" * 14)
    dbf.write(b"\x0D")
    idx = [schema.fieldNames().index(f.name) for f, *_ in kinds]
    for r in rows:
        dbf.write(b" ")
        for (f, kind, length, dec), j in zip(kinds, idx):
            dbf.write(_encode_value(r[j], kind, length, encoding))
    dbf.write(b"\x1A")
    return {".shp": shp_bytes, ".shx": shx_bytes, ".dbf": dbf.getvalue(), ".prj": WGS84_WKT.encode("ascii"),
            ".cpg": encoding.encode("ascii")}


@dataclass
class _Written(WriterCommitMessage):
    files: list


class _Writer(DataSourceWriter):
    def __init__(self, path: str, schema: StructType, zipped: bool, encoding: str, run_id: str, replace: bool):
        self.path, self.schema, self.zipped, self.encoding, self.run_id = path, schema, zipped, encoding, run_id
        self.replace = replace

    def write(self, iterator):
        from pyspark import TaskContext

        rows = [tuple(r) for r in iterator]
        if not rows:
            return _Written([])
        names = short_names([f.name for f in self.schema.fields if f.name != GEOMETRY])
        members = _build_set(rows, self.schema, names, self.encoding)
        ctx = TaskContext.get()
        return _Written(self._store(f"part-{ctx.partitionId() if ctx else 0:05d}-{self.run_id}", members))

    def _store(self, stem: str, members: dict[str, bytes]) -> list[str]:
        fs, base = filesystem(self.path)
        fs.create_dir(base, recursive=True)
        files = {stem + ext: data for ext, data in members.items()}
        if self.zipped:
            buf = io.BytesIO()
            with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
                for name, data in files.items():
                    zf.writestr(name, data)
            files = {stem + ".zip": buf.getvalue()}
        for name, data in files.items():
            with fs.open_output_stream(os.path.join(base, name)) as out:
                out.write(data)
        return list(files)

    def commit(self, messages):
        """List the new sets beside the earlier ones, which an overwrite leaves out.

        A result without rows is stored as one set without records, so that it
        can be read back with its columns.
        """
        fs, base = filesystem(self.path)
        files = [f for m in messages if m is not None for f in m.files]
        manifest = os.path.join(base, "_SUCCESS")
        before = []
        if not self.replace and fs.get_file_info(manifest).is_file:
            with fs.open_input_file(manifest) as f:
                before = json.loads(f.read() or b"{}").get("parts", [])
        if not files and not before:
            names = short_names([f.name for f in self.schema.fields if f.name != GEOMETRY])
            files = self._store(f"part-00000-{self.run_id}", _build_set([], self.schema, names, self.encoding))
        parts = sorted({*before, *(f for f in files if f.endswith((".shp", ".zip")))})
        with fs.open_output_stream(manifest) as out:
            out.write(json.dumps({"parts": parts}).encode("utf-8"))

    def abort(self, messages):
        fs, base = filesystem(self.path)
        for m in messages:
            if m is None:
                continue
            for f in m.files:
                try:
                    fs.delete_file(os.path.join(base, f))
                except Exception:
                    pass


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile").load(path)`` and ``df.write.format("shapefile").save(path)``."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        path = self._path()
        sets = _discover(path)
        if not sets:
            raise FileNotFoundError(f"no Shapefile found at {path!r}")
        with sets[0].open(".dbf") as f:
            head = f.read(32)
            _, header_len, _ = struct.unpack("<IHH", head[4:12])
            head += f.read(header_len - 32)
        _, _, _, fields = _parse_dbf_header(head)
        return StructType([StructField(fd.name, _field_type(fd)) for fd in fields] + [StructField(GEOMETRY, RINGS)])

    def _path(self) -> str:
        # Resolved here, on the driver: executors may run in other working folders.
        path = self.options["path"]
        return path if "://" in path else os.path.abspath(path)

    def reader(self, schema: StructType):
        per = int(self.options.get("recordsPerPartition", "20000"))
        return _Reader(self._path(), schema, per, self.options.get("encoding", "utf-8"))

    def writer(self, schema: StructType, overwrite: bool):
        zipped = self.options.get("zip", "false").lower() == "true"
        return _Writer(self._path(), schema, zipped, self.options.get("encoding", "utf-8"), uuid.uuid4().hex[:8],
                       overwrite or self.options.get("replace", "false") == "true")


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ShapefileDataSource)


def read_shapefile(spark: SparkSession, path: str, records_per_partition: int = 20000) -> DataFrame:
    """Attributes plus ``geometry`` of every record under ``path`` (a .zip, a .shp or a folder)."""
    register(spark)
    return spark.read.format(FORMAT).option("recordsPerPartition", str(records_per_partition)).load(path)


def write_shapefile(df: DataFrame, path: str, single_file: bool = False, zipped: bool = False,
                    mode: str = "errorifexists") -> None:
    """Write ``df`` (a ``geometry`` rings column plus attributes) as Shapefile sets.

    ``single_file`` puts all rows in one set; use it for results of bounded
    size such as one row per zone. With mode ``errorifexists`` an existing
    committed output is an error; with ``overwrite`` the new manifest replaces
    the old one, whose files are left in place but no longer read; ``append``
    adds to it.
    """
    if mode not in ("error", "errorifexists", "overwrite", "append", "ignore"):
        raise ValueError(f"unknown save mode {mode!r}")
    short_names([c for c in df.columns if c != GEOMETRY])
    fs, base = filesystem(path)
    import pyarrow.fs as pafs

    exists = fs.get_file_info(os.path.join(base, "_SUCCESS")).type == pafs.FileType.File
    if exists and mode in ("error", "errorifexists"):
        raise FileExistsError(f"{path} already holds a Shapefile output")
    if exists and mode == "ignore":
        return
    register(df.sparkSession)
    out = df.repartition(1) if single_file else df
    out.write.format(FORMAT).mode("append").option("zip", str(zipped).lower()).option(
        "replace", str(mode == "overwrite").lower()).save(path)
