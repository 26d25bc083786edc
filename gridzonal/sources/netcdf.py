"""Spark data source for classic NetCDF grid files: ``spark.read.format("netcdf").load(folder)``.

A file holds variables over time, latitude and longitude, often packed into 16-bit integers. One
row comes per variable, time step and cell. A large file is split by time, so each task reads the
header and then only the bytes of its own time steps; small files share a task. Files are opened by
``pyarrow.fs``, which knows local paths, ``s3://``, ``gs://``, ``abfs://`` and ``hdfs://``.

Options: ``attributes`` names global attributes (separated by commas) that become text columns, null
where a file lacks them; ``bytesPerTask`` is how much of the files a task reads.

Only the classic formats can be split this way. Files of the HDF5-based NetCDF-4 format fail with a
message that says so.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import struct
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

# Readers travel with their code, so executors need no copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_TASK = 32 << 20
# Rows of one Arrow batch, about.
BATCH_ROWS = 1 << 18
HEADER_BYTES = 1 << 18
# NumPy types by the format's type codes.
TYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8", 7: ">u1", 8: ">u2", 9: ">u4", 10: ">i8", 11: ">u8"}
# Names that the coordinates go by.
AXES = {"time": ("time", "valid_time"), "latitude": ("latitude", "lat"), "longitude": ("longitude", "lon")}
TIME_UNITS = re.compile(r"\s*(second|minute|hour|day)s?\s+since\s+(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T]+(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d*)?)?)?\s*(?:Z|UTC)?\s*")
SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


@dataclass
class Variable:
    """A variable of a file: its dimensions by name, attributes, type and place."""

    dimensions: list[str]
    attributes: dict[str, object]
    kind: np.dtype
    begin: int
    by_record: bool


@dataclass
class Header:
    """What a file holds. Variables by record lie interleaved, ``record_bytes`` for each step from ``records_begin`` on."""

    sizes: dict[str, int]
    attributes: dict[str, object]
    variables: dict[str, Variable]
    records_begin: int
    record_bytes: int

    def steps(self, file: BinaryIO, variable: Variable, first: int, count: int) -> np.ndarray:
        """``count`` steps of a variable along its first dimension: a row a step."""
        width = math.prod(self.sizes[name] for name in variable.dimensions[1:])
        stride = self.record_bytes if variable.by_record else width * variable.kind.itemsize
        file.seek(variable.begin + first * stride)
        wanted = (count - 1) * stride + width * variable.kind.itemsize
        data = file.read(wanted)
        if len(data) < wanted:
            raise EOFError("the file ends before its last time step")
        return np.ndarray((count, width), variable.kind, data, strides=(stride, variable.kind.itemsize))


def parse_header(data: BinaryIO, path: str, file_bytes: int) -> Header:
    """The header at the start of ``data``; ``EOFError`` if it is longer than that."""
    magic = data.read(4)
    if magic == b"\x89HDF":
        raise ValueError(f"{path} is an HDF5-based NetCDF-4 file, which can't be split; convert it to a classic format first")
    if magic[:3] != b"CDF" or magic[3] not in (1, 2, 5):
        raise ValueError(f"{path} is not a classic NetCDF file")
    size, offset = (">q" if magic[3] == 5 else ">i"), (">i" if magic[3] == 1 else ">q")

    def number(kind: str = size) -> int:
        return struct.unpack(kind, taken(struct.calcsize(kind)))[0]

    def taken(count: int) -> bytes:
        held = data.read(count)
        if len(held) < count:
            raise EOFError
        return held

    def padded(count: int) -> bytes:
        return taken(count + -count % 4)[:count]

    def name() -> str:
        return padded(number()).decode()

    def listed() -> range:
        number(">i")
        return range(number())

    def attributes() -> dict[str, object]:
        found = {}
        for _ in listed():
            key, kind = name(), np.dtype(TYPES[number(">i")])
            raw = padded(number() * kind.itemsize)
            found[key] = raw.decode(errors="replace").rstrip("\0") if kind.char == "S" else np.frombuffer(raw, kind)[0].item()
        return found

    records = number()
    dimensions = [(name(), number()) for _ in listed()]
    whole, variables, record_sizes = attributes(), {}, []
    for _ in listed():
        key, own = name(), [dimensions[number()] for _ in range(number())]
        held, kind = attributes(), np.dtype(TYPES[number(">i")])
        number()
        by_record = bool(own) and own[0][1] == 0
        variables[key] = Variable([d for d, _ in own], held, kind, number(offset), by_record)
        if by_record:
            record_sizes.append(math.prod(n for _, n in own[1:]) * kind.itemsize)
    # A record's variables are padded to four bytes, but not a single one.
    record_bytes = record_sizes[0] if len(record_sizes) == 1 else sum(n + -n % 4 for n in record_sizes)
    begin = min((v.begin for v in variables.values() if v.by_record), default=0)
    if records < 0:
        records = (file_bytes - begin) // record_bytes if record_bytes else 0
    return Header({key: n or records for key, n in dimensions}, whole, variables, begin, record_bytes)


def read_header(file: BinaryIO, path: str, file_bytes: int) -> Header:
    length = HEADER_BYTES
    while True:
        file.seek(0)
        try:
            return parse_header(io.BytesIO(file.read(length)), path, file_bytes)
        except EOFError:
            if length >= file_bytes:
                raise ValueError(f"{path} ends within its header") from None
            length *= 16


def instants(values: np.ndarray, units: str, path: str) -> np.ndarray:
    """Time axis values as instants: the base instant that ``units`` name plus the value in their unit."""
    found = TIME_UNITS.fullmatch(units)
    if not found:
        raise ValueError(f"{path} has a time axis in {units!r}; expected a unit since a date")
    unit, *parts = found.groups()
    start = np.datetime64(dt.datetime(*(int(p or 0) for p in parts)), "us")
    return start + np.rint(values.astype(np.float64) * SECONDS[unit] * 1e6).astype("timedelta64[us]")


def opened_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if ":" in path.partition("/")[0] else (fs.LocalFileSystem(), path)


@dataclass
class Share(InputPartition):
    """Parts of files: path, size, number of the part and number of parts."""

    parts: list[tuple[str, int, int, int]]


class NetcdfReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.path = options["path"]
        self.attributes = attribute_names(options)
        self.bytes_per_task = int(options.get("bytesPerTask", BYTES_PER_TASK))
        self.names = schema.names

    def partitions(self) -> list[Share]:
        store, root = opened_store(self.path)
        found = store.get_file_info(root)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))
        files = [f for f in files if f.is_file and f.size and (f is found or f.path.endswith(".nc"))]
        shares, held, size = [], [], 0
        for file in sorted(files, key=lambda f: f.path):
            count = math.ceil(file.size / self.bytes_per_task)
            if count > 1:
                shares += [Share([(file.path, file.size, part, count)]) for part in range(count)]
                continue
            if size + file.size > self.bytes_per_task:
                shares, held, size = [*shares, Share(held)], [], 0
            held.append((file.path, file.size, 0, 1))
            size += file.size
        return [*shares, Share(held)] if held or not shares else shares

    def read(self, partition: Share) -> Iterator[pa.RecordBatch]:
        store, _ = opened_store(self.path)
        for path, size, part, parts in partition.parts:
            with store.open_input_file(path) as file:
                yield from self.rows(file, read_header(file, path, size), path, part, parts)

    def rows(self, file: BinaryIO, header: Header, path: str, part: int, parts: int) -> Iterator[pa.RecordBatch]:
        axes = {}
        for axis, names in AXES.items():
            axes[axis] = next((name for name in names if name in header.variables), None)
        if None in axes.values():
            raise ValueError(f"{path} lacks a time, latitude or longitude axis")
        time, *grid = (header.variables[name] for name in axes.values())
        latitude, longitude = (header.steps(file, axis, 0, header.sizes[axis.dimensions[0]]).ravel().astype(np.float64) for axis in grid)
        steps, cells = header.sizes[time.dimensions[0]], len(latitude) * len(longitude)
        low, high = steps * part // parts, steps * (part + 1) // parts
        for name, variable in header.variables.items():
            if variable.dimensions != list(axes.values()):
                continue
            held = variable.attributes
            missing = {held[key] for key in ("_FillValue", "missing_value") if key in held}
            step = max(1, BATCH_ROWS // max(1, cells))
            for at in range(low, high, step):
                count = min(step, high - at)
                stored = header.steps(file, variable, at, count).ravel()
                values = stored.astype(np.float64) * float(held.get("scale_factor", 1)) + float(held.get("add_offset", 0))
                moments = instants(header.steps(file, time, at, count).ravel(), str(time.attributes.get("units", "")), path)
                rows = len(values)
                columns = {attribute: [header.attributes.get(attribute)] for attribute in self.attributes}
                columns |= {"variable": [name], "units": [held.get("units")]}
                columns = {key: pa.array([None if v is None else str(v) for v in value], pa.string()).take(pa.array(np.zeros(rows, np.int32))) for key, value in columns.items()}
                columns["time"] = pa.array(np.repeat(moments, cells), pa.timestamp("us"))
                columns["latitude"] = pa.array(np.tile(np.repeat(latitude, len(longitude)), count))
                columns["longitude"] = pa.array(np.tile(longitude, count * len(latitude)))
                columns["value"] = pa.array(values, mask=np.isin(stored, list(missing)))
                yield pa.RecordBatch.from_arrays([columns[key] for key in self.names], self.names)


def attribute_names(options: dict[str, str]) -> list[str]:
    return [name.strip() for name in options.get("attributes", "").split(",") if name.strip()]


class NetcdfSource(DataSource):
    """The ``netcdf`` format; see the module."""

    @classmethod
    def name(cls) -> str:
        return "netcdf"

    def schema(self) -> str:
        named = "".join(f"`{name}` string, " for name in attribute_names(self.options))
        return f"{named}variable string, units string, time timestamp_ntz, latitude double, longitude double, value double"

    def reader(self, schema: StructType) -> NetcdfReader:
        return NetcdfReader(self.options, schema)
