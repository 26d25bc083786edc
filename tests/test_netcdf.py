"""The data source for classic NetCDF files, on small files whose bytes are put together here."""

from __future__ import annotations

import datetime as dt
import struct

import pytest
from pyspark.sql import functions as F
from gridzonal.sources.netcdf import NetcdfSource

STEPS = 5


def name(text: str) -> bytes:
    return struct.pack(">i", len(text)) + text.encode() + b"\0" * (-len(text) % 4)


def text_attribute(key: str, value: str) -> bytes:
    return name(key) + struct.pack(">i", 2) + name(value)


def record_file(attributes: dict[str, str], steps: int = STEPS, records: int | None = None) -> bytes:
    """A file of the first classic format whose time axis, short values and float values lie interleaved by record."""
    own = {
        "latitude": ([1], [], 6, 16), "longitude": ([2], [], 5, 12), "time": ([0], [text_attribute("units", "hours since 1900-01-01 00:00:00.0")], 4, 4),
        "t2m": ([0, 1, 2], [
            name("scale_factor") + struct.pack(">iid", 6, 1, 0.5), name("add_offset") + struct.pack(">iid", 6, 1, 10.0),
            name("_FillValue") + struct.pack(">iihxx", 3, 1, -1), text_attribute("units", "K"),
        ], 3, 12),
        "tp": ([0, 1, 2], [], 5, 24),
    }

    def header(begin: int) -> bytes:
        dims = b"".join(name(n) + struct.pack(">i", size) for n, size in (("time", 0), ("latitude", 2), ("longitude", 3)))
        held = b"".join(text_attribute(*item) for item in attributes.items())
        found = b"CDF\x01" + struct.pack(">i", steps if records is None else records) + struct.pack(">ii", 10, 3) + dims
        found += (struct.pack(">ii", 12, len(attributes)) + held if attributes else b"\0" * 8) + struct.pack(">ii", 11, len(own))
        for key, (dimensions, listed, kind, size) in own.items():
            found += name(key) + struct.pack(f">{len(dimensions) + 1}i", len(dimensions), *dimensions)
            found += struct.pack(">ii", 12 if listed else 0, len(listed)) + b"".join(listed) + struct.pack(">iii", kind, size, begin)
            begin += size
        return found

    body = struct.pack(">2d", 10.0, 9.5) + struct.pack(">3f", 70.0, 70.1, 70.2)
    for step in range(steps):
        cells = [step * 6 + i if (step, i) != (1, 2) else -1 for i in range(6)]
        body += struct.pack(">i", 24 * step) + struct.pack(">6h", *cells) + struct.pack(">6f", *cells)
    return header(len(header(0))) + body


def expected(steps: int = STEPS):
    for step in range(steps):
        for i in range(6):
            stored = step * 6 + i
            value = None if (step, i) == (1, 2) else stored * 0.5 + 10
            yield dt.datetime(1900, 1, 1) + dt.timedelta(days=step), (10.0, 9.5)[i // 3], (70.0, 70.1, 70.2)[i % 3], value


@pytest.mark.parametrize("task_bytes", [1 << 20, 100])
def test_files_are_read_whole_or_in_shares(spark, tmp_path, task_bytes):
    spark.dataSource.register(NetcdfSource)
    (tmp_path / "deep").mkdir()
    (tmp_path / "a.nc").write_bytes(record_file({"source": "first"}))
    (tmp_path / "deep" / "b.nc").write_bytes(record_file({}, records=-1))
    (tmp_path / "notes.txt").write_text("not a grid file")
    files = spark.read.format("netcdf").option("attributes", "source").option("bytesPerTask", task_bytes).load(str(tmp_path))
    assert (files.rdd.getNumPartitions() > 4) == (task_bytes == 100)
    rows = files.where("variable = 't2m' AND units = 'K'").select("source", "time", "latitude", F.round("longitude", 4), "value").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(((s, *cell) for s in ("first", None) for cell in expected()), key=str)
    assert files.where("variable = 'tp' AND units IS NULL").agg(F.sum("value")).first()[0] == 2 * (sum(range(30)) - 8 - 1)


@pytest.mark.parametrize(("content", "message"), [
    (b"\x89HDF\r\n\x1a\n" + b"\0" * 99, "HDF5-based"), (b"GRIB" + b"\0" * 99, "not a classic"),
    (record_file({})[:60], "ends within its header"), (record_file({})[:-9], "ends before its last time step"),
])
def test_other_files_fail_with_a_reason(spark, tmp_path, content, message):
    spark.dataSource.register(NetcdfSource)
    (tmp_path / "a.nc").write_bytes(content)
    with pytest.raises(Exception, match=message):
        spark.read.format("netcdf").load(str(tmp_path)).count()
