"""Executor-side NetCDF parsing: list a file's slabs and decode them into tiles.

The classic formats (CDF-1, CDF-2 and CDF-5) store arrays uncompressed at offsets given in the
header, so any slice can be fetched with a range read. This module is pickled by value for the
executors and therefore must not import from the package.
"""

import io
import math
from collections import namedtuple
from contextlib import contextmanager
from datetime import date, timedelta
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem

# NumPy dtypes for NetCDF type codes 1 to 11.
DATA_TYPES = ("i1", "S1", ">i2", ">i4", ">f4", ">f8", "u1", ">u2", ">u4", ">i8", ">u8")
CLASSIC_SIGNATURES = (b"CDF\x01", b"CDF\x02", b"CDF\x05")
GREGORIAN_CALENDARS = ("standard", "gregorian", "proleptic_gregorian")
SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}

VALUES_PER_BATCH = 250_000
SLAB_SCHEMA = "path string, step bigint, first_row bigint, row_count bigint"

# ``lengths`` maps dimension names to sizes; the unlimited dimension has size 0.
Variable = namedtuple("Variable", "lengths attributes dtype begin")


class ClassicFile:
    """A reader for an open classic NetCDF file, with variable metadata parsed from the header."""

    def __init__(self, stream):
        self._stream = stream
        signature = stream.read(4)
        if signature not in CLASSIC_SIGNATURES:
            raise ValueError(
                "it is no classic NetCDF file; convert NetCDF-4 with `nccopy -k cdf5`"
            )
        self._count_width = 8 if signature[3] == 5 else 4
        self._record_count = self._integer()
        dimensions = [(self._values("S1"), self._integer()) for _ in self._entries()]
        self._attributes()
        self.variables = {}
        for _ in self._entries():
            name = self._values("S1")
            lengths = dict(dimensions[self._integer()] for _ in range(self._integer()))
            attributes, dtype, _ = (
                self._attributes(),
                np.dtype(self._data_type()),
                self._integer(),
            )
            self.variables[name] = Variable(
                lengths, attributes, dtype, self._integer(4 if signature[3] == 1 else 8)
            )

        # Variables along the unlimited dimension are interleaved, each padded to four bytes if there are several.
        sizes = [
            self._step_size(variable)
            for variable in self.variables.values()
            if 0 in variable.lengths.values()
        ]
        self._record_size = (
            sum(size + -size % 4 for size in sizes) if len(sizes) > 1 else sum(sizes)
        )

    def shape(self, name: str) -> list[int]:
        """Return the variable's size along each dimension."""
        return [
            length or self._record_count
            for length in self.variables[name].lengths.values()
        ]

    def read(self, name: str, step: int, offset: int, count: int) -> np.ndarray:
        """Read and unpack ``count`` values from ``offset`` within first-dimension index ``step``; NaN if missing."""
        variable = self.variables[name]
        stride = (
            self._record_size
            if 0 in variable.lengths.values()
            else self._step_size(variable)
        )
        self._stream.seek(
            variable.begin + step * stride + offset * variable.dtype.itemsize
        )
        raw_values = np.frombuffer(
            self._stream.read(count * variable.dtype.itemsize), variable.dtype, count
        )
        attributes = variable.attributes
        unpacked = raw_values.astype(float) * attributes.get(
            "scale_factor", 1
        ) + attributes.get("add_offset", 0)
        for fill_value in (
            *attributes.get("_FillValue", ()),
            *attributes.get("missing_value", ()),
        ):
            unpacked[raw_values == fill_value] = np.nan
        return unpacked

    @staticmethod
    def _step_size(variable: Variable) -> int:
        return math.prod(list(variable.lengths.values())[1:]) * variable.dtype.itemsize

    def _integer(self, width: int | None = None) -> int:
        return int(
            np.frombuffer(
                self._stream.read(width := width or self._count_width), f">u{width}", 1
            )[0]
        )

    def _entries(self) -> range:
        self._integer(4)
        return range(self._integer())

    def _data_type(self) -> str:
        return DATA_TYPES[self._integer(4) - 1]

    def _values(self, dtype: str) -> str | np.ndarray:
        size = self._integer() * np.dtype(dtype).itemsize
        content = self._stream.read(size + -size % 4)[:size]
        return (
            content.decode(errors="replace").rstrip("\0")
            if dtype == "S1"
            else np.frombuffer(content, dtype)
        )

    def _attributes(self) -> dict:
        return {
            self._values("S1"): self._values(self._data_type()) for _ in self._entries()
        }


@contextmanager
def _open_classic_file(path: str):
    file_system, file_path = FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    )
    with file_system.open_input_file(file_path) as stream:
        try:
            yield ClassicFile(io.BufferedReader(stream))
        except (LookupError, ValueError) as error:
            raise ValueError(
                f"Cannot read a temperature grid from {path}: {error!r}"
            ) from error


def _get_axes(grid_file: ClassicFile, name: str) -> list[str]:
    axes = list(grid_file.variables[name].lengths)
    if [axis[:3] for axis in axes[1:]] != ["lat", "lon"]:
        raise ValueError(
            f"{name} must run over time, latitude and longitude, not {axes}"
        )
    return axes


def _decode_date(grid_file: ClassicFile, axis: str, step: int) -> date:
    """Decode a time step to a date, using units such as ``hours since 1900-01-01``."""
    attributes = grid_file.variables[axis].attributes
    if attributes.get("calendar", "standard") not in GREGORIAN_CALENDARS:
        raise ValueError(f"the calendar {attributes['calendar']} has no real dates")
    unit, origin = attributes["units"].split(" since ")
    seconds = grid_file.read(axis, step, 0, 1)[0] * SECONDS_PER_UNIT[unit.rstrip("s")]
    return (
        pd.Timestamp(origin).to_pydatetime() + timedelta(seconds=round(seconds))
    ).date()


def _plan_slabs(grid_file: ClassicFile, name: str, values_per_slab: int) -> list[dict]:
    """Split each time step into slabs of consecutive latitude rows. Raise if the file is truncated."""
    _get_axes(grid_file, name)
    for variable in grid_file.variables:
        num_steps, *inner_shape = grid_file.shape(variable) or [1]
        grid_file.read(
            variable,
            max(num_steps - 1, 0),
            math.prod(inner_shape) - 1,
            min(num_steps, 1),
        )
    num_steps, num_rows, num_columns = grid_file.shape(name)
    rows_per_slab = max(1, values_per_slab // num_columns)
    return [
        {
            "step": step,
            "first_row": first_row,
            "row_count": min(rows_per_slab, num_rows - first_row),
        }
        for step in range(num_steps)
        for first_row in range(0, num_rows, rows_per_slab)
    ]


def _read_tile(
    grid_file: ClassicFile, name: str, step: int, first_row: int, row_count: int
) -> dict:
    time_axis, lat_axis, lon_axis = _get_axes(grid_file, name)
    width = grid_file.shape(name)[2]
    readings = grid_file.read(name, step, first_row * width, row_count * width).astype(
        np.float32
    )
    return {
        "valid_time": _decode_date(grid_file, time_axis, step),
        "latitudes": grid_file.read(lat_axis, first_row, 0, row_count),
        "longitudes": grid_file.read(lon_axis, 0, 0, width),
        "t2m": list(readings.reshape(row_count, width)),
    }


def list_slabs(path: str, name: str, values_per_slab: int):
    """Return the metadata for each slab of the file at ``path``."""
    with _open_classic_file(path) as grid_file:
        return [
            {"path": path, **slab}
            for slab in _plan_slabs(grid_file, name, values_per_slab)
        ]


def decode_slab(path: str, name: str, **slab: int):
    """Decode one slab of the file at ``path`` into a tile, using range reads."""
    with _open_classic_file(path) as grid_file:
        return [{"tile_id": path, **_read_tile(grid_file, name, **slab)}]


def decode_content(
    file_id: int, content: bytes | None, name: str, values_per_slab: int
):
    """Decode a file's bytes into tiles, or return one row with the error in ``problem`` if the file is invalid."""
    try:
        grid_file = ClassicFile(io.BytesIO(content))
        slabs = _plan_slabs(grid_file, name, values_per_slab)
        for slab in slabs:
            _decode_date(grid_file, _get_axes(grid_file, name)[0], slab["step"])
    except (LookupError, ValueError, ArithmeticError) as error:
        return [{"tile_id": file_id, "problem": repr(error)}]
    return (
        {"tile_id": file_id, **_read_tile(grid_file, name, **slab)} for slab in slabs
    )


def expand_rows(batches, expand, schema: pa.Schema):
    """Call ``expand`` with the columns of each input row and yield its output in bounded-size Arrow batches."""
    buffer, value_count = [], 0
    for row in (
        row
        for batch in batches
        for input_row in batch.to_pylist()
        for row in expand(**input_row)
    ):
        buffer.append(row)
        value_count += 100 + sum(map(len, row.get("t2m", ())))
        if value_count >= VALUES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, value_count = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
