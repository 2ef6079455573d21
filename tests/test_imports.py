"""Test imports of NetCDF grids and CSV place lists."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PySparkException
from epitherm.plans.imports import (
    decode_grid_files,
    import_grid_files,
    import_place_lists,
)
from epitherm.sources import schemas
from epitherm.sources.netcdf import read_grid_files
from tests.support import assert_same_rows, read_json, write_table

TYPE_CODES = {"|S1": 2, ">i2": 3, ">i4": 4, ">f4": 5, ">f8": 6, ">i8": 10}
MONTHS = [date(1999, 12, 1), date(2000, 1, 1)]
LATITUDES = [1.5, 0.0, -1.5]
LONGITUDES = [10.0, 10.25, 10.5]
PACKED_READINGS = np.array([*range(17), -32767], ">i2").reshape(2, 3, 3)


def write_netcdf(
    path: Path, version: int, unlimited_time: bool, offset: float = 280.0
) -> None:
    """Write a file of packed readings that follows the NetCDF classic format specification."""

    def encode_int(number: int, width: int = 8 if version == 5 else 4) -> bytes:
        return number.to_bytes(width, "big")

    def pad(content: bytes) -> bytes:
        return content + bytes(-len(content) % 4)

    def encode_name(text: str) -> bytes:
        return encode_int(len(text)) + pad(text.encode())

    def encode_list(tag: int, entries: list[bytes]) -> bytes:
        return (
            encode_int(tag if entries else 0, 4)
            + encode_int(len(entries))
            + b"".join(entries)
        )

    def encode_attribute(key: str, value: str | np.ndarray) -> bytes:
        array = np.frombuffer(value.encode(), "S1") if isinstance(value, str) else value
        return (
            encode_name(key)
            + encode_int(TYPE_CODES[array.dtype.str], 4)
            + encode_int(array.size)
            + pad(array.tobytes())
        )

    def encode_attributes(entries: dict) -> bytes:
        return encode_list(
            12, [encode_attribute(key, value) for key, value in entries.items()]
        )

    hours = np.array(
        [(month - date(1900, 1, 1)).days * 24 for month in MONTHS],
        ">i8" if version == 5 else ">i4",
    )
    packing_attrs = {
        "scale_factor": np.array([0.5], ">f8"),
        "add_offset": np.array([offset], ">f8"),
    }
    variables = [
        ("latitude", [1], {}, np.array(LATITUDES, ">f4")),
        ("longitude", [2], {}, np.array(LONGITUDES, ">f8")),
        (
            "t2m",
            [0, 1, 2],
            {**packing_attrs, "_FillValue": np.array([-32767], ">i2")},
            PACKED_READINGS,
        ),
        (
            "time",
            [0],
            {"units": "hours since 1900-01-01 00:00:00.0", "calendar": "gregorian"},
            hours,
        ),
    ]
    arrays = [values for *_, values in variables]
    if unlimited_time:
        arrays[2:] = [
            values[step : step + 1]
            for step in range(len(MONTHS))
            for values in arrays[2:]
        ]
    blocks = [pad(values.tobytes()) for values in arrays]

    def encode_header(start: int) -> bytes:
        entries = []
        for (name, dim_ids, attrs, values), block in zip(variables, blocks):
            shape = encode_int(len(dim_ids)) + b"".join(map(encode_int, dim_ids))
            layout = (
                encode_int(TYPE_CODES[values.dtype.str], 4)
                + encode_int(len(block))
                + encode_int(start, 4 if version == 1 else 8)
            )
            entries.append(
                encode_name(name) + shape + encode_attributes(attrs) + layout
            )
            start += len(block)
        lengths = {"time": 0 if unlimited_time else 2, "latitude": 3, "longitude": 3}
        dimensions = encode_list(
            10,
            [
                encode_name(name) + encode_int(length)
                for name, length in lengths.items()
            ],
        )
        signature = b"CDF" + bytes([version]) + encode_int(2 if unlimited_time else 0)
        return (
            signature
            + dimensions
            + encode_attributes({"Conventions": "CF-1.6"})
            + encode_list(11, entries)
        )

    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(encode_header(len(encode_header(0))) + b"".join(blocks))


def expected_readings(offset: float = 280.0) -> list[tuple]:
    return [
        (
            MONTHS[t],
            LATITUDES[i],
            LONGITUDES[j],
            None if value < 0 else offset + int(value) / 2,
        )
        for (t, i, j), value in np.ndenumerate(PACKED_READINGS)
    ]


@pytest.mark.parametrize(
    ("version", "unlimited_time"), [(1, True), (2, False), (5, True)]
)
def test_classic_netcdf_files_are_decoded_in_slabs(
    spark, tmp_path, version, unlimited_time
):
    write_netcdf(tmp_path / "some folder" / "50% grid.nc", version, unlimited_time)
    assert_same_rows(
        read_grid_files(spark, str(tmp_path), values_per_slab=6).drop("path"),
        expected_readings(),
    )


@pytest.mark.parametrize(
    "damage", [lambda content: b"\x89HDF" + content[4:], lambda content: content[:-20]]
)
def test_unreadable_file_error_includes_file_name(spark, tmp_path, damage):
    # The file is deliberately corrupted.
    write_netcdf(tmp_path / "bad.nc", 2, False)
    (tmp_path / "bad.nc").write_bytes(damage((tmp_path / "bad.nc").read_bytes()))
    with pytest.raises(
        PySparkException, match="Cannot read a temperature grid from .*bad.nc"
    ):
        read_grid_files(spark, str(tmp_path)).collect()


def test_grid_import_prefers_later_file_and_does_not_overwrite_input(
    spark, tmp_path, data
):
    write_netcdf(tmp_path / "grids" / "a.nc", 1, False)
    write_netcdf(tmp_path / "grids" / "b.nc", 2, True, offset=290.0)
    assert_same_rows(
        import_grid_files(spark, data, str(tmp_path / "grids")),
        expected_readings(290.0),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        import_grid_files(spark, data, str(tmp_path / "grids"))


def test_files_in_table_are_fully_decoded_or_quarantined(spark, tmp_path, data, output):
    write_netcdf(tmp_path / "grid.nc", 1, True)
    content = (tmp_path / "grid.nc").read_bytes()
    # All files except the first are deliberately corrupt.
    contents = [
        content,
        None,
        b"",
        b"text",
        content[:90],
        content[:-3],
        content.replace(b"t2m", b"sst"),
    ]
    write_table(
        data,
        schemas.GRID_FILES,
        [(file_id, None, file) for file_id, file in enumerate(contents)],
    )
    assert_same_rows(
        decode_grid_files(spark, data, output),
        [(0, *reading) for reading in expected_readings()],
    )
    assert sorted(
        row.file_id
        for row in spark.read.parquet(f"{output}/refused_grid_files").collect()
    ) == [*range(1, 7)]


def test_place_import_does_not_parse_country_code_na_as_null(spark, tmp_path, data):
    (tmp_path / "iso.csv").write_text(
        'name,alpha-2,alpha-3,country-code\n"One, the",NA,ONE,004\nTwo,TW,TWO,008\n'
    )
    (tmp_path / "centres.csv").write_text(
        "longitude,latitude,COUNTRY,ISO\n17.5,-22,One,NA\n0,0,Again,NA\n"
    )
    places_df = import_place_lists(
        spark, data, str(tmp_path / "iso.csv"), str(tmp_path / "centres.csv")
    )
    assert_same_rows(places_df, [(4, -22.0, 17.5, "One, the")])
