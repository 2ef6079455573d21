"""A complete set of small, synthetic input tables in which nearly every row is an edge case."""

import random
from datetime import date, datetime, timedelta
from itertools import product

from epitherm.columns import CLIMATE_COLUMNS
from epitherm.sources import schemas
from tests.support import NAN, write_table

LATITUDES = (-2.0, 0.0, 1.0, 5.0)
LONGITUDES = (-10.0, 0.0, 0.5)
REGIONS = (
    None,
    "",
    "NA",
    "north",
    "north ",
    "North",
    "é",
    "é",
    "～",
    "\U0001f30d",
    'a,"b"',
    "x\r\ny\nz\r",
    "\\",
    '""',
)

ISO_CODES = [
    (1, "Halfway", "HW", "004"),
    (2, "Code NA", "NA", "516"),
    (3, "Zero", "ZE", "000"),
    (4, "Second name", "ED", "4"),
    (5, "Null code", None, "07"),
    (6, "On the edge, é", "ED", "008"),
    (7, "No centre", "NC", "009"),
    (8, "Missing centre", "MC", "010"),
    (9, "Wrapped", "WR", "011"),
    (10, None, "DD", "012"),
    (11, "Too long", "HW", "1234"),
    (12, "No number", "HW", "n.a."),
    (13, "Line end", "HW", "13\n"),
    (14, "Other digits", "HW", "١٤"),
    (15, "Other case", "hw", "015"),
    (16, "Paired second", "ZE", "009"),
    (17, "No code", "HW", None),
]
CENTROIDS = [
    (1, "HW", 0.5, 0.25),
    (2, "NA", -0.0, -4.9),
    (3, "ZE", 3.0, -5.0),
    (4, None, 0.9, 0.4),
    (5, "ED", 5.0, 0.5),
    (6, "MC", NAN, 0.0),
    (7, "MC", 1.0, 0.0),
    (8, "WR", 0.0, 351.0),
    (9, "DD", -2.0, -10.0),
    (10, "HW", 4.0, -9.0),
    (11, "NC ", 0.0, 0.0),
]

# Deliberately malformed CSV lines.
CASE_LINES = [
    "dim_time,dim_geo_code_m49",
    None,
    "",
    "   ",
    "\t",
    ",",
    " dim_time,1",
    '2015.0,047,.5,5., 1e2 ,"-3",+4,NA,2e1,"a, ""b"""',
    "2015,1,N/A,NaN,nan,NULL,null,,0e5,NA",
    "2015,1,1,1,1,1,1,1,1, NA",
    '2015,1,1,1,1,1,1,1,1,""',
    "2015",
    "2015,1,1,1,1,1,1,1,1,x,",
    '2015,1,1,1,1,1,1,1,1,"open',
    '2015,1,1,1,1,1,1,1,1,in"side',
    '2015,1,1,1,1,1,1,1,1,"closed"after',
    'oops,"open',
    "3.5",
    "2147483648",
    "2015,1,inf",
    "2015,1,1e999",
    "2015,1,1f",
    "2015,1,0x10",
    "2015,1, ",
    '2015,1,"1,5"',
    "2015,1,1,1,1,1,1,1,1," + '"' + 'long ""text"", ' * 5000 + '"',
]


def _make_upload_texts() -> list[str | None]:
    names = schemas.UPLOAD_FEATURES.names
    header = ",".join(names)
    line = '2024,4,1.5,20,NA,3,4,5,"a,b",1,2,3,4,5'
    reversed_columns_csv = (
        ",".join(reversed(names)) + "\r\n5,4,3,2,1,north,5,4,3,,20,1.5,516,2023\r\n"
    )
    return [
        None,
        "",
        "\n\r\n",
        header,
        'broken"header',
        f'broken"header\n{line}',
        f"\n{header}\n\n{line}\n{line}\n2025\n",
        reversed_columns_csv,
        reversed_columns_csv,
        f"{header},dim_time,,NA\n{line},no number,x,7",
        f"{header.upper()}\n{line}",
        f"{header.replace('region', 'region ')}\n{line.replace('1.5', 'bad')}",
        f"{header}\n{line}\n{line},extra",
        f'dim_time\n"open\n{line}',
        f"{header}\n{line.replace('2024', '2024.5')}",
        f"{header}\n \n",
        f'"dim_time",{",".join(names[1:])}\n{line}',
        "\n".join([header, *(line.replace("2024", str(year)) for year in range(2500))]),
        "\n".join([header, *[line] * 2000]),
        "\n".join([header, *[line] * 2000, line.replace("1.5", "1.5.5")]),
    ]


def _make_reading(rng: random.Random) -> float | None:
    return rng.choice([None, NAN]) if rng.random() < 0.04 else rng.uniform(268, 305)


def _make_grid(rng: random.Random) -> list[tuple]:
    """Generate a grid with an all-null cell, an all-null year, a single-month year and some missing rows."""
    months = [
        date(year, month, 1)
        for year in (2010, 2011, 2012, 2013)
        for month in range(1, 13)
    ] + [date(2015, 1, 1)]
    return [
        (
            month,
            lat,
            lon,
            (
                None
                if month.year == 2012 or (lat, lon) == (-2.0, -10.0)
                else _make_reading(rng)
            ),
        )
        for month, lat, lon in product(months, LATITUDES, LONGITUDES)
        if rng.random() > 0.01
    ]


def _make_tiles(rng: random.Random) -> list[tuple]:
    lats, lons = [5.0, 1.0, 0.0], [0.0, 0.5]
    reading_arrays = [
        *([[_make_reading(rng) for _ in lons] for _ in lats] for _ in range(4)),
        None,
        [],
        [[280.0], None],
        [[281.0, NAN, 1.0], [None, 282.0], [283.0, 284.0], [1.0, 1.0]],
    ]
    months = [
        date(*month, 1)
        for month in [(2008, 1), (2008, 2), (2009, 12), (2010, 1), (2012, 6), (2015, 2)]
    ]
    tiles = [
        (tile_id, rng.choice(months), lats, lons, rng.choice(reading_arrays))
        for tile_id in range(24)
    ]
    return [
        *tiles,
        (24, months[0], [], lons, [[1.0]]),
        (25, months[3], [7.0], [0.0], [[290.0]]),
    ]


def _make_deliveries(rng: random.Random) -> list[tuple]:
    """Generate deliveries, some with a new latitude that changes a place's nearest grid cell."""
    months = [
        None,
        date(2011, 3, 1),
        date(2012, 6, 1),
        date(2016, 1, 1),
        date(2016, 2, 1),
    ]
    rows = [
        (
            delivery_id,
            datetime(2024, 1, rng.randint(1, 3)),
            rng.choice(months),
            rng.choice([*LATITUDES, 3.0, None, NAN]),
            rng.choice([*LONGITUDES, NAN]),
            _make_reading(rng),
        )
        for delivery_id in range(300)
    ]
    return _with_duplicates(rows, rng)


def _with_duplicates(rows: list, rng: random.Random) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(all_rows)
    return all_rows


def _make_report_fields(rng: random.Random) -> dict:
    """Generate report fields with missing humidity, constant density, and constant altitude where rainfall is non-null."""
    rainfall = rng.choice([None, NAN, 0.0, -0.0, rng.uniform(0, 300), 1e12])
    m49_code = rng.choice([None, 4, 4, 4, 516, 0, 7, 8, 9, 10, 11, 12, 15, -1, 10**12])
    return {
        "dim_time": rng.choice([None, 1900, 2010, 2011, 2012, 2013, 2015, 2016]),
        "dim_geo_code_m49": m49_code,
        "rate_per_1000_nl": (
            0.1
            if m49_code == 8
            else rng.choice([None, NAN, 50.0, 0.0, 50.001, rng.uniform(0, 200)])
        ),
        "rainfall_mm": rainfall,
        "temperature_c": rng.choice([None, rng.gauss(25, 4), rng.gauss(25, 4)]),
        "humidity_pct": rng.choice([None, NAN]),
        "population_density": rng.choice([None, 0.1]),
        "altitude_m": rng.uniform(-20, 3000) if rainfall is None else 0.3,
        "cases_last_month": rng.choice([None, 1, 2, 2**31 - 1]),
        "region": rng.choice(REGIONS),
    }


def _make_request(request_id: int, rng: random.Random) -> dict:
    return {
        **_make_report_fields(rng),
        **{
            name: rng.choice([None, NAN, rng.uniform(0, 30)])
            for name in CLIMATE_COLUMNS
        },
        "request_id": request_id,
        "requested_at": rng.choice(
            [None, datetime(2025, 3, 30) + timedelta(minutes=rng.randrange(-1, 3000))]
        ),
        "region": rng.choice([*REGIONS, "never reported"]),
        "humidity_pct": rng.choice([None, 55.0]),
        "population_density": rng.choice([None, 0.1, 7.0]),
        "field_alert": rng.choice([None, True, False]),
    }


def write_input_tables(folder) -> None:
    """Write all input tables into ``folder``."""
    rng = random.Random(7)
    record_ids = [*range(-3, 400), 2**40, 2**62]
    corrections = [
        {
            **_make_report_fields(rng),
            "correction_id": correction_id,
            "issued_at": datetime(2025, 1, rng.randint(1, 3)),
            "record_id": rng.choice([5, rng.randrange(380, 430), 2**40]),
            "withdrawn": rng.choice([None, False, True]),
        }
        for correction_id in range(200)
    ]
    points = product(
        [None, NAN, -2.0, -1.0, -0.0, 0.5, 2.999, 3.0, 5.0, 5.001],
        [None, -10.0, -5.0, 0.25, 0.5, 350.0],
    )
    tables = [
        (schemas.GRID, _make_grid(rng)),
        (schemas.ARCHIVE, _make_tiles(rng)),
        (schemas.DELIVERIES, _make_deliveries(rng)),
        (schemas.ISO_CODES, ISO_CODES[::-1]),
        (schemas.CENTROIDS, CENTROIDS[::-1]),
        (
            schemas.DISTRICTS,
            [
                (n, rng.choice([None, 4]), lat, lon, None)
                for n, (lat, lon) in enumerate(points)
            ],
        ),
        (
            schemas.REPORTS,
            [
                {"record_id": n, **_make_report_fields(rng)}
                for n in rng.sample(record_ids, len(record_ids))
            ],
        ),
        (schemas.CORRECTIONS, _with_duplicates(corrections, rng)),
        (
            schemas.REQUESTS,
            _with_duplicates([_make_request(n, rng) for n in range(200)], rng),
        ),
        (
            schemas.CSV_LINES,
            [(n, "cases.csv", line) for n, line in enumerate(CASE_LINES * 2)],
        ),
        (
            schemas.UPLOADS,
            [
                (n, datetime(2025, 1, 1), None, text)
                for n, text in enumerate(_make_upload_texts())
            ],
        ),
    ]
    for table, rows in tables:
        write_table(folder, table, rows)
