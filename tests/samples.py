"""Sample tables for tests. All names, IDs and malformed text are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from titlemart import schema

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Disable automatic broadcast joins and partition coalescing so that small tables behave like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SCHEMAS = {
    "raw_titles": schema.RAW_TITLES,
    "staged_titles": schema.STAGED_TITLES,
    "title_changes": schema.TITLE_CHANGES,
    "rating_readings": schema.RATING_READINGS,
    "export_files": schema.EXPORT_FILES,
    "country_lookup": schema.COUNTRY_LOOKUP,
}

# Eight records whose expected reports were calculated by hand.
SMALL_EXPORT_CSV = f"""{",".join(schema.CATALOG_COLUMNS)}
t1,Alpha,movie,PG,1999,31 Mar 1999,"November 12, 2019",97 min,"Comedy, Drama",D1,English,"USA, UK",70,8.0,"283,945",
t2,Beta,series,TV-Y,2018–,01 Oct 2018,"January 1, 2020",7 min,Animation,N/A,English,Australia,N/A,6.5,900,N/A
t3,"Gamma, the ""long"" cut",movie,G,1937,N/A,"November 12, 2019",1 h 30 min,"Drama,Drama",D2,English,UK,55,5.0,"1,000",
t4,Delta,episode,N/A,2008–2020,TBA,"February 30, 2019",unknown,"Comedy,",D3,French,N/A,40,4.9,50,N/A
t5,Epsilon,,G,1940,7 Feb 1940,"April 3, 2020",88 min,N/A,D4,English," USA",90,7.0,N/A,N/A
,Zeta,movie,PG,N/A,N/A,"April 3, 2020",120 min,Drama,D5,English,USA,60,6.0,"2,000",N/A
t7,Eta,movie,PG,2020,N/A,"April 3, 2020",N/A,Comedy,D6,English,Canada,N/A,N/A,N/A,N/A
,,,,,,"November 12, 2019",,,,,,,,,
"""

_TITLES = (
    "Plain",
    " plain ",
    f"{WIDE_SPACE}PLAIN",
    'Say "when", twice',
    "Back\\slash\\",
    "Two\nlines",
    "Two\r\nlines",
    "Lone\rreturn",
    "#1 hit",
    "   ",
    "Überlänge: mehr als zwanzig Zeichen",
    "🎬" * 21,
    "ｚ last but one",
    "ΟΔΟΣ",
    "οδος",
)
_GENRES = (
    "Drama",
    " Drama",
    f"Drama{NO_BREAK_SPACE}",
    "drama",
    "Comedy",
    "Short",
    "\tShort",
    "Sci Fi",
    "",
    " ",
)
_COUNTRIES = (
    "Aland",
    " Aland ",
    "aland",
    "Borovia",
    f"{WIDE_SPACE}Borovia",
    "Costa Luna",
    "",
)
_PEOPLE = (
    ("House Name",) * 8
    + tuple(f"Person {i}" for i in range(14))
    + (" Person 1", "", "N/A")
)
_AWARDS = (
    "Won 2 Tin Comets. Another 3 wins & 1 nomination.",
    "NOMINATED FOR 12 Owls.",
    "Many wins",
)
_RAW_FIELDS = {
    "year": (
        "1999",
        "2018–",
        "2008–2020",
        "2011-2012",
        " 2019 ",
        "2020–2001",
        "2031–",
        "c. 1987",
        "99",
        "19990101",
    ),
    "released_at": (
        "05 Mar 1999",
        "5 MAR 1999",
        "7  Feb\t1940",
        "31 Apr 2001",
        "5 March 1999",
        "29 Feb 2000",
        "TBA",
    ),
    "added_at": (
        "May 1, 2020",
        "may 01, 2020",
        f"July{NO_BREAK_SPACE}4,  2021",
        "December 31, 2024",
        "February 30, 2019",
        " May 1, 2020",
        "May 1, 2020\n",
        "May 1,2020",
        "Nov 12, 2019",
        "May 1, 0000",
    ),
    "runtime": ("97 min", "1 h 37 min", "97.5 min", "1,080 min", "unknown", "22"),
    "metascore": (
        "70",
        "70.0",
        " 55 ",
        "70/100",
        "140",
        "-3",
        "1e1",
        "1e999",
        "Infinity",
        "5d",
    ),
    "imdb_rating": ("7.3", "6.45", "8", ".5", "9.", "+4.9", "7,3", "11.5", "0x1p3"),
    "imdb_votes": ("12,246", "1,234,567", "385,", "-1", "12 246", "1.2K", " 17 ", ","),
}


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write the six input tables to a directory as Parquet. Omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(table_schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def create_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with an input table's schema.

    The first column defaults to a 1-based row number; other missing fields are null.
    """
    table_schema = SCHEMAS[table]
    numbered_rows = [
        {table_schema.names[0]: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(numbered_rows, to_arrow_schema(table_schema)), table_schema
    )


def to_csv_text(records: Iterable[Sequence[str | None]], **dialect: object) -> str:
    """Serialize records to a CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all six input tables by randomly sampling edge-case values.

    The data is skewed: one ID and one director each account for about a third of the rows.
    """
    rng = random.Random(seed)
    raw_rows = _inject_duplicates(
        rng,
        [
            {**_random_raw_record(rng), "actors": _random_name_list(rng, _PEOPLE)}
            for _ in range(160)
        ],
    )
    staged_rows = _inject_duplicates(
        rng, [_random_staged_record(rng) for _ in range(300)]
    )
    return {
        "raw_titles": [
            {**row, "record_id": 3 * i + 10} for i, row in enumerate([*raw_rows, {}])
        ],
        "staged_titles": [
            {**row, "record_id": 2 * i - 5} for i, row in enumerate([*staged_rows, {}])
        ],
        "title_changes": _inject_duplicates(
            rng, [_random_change(rng, i) for i in range(220)]
        ),
        "rating_readings": _inject_duplicates(
            rng, [_random_reading(rng, i) for i in range(300)]
        ),
        "export_files": _random_deliveries(rng, raw_rows),
        "country_lookup": [
            {"spelling": "Aland", "country_name": "Aland", "region_name": "North"},
            {
                "spelling": "Borovia",
                "country_name": "Republic of Borovia",
                "region_name": None,
            },
        ],
    }


def _random_name_list(rng: random.Random, names: Sequence[str]) -> str | None:
    return ",".join(rng.choices(names, k=rng.randint(1, 4))) or None


def _inject_missing_values(
    rng: random.Random, row: dict, null_markers: Sequence[str | None] = (None,)
) -> dict:
    return {
        name: rng.choice(null_markers) if rng.random() < 0.1 else value
        for name, value in row.items()
    }


def _inject_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 12
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _random_title_id(rng: random.Random) -> str:
    id_template = (
        rng.choice(("t{}", "t{}", "t{}", "T{}", "t{} "))
        if rng.random() >= 0.3
        else None
    )
    return id_template.format(rng.randrange(50)) if id_template else "hot"


def _random_text_fields(rng: random.Random) -> dict:
    return {
        "imdb_id": _random_title_id(rng),
        "title": rng.choice(_TITLES),
        "type": rng.choice(
            (
                "movie",
                "movie",
                "movie",
                "series",
                "series",
                "episode",
                "Movie",
                "movie ",
                "special",
            )
        ),
        "rated": rng.choice(("PG", "TV 14")),
        "genre": _random_name_list(rng, _GENRES),
        "director": _random_name_list(rng, _PEOPLE[:-1]),
        "language": "Alandic",
        "country": _random_name_list(rng, _COUNTRIES),
        "awards": rng.choice(_AWARDS),
    }


def _random_staged_record(rng: random.Random) -> dict:
    is_outlier = rng.random() < 0.04
    measures = {
        "year": float(
            rng.choice((0, 1939, 1940, 9999))
            if rng.random() < 0.1
            else rng.randint(1995, 2024)
        ),
        "released_at": date(2015, 1, 1) + timedelta(rng.randrange(3000)),
        "added_at": date(2020, 11, 1) + timedelta(rng.randrange(1100)),
        "runtime_min": float(
            rng.choice((0, 2, 700)) if is_outlier else rng.randint(60, 120)
        ),
        "metascore": float(rng.randint(1, 100)),
        "imdb_rating": (
            rng.choice((0.5, 2.9, 4.1, 9.9))
            if is_outlier
            else round(rng.gauss(6.5, 0.6), 1)
        ),
        "imdb_votes": float(rng.choice((-1, 0, 600, 1000, 3000, rng.randrange(10**7)))),
    }
    return _inject_missing_values(rng, _random_text_fields(rng) | measures)


def _random_raw_record(rng: random.Random) -> dict:
    fields = {name: rng.choice(options) for name, options in _RAW_FIELDS.items()}
    return _inject_missing_values(
        rng, _random_text_fields(rng) | fields, (None, "", "N/A", "nan", "-1.#IND")
    )


def _random_event_and_arrival_times(rng: random.Random) -> tuple[datetime, datetime]:
    """Return a random event time and arrival time. Times repeat, and some fall in New York's DST gap on 9 March."""
    day = datetime(2025, 3, 9) + timedelta(days=rng.choice((-40, -12, -7, -1, 0, 0, 6)))
    event_time = day + timedelta(minutes=30 * rng.randrange(7))
    return event_time, event_time + timedelta(
        seconds=rng.choice((-5, 0, 0.25, 3600, 3600.000001, 9000, 10800, 2e6))
    )


def _random_change(rng: random.Random, change_id: int) -> dict:
    change_kind = rng.choice(
        ("upsert", "upsert", "upsert", "upsert", "delete", "patch")
    )
    record = _random_raw_record(rng)
    if rng.random() < 0.6:
        record.update(
            title="Same",
            type="movie",
            rated=rng.choice(("", None)),
            genre="Drama",
            country=None,
        )
    changed_at, arrived_at = _random_event_and_arrival_times(rng)
    return {
        "change_id": change_id,
        "change_kind": change_kind,
        "changed_at": changed_at,
        "arrived_at": arrived_at,
        **record,
    }


def _random_reading(rng: random.Random, reading_id: int) -> dict:
    fields = {
        name: value
        for name, value in _random_staged_record(rng).items()
        if name in schema.RATING_READINGS.names
    }
    if rng.random() < 0.03:
        fields["imdb_id"] = "unknown"
    return {
        "reading_id": reading_id,
        **dict(zip(("read_at", "arrived_at"), _random_event_and_arrival_times(rng))),
        **fields,
    }


def _random_deliveries(rng: random.Random, raw_rows: Sequence[dict]) -> list[dict]:
    def make_valid_csv(**dialect: object) -> str:
        columns = rng.sample([*schema.CATALOG_COLUMNS, "notes", "notes"], 18)
        records = [
            rng.choice(raw_rows) if rng.random() < 0.6 else _random_raw_record(rng)
            for _ in range(9)
        ]
        return to_csv_text(
            [columns, *([record.get(name) for name in columns] for record in records)],
            **dialect,
        )

    header = ",".join(schema.CATALOG_COLUMNS)
    duplicate_csv = make_valid_csv()
    contents = [
        *(make_valid_csv() for _ in range(5)),
        duplicate_csv,
        duplicate_csv,
        duplicate_csv,
        BYTE_ORDER_MARK + make_valid_csv(quoting=csv.QUOTE_ALL, lineterminator="\n"),
        "\r\n\n" + make_valid_csv().rstrip(),
        f'{header}\n\nt1,Short\n""\n \n,\r\nt2,"""",a\\\nt3,lone\rreturn\n',
        header,
        "",
        BYTE_ORDER_MARK + "\r\n\n",
        '"',
        f'{header}\nt1,"cut off',
        f'{header}\nt1,in"side\n',
        f'{header}\nt1,"closed"early\n',
        f"{header},title\n",
        header.replace("awards", "Awards"),
        f"{header}\n{',' * 16}\n",
    ]
    return [
        {
            "file_id": file_id,
            "file_name": f"supplier_{rng.randrange(9)}.csv",
            "delivered_at": datetime(2025, 1, rng.randint(1, 6)),
            "content": content,
        }
        for file_id, content in enumerate(rng.sample(contents, len(contents)))
    ]
