"""Test helpers for building small feeds and comparing results. All tenants, clients and bookings are synthetic."""

import math
import random
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from forwardbook import schemas

TABLE_SCHEMAS = {
    "header_feed": schemas.HEADER_FEED,
    "country_feed": schemas.COUNTRY_FEED,
    "tag_feed": schemas.TAG_FEED,
    "raw_feed_rows": schemas.RAW_FEED_ROWS,
    "report_requests": schemas.REPORT_REQUESTS,
    "tenants": schemas.TENANTS,
    "run_log": schemas.RUN_LOG,
    "snapshot_folders": schemas.SNAPSHOT_FOLDERS,
}
COUNTRY_NAMES = {
    "IN": "India",
    "KE": "Kenya",
    "PE": "Peru",
    "GN": "Guinea",
    "PG": "Papua New Guinea",
}


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


class FeedBuilder:
    """Build the input tables one booking version at a time."""

    def __init__(self):
        self.rows = {name: [] for name in TABLE_SCHEMAS}
        self.last_seq = 0

    def add(self, table: str, **values) -> None:
        self.last_seq += 1
        self.rows[table].append(
            {"row_seq": self.last_seq, "seq_no": self.last_seq, **values}
        )

    def save(
        self,
        enquiry_no,
        saved_at,
        booked_on,
        departs_on,
        countries=(),
        tags=(),
        pax=1,
        tenant="acme",
        **header,
    ) -> None:
        """Add a complete booking version. Its value defaults to the sum of the values in ``countries``."""
        countries = dict(countries)
        key = {
            "tenant_id": tenant,
            "enquiry_no": enquiry_no,
            "modified_at": parse_utc_timestamp(saved_at),
            "no_of_pax": pax,
        }
        header = {
            "client_code": "C1",
            "tour_type": "FIT",
            "tour_generic_code": "G1",
            "booking_date": booked_on and date.fromisoformat(booked_on),
            "departure_date": departs_on and date.fromisoformat(departs_on),
            "booking_value": sum(countries.values()),
            **header,
        }
        self.add("header_feed", **key, **header)
        for code, value in countries.items():
            name = COUNTRY_NAMES.get(code)
            self.add(
                "country_feed",
                **key,
                country_code=code,
                country_name=name,
                booking_value=value,
            )
        for tag in tags:
            self.add(
                "tag_feed", **key, tag_name=tag, booking_value=header["booking_value"]
            )

    def cancel(self, enquiry_no, cancelled_at, booked_on, tenant="acme") -> None:
        self.save(enquiry_no, cancelled_at, booked_on, None, pax=0, tenant=tenant)

    def configure(self, **db_types) -> None:
        self.rows["tenants"] = [
            {"tenant_id": tenant, "db_type": db_type}
            for tenant, db_type in db_types.items()
        ]

    def table(self, name: str) -> pa.Table:
        return pa.Table.from_pylist(
            self.rows[name], to_arrow_schema(TABLE_SCHEMAS[name])
        )

    def frames(self, spark: SparkSession) -> list[DataFrame]:
        """Return the header, country and tag feeds as DataFrames."""
        return [
            spark.createDataFrame(self.table(f"{feed}_feed"), schema)
            for feed, schema in schemas.FEEDS.items()
        ]

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(parents=True, exist_ok=True)
        for name in TABLE_SCHEMAS:
            pq.write_table(self.table(name), output_dir / f"{name}.parquet")
        return str(output_dir)


def generate_edge_case_feeds(seed: int, bookings: int = 60) -> FeedBuilder:
    """Generate feeds from small pools of edge-case values, so every rule and tie-break is exercised many times."""
    rng = random.Random(seed)
    choice = rng.choice
    feeds = FeedBuilder()
    tenants = ["", "0042", "a b/c=d", "plain"]
    amounts = [
        None,
        0,
        -5,
        Decimal("0.50"),
        90,
        100,
        100,
        1000,
        Decimal("9999999999.99"),
    ]
    pax = [None, 0, -1, 1, 2, 2]
    days = "2000-01-01 2023-02-28 2024-02-29 2024-08-01 2024-11-30 2025-03-09 2025-04-24 2025-07-31 2025-11-02"
    booking_dates = [
        None,
        *map(date.fromisoformat, [*days.split(), "2026-04-24", "2026-04-25"]),
    ]
    days = "2024-04-24 2025-04-24 2025-08-01 2026-04-01 2026-04-23 2026-04-24 2027-03-31 2027-04-01 2028-03-31"
    departure_dates = [
        None,
        None,
        *map(date.fromisoformat, [*days.split(), "2028-04-01", "2099-12-31"]),
    ]
    country_codes = [
        None,
        "",
        "NULL",
        "OTH",
        "XVE",
        "XVE",
        "xve",
        "XAS",
        "XBR",
        "XA",
        "XB",
        "XC",
        "ＸＤ",
        "🌴",
    ]
    tags = [
        None,
        "",
        "NULL",
        "Wildlife",
        "Wildlife",
        "Wildlife ",
        "Walking",
        "a|b",
        "ＶＩＰ",
        "🌴",
    ]
    boundary_dates = [
        "2024-04-25",
        "2025-04-25",
        "2026-01-01",
        "2026-03-26",
        "2026-04-01",
        "2026-04-23",
        "2026-04-25",
    ]
    offsets = [timedelta(minutes=minutes) for minutes in (-90, -20, 0, 10, 20, 70)] + [
        timedelta(microseconds=-1)
    ]

    for enquiry_no in [None, 0, -3, 2**40, *range(1, bookings)]:
        for tenant in tenants:
            version_rows = None
            for _ in range(choice([1, 2, 3, 6, 14])):
                saved_at = parse_utc_timestamp(choice(boundary_dates)) + choice(offsets)
                key = {
                    "tenant_id": tenant,
                    "enquiry_no": enquiry_no,
                    "modified_at": saved_at,
                }
                new_rows = [
                    (
                        "header_feed",
                        {
                            "client_code": choice([None, "", "C1", "C1", "C2"]),
                            "tour_type": choice(
                                [None, "Escorted", "Tailored", "escorted"]
                            ),
                            "tour_generic_code": choice([None, "G1", "G2"]),
                            "booking_date": choice(booking_dates),
                            "enquiry_date": choice(booking_dates),
                            "converted_to_quote_date": choice(booking_dates[:2]),
                            "departure_date": choice(departure_dates),
                            "booking_value": choice(amounts),
                            "no_of_pax": choice(pax),
                            "children_only": choice([None, False, False, True]),
                        },
                    )
                    for _ in range(choice([0, 1, 1, 1, 2, 3]))
                ]
                for _ in range(choice([0, 1, 2, 5])):
                    country = {
                        "country_code": choice(country_codes),
                        "country_name": choice([None, "Old", "New"]),
                    }
                    new_rows.append(
                        (
                            "country_feed",
                            {
                                **country,
                                "booking_value": choice(amounts),
                                "no_of_pax": choice(pax),
                            },
                        )
                    )
                for _ in range(choice([0, 1, 2, 5])):
                    tag = {
                        "tag_name": choice(tags),
                        "booking_value": choice(amounts),
                        "no_of_pax": choice(pax),
                    }
                    new_rows.append(("tag_feed", tag))
                version_rows = (
                    version_rows if version_rows and rng.random() < 0.3 else new_rows
                )
                for table, values in version_rows:
                    feeds.add(table, **key, **values)

    feeds.configure(
        **{
            "": "mssql",
            "0042": "mssql",
            "a b/c=d": "mariadb",
            "plain": None,
            "idle": "postgres",
        }
    )
    for tenant, process, run_at in [
        ("0042", "fact", "2026-04-01"),
        ("0042", "fact", "2025-01-01"),
        ("0042", "recon", "2026-01-01"),
        ("plain", "fact", "2026-03-26"),
        ("plain", "Fact", "2026-04-24"),
        ("gone", "export", "2026-04-24"),
    ]:
        timestamps = {
            "last_run_datetime": parse_utc_timestamp(run_at),
            "updated_datetime": parse_utc_timestamp(run_at),
        }
        feeds.add("run_log", tenant_id=tenant, process_name=process, **timestamps)

    for request_id in range(300):
        request = {
            "request_id": request_id,
            "tenant_id": choice([None, "nobody", *tenants, *tenants]),
            "snapshot_date": choice(
                [None, date.min, date(2024, 2, 29), date(2026, 4, 1), date(2026, 4, 23)]
            ),
            "measure_name": choice([None, "value", "pax", "pax", "Value"]),
            "months_ahead": choice([None, None, 0, 1, 12, 24, 25]),
            "tour_type": choice([None, None, "Escorted"]),
            "tour_generic_code": choice([None, None, "G1"]),
            "country_code": choice([None, None, None, "XVE", "", "NULL"]),
            "tag_names": choice(
                [
                    None,
                    [],
                    [None],
                    ["Wildlife", None, "Wildlife"],
                    [""],
                    ["Wildlife", "Walking"],
                ]
            ),
        }
        feeds.rows["report_requests"] += [request] * choice([1, 2])

    # Synthetic cells and folder names that are deliberately malformed.
    cells = [
        None,
        "",
        "  ",
        " 7 ",
        "\t7",
        "7\n",
        "+7",
        "-0",
        "٣",
        "1e3",
        "9" * 18,
        "9" * 19,
        "1.005",
        "-1.005",
        "1.",
    ]
    cells += [
        "1.00001",
        "9" * 15 + ".9999",
        "9" * 16,
        "2024-02-29",
        "2025-02-29",
        "0000-01-01",
        "0001-01-01",
    ]
    cells += [
        "2025-1-1",
        "2025-01-01 10:00\nlater",
        "2025-01-01T10:00",
        "2025-01-01\n",
        "1582-10-10",
    ]
    for _ in range(400):
        row = choice(
            [None, *[rng.choices(cells, k=length) for length in (0, 3, 4, 5, 11, 13)]]
        )
        feed = choice([None, "Header", "header", "header", "country", "tag"])
        feeds.add("raw_feed_rows", tenant_id=choice(tenants), feed=feed, cells=row)

    dates = "2026-04-24 2026-04-25 2026-03-25 2026-03-24 2021-04-24 2020-04-24 2025-02-30 2025-4-24 0000-04-24".split()
    entries = [
        f"SnapshotDate={day}" for day in [*dates, "2025-04-24\n", "2025-04-24 "]
    ] + ["snapshotdate=2025-04-24"]
    for tenant in [*tenants, "gone"]:
        for table in [
            "fact_bookingcountries_snapshot",
            "fact_bookingcountries_snapshot_country_tag",
            "other",
        ]:
            for entry in entries:
                flags = {
                    "is_folder": rng.random() < 0.9,
                    "has_data": rng.random() < 0.7,
                }
                feeds.add(
                    "snapshot_folders",
                    tenant_id=tenant,
                    table_name=table,
                    entry_name=entry,
                    **flags,
                )
    return feeds


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and floating-point rounding."""

    def sorted_rows(table: pa.Table) -> list[list]:
        rows = [
            [
                value.astimezone(UTC) if isinstance(value, datetime) else value
                for value in row.values()
            ]
            for row in table.to_pylist()
        ]
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        for actual_value, expected_value in zip(actual_row, expected_row):
            if isinstance(actual_value, float) and isinstance(expected_value, float):
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
                ), (actual_row, expected_row)
            else:
                assert actual_value == expected_value, (actual_row, expected_row)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(root_dir: str, pattern: str = "") -> set[Path]:
    """Return the Parquet part files under ``root_dir`` whose relative path contains ``pattern``."""
    return {
        path
        for path in Path(root_dir).rglob("part-*.parquet")
        if pattern in str(path.relative_to(root_dir))
    }


def get_physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def failure_after_writing(path_suffix: str):
    """Raise ``OSError`` after the first Parquet write to a path ending in ``path_suffix`` completes."""
    original_write = DataFrameWriter.parquet
    pending_errors = [OSError("The disk is full")]

    def write_and_fail(writer, path, *args, **options):
        original_write(writer, path, *args, **options)
        if pending_errors and path.endswith(path_suffix):
            raise pending_errors.pop()

    with patch.object(DataFrameWriter, "parquet", write_and_fail):
        yield
    assert not pending_errors
