"""Generate small synthetic extracts covering a wide range of data quality issues.

Batch numbers start below 1 and have gaps, row positions are independent of batch order, a third of
the sales and deliveries share one hot key, and one intermediate batch violates no constraints.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import support
from tillstar.sources import feeds, tables
from tillstar.sources.archive import RECORD_SCHEMA

BATCHES = [-2, 1, 1, 1, 2, 9]
VALID_BATCH = 5
BLANKS = [None, "", "  "]
TEXTS = [
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        ' "a", "b" ',
        'back\\"slash\\',
        "#hash",
        "ñandú 😀",
    ),
    *("two\nlines", "\n\n", "cr\r\nlf", "end\r", "\ttab", "x" * 300),
]
EDGE_CASE_DATES = [
    *(
        "2024-02-30",
        "05/03/2024",
        "5/3/2024",
        "2024",
        "2024-1-5",
        "2024-03-05 24:00:00",
    ),
    *(
        "2024-03-05T23:59:59",
        " 2024-03-05 10:00:00 ",
        "2024-03-05\n",
        "2019-12-31",
        "2031-01-01",
    ),
    *("2020-01-01", "2030-12-31", "31/02/2024", "2024-03-05T", "\t2024-03-05"),
]
EDGE_CASE_QUANTITIES = [
    "0",
    "-1",
    "2.0",
    "+2",
    "003",
    "2147483647",
    "2147483648",
    "1e2",
    "\t1",
    "٣",
]
EDGE_CASE_PRICES = [
    *(
        "-0.004",
        "-0.005",
        "1,005",
        "1.234,56",
        ".5",
        "5.",
        ".",
        "1e3",
        "NaN",
        "0",
        "+7",
    ),
    *("9999999999999999.99", "9999999999999999.995", "123456789012345.67"),
]
NUMBERS = [
    "1",
    "01",
    "+1",
    "2",
    "3",
    "003",
    "4",
    "0",
    "-1",
    "-2",
    "X",
    "2.0",
    "9999999999",
]
STATUSES = [
    "En tránsito",
    "Entregado",
    "entregado",
    "Devuelto",
    "tr\nnsito",
    "Envío",
    "Nuevo",
]
NAMES = [
    "Ana Paz",
    "ana paz",
    "Ana Pas",
    "Ána Paz",
    "Naa Paz",
    "A",
    "Bo",
    "Luis Díaz",
    "Luis Día",
]


def write_dirty_extracts(output_dir, seed=1):
    _write(output_dir, _DirtyDataGenerator(seed).extracts())


def write_empty_extracts(output_dir):
    _write(output_dir, {})


def _write(output_dir, rows_by_extract):
    schemas = {feed.extract: feed.extract_schema for feed in feeds.FEEDS} | {
        "csv_records": RECORD_SCHEMA,
        "run_history": tables.RUN_LOG.schema,
        "reject_history": tables.REJECT_LOG.schema,
    }
    for name, schema in schemas.items():
        rows = rows_by_extract.get(name, [])
        table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
        pq.write_table(table, output_dir / f"{name}.parquet")


class _DirtyDataGenerator(random.Random):
    def extracts(self):
        feed_specs = {
            feeds.STATUSES: (self.status, 25),
            feeds.WAREHOUSES: (self.warehouse, 25),
            feeds.CUSTOMERS: (self.customer, 160),
            feeds.PRODUCTS: (self.product, 50),
            feeds.STORES: (self.store, 20),
            feeds.SALES: (self.sale, 2500),
            feeds.DELIVERIES: (self.delivery, 1500),
        }
        rows_by_extract = {
            feed.extract: self.feed(feed, *spec) for feed, spec in feed_specs.items()
        }
        valid_batch_fields = {
            "source_seq": 9000,
            "row_no": 9000,
            "batch_no": VALID_BATCH,
        }
        rows_by_extract["sales_feed"].append(support.sale(**valid_batch_fields))
        rows_by_extract["delivery_feed"].append(
            support.delivery("SOUND", **valid_batch_fields)
        )
        feed_specs[feeds.SALES_ADD] = feed_specs[feeds.SALES]
        return rows_by_extract | self.logs() | {"csv_records": self.archive(feed_specs)}

    def feed(self, feed, make_row, num_rows):
        positions = self.sample(range(-3, num_rows + num_rows // 5), num_rows)
        rows = [
            make_row() | {feed.position: n, "batch_no": self.choice(BATCHES)}
            for n in positions
        ]
        return rows if feed is feeds.SALES else rows + self.sample(rows, num_rows // 10)

    def spoil(self, value, edge_cases=TEXTS):
        draw = self.random()
        if draw < 0.02:
            return self.choice(BLANKS)
        if draw < 0.07:
            return self.choice(edge_cases)
        return f" {value.lower()} " if draw < 0.15 else value

    def code(self, prefix, cardinality, hot=False):
        number = 1 if hot and self.random() < 1 / 3 else self.randint(1, cardinality)
        return self.spoil(
            f"{prefix}{number}", [f"{prefix}1\t", f"{prefix}1\xa0", *TEXTS]
        )

    def day(self):
        return date(
            self.randint(2022, 2025), self.choice([1, 4, 9, 12]), self.choice([3, 8])
        )

    def status(self):
        description = self.spoil(self.choice(STATUSES))
        return {
            "status_code": self.spoil(self.choice(NUMBERS)),
            "description": description,
        }

    def warehouse(self):
        return {
            "warehouse_code": self.spoil(self.choice(NUMBERS)),
            "warehouse_name": self.spoil(f"Nave {self.randint(1, 3)}"),
            "location_text": self.choice([None, "", "A", "A , B", "A,B,C", ",B", "A,"]),
        }

    def place(self):
        return {
            "address": self.spoil(f"Calle {self.randint(1, 2)}"),
            "locality": self.spoil("Villa Sol"),
            "province": self.spoil(self.choice(["Norte", "Güelma"])),
            "postal_code": self.spoil("0486"),
        }

    def customer(self):
        return self.place() | {
            "customer_code": self.code("C", 70),
            "customer_name": self.spoil(self.choice(NAMES)),
            "phone": self.spoil(self.choice(["000", f"555-{self.randint(1, 30)}"])),
            "email": self.spoil(f"User{self.randint(1, 70)}@mail.example"),
        }

    def product(self):
        return {
            "product_code": self.code("P", 16),
            "description": self.spoil(
                self.choice(["Red lamp", "Blue kite", "Red kite"])
            ),
            "category": self.spoil(self.choice(["Home", "Toys"])),
            "brand": self.spoil(self.choice(["Lux", "Zed"])),
            "cost_price": self.spoil(self.choice(["1", "2,5", "-3"]), EDGE_CASE_PRICES),
            "list_price": self.spoil("9.99", EDGE_CASE_PRICES),
        }

    def store(self):
        store_type = self.spoil(self.choice(["Mall", "Kiosk"]))
        store_fields = {
            "store_code": self.code("T", 4),
            "description": self.spoil("Centro"),
        }
        return self.place() | store_fields | {"store_type": store_type}

    def sale(self):
        return {
            "sale_date": self.spoil(str(self.day()), EDGE_CASE_DATES),
            "product_code": self.code("P", 17, hot=True),
            "product_name": self.spoil("Lamp"),
            "quantity": self.spoil(str(self.randint(1, 2)), EDGE_CASE_QUANTITIES),
            "unit_price": self.spoil(
                self.choice(["10", "10,00", "12.5", "0.50"]), EDGE_CASE_PRICES
            ),
            "customer_code": self.code("C", 72, hot=True),
            "customer_name": self.spoil("Ana"),
            "store_code": self.code("T", 4, hot=True),
            "store_name": None,
        }

    def delivery(self):
        ship_date = self.day() + timedelta(self.randint(0, 6))
        delivery_date = ship_date + timedelta(self.randint(-1, 9))
        return {
            "delivery_code": self.code("E", 900, hot=True),
            "sale_ref": self.choice(
                [None, 7, 7, *(self.randint(-3, 3000) for _ in range(5))]
            ),
            "carrier_code": self.spoil(self.choice(NUMBERS)),
            "carrier_name": self.spoil(self.choice(["Alpha", "zeta", "Ñu"])),
            "warehouse_code": self.spoil(self.choice([*NUMBERS, "77"])),
            "warehouse_name": self.spoil("Nave"),
            "status_code": self.spoil(self.choice([*NUMBERS, "77"])),
            "status_name": self.spoil("Entregado"),
            "ship_date": self.spoil(str(ship_date), EDGE_CASE_DATES),
            "delivery_date": self.spoil(str(delivery_date), EDGE_CASE_DATES),
        }

    def archive(self, feed_specs):
        files = [(-1, feed, 1) for feed in feed_specs]
        files += [(2, feeds.SALES, -1), (2, feeds.SALES, 10), (2, feeds.SALES, 9)]
        files += [
            (2, feeds.SALES_ADD, 1),
            (2, feeds.STORES, 1),
            (10, feeds.PRODUCTS, 1),
        ]
        files += [(10, feeds.SALES, 1), (10, feeds.SALES_ADD, 1)]
        records = []
        for drop_no, feed, file_no in files:
            fields = self.sample(
                [*feed.fields, "extra", feed.fields[1]], len(feed.fields) + 2
            )
            header = [feed.headers.get(field, "Nota,\nlarga") for field in fields]
            if (drop_no, feed) == (10, feeds.SALES):
                header = [name.replace("Cantidad", "cantidad") for name in header]
            num_rows = 0 if (drop_no, feed) == (2, feeds.STORES) else 40
            make_row, _ = feed_specs[feed]
            rows = [list(map(make_row().get, fields)) for _ in range(num_rows)]
            rows = [
                self.choice([row] * 8 + [row[:-2], [*row, "more"], [], [" "]])
                for row in rows
            ]
            texts = [
                "\ufeff" + _format_csv_record(header),
                *map(_format_csv_record, rows),
            ]
            file_metadata = {
                "drop_no": drop_no,
                "feed_name": feed.file_name,
                "file_no": file_no,
            }
            records += [
                file_metadata | {"line_no": n // 2, "record_text": t}
                for n, t in enumerate(texts)
            ]
        unknown_feed_metadata = {
            "drop_no": 2,
            "feed_name": "Otros/x",
            "file_no": 1,
            "line_no": 1,
        }
        records += [
            unknown_feed_metadata | {"record_text": text} for text in ("a,b", "1")
        ]
        return [
            record | {"record_id": record_id}
            for record_id, record in enumerate(records)
        ]

    def logs(self):
        # The session time zone has a DST transition on this night.
        before_dst = datetime(2024, 9, 7, 23, 59, 58)

        def generate_timestamp():
            return before_dst + timedelta(seconds=self.uniform(0, 9000))

        runs = [
            {
                "run_id": run_id,
                "process_name": self.choice(
                    [tables.CLEANSING_PROCESS, tables.LOADING_PROCESS, "other "]
                ),
                "started_at": generate_timestamp(),
                "ended_at": self.choice(
                    [None, generate_timestamp(), generate_timestamp()]
                ),
                "run_state": self.choice(
                    [tables.COMPLETED] * 3 + [tables.FAILED, tables.RUNNING]
                ),
                "rows_processed": self.choice([None, 5]),
            }
            for run_id in self.sample(range(-3, 30), 26)
        ]
        rejects = [
            {
                "reject_id": reject_id,
                "run_id": self.randint(-4, 31),
                "source_table": self.choice(["A", "a"]),
                "record_text": self.choice(["x", "x ", ""]),
                "reason": self.choice(["bad", "Bad", "worse"]),
            }
            for reject_id in range(700)
        ]
        return {"run_history": runs, "reject_history": rejects}


def _format_csv_record(values):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")
