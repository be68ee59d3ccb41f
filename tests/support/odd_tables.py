"""Generate small input tables consisting mostly of edge cases.

All data is synthetic, and much of it is intentionally malformed.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.plans.feed_schemas import CALLS, EPISODES, READINGS
from quayside.sources.tables import SCHEMAS

# Just before the spring-forward DST transition in America/New_York.
START = datetime(2025, 3, 9, 1, 50)

VALUES_BY_TYPE = {
    "boolean": ["true", "FALSE", "tRuE"],
    "bigint": [
        "0",
        "-0",
        "7",
        "-12",
        "3",
        "999999999999999",
        "9223372036854775807",
        "-9223372036854775808",
    ],
    "double": [
        "1.5",
        "-0.0",
        "0.0",
        "1e3",
        "2E-400",
        "4",
        "123456789012345.678",
        "1.50",
    ],
    "date": ["2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10"],
    "timestamp_ntz": [
        "2025-03-09 02:30:00",
        "2025-03-09T23:59:59.999999",
        "2025-03-10",
        "0001-01-01 00:00:00.5",
    ],
    "string": [
        "plain",
        "a,b;c|d\te",
        'say "hi"',
        "two\nlines",
        "cr\rhere",
        " padded ",
        "back\\slash",
        "ok🙂",
        "～",
        '"',
    ],
    "price": ["12,5", "-00000001,99", "7", "NULL", "123456789", "1,234", "1.5"],
    "day_first": [
        "29/02/2024",
        "01/01/0001",
        "NULL",
        "29/02/2023",
        "01/01/0000",
        "1/2/2024",
    ],
    "yes_no": ["Y", "N", "NULL", "y"],
}
NEAR_MISS_VALUES = [
    *["007", "+1", "1.", ".5", "1e", "1e999", "NaN", "3d", " 1", "1\n", "١٢"],
    *["9223372036854775808", "1234567890123456.5"],
    *[
        "2023-02-29",
        "0000-01-01",
        "2024-1-1",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00",
        "2024-01-01T10:00:00Z",
    ],
    *[
        "2024-01-01 10:00:00.1234567",
        "2024-01-01 23:59:60",
        "t",
        "falſe",
        "yes",
        "-",
        "NULL",
    ],
]
HEADERS = [
    *["a b", "A-B", "a_b_2", "%%", "", "col_3", "select", "no", "2025"],
    *["naïve", "ok🙂too", "x,y", "__x__y", "ID", "id"],
]
DISPENSED_COLUMN_TYPES = dict(
    zip("abcdef", ["bigint", "bigint", "price", "day_first", "yes_no", "string"])
)
MALFORMED_LINES = [
    "",
    "",
    "",
    "short",
    ",;|\t" * 12,
    'stray"quote',
    '"open',
    '"a"b',
    "bare\rreturn",
    "\ufeff",
]
FEED_KEYS = {
    "SENSORS/current/readings.{n}.csv": READINGS,
    "sensors/v{v}/Readings.{n}.csv": READINGS,
    "Transport/inbox/calls.{n}.csv": CALLS,
    "Transport/inbox/calls.{n}.txt": CALLS,
    "WARDS/d{v}/Episodes.{n}.csv": EPISODES,
    "wards/episodes.{n}.csv": EPISODES,
    "PHARMACY/d{v}/dispensed.{n}.csv": DISPENSED_COLUMN_TYPES,
}
OTHER_KEYS = [
    *[
        "x/d{n}/t.csv",
        "X/D{v}/deep/T.{n}.csv",
        "no/v-{n}/on_.csv",
        "x/d{n}/t_1.csv.csv",
    ],
    "select/d{n}/from.a b*[1].csv",
    *[
        "root{n}.csv",
        "/x/lead{n}.csv",
        "x//gap{n}.csv",
        "x/v1.0/t{n}.csv",
        "a--b/d{n}/t.csv",
        "a_/d{n}/t.csv",
    ],
    *[
        "2025/d{n}/t.csv",
        "%%/d{n}/t.csv",
        "x/d{n}/2025.csv",
        "x/d{n}/é +%.csv",
        "x/d{n}/t.CSV",
        "x/d{n}/t.csv\n",
    ],
    *[
        "x/d{n}/.csv",
        "Transport/inbox/deeper/calls.{n}.csv",
        "par/d{n}/t.csv",
        "loading/d{n}/t.csv",
    ],
    "/".join(["long" * 70] * 3) + ".{n}.csv",
]
ETAGS = [
    "",
    " ",
    '"quoted"',
    "ABC",
    "abc",
    "e" * 50,
    "é" * 50,
    "f" * 51,
    "9" * 300,
    "0" * 32 + "-12",
    "0" * 32 + "\n",
]


def make_upload_body(bucket: str, key: str, etag, **object_fields) -> str:
    """Build the JSON body of an S3 event notification for a single upload."""
    record = {
        "eventTime": "2025-03-09T01:50:00.000Z",
        "eventName": "s3:ObjectCreated:Put",
        "userIdentity": {"principalId": "sender"},
        "s3": {
            "bucket": {"name": bucket},
            "object": {"key": quote_plus(key), "eTag": etag, **object_fields},
        },
    }
    return json.dumps(
        {
            "EventName": record["eventName"],
            "Key": f"{bucket}/{key}",
            "Records": [record],
        }
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written with no rows."""
    for name, schema_ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


class EdgeCaseTableGenerator:
    """Generates edge-case input tables deterministically from a seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def write(self, folder: Path) -> str:
        """Write all tables to ``folder`` with their rows in random order."""
        objects, records = self._store()
        tables = {
            "store_objects": objects,
            "csv_records": records,
            "notifications": self._notifications(objects),
            "etag_register": [
                (self._pick(None, *ETAGS, self.random.choice(objects)[3]),)
                for _ in range(8)
            ]
            + [(row[3],) for row in objects[::3]],
            "export_lines": self._exports(),
            "ingest_requests": self._requests(objects),
            "parquet_footers": self._footers(),
            "staged_samples": self._staged_samples(),
            "published_samples": [
                (n, self._pick(None, self._time(4)), *self._sample_values())
                for n in range(0, 30, 2)
            ],
            "column_rules": self._rules(),
            "column_labels": [
                (
                    self.random.choice(objects)[0],
                    self._pick(1, 2, 99),
                    self._pick("time", "Time", None),
                    fold,
                )
                for fold in ["train", "test", "other"] * 20
            ],
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return write_tables(folder, **tables)

    def _pick(self, *options):
        return self.random.choice(options)

    def _sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def _time(self, range_minutes: int = 40) -> datetime:
        return START + timedelta(
            minutes=self.random.randrange(range_minutes),
            microseconds=self._pick(0, 0, 1, 999_999),
        )

    def _numbers(self, count: int) -> list[int]:
        numbers = [self._pick(-5, 0, 1, 10**12)]
        while len(numbers) < count:
            numbers.append(numbers[-1] + self._pick(1, 1, 2, 10**9))
        return numbers

    def _line(self, values: list[str], delimiter: str) -> str:
        def format_field(value: str) -> str:
            needs_quotes = any(character in value for character in f'{delimiter}"\r\n')
            return (
                '"' + value.replace('"', '""') + '"'
                if needs_quotes or self._sometimes(0.1)
                else value
            )

        return delimiter.join(map(format_field, values))

    def _file(self, key: str, schema: dict[str, str] | None) -> list[str]:
        columns = list(schema.items()) if schema else []
        if not schema or self._sometimes(0.15):
            extra_indices = range(self.random.randint(1, 5))
            columns += [
                (self._pick(*HEADERS), self._pick(*list(VALUES_BY_TYPE)[:6]))
                for _ in extra_indices
            ]
        if schema is EPISODES and self._sometimes(0.5):
            columns = [
                (name.upper().replace("_", " "), data_type)
                for name, data_type in self.random.sample(columns, 8)
            ]
        delimiter = (
            ";" if "PHARMACY" in key else self._pick(",", ",", ",", ";", "|", "\t")
        )
        n_rows = self._pick(0, 1, 2, 3, 5, 8, 8, 104)
        rows = [
            [
                self._pick(*VALUES_BY_TYPE[data_type]) * self._sometimes(0.9)
                for _, data_type in columns
            ]
            for _ in range(n_rows)
        ]
        if rows and self._sometimes(0.35):
            rows[-1][self.random.randrange(len(columns))] = self._pick(
                *NEAR_MISS_VALUES
            )
        lines = [
            self._line(row, delimiter)
            for row in [[name for name, _ in columns], *rows, *rows[:1]]
        ]
        if self._sometimes(0.3):
            malformed_line = self._pick(*MALFORMED_LINES)
            lines.insert(self.random.randint(0, len(lines)), malformed_line)
        if self._sometimes(0.1):
            lines[0] = "\ufeff" + lines[0]
        return lines

    def _tag(self) -> dict:
        key = self._pick("dataset", "version", "Dataset", None)
        return {"tag_key": key, "tag_value": self._pick("Lab", "3", "", "a_", None)}

    def _store(self) -> tuple[list[tuple], list[tuple]]:
        objects = []
        records = []
        previous_by_template = {}
        for n, template in enumerate([*FEED_KEYS] * 8 + OTHER_KEYS * 3):
            key, object_id = template.format(n=n, v=n % 4), n * 7 - 20
            etag, lines = f"{self.random.getrandbits(128):032x}", self._file(
                template, FEED_KEYS.get(template)
            )
            if template in previous_by_template and self._sometimes(0.3):
                etag, lines = (
                    self._pick(etag, previous_by_template[template][0]),
                    previous_by_template[template][1],
                )
                lines = self._pick(lines, lines, lines[:1] + lines[:0:-1])
            elif self._sometimes(0.2):
                etag = self._pick(*ETAGS)
            previous_by_template[template] = etag, lines
            tags = [self._tag() for _ in range(3)]
            bucket = self._pick(*["ingest"] * 15, "other")
            size = self._pick(0, -1, 10**12, *range(900, 912))
            objects.append(
                (
                    object_id,
                    bucket,
                    key,
                    etag,
                    size,
                    self._time(),
                    None,
                    self._pick(None, [], [None], tags),
                )
            )
            lines = self._pick(*[lines] * 20, [], [""])
            records += [
                (object_id, line_no, line)
                for line_no, line in zip(self._numbers(len(lines)), lines)
            ]
        for n in range(12):
            key = f"ingest/{self._pick('a', 'A', '')}/{self._pick('1', '2', '2/3')}/part.{n}"
            age = timedelta(hours=168, microseconds=self._pick(-1, 0, 1, 1))
            latest_timestamp = max(row[5] for row in objects)
            objects.append(
                (5000 + n, "loading", key, "e", n, latest_timestamp - age, None, None)
            )
        return objects, records + [(9999, 1, "not,listed"), (9999, 2, "1,2")]

    def _body(self, bucket: str, key: str, etag: str) -> str | None:
        size = self._pick(5, 5, -1, "5", 5.0, None, 2**63)
        sequencer = self._pick("0A", "0a", "1", "", None, 7)
        message = json.loads(
            make_upload_body(bucket, key, etag, size=size, sequencer=sequencer)
        )
        record = message["Records"][0]
        event_names = [
            *["s3:ObjectCreated:Put"] * 3,
            "s3:ObjectRemoved:Delete",
            "s3:ObjectAccessed:Get",
            1,
        ]
        record["eventName"] = self._pick(*event_names)
        record["userIdentity"]["principalId"] = self._pick("sender", "Sender", "")
        record["eventTime"] = self._pick(
            *[self._time().isoformat(timespec="milliseconds") + "Z"] * 6,
            *[
                "2025-02-30T00:00:00.000Z",
                "2025-03-09T02:00:00Z",
                "2025-03-09 02:00:00.000Z",
            ],
            *["1969-12-31T23:59:59.999Z", 5],
        )
        s3_object = record["s3"]["object"]
        if self._sometimes(0.35):
            container, field_name, value = self._pick(
                (s3_object, "eTag", self._pick(None, 5, ["a"], *ETAGS)),
                (
                    s3_object,
                    "key",
                    s3_object["key"].replace(
                        "%2F", self._pick("%2f", "/", "%", "%+1", "%FF", "%E2%82%2F")
                    ),
                ),
                (
                    message,
                    "Key",
                    self._pick(
                        None,
                        7,
                        "",
                        "plain",
                        f"{bucket}/x/Other.csv",
                        f"{bucket}/x/t.csv",
                    ),
                ),
                (
                    message,
                    "Records",
                    self._pick(
                        [],
                        None,
                        record,
                        [record] * 2,
                        [None, record],
                        [record, 5, "x", []],
                    ),
                ),
                (
                    record,
                    self._pick("s3", "userIdentity"),
                    self._pick(None, "text", []),
                ),
            )
            container[field_name] = value
        body = json.dumps(message, ensure_ascii=self._sometimes(0.5))
        malformed_bodies = [
            None,
            "",
            "null",
            "ping",
            body[:-1],
            f"{body} x",
            f"{body},{body}",
            f"[{body}]",
        ]
        malformed_bodies.append(body.replace('"', "'"))
        return (
            self._pick(*malformed_bodies, f" {body}\n", body.replace('"Key"', '"key"'))
            if self._sometimes(0.1)
            else body
        )

    def _notifications(self, objects: list[tuple]) -> list[tuple]:
        rows = []
        for message_id in self._numbers(330):
            _, bucket, key, etag, *_ = self.random.choice(objects[::2] + objects[1::6])
            key = key.replace("/", "/gone/", self._sometimes(0.05))
            rows += [
                (message_id, self._time(), self._body(bucket, key, etag))
            ] * self._pick(1, 1, 1, 3)
        return rows

    def _exports(self) -> list[tuple]:
        lines = [
            "",
            "1,t,r,plain",
            '2,t,"a, b","open',
            'shut"',
            '3,t,r,""',
            'in ""side""',
            "4,short",
            "5,t,r,n,long",
        ]
        lines += ['","again', "6,t,r,cr\r", 'st"ray']
        return [
            (export_id, line_no, self._pick(*lines[:6], *lines))
            for export_id, n_lines in enumerate([1, 2, 3, 5, 30, 200])
            for line_no in self._numbers(n_lines)
        ]

    def _requests(self, objects: list[tuple]) -> list[tuple]:
        rows = []
        keys = [row[2] for row in objects[:9]] * 3 + [
            "gone/a.csv",
            "a.csv",
            "a/b.CSV",
            "../a/b.csv",
            None,
            5,
        ]
        options = {
            "dataset": ["a", "A", "a b", "A-b"] * 3 + ["", "1a", None, 5],
            "debug": [True, False] * 6 + ["true", None],
            "ingest_delete": [True, False] * 6 + [1],
        }
        for request_id in self._numbers(45):
            settings = {"ingest_key": self.random.choice(keys)}
            for name, values in options.items():
                if self._sometimes(0.6):
                    settings[name] = self.random.choice(values)
            conf = self._pick(
                *[json.dumps(settings)] * 30,
                None,
                "[]",
                "{",
                json.dumps(settings) + "}",
            )
            rows.append(
                (
                    request_id,
                    "load",
                    self._pick("r1", "ré%s"),
                    "task",
                    self._pick(1, 2),
                    conf,
                )
            )
        return rows

    def _footers(self) -> list[tuple]:
        logical_types = [
            "int64",
            "Int(8)",
            "Interval",
            "Float16",
            "String",
            "Object",
            "Boolean",
            "Timestamp(us)",
            "Date",
        ]
        logical_types += [
            "None",
            "Time",
            "Decimal(5)",
            "",
            " None",
            "int64 ",
            "string",
            "Objects",
        ]
        return [
            (
                object_id,
                column_no,
                self._pick(*HEADERS),
                self._pick("INT64", "INT32", "DOUBLE"),
                self._pick(*logical_types),
            )
            for object_id in range(4999, 5012)
            for column_no in self.random.sample(range(1, 30), 12)
        ]

    def _sample_values(self) -> tuple:
        reading = self._pick(1.5, 1.5, None, float("nan"), float("nan"), 0.0, -0.0)
        return (
            self._pick("007", "007", "007", None),
            self._pick(*["urea"] * 5, "Urea "),
            reading,
            Decimal("0.50"),
        )

    def _staged_samples(self) -> list[tuple]:
        rows = []
        for row_id in self._numbers(220):
            sample_id = self._pick(None, 4, 4, 4, *self.random.sample(range(24), 5))
            arrived_at = datetime(
                2025, 11, 2, self._pick(5, 6), 30, 0, 1, tzinfo=timezone.utc
            )
            flags = self._pick(None, [], [None, 'see "note"', "é\n"])
            device = self._pick(
                None, {"model": None, "slot": None}, {"model": "m", "slot": 1}
            )
            urgency = self._pick(None, -128)
            volume = self._pick(None, 0.1)
            extra_values = (
                urgency,
                32767,
                volume,
                None,
                date(2025, 1, 2),
                arrived_at,
                flags,
                device,
            )
            updated_at = self._pick(None, *[self._time(4)] * 9)
            row = (
                row_id,
                self._pick(1, 2),
                sample_id,
                updated_at,
                *self._sample_values(),
                *extra_values,
            )
            rows += [row] * self._pick(1, 1, 2)
        return rows

    def _rules(self) -> list[tuple]:
        nan = float("nan")
        rules = [
            ("wards.episodes", "cost", "between", nan, 1e15, None),
            ("sensors.readings", "sensor_id", "unique", None, None, None),
            ("sensors.readings", "sensor_id", "not_null", None, None, None),
            ("sensors.readings", "reading", "between", 0.0, nan, None),
            ("sensors.readings", "reading", "between", 1.5, 1000.0, None),
            (
                "sensors.readings",
                "is_valid",
                "one_of",
                None,
                None,
                ["true", None, "FALSE"],
            ),
            ("transport.calls", "conveyed", "one_of", None, None, None),
            ("transport.calls", "miles", "between", None, None, None),
            ("x.t", "a_b", "unique", None, None, None),
            ("x.t", "ID", "not_null", None, None, None),
            ("no.on_", "id", "Unique", None, None, None),
            ("absent.feed", "id", "unique", None, None, None),
        ]
        return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]
