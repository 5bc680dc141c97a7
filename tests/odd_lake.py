"""Generate edge-case lake data with low-cardinality keys, value collisions and malformed records.

All messages, names and ciphertexts, including the corrupted ones, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.model.aes import encrypt
from tests.model.lake import (
    COLUMNS,
    CONTACTS,
    FEED_KEY,
    INFO,
    LAKE_KEY,
    get_primary_key,
)
from tests.model.text import JsonNumber, decode, text_of, to_json

UUID = "0a1b2c3d-0000-4000-8000-00000000abcd"
NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "Bo",
    "Cy",
    "D\u00e9",
    "De\u0301",
    "",
    "Ed",
    "Flo",
    "1#1@0;",
    "?;",
]
VALID_VALUES = {
    "bigint": [*map(str, range(1, 25)), "007", " 3 ", "+4", JsonNumber("5")],
    "int": ["1", "2", "\t3", "-0", JsonNumber("4"), "2147483647"],
    "string": [
        *NAMES,
        'say "x":null,',
        "a\\b\n",
        JsonNumber("1.50"),
        True,
        {"k": [JsonNumber("1e2")]},
    ],
    "money": [
        "1.5",
        "1.50",
        "-0.005",
        "2.675",
        "1e2",
        ".5",
        "7.",
        "1e-99",
        JsonNumber("3.14159"),
    ],
    "boolean": ["true", " TRUE ", "false", "yes", "", True],
    "timestamp": [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00.123456789",
        "1500-01-01 00:00:00 ",
    ],
    "date": ["2000-02-29", " 1999-12-31", "0001-01-01"],
    "float": ["-95.25", "0.1", "-0.0", "0", JsonNumber("2.5E+1")],
    "double": ["0.1", "1e308", "+3", JsonNumber("1.10")],
    "uuid": [UUID, UUID.upper(), f" {UUID[:-1]}0 ", f"{UUID[:-1]}1"],
    "time": ["00:00:00", " 23:59:59"],
    "binary": ["", "AA==", "/+8=", " AAEC "],
    "bands": [[], [None], ["1", JsonNumber("2"), None]],
    "site": [
        {},
        {"CELL": "C1", "MAST": "roof"},
        {"LAT": JsonNumber("1.0"), "LON": "2", "CELL": None},
    ],
}
INVALID_VALUES = {
    "bigint": [
        "",
        "1.0",
        JsonNumber("3.0"),
        "9223372036854775808",
        "\u0663",
        "1\x7f",
        "1L",
    ],
    "int": ["2147483648", JsonNumber("1e1"), "0x1"],
    "money": ["9999999999.995", "1,5", "NaN", "1e99", "1d"],
    "timestamp": [
        "2024-02-30 00:00:00",
        "2024-05-06 24:00:00",
        "2024-05-06T10:00:00",
        "2024-05-06",
    ],
    "date": ["2023-02-29", "2024-5-6", "0000-01-01", "2024-05-06 00:00:00"],
    "float": ["1e39", "Infinity", "1f"],
    "double": ["1e309", "NaN", "0x1p3"],
    "uuid": [UUID[1:], UUID.replace("-", "")],
    "time": ["24:00:00", "1:00:00", "10:00:00.5"],
    "binary": ["AA", "A===", "AA==AA==", "A A="],
    "bands": ["[1]", ["x"], [["1"]], [JsonNumber("1.0")], {"1": "1"}],
    "site": ['{"CELL":"C"}', {"LAT": "south"}, []],
}
REGIONS = [
    "R01",
    "r01",
    "",
    "a/b=c",
    "__HIVE_DEFAULT_PARTITION__",
    "01",
    "1",
    "R" * 300,
]
MALFORMED_PAYLOADS = [
    "",
    "  ",
    "null",
    "[]",
    "17",
    '"text"',
    "{}",
    "{} {}",
    '{"OP":"I"}]',
    "{'OP':'D'}",
    "\ufffd\x01",
]


class EdgeCaseLakeBuilder:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def sometimes(self, probability):
        return self.random.random() < probability

    def value(self, column, data_type, passphrase):
        choice = self.random.choice
        if column == "region_code":
            return choice(REGIONS)
        if column == "contact_seq":
            return choice("12")
        if column in ("contact_name", "contact_value"):
            ciphertext = encrypt(choice([*NAMES, "long " * 40]), passphrase)
            corrupted = [
                "",
                "plain",
                ciphertext[:-4],
                encrypt("Ann", "some-other-key-9"),
                f" {ciphertext}",
            ]
            return choice(corrupted) if self.sometimes(0.15) else ciphertext
        return choice(
            INVALID_VALUES[data_type]
            if data_type in INVALID_VALUES and self.sometimes(0.03)
            else VALID_VALUES[data_type]
        )

    def image(self, table, columns, passphrase=FEED_KEY):
        image = {
            name.upper(): self.value(name, COLUMNS[table][name], passphrase)
            for name in columns
        }
        if self.sometimes(0.1):
            field = self.random.choice(["EXTRA", "cust_id", *image])
            image[field] = self.random.choice([None, "1"])
        return self.random.choice([None, "{}", []]) if self.sometimes(0.03) else image

    def feed_image(self, table):
        columns = list(COLUMNS[table])
        if self.sometimes(0.3):
            columns = columns[: self.random.randrange(len(columns))]
        elif self.sometimes(0.25):
            columns = self.random.sample(columns, 2)
        return self.image(table, columns)

    def payload(self, envelope):
        text = to_json(envelope)
        pos = self.random.randrange(len(text))
        mutations = [
            None,
            self.random.choice(MALFORMED_PAYLOADS),
            text[:pos],
            text[:pos]
            + self.random.choice(['"', "\\", '",x"', ' " ', "\\q"])
            + text[pos:],
            "\ufeff" + text[1:],
            text + " x",
            '{"OP":"X","Before":null,' + text[1:],
            text[:-1] + ',"OP":null}',
            " " + text.replace('":', '"\t:\n') + "\r\n",
            text.replace("A", "\\u0041"),
        ]
        return self.random.choice(mutations) if self.sometimes(0.25) else text

    def change(self, table, timestamp):
        choice = self.random.choice
        op = (
            choice([None, "i", "U ", JsonNumber("1")])
            if self.sometimes(0.05)
            else choice("IUUUD")
        )
        image_fields = {"I": ["columnInfo"], "D": ["Before"]}.get(
            op, ["Before", "After"]
        )
        source_time = f"{timestamp - timedelta(seconds=choice([-1, 0, 1, 2, 3, 90000])):%Y-%m-%d %H:%M:%S}"
        return {
            "OP": op,
            "OP_SCN": choice(["9", "10", "010", "11", "12", "x", None, "1" * 19]),
            "SEQ_ID": choice(["1", "2", "02", "3", "0", "", "64", "9" * 18]),
            "TRANSACTION_ID": choice(
                [None, "", f"t{self.random.randrange(400)}", f"u{timestamp:%d%H%M}"]
            ),
            "OP_TIME": choice(
                [source_time] * 6 + [f"{source_time} ", "2024-02-30 00:00:00", None]
            ),
            **{field: self.feed_image(table) for field in image_fields},
        }

    def letter(self, table, timestamp=None):
        def build_partial_image():
            columns = self.random.sample(
                list(COLUMNS[table]), self.random.choice([1, 1, 1, 2])
            )
            return self.image(table, columns, LAKE_KEY)

        return {
            "OP": self.random.choice("UUUUUUUUUUDI"),
            "errorInfo": "decodeError" if self.sometimes(0.03) else "rowDataLack",
            "tableLoader": (
                self.random.choice([None, table.upper()])
                if self.sometimes(0.03)
                else table
            ),
            "Delete" if self.sometimes(0.2) else "Before": build_partial_image(),
            "After": build_partial_image(),
        }

    def log(self, count, envelope_factory, start_time):
        """Yield messages with out-of-order offsets, timestamp ties, time gaps and duplicates."""
        timestamp, last_message = start_time, None
        for index in range(count):
            timestamp += timedelta(
                seconds=self.random.choice([0, 0, 0.25, 3, 10, 30, 31, 60, 600, 601])
            )
            table = self.random.choice([INFO, *COLUMNS])
            if not (last_message and self.sometimes(0.1)):
                last_message = table, self.payload(envelope_factory(table, timestamp))
            yield {
                "topic": last_message[0],
                "partition_id": self.random.choice([0, 0, 1, 90]),
                "msg_offset": 2**16 * 9 - count // 2 + (index ^ 3),
                "appended_at": timestamp,
                "msg_key": self.random.choice([None, "", "7"]),
                "payload": last_message[1],
            }

    def rows(self, table, count):
        images = (self.image(table, COLUMNS[table], LAKE_KEY) for _ in range(count))
        rows = (
            decode(image, COLUMNS[table]) for image in images if isinstance(image, dict)
        )
        rows_by_key = {get_primary_key(table, row): row for row in rows if row}
        return {key: row for key, row in rows_by_key.items() if None not in key}

    def dump(self, dump_id, table):
        columns = [*COLUMNS[table], "cust_id"]
        run = {
            "dump_id": dump_id,
            "target_table": table,
            "field_list": " ,".join(columns) + ",it's ${odd}\r\n",
            "dumped_at": datetime(2024, 5, 9, 15),
        }
        lines = []
        for index in range(60):
            values = [
                text_of(self.value(name, COLUMNS[table][name], FEED_KEY))
                for name in columns
            ]
            text = json.dumps(",".join(values), ensure_ascii=False)[1:-1]
            text = self.random.choice([f"{text},"] * 5 + [f"{text},a\rb,c\r", text, ""])
            line_metadata = {
                "dump_id": dump_id,
                "file_no": 9 + index % 2,
                "line_no": index // 2 + 1,
            }
            lines.append(line_metadata | {"line_text": text})
        return run, lines


def write_lake(output_dir, like, keep_rows=True, seed=1):
    """Copy the tables in directory ``like``, adding edge-case rows unless ``seed`` is ``None``."""
    generated_rows = {
        name: []
        for name in ("change_feed", "error_feed", "dump_runs", "dump_lines", *COLUMNS)
    }
    if seed is not None:
        builder = EdgeCaseLakeBuilder(seed)
        generated_rows = {
            table: list(builder.rows(table, 20).values()) for table in COLUMNS
        }
        generated_rows["change_feed"] = list(
            builder.log(1200, builder.change, datetime(2024, 5, 8, 20))
        )
        dead_letters = builder.log(240, builder.letter, datetime(2024, 5, 1))
        generated_rows["error_feed"] = [
            record | {"topic": "ingest_errors"} for record in dead_letters
        ]
        dumps = [builder.dump(901, INFO), builder.dump(902, CONTACTS)]
        generated_rows["dump_runs"] = [run for run, _ in dumps]
        generated_rows["dump_lines"] = [line for _, lines in dumps for line in lines]
    unchanged_tables = dict.fromkeys(
        ("offset_commits", "repair_reviews", "patch_feed", "lax_feed"), []
    )
    for name, rows in (generated_rows | unchanged_tables).items():
        source_table = pq.read_table(f"{like}/{name}.parquet")
        parts = [
            pa.Table.from_pylist(rows, source_table.schema),
            source_table if keep_rows else source_table[:0],
        ]
        pq.write_table(pa.concat_tables(parts), f"{output_dir}/{name}.parquet")
    return str(output_dir)
