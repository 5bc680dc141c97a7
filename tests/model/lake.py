"""In-memory reference model of the lake's inputs, with the three jobs implemented as plain loops."""

from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

import pyarrow.parquet as pq

from tests.model.aes import decrypt, encrypt
from tests.model.text import TRIM_CHARS, decode, parse, salvage, text_of

FEED_KEY = "demo-feed-key-01"
LAKE_KEY = "demo-lake-key-02"
NEXT_KEY = "demo-next-key-03"
ENCRYPTED_FIELDS = ("CONTACT_NAME", "CONTACT_VALUE")
INFO = "cust_info"
CONTACTS = "cust_contacts"
DEVICES = "cust_devices"
COLUMNS = {
    INFO: {
        "cust_id": "bigint",
        "cust_name": "string",
        "id_type": "string",
        "id_iccid": "string",
        "cust_level": "int",
        "balance": "money",
        "is_active": "boolean",
        "update_time": "timestamp",
        "birth_date": "date",
        "cust_address": "string",
        "id_address": "string",
        "create_note": "string",
    },
    CONTACTS: {
        "cust_id": "bigint",
        "contact_seq": "bigint",
        "region_code": "string",
        "contact_type": "string",
        "contact_name": "string",
        "contact_value": "string",
        "verified_at": "timestamp",
    },
    DEVICES: {
        "device_id": "bigint",
        "cust_id": "bigint",
        "device_uuid": "uuid",
        "model_name": "string",
        "signal_db": "float",
        "usage_gb": "double",
        "last_seen": "timestamp",
        "quiet_from": "time",
        "cert_bytes": "binary",
        "bands": "bands",
        "site": "site",
    },
}
PRIMARY_KEYS = {
    INFO: ("cust_id",),
    CONTACTS: ("cust_id", "contact_seq", "region_code"),
    DEVICES: ("device_id",),
    "line_plans": ("LineId", "Region"),
}
IMAGES_BY_OP = {
    "I": [("+I", "columnInfo")],
    "U": [("-U", "Before"), ("+U", "After")],
    "D": [("-D", "Before")],
}


def get_primary_key(table, row):
    return tuple(row[column] for column in PRIMARY_KEYS[table])


def get_image(envelope, field):
    value = (envelope or {}).get(field)
    return value if isinstance(value, dict) else None


def drop_null_fields(image):
    return {name: value for name, value in image.items() if value is not None}


def reencrypt_image(image):
    encrypted_fields = drop_null_fields(image).keys() & ENCRYPTED_FIELDS
    reencrypted = {
        name: encrypt(decrypt(text_of(image[name]), FEED_KEY), LAKE_KEY)
        for name in encrypted_fields
    }
    return {
        name: value for name, value in image.items() if name not in encrypted_fields
    } | drop_null_fields(reencrypted)


@dataclass(eq=False)
class Message:
    topic: str
    partition_id: int
    msg_offset: int
    appended_at: datetime
    payload: str | None
    msg_key: str | None = None

    @property
    def place(self):
        return self.partition_id, self.msg_offset

    @property
    def id(self):
        return self.topic, *self.place

    @property
    def arrival(self):
        return self.appended_at, *self.place

    @cached_property
    def strict(self):
        return None if self.payload is None else parse(self.payload)

    @cached_property
    def envelope(self):
        if self.payload is None or self.strict is not None:
            return self.strict
        return parse(salvage(self.payload))

    @cached_property
    def lake_envelope(self):
        if self.topic != CONTACTS or self.envelope is None:
            return self.envelope
        images = {
            field: get_image(self.envelope, field)
            for field in ("columnInfo", "Before", "After")
        }
        return self.envelope | {
            field: reencrypt_image(image)
            for field, image in drop_null_fields(images).items()
        }

    def member(self, name):
        return text_of((self.envelope or {}).get(name))

    @property
    def images(self):
        """Return ``(image_no, row_kind, image)`` for each row image, before re-encryption."""
        expected = enumerate(IMAGES_BY_OP.get(self.member("OP"), []))
        return [
            (image_no, kind, get_image(self.envelope, field))
            for image_no, (kind, field) in expected
        ]

    @cached_property
    def changes(self):
        if self.payload is None or self.topic not in COLUMNS:
            return []
        op = self.member("OP")
        if self.envelope is None:
            return [Change(self, 0, None, "malformedJson")]
        if op not in IMAGES_BY_OP:
            return [Change(self, 0, None, "missingOp" if op is None else "unknownOp")]
        changes = []
        for image_no, (kind, field) in enumerate(IMAGES_BY_OP[op]):
            image = get_image(self.lake_envelope, field)
            row = decode(image, COLUMNS[self.topic])
            changes.append(
                Change(
                    self,
                    image_no,
                    kind,
                    judge(self.topic, kind, image, row),
                    image,
                    row,
                )
            )
            if row is None:
                break
        return changes


@dataclass(eq=False)
class Change:
    message: Message
    image_no: int
    kind: str | None
    verdict: str
    image: dict | None = None
    row: dict | None = None

    @property
    def accepted(self):
        return self.verdict == "accepted"

    @property
    def takes_effect(self):
        return self.accepted and self.kind != "-U"

    @property
    def key(self):
        return get_primary_key(self.message.topic, self.row)

    def apply_to(self, table):
        if self.kind == "-D":
            table.pop(self.key, None)
        elif self.kind != "-U":
            table[self.key] = self.row


def judge(table, kind, image, row):
    """Validate a decoded row and return the verdict. ``row`` may have extra trailing columns."""
    if row is None:
        return "decodeError"
    values = list(row.values())
    non_null_count = len(drop_null_fields(image))
    if kind in ("+I", "-U"):
        if values[0] is None:
            return "InsertOrUpBeforeRowDataLack"
    elif any(value is None for value in values[:non_null_count]):
        return "rowDataLack"
    elif non_null_count > len(values):
        return "extraColumns"
    return "nullKey" if None in get_primary_key(table, row) else "accepted"


class RepairRequest:
    """A repairable dead letter, decoded against its target table's schema."""

    def __init__(self, message, envelope):
        self.message, self.op = message, envelope["OP"]
        self.table = text_of(envelope.get("tableLoader"))
        before_fields = (
            name
            for name in ("Before", "Delete")
            if get_image(envelope, name) is not None
        )
        self.old_member = next(before_fields, None)
        self.old = get_image(envelope, self.old_member)
        self.new = get_image(envelope, "After")
        self.defect = "unknownTable"
        if self.table in COLUMNS:
            columns = COLUMNS[self.table]
            before_image = drop_null_fields(self.old or {})
            filters = decode(
                before_image,
                {c: t for c, t in columns.items() if c not in ("bands", "site")},
            )
            patch = decode(self.new, columns) if self.op == "U" else {}
            if (
                filters is None
                or patch is None
                or set(before_image) - {c.upper() for c in columns}
            ):
                self.defect = "badImage"
            else:
                self.wanted = drop_null_fields(filters)
                self.patch = drop_null_fields(patch)
                self.defect = None if self.wanted else "emptyImage"


class SerialRepairTable:
    """An in-memory table that applies repair requests sequentially."""

    def __init__(self, name, rows):
        self.name = name
        self.rows = {}
        self._holders = defaultdict(set)
        for row in rows.values():
            self._put(row)

    def _put(self, row):
        self.rows[get_primary_key(self.name, row)] = row
        for cell in row.items():
            if cell[0] not in ("bands", "site"):
                self._holders[cell].add(get_primary_key(self.name, row))

    def matches(self, request):
        predicates = request.wanted.items()
        candidate_keys = min(
            (self._holders[predicate] for predicate in predicates), key=len
        )
        rows = (self.rows[key] for key in candidate_keys if key in self.rows)
        return [
            row
            for row in rows
            if all(row[column] == value for column, value in predicates)
        ]

    def handle(self, request):
        """Attempt a repair and return the outcome and the matched row's primary key, if any."""
        if request.defect:
            return request.defect, None
        matched_rows = self.matches(request)
        if len(matched_rows) != 1:
            return ("ambiguous" if matched_rows else "noMatch"), None
        key = get_primary_key(self.name, matched_rows[0])
        patched = matched_rows[0] | request.patch
        if (
            get_primary_key(self.name, patched) != key
            and get_primary_key(self.name, patched) in self.rows
        ):
            return "keyConflict", key
        del self.rows[key]
        if request.op == "U":
            self._put(patched)
        return "repaired", key

    def handle_with_retries(self, requests):
        """Apply the requests, retrying failures until a pass repairs nothing.

        Return each request's final outcome and the number of the pass that repaired it, if any.
        """
        results, pass_no = {}, 0
        while True:
            pass_no += 1
            outcomes = {request: self.handle(request)[0] for request in requests}
            results |= {
                r: (o, pass_no if o == "repaired" else None)
                for r, o in outcomes.items()
            }
            if "repaired" not in outcomes.values():
                return results
            requests = [r for r in requests if outcomes[r] != "repaired"]


class LakeModel:
    """An in-memory view of the Parquet tables in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def read(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def stored(self, table):
        return {get_primary_key(table, row): row for row in self.read(table)}

    def log(self, name):
        return sorted(
            (Message(**row) for row in self.read(name)), key=lambda m: m.arrival
        )

    @cached_property
    def feed(self):
        return self.log("change_feed")

    @cached_property
    def letters(self):
        return [
            message for message in self.log("error_feed") if message.payload is not None
        ]

    @cached_property
    def requests(self):
        return [
            RepairRequest(dead_letter, dead_letter.strict)
            for dead_letter in self.letters
            if dead_letter.strict
            and dead_letter.strict.get("errorInfo") == "rowDataLack"
            and dead_letter.strict.get("OP") in ("U", "D")
        ]

    def messages(self, *topics):
        return [
            message for message in self.feed if message.topic in (topics or COLUMNS)
        ]

    def changes(self, *topics):
        return [
            change for message in self.messages(*topics) for change in message.changes
        ]

    def effects(self, *topics):
        return [change for change in self.changes(*topics) if change.takes_effect]

    def ingested(self, table, changes=None, rows=None):
        """Apply the changes and return the resulting rows and the last change applied per key."""
        rows = self.stored(table) if rows is None else rows
        changes = self.effects(table) if changes is None else changes
        for change in changes:
            change.apply_to(rows)
        return rows, {change.key: change for change in changes}

    def dumps(self, table):
        runs = (run for run in self.read("dump_runs") if run["target_table"] == table)
        return sorted(runs, key=lambda run: (run["dumped_at"], run["dump_id"]))

    def dump_images(self, runs):
        """Yield ``(line_id, image)`` in dump order; ``image`` is ``None`` if fields are missing."""
        fields_by_dump = {
            run["dump_id"]: run["field_list"].upper().split(",") for run in runs
        }
        for *line_id, text in sorted(
            tuple(line.values()) for line in self.read("dump_lines")
        ):
            if line_id[0] in fields_by_dump:
                fields, values = fields_by_dump[line_id[0]], text.split(",")
                image = {
                    f.strip(TRIM_CHARS): v.strip(TRIM_CHARS)
                    for f, v in zip(fields, values)
                }
                yield tuple(line_id), image if len(values) >= len(fields) else None

    def dump_rows(self, table, runs):
        """Decode and validate each line, yielding ``(line_id, verdict, row)`` in dump order."""
        for line_id, image in self.dump_images(runs):
            image = reencrypt_image(image) if image and table == CONTACTS else image
            row = decode(image, COLUMNS[table])
            yield line_id, judge(table, "+I", image, row) if image else "shortLine", row

    def dumped(self, table, runs):
        lines = self.dump_rows(table, runs)
        return {
            get_primary_key(table, row): row
            for _, verdict, row in lines
            if verdict == "accepted"
        }
