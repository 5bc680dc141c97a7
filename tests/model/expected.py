"""Expected output rows for each plan, computed by a function named after the plan."""

import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise

from tests.model.aes import decrypt, encrypt, from_base64
from tests.model.lake import (
    COLUMNS,
    CONTACTS,
    DEVICES,
    FEED_KEY,
    IMAGES_BY_OP,
    INFO,
    LAKE_KEY,
    NEXT_KEY,
    ENCRYPTED_FIELDS,
    Change,
    SerialRepairTable,
    RepairRequest,
    drop_null_fields,
    get_image,
    judge,
    get_primary_key,
    reencrypt_image,
)
from tests.model.text import (
    TRIM_CHARS,
    decode,
    parse,
    parse_lenient,
    salvage,
    text_of,
    to_json,
    drop_nulls,
)

REPLAY_TIME = datetime(2024, 5, 9, 12)
SECOND = timedelta(seconds=1)


def grouped(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def rows_of(table):
    return [tuple(row.values()) for row in table.values()]


def period(time, seconds):
    return time - (time - datetime.min) % (seconds * SECOND)


def number(message, name):
    text = message.member(name)
    return int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None


def source_time(message):
    text = message.member("OP_TIME") or ""
    has_exact_length = len(text) == len(text.strip(TRIM_CHARS)) == 19
    return (has_exact_length and decode({"T": text}, {"t": "timestamp"}) or {}).get("t")


def _count_non_null(image):
    return None if image is None else len(drop_null_fields(image))


def _to_compact_json(envelope):
    return to_json(drop_nulls(envelope))


def _join_names(columns):
    return ",".join(columns) or None


def _format_key(key):
    return key and "|".join(map(str, key))


def _flatten_device(row):
    *scalars, certificate, bands, site = row.values()
    site_values = ((site or {}).get(field) for field in ("cell", "lat", "lon"))
    return (
        *scalars,
        None if certificate is None else certificate.hex().upper(),
        bands,
        *site_values,
    )


def _message_to_row(message):
    return *message.id, message.appended_at, message.msg_key, message.payload


# Message parsing and validation


def parse_envelopes(lake):
    header = ("OP", "TABLE", "OP_SCN", "TRANSACTION_ID", "SEQ_ID", "OP_TIME")
    for m in lake.feed:
        if m.payload is not None:
            repair_status = "malformed" if m.envelope is None else "repaired"
            field_counts = (
                _count_non_null(get_image(m.envelope, name))
                for name in ("columnInfo", "Before", "After")
            )
            yield *m.id, repair_status if m.strict is None else "valid", *map(
                m.member, header
            ), *field_counts


def repair_json_retries(lake, passes=4):
    for m in lake.feed:
        if m.payload is not None and m.strict is None:
            attempts = [m.payload]
            while parse(attempts[-1]) is None and len(attempts) <= passes:
                attempts.append(salvage(attempts[-1]))
            is_repaired = parse(attempts[-1]) is not None
            yield *m.id, *(
                (len(attempts) - 1, attempts[-1]) if is_repaired else (None, m.payload)
            )


def repair_json(lake):
    return [
        (*row[:3], row[3] == 1, row[4]) for row in repair_json_retries(lake, passes=1)
    ]


def drop_malformed(lake):
    valid = (m for m in lake.feed if m.strict is not None)
    return [
        (*m.id, m.member("OP"), _count_non_null(m.strict), _to_compact_json(m.strict))
        for m in valid
    ]


def expand_changelog(lake):
    for m in lake.feed:
        for image_no, kind, image in m.images:
            names = None if image is None else ",".join(sorted(drop_null_fields(image)))
            yield *m.id, image_no, kind, image is not None, names, text_of(
                (image or {}).get("CUST_ID")
            )


def decode_rows(lake, table=INFO, flatten=dict.values):
    for m in lake.messages(table):
        for image_no, kind, image in m.images:
            row = decode(image, COLUMNS[table])
            yield *m.place, image_no, kind, row is not None, *flatten(
                row or dict.fromkeys(COLUMNS[table])
            )


def decode_nested_rows(lake):
    return decode_rows(lake, DEVICES, _flatten_device)


def validate_changes(lake):
    return [(*c.message.id, c.image_no, c.kind, c.verdict) for c in lake.changes()]


def check_key(lake, kinds=("+I", "-U")):
    return [
        row
        for row in validate_changes(lake)
        if row[4] in kinds and row[5] != "decodeError"
    ]


def check_complete(lake):
    return check_key(lake, ("+U", "-D"))


def validate_by_name(lake):
    for c in lake.changes(INFO):
        if c.kind in ("+U", "-D") and c.row is not None:
            if c.kind == "+U" and not all(name.upper() in c.image for name in c.row):
                verdict = "rowDataLack"
            elif c.row["cust_id"] is None:
                verdict = "nullKey" if c.kind == "+U" else "rowDataLack"
            else:
                verdict = "accepted"
            yield *c.message.place, c.kind, c.verdict, verdict


def union_dead_letters(lake):
    for c in lake.changes():
        if not c.accepted:
            stage = "parse" if c.message.envelope is None else "validation"
            yield *c.message.id, c.image_no, stage, c.verdict, c.message.payload


def dead_letter_sink(lake):
    for c in lake.changes():
        if not c.accepted:
            m = c.message
            table = c.message.topic if c.verdict == "rowDataLack" else None
            error_fields = drop_null_fields(
                {"errorInfo": c.verdict, "tableLoader": table}
            )
            dead_letter = (
                m.payload
                if m.envelope is None
                else to_json(m.lake_envelope | error_fields)
            )
            reject = c.image_no, c.verdict, table, m.member("OP"), dead_letter
            yield *m.id, m.appended_at, *reject, "ingest_errors", 0


def route_dead_letters(lake):
    return [(*row[:3], *row[4:-2]) for row in dead_letter_sink(lake)]


def _non_null_images(lake, topic):
    return [
        (m, *image)
        for m in lake.messages(topic)
        for image in m.images
        if image[2] is not None
    ]


def decrypt_fields(lake):
    for m, image_no, kind, image in _non_null_images(lake, CONTACTS):
        ciphertexts = [text_of(image.get(name)) for name in ENCRYPTED_FIELDS]
        plaintexts = [decrypt(text, FEED_KEY) for text in ciphertexts]
        yield *m.place, image_no, kind, *plaintexts, plaintexts.count(
            None
        ) - ciphertexts.count(None)


def encrypt_fields(lake):
    fields = "CUST_NAME ID_ADDRESS ID_ICCID ID_TYPE CUST_ADDRESS CREATE_NOTE CUST_LEVEL".split()
    for m, image_no, kind, image in _non_null_images(lake, INFO):
        ciphertexts = (encrypt(text_of(image.get(name)), LAKE_KEY) for name in fields)
        yield *m.place, image_no, kind, text_of(image.get("CUST_ID")), *ciphertexts


# Merges


def latest_per_key(lake):
    for (topic, key), group in grouped(
        lake.effects(), lambda c: (c.message.topic, c.key)
    ).items():
        latest = group[-1].message
        yield topic, _format_key(key), group[
            -1
        ].kind, *latest.place, latest.appended_at, len(group)


def apply_changes(lake):
    stored, (rows, latest_changes) = lake.stored(INFO), lake.ingested(INFO)
    for key, row in rows.items():
        upsert_status = "replaced" if key in stored else "added"
        yield *row.values(), upsert_status if key in latest_changes else "stored"


def _key_changes(lake, table):
    updates = (m.changes for m in lake.messages(table) if len(m.changes) == 2)
    return {
        new: old
        for old, new in updates
        if old.accepted and new.accepted and old.key != new.key
    }


def apply_key_moves(lake):
    rows = lake.stored(CONTACTS)
    key_changes = _key_changes(lake, CONTACTS)
    for change in lake.effects(CONTACTS):
        if change in key_changes:
            rows.pop(key_changes[change].key, None)
        change.apply_to(rows)
    return rows_of(rows)


def apply_partial_updates(lake):
    rows = lake.stored(INFO)
    for _, _, kind, image in _non_null_images(lake, INFO):
        row = decode(image, COLUMNS[INFO])
        if row and row["cust_id"] is not None and kind != "-U":
            existing = rows.pop(get_primary_key(INFO, row), row)
            if kind != "-D":
                rows[get_primary_key(INFO, row)] = (
                    existing | drop_null_fields(row) if kind == "+U" else row
                )
    return rows_of(rows)


def upsert_daily_partitions(lake):
    rows = lake.stored(CONTACTS)
    changes_by_day = grouped(
        lake.effects(CONTACTS), lambda c: c.message.appended_at.date()
    )
    for day, changes in changes_by_day.items():
        prior_keys = set(rows)
        _, latest_changes = lake.ingested(CONTACTS, changes, rows)
        partition_sizes = Counter(key[2] for key in rows)
        for region, keys in grouped(latest_changes, lambda key: key[2]).items():
            transitions = Counter((key in prior_keys, key in rows) for key in keys)
            counts = (
                transitions[False, True],
                transitions[True, True],
                transitions[True, False],
            )
            yield day, region, *counts, partition_sizes[region]


def _ingest_as_of(lake, time):
    return lake.ingested(
        INFO, [c for c in lake.effects(INFO) if c.message.appended_at < time]
    )


def table_as_of(lake):
    rows, latest_changes = _ingest_as_of(lake, datetime(2024, 5, 10, 10))
    change_times = {
        key: change.message.appended_at for key, change in latest_changes.items()
    }
    return [(*row.values(), change_times.get(key)) for key, row in rows.items()]


def change_history(lake):
    current = {key: (*row.values(), 0, None) for key, row in lake.stored(INFO).items()}
    versions = Counter()
    for c in lake.effects(INFO):
        if c.key in current:
            yield *current.pop(c.key), c.message.appended_at, c.kind
        if c.kind != "-D":
            versions[c.key] += 1
            current[c.key] = *c.row.values(), versions[c.key], c.message.appended_at
    yield from ((*version, None, None) for version in current.values())


def _change_kind(old, new):
    return "insert" if old is None else "delete" if new is None else "update"


def net_changes(lake):
    before, (after, latest_changes) = lake.stored(INFO), lake.ingested(INFO)
    for old, new in ((before.get(key), after.get(key)) for key in latest_changes):
        if old != new:
            changed_columns = (
                _join_names(name for name in old if old[name] != new[name])
                if old and new
                else None
            )
            yield *(new or old).values(), _change_kind(old, new), changed_columns


def key_lineage(lake):
    lineage = {}
    for new, old in reversed(_key_changes(lake, INFO).items()):
        final_key, hops = lineage.get(new.key, (new.key, 0))
        lineage[old.key] = final_key, hops + 1
        yield *new.message.place, *old.key, *new.key, *final_key, hops + 1


def rotate_table_key(lake):
    for row in lake.stored(CONTACTS).values():
        columns = [name.lower() for name in ENCRYPTED_FIELDS]
        rotated = row | {
            name: encrypt(decrypt(row[name], LAKE_KEY), NEXT_KEY) for name in columns
        }
        yield *rotated.values(), len(drop_null_fields(row)) - len(
            drop_null_fields(rotated)
        )


# Ingestion


def ingest_stream(lake):
    return rows_of(lake.ingested(INFO)[0])


def ingest_encrypted_stream(lake):
    return rows_of(lake.ingested(CONTACTS)[0])


upsert_sink = ingest_encrypted_stream


def ingest_nested_stream(lake):
    return map(_flatten_device, lake.ingested(DEVICES)[0].values())


def ingest_partition_from_offset(lake):
    replayed = (c for c in lake.effects(INFO) if (0, 1020) <= c.message.place < (1,))
    rows, latest_changes = lake.ingested(
        INFO, sorted(replayed, key=lambda c: c.message.msg_offset)
    )
    offsets = {key: change.message.msg_offset for key, change in latest_changes.items()}
    return [(*row.values(), offsets.get(key)) for key, row in rows.items()]


def _source_order(change):
    numbers = (number(change.message, name) for name in ("OP_SCN", "SEQ_ID"))
    return tuple(-1 if value is None else value for value in numbers)


def apply_in_source_order(lake):
    rows, latest_changes = lake.ingested(
        INFO, sorted(lake.effects(INFO), key=_source_order)
    )
    scn_by_key = {
        key: _source_order(change)[0] for key, change in latest_changes.items()
    }
    return [(*row.values(), scn_by_key.get(key)) for key, row in rows.items()]


def ingest_all_topics(lake):
    for table in COLUMNS:
        kind_counts = Counter(
            c.kind if c.accepted else "rejected" for c in lake.changes(table)
        )
        change_counts = (
            kind_counts["+I"] + kind_counts["+U"],
            kind_counts["-D"],
            kind_counts["rejected"],
        )
        row_counts = len(lake.stored(table)), len(lake.ingested(table)[0])
        yield table, len(lake.messages(table)), *change_counts, *row_counts


def stream_commit_deltas(lake):
    rows = lake.stored(INFO)
    windows = grouped(
        lake.effects(INFO), lambda c: (period(c.message.appended_at, 10), c.key)
    )
    for (window_start, key), changes in windows.items():
        old = rows.get(key)
        changes[-1].apply_to(rows)
        if old != (new := rows.get(key)):
            balances = (row and row["balance"] for row in (old, new))
            yield window_start, *key, _change_kind(old, new), len(changes), *balances


def stream_level_totals(lake):
    for level, rows in grouped(
        lake.ingested(INFO)[0].values(), lambda r: r["cust_level"]
    ).items():
        active_count = sum(row["is_active"] is True for row in rows)
        yield level, len(rows), active_count, sum(
            (row["balance"] or 0 for row in rows), Decimal(0)
        )


def snapshot_to_inserts(lake):
    for line_id, image in lake.dump_images(lake.dumps(INFO)):
        values = (
            (image or {}).get(n)
            for n in ("CUST_ID", "CUST_NAME", "BALANCE", "CUST_ADDRESS")
        )
        yield *line_id, image is None, image and _to_compact_json(
            {"OP": "I", "columnInfo": image}
        ), *values


def load_encrypted_snapshot(lake, table=CONTACTS):
    return rows_of(lake.stored(table) | lake.dumped(table, lake.dumps(table)))


def forward_sink(lake):
    for (dump_id, *position), image in lake.dump_images(lake.dumps(CONTACTS)):
        if image:
            time = datetime(1970, 1, 1, microsecond=dump_id)
            payload = _to_compact_json(
                {"OP": "I", "columnInfo": reencrypt_image(image)}
            )
            yield CONTACTS, *position, time, dump_id, payload, "contacts_snapshot", 0


def _group_by_partition(lake):
    return grouped(lake.feed, lambda m: (m.topic, m.partition_id))


def _first_offset_from(messages, time):
    end_offset = max(m.msg_offset for m in messages) + 1
    return min(
        (m.msg_offset for m in messages if m.appended_at >= time), default=end_offset
    )


def _messages_since(lake, time):
    start_offsets = {
        part: _first_offset_from(group, time)
        for part, group in _group_by_partition(lake).items()
    }
    return {
        m for m in lake.feed if m.msg_offset >= start_offsets[m.topic, m.partition_id]
    }


def bootstrap_then_stream(lake):
    bootstrap_runs = lake.dumps(INFO)[:1]
    consumed = _messages_since(
        lake, bootstrap_runs[0]["dumped_at"] if bootstrap_runs else datetime.min
    )
    changes = [change for change in lake.effects(INFO) if change.message in consumed]
    rows, latest_changes = lake.ingested(
        INFO, changes, lake.dumped(INFO, bootstrap_runs)
    )
    return [
        (*row.values(), "feed" if key in latest_changes else "dump")
        for key, row in rows.items()
    ]


# Repairs


def select_repairable(lake):
    for r in lake.requests:
        yield *r.message.place, r.op, r.table, r.old_member, _count_non_null(
            r.old
        ), _count_non_null(r.new)


def scan_matching(lake):
    filters = {"id_type": "PASSPORT", "cust_level": 3, "is_active": True}
    return [tuple(row.values()) for row in lake.read(INFO) if row == row | filters]


def lookup_requests(lake):
    """Look up each request in the stored tables and yield ``(request, status, matching rows)``."""
    tables = {name: SerialRepairTable(name, lake.stored(name)) for name in COLUMNS}
    for r in lake.requests:
        matches = None if r.defect else tables[r.table].matches(r)
        yield r, r.defect or ("noMatch", "unique", "ambiguous")[
            min(len(matches), 2)
        ], matches


def _unique_matches(lake, table):
    lookups = lookup_requests(lake)
    return [
        (r, rows[0])
        for r, status, rows in lookups
        if status == "unique" and r.table == table
    ]


def count_matches(lake):
    for r, status, matches in lookup_requests(lake):
        yield *r.message.place, r.table, status, (
            None if matches is None else len(matches)
        )


def lookup_shape_report(lake):
    lookups = [
        (r.table, _join_names(r.wanted), len(rows))
        for r, _, rows in lookup_requests(lake)
        if not r.defect
    ]
    for shape, group in grouped(lookups, lambda entry: entry[:2]).items():
        match_counts = Counter(min(entry[2], 2) for entry in group)
        yield *shape, len(group), match_counts[0], match_counts[1], match_counts[
            2
        ], max(group)[2]


def lookup_partial(lake):
    for r, row in _unique_matches(lake, INFO):
        yield *r.message.place, r.op, _join_names(r.wanted), *row.values()


def repair_to_changelog(lake):
    stored = lake.stored(INFO)
    for r, row in _unique_matches(lake, INFO):
        patched = row | r.patch
        key_changed = patched["cust_id"] != row["cust_id"]
        if key_changed and get_primary_key(INFO, patched) in stored:
            continue
        if key_changed or r.op == "D":
            yield *r.message.place, "-D", *row.values()
        if r.op == "U":
            yield *r.message.place, "+U", *patched.values()


def repair_update(lake):
    stored, updates = lake.stored(INFO), {}
    used_keys = set(stored)
    for r, row in _unique_matches(lake, INFO):
        key = get_primary_key(INFO, row)
        patched = row | r.patch
        if r.op == "U" and key not in updates:
            key_conflict = (
                get_primary_key(INFO, patched) != key
                and get_primary_key(INFO, patched) in used_keys
            )
            updates[key] = None if key_conflict else patched
            used_keys.add(get_primary_key(INFO, patched))
    for key, row in stored.items():
        yield *(updates.get(key) or row).values(), *key, updates.get(key) is not None


def repair_delete(lake):
    deleted_keys = {
        get_primary_key(CONTACTS, row)
        for r, row in _unique_matches(lake, CONTACTS)
        if r.op == "D"
    }
    return rows_of(
        {
            key: row
            for key, row in lake.stored(CONTACTS).items()
            if key not in deleted_keys
        }
    )


def repair_stream(lake, table=INFO):
    repair_table = SerialRepairTable(table, lake.stored(table))
    for request in lake.requests:
        if request.table == table:
            repair_table.handle(request)
    return rows_of(repair_table.rows)


def repair_encrypted_stream(lake):
    return repair_stream(lake, CONTACTS)


def _repair_outcomes(lake):
    tables = {name: SerialRepairTable(name, lake.stored(name)) for name in COLUMNS}
    requests = {request.message: request for request in lake.requests}
    for dead_letter in lake.letters:
        if r := requests.get(dead_letter):
            yield dead_letter, r.table, *(
                (r.defect, None) if r.defect else tables[r.table].handle(r)
            )
        else:
            yield dead_letter, None, (
                "malformedJson" if dead_letter.strict is None else "skipped"
            ), None


def repair_all_tables(lake):
    return [
        (*m.place, table, outcome, _format_key(key))
        for m, table, outcome, key in _repair_outcomes(lake)
    ]


def escalate_unrepaired(lake):
    for m, _, outcome, _ in _repair_outcomes(lake):
        if outcome == "malformedJson":
            yield *m.place, outcome, None, None, m.payload
        elif outcome not in ("repaired", "skipped"):
            payload = _to_compact_json(m.strict | {"tableLoader": None})
            yield *m.place, outcome, m.member("OP"), m.member("TRANSACTION_ID"), payload


def retry_escalations(lake):
    info_requests = [request for request in lake.requests if request.table == INFO]
    results = SerialRepairTable(INFO, lake.stored(INFO)).handle_with_retries(
        info_requests
    )
    return [(*request.message.place, *result) for request, result in results.items()]


def ingest_then_repair(lake, changes=None):
    changes = changes or lake.changes(INFO)
    repair_table = SerialRepairTable(
        INFO, lake.ingested(INFO, [c for c in changes if c.takes_effect])[0]
    )
    for c in changes:
        if c.verdict == "rowDataLack":
            repair_table.handle(
                RepairRequest(c.message, c.message.envelope | {"tableLoader": INFO})
            )
    return rows_of(repair_table.rows)


def repair_patch_feed(lake):
    return ingest_then_repair(
        lake, [c for m in lake.log("patch_feed") for c in m.changes]
    )


def redrive_after_new_column(lake):
    columns = COLUMNS[INFO] | {"loyalty_tier": "string"}
    defaults = {"loyalty_tier": None, "redriven": False}
    rows = {key: row | defaults for key, row in lake.stored(INFO).items()}
    for c in lake.changes(INFO):
        row = decode(c.image, columns)
        if c.accepted:
            replace(c, row=c.row | defaults).apply_to(rows)
        elif judge(INFO, c.kind, c.image, row) == "accepted":
            replace(c, row=row | {"redriven": True}).apply_to(rows)
    return rows_of(rows)


def ingest_catalog_table(lake):
    names = "LineId Region shardNo CustId PlanCode MonthlyFee Roaming ChangedAt Remark".split()
    data_types = "bigint string int bigint string fee boolean timestamp string".split()
    rows = {}
    for m in lake.log("lax_feed"):
        envelope = m.strict or parse_lenient(m.payload or "") or m.envelope or {}
        for kind, field in IMAGES_BY_OP.get(text_of(envelope.get("OP")), []):
            image = get_image(envelope, field)
            if (
                row := decode(image, dict(zip(names, data_types)), spelling=str)
            ) is None:
                break
            if judge("line_plans", kind, image, row) == "accepted":
                Change(m, 0, kind, "accepted", image, row).apply_to(rows)
    return rows_of(rows)


# Topics, offsets and stream monitoring


def read_topic(lake):
    return map(_message_to_row, lake.messages(INFO))


def read_partition(lake):
    return [row for row in read_topic(lake) if row[1] == 0]


def start_from(lake):
    return map(_message_to_row, _messages_since(lake, REPLAY_TIME))


def _committed_offsets(lake):
    commits = sorted(
        lake.read("offset_commits"), key=lambda c: (c["committed_at"], c["next_offset"])
    )
    return {
        (c["group_id"], c["topic"], c["partition_id"]): c["next_offset"]
        for c in commits
    }


def resolve_start_offsets(lake):
    committed = _committed_offsets(lake)
    for partition, messages in _group_by_partition(lake).items():
        offsets = [m.msg_offset for m in messages]
        start_offsets = {
            "earliest": min(offsets),
            "latest": max(offsets) + 1,
            "timestamp": _first_offset_from(messages, REPLAY_TIME),
            "offsets": 1020,
            "committedoffsets": committed.get(
                ("lake_ingest", *partition), min(offsets)
            ),
        }
        for mode, start in start_offsets.items():
            yield *partition, mode, start, sum(offset >= start for offset in offsets)


def consumer_lag(lake):
    committed = _committed_offsets(lake)
    for partition, messages in _group_by_partition(lake).items():
        for group_id in {
            group_id for group_id, topic, _ in committed if topic == partition[0]
        }:
            offset = committed.get((group_id, *partition))
            end_offset = max(m.msg_offset for m in messages) + 1
            backlog_times = [
                m.appended_at
                for m in messages
                if offset is None or m.msg_offset >= offset
            ]
            yield group_id, *partition, offset, end_offset, len(backlog_times), min(
                backlog_times, default=None
            )


def offset_gaps(lake):
    for partition, messages in _group_by_partition(lake).items():
        ordered = sorted((m.msg_offset, m.appended_at) for m in messages)
        for (low, prev_time), (high, next_time) in pairwise(ordered):
            if high - low > 1:
                yield *partition, low + 1, high - 1, high - low - 1, prev_time, next_time


def resume_committed(lake):
    committed = _committed_offsets(lake)
    for m in lake.messages():
        if m.msg_offset >= committed.get(
            ("lake_ingest", m.topic, m.partition_id), m.msg_offset
        ):
            yield _message_to_row(m)


def forward_rekeyed_feed(lake):
    for m in lake.messages(CONTACTS):
        if (envelope := m.lake_envelope) is not None:
            after_field = (
                "columnInfo" if get_image(envelope, "After") is None else "After"
            )
            images = (
                get_image(envelope, field) or {} for field in ("Before", after_field)
            )
            ciphertexts = (
                image.get(name) for image in images for name in ENCRYPTED_FIELDS
            )
            yield *m.place, "contacts_rekeyed", 0, _to_compact_json(
                envelope
            ), *ciphertexts


def stream_drop_resends(lake):
    last_seen = {}
    for m in lake.feed:
        gap = m.appended_at - last_seen.get((m.topic, m.payload), datetime.min)
        last_seen[m.topic, m.payload] = m.appended_at
        if m.payload is None or gap > 30 * SECOND:
            yield _message_to_row(m)[:-1]


def stream_late_changes(lake):
    max_event_times = {}
    for m in lake.messages():
        if event_time := source_time(m):
            prev_max = max_event_times.get(m.id[:2], event_time)
            max_event_times[m.id[:2]] = max(prev_max, event_time)
            if prev_max - event_time > SECOND:
                yield *m.id, event_time, prev_max, (prev_max - event_time) // SECOND


def stream_feed_stalls(lake):
    for partition, messages in _group_by_partition(lake).items():
        times = [m.appended_at for m in messages]
        for prev_time, next_time in pairwise(times):
            if next_time - prev_time > 600 * SECOND:
                burst_size = sum(
                    next_time <= time < next_time + 60 * SECOND for time in times
                )
                yield *partition, prev_time, next_time, (
                    next_time - prev_time
                ) // SECOND, burst_size


def stream_window_counts(lake):
    events = (m for m in lake.messages() if m.images and source_time(m))
    for window, group in grouped(
        events, lambda m: (m.topic, period(source_time(m), 5))
    ).items():
        op_counts = Counter(m.member("OP") for m in group)
        yield *window, op_counts["I"], op_counts["U"], op_counts["D"]


def stream_reject_alerts(lake):
    messages = (m for m in lake.messages() if m.payload is not None)
    for window, group in grouped(
        messages, lambda m: (m.topic, period(m.appended_at, 3600))
    ).items():
        rejects = [c for m in group for c in m.changes if not c.accepted]
        reason_counts, rejected_count = Counter(c.verdict for c in rejects), len(
            {c.message for c in rejects}
        )
        top_reason = min(
            reason_counts,
            key=lambda reason: (-reason_counts[reason], reason),
            default=None,
        )
        yield *window, len(group), rejected_count, top_reason, len(
            group
        ) >= 20 and 5 * rejected_count > len(group)


def stream_transactions(lake):
    sequenced = (m for m in lake.messages() if number(m, "SEQ_ID"))
    for txn_id, group in grouped(
        sequenced, lambda m: m.member("TRANSACTION_ID")
    ).items():
        if txn_id is not None:
            seq_ids = {number(m, "SEQ_ID") for m in group}
            topics = {m.topic for m in group}
            time_range = group[0].appended_at, group[-1].appended_at
            yield txn_id, len(group), len(seq_ids), max(seq_ids), len(
                topics
            ), *time_range, len(seq_ids) == max(seq_ids)


# Reports


def schema_drift_report(lake):
    for topic, columns in COLUMNS.items():
        images = _non_null_images(lake, topic)
        occurrences = (
            (name, m.appended_at)
            for m, _, _, image in images
            for name in drop_null_fields(image)
        )
        for name, group in grouped(
            occurrences, lambda occurrence: occurrence[0]
        ).items():
            in_schema = name in map(str.upper, columns)
            yield topic, name, in_schema, len(group), group[0][1], group[-1][1]


def decode_error_profile(lake):
    for topic, columns in COLUMNS.items():
        images = _non_null_images(lake, topic)
        for name, data_type in columns.items():
            non_null = [
                (m, image)
                for m, _, _, image in images
                if image.get(name.upper()) is not None
            ]
            failure_times = [
                m.appended_at
                for m, image in non_null
                if decode(image, {name: data_type}) is None
            ]
            yield topic, name, len(non_null), len(failure_times), min(
                failure_times, default=None
            )


def daily_feed_ledger(lake):
    def get_group_key(m):
        outcomes = ["accepted", *(c.verdict for c in m.changes if not c.accepted)]
        return m.topic, m.appended_at.date(), outcomes[-1] if m.changes else "skipped"

    for group_key, group in grouped(lake.messages(), get_group_key).items():
        repaired_count = sum(m.strict is None and m.envelope is not None for m in group)
        yield *group_key, len(group), repaired_count, sum(
            c.takes_effect for m in group for c in m.changes
        )


def cipher_audit(lake):
    def classify_ciphertext(text):
        if not text:
            return "missing" if text is None else "empty"
        for key_name, passphrase in (("feed_key", FEED_KEY), ("lake_key", LAKE_KEY)):
            if decrypt(text, passphrase) is not None:
                return key_name
        return "not_cipher" if len(from_base64(text) or "?") % 16 else "other_key"

    counts = Counter()
    for field, column in ((name, name.lower()) for name in ENCRYPTED_FIELDS):
        counts.update(
            ("lake", column, classify_ciphertext(row[column]))
            for row in lake.read(CONTACTS)
        )
        texts = (
            text_of(image.get(field)) for *_, image in _non_null_images(lake, CONTACTS)
        )
        counts.update(("feed", column, classify_ciphertext(text)) for text in texts)
    return [(*group_key, count) for group_key, count in counts.items()]


def reconcile_snapshot(lake):
    def normalize(row, name):
        return (
            (row[name] or "").strip(TRIM_CHARS)
            if COLUMNS[INFO][name] == "string"
            else row[name]
        )

    for run in lake.dumps(INFO)[:1]:
        source, (target, _) = lake.dumped(INFO, [run]), _ingest_as_of(
            lake, run["dumped_at"]
        )
        for key in source.keys() ^ target.keys():
            yield *key, "only_in_source" if key in source else "only_in_lake", None
        for key in source.keys() & target.keys():
            mismatched = (
                c
                for c in target[key]
                if normalize(source[key], c) != normalize(target[key], c)
            )
            if columns := _join_names(mismatched):
                yield *key, "different", columns


def stale_overwrites(lake):
    sequenced = (c for c in lake.effects(INFO) if -1 not in _source_order(c))
    for key, changes in grouped(sequenced, lambda c: c.key).items():
        applied, latest = changes[-1], max(reversed(changes), key=_source_order)
        if _source_order(applied) < _source_order(latest):
            scns_and_kinds = (
                value
                for c in (applied, latest)
                for value in (_source_order(c)[0], c.kind)
            )
            yield *key, *scns_and_kinds, *latest.message.place


def _changes_with_prior_rows(lake):
    """Yield each accepted customer change with the previous row for its key, or ``None``."""
    rows = lake.stored(INFO)
    for change in lake.changes(INFO):
        if change.accepted:
            yield change, rows.get(change.key)
            change.apply_to(rows)


def before_image_audit(lake):
    for c, prior_row in _changes_with_prior_rows(lake):
        if c.kind not in ("-U", "-D"):
            continue
        if prior_row is None:
            yield *c.message.place, *c.key, c.kind, "noRow", None
        elif columns := _join_names(
            name for name in drop_null_fields(c.row) if c.row[name] != prior_row[name]
        ):
            yield *c.message.place, *c.key, c.kind, "mismatch", columns


def wiped_columns_audit(lake):
    _, latest_changes = lake.ingested(INFO)
    for c, prior_row in _changes_with_prior_rows(lake):
        nulled_columns = _join_names(
            name
            for name in drop_null_fields(prior_row or {})
            if name.upper() not in c.image
        )
        if c.kind == "+U" and nulled_columns:
            yield *c.message.place, *c.key, nulled_columns, latest_changes[c.key] is c


def orphan_rows(lake):
    customers = lake.ingested(INFO)[0]
    deleted_keys = {change.key for change in lake.effects(INFO) if change.kind == "-D"}
    for table in (CONTACTS, DEVICES):
        for cust_id, count in Counter(
            r["cust_id"] for r in lake.ingested(table)[0].values()
        ).items():
            if cust_id is not None and (cust_id,) not in customers:
                yield table, cust_id, count, (
                    "deleted" if (cust_id,) in deleted_keys else "never_seen"
                )


def replay_groups(lake):
    components, first_txn_by_key = {}, {}
    for c in lake.changes():
        if c.accepted and (txn_id := c.message.member("TRANSACTION_ID")) is not None:
            components.setdefault(txn_id, {txn_id})
            first_txn_id = first_txn_by_key.setdefault((c.message.topic, c.key), txn_id)
            smaller, larger = sorted(
                (components[txn_id], components[first_txn_id]), key=len
            )
            if smaller is not larger:
                larger |= smaller
                components.update(dict.fromkeys(smaller, larger))
    for component in {
        id(component): component for component in components.values()
    }.values():
        group_id = min(component)
        yield from ((txn_id, group_id, len(component)) for txn_id in component)
