"""Consume dead letters, repair the rows that they describe, and escalate the rest."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from lakeward.folders import Folder
from lakeward.functions.sql import first_matching_label, literal, literals
from lakeward.operators import envelopes
from lakeward.operators.changelog import MALFORMED, SKIPPED
from lakeward.operators.envelopes import HEADER_SCHEMA, MESSAGE_ID_COLUMNS, TABLE_MEMBER
from lakeward.operators.frames import with_columns, union_all
from lakeward.operators.merge import Edits
from lakeward.operators.repair.lookup import (
    UNKNOWN_TABLE,
    parse_dead_letters,
    build_repair_requests,
)
from lakeward.operators.repair.replay import REPAIRED
from lakeward.operators.repair.serial import RepairResult, repair_in_order
from lakeward.session import run_concurrently
from lakeward.sinks.logs import FolderLog, MessageLog
from lakeward.sinks.tables import KeyedTable
from lakeward.streaming.ordering import OrderedJob
from lakeward.streaming.runner import Batch

_SEEN, _OTHERS = "seen.json", "others"


@dataclass(frozen=True, kw_only=True)
class RepairJob(OrderedJob):
    """Patch or delete the single row that matches each incomplete change.

    The result is equivalent to processing the dead letters sequentially in arrival order, with
    each one seeing all earlier repairs.

    Attributes:
        source: The dead-letter source.
        tables: The target tables that this job repairs.
        other_tables: Names of tables repaired by other jobs. Their dead letters are skipped,
            whereas dead letters for unknown tables are escalated.
        escalations: Sink for dead letters that are malformed or could not be repaired.
        outcomes: Optional sink for the outcome of every dead letter.
        retry: Whether a batch retries its failed dead letters until no more succeed. This
            resolves dead letters that arrived before the ones they depend on.
    """

    tables: Sequence[KeyedTable]
    other_tables: Sequence[str] = ()
    escalations: MessageLog
    outcomes: FolderLog | None = None
    retry: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        names = [table.spec.name for table in self.tables]
        if not names or len(set(names)) < len(names):
            raise ValueError("give at least one table to repair, and each name once")

    def process(self, batch: Batch) -> None:
        # Recomputing repairs against an already repaired table would give different results, so
        # the decisions are checkpointed first and a retried batch only reapplies them.
        decisions_dir = batch.record("decisions", partial(self._decide, batch))
        parts_by_table = json.loads((decisions_dir / _SEEN).read_text())
        repairs = {
            name: RepairResult((decisions_dir / str(i)).saved())
            for i, name in enumerate(parts_by_table)
        }
        outcomes_df = union_all(
            [
                (decisions_dir / _OTHERS).saved().rows,
                *(result.outcomes for result in repairs.values()),
            ]
        )

        def apply_repairs(table: KeyedTable) -> None:
            result = repairs[table.spec.name]
            table.amend(
                Edits(result.edits, parts_by_table[table.spec.name], result.moves)
            )
            table.compact()

        writes = [
            partial(apply_repairs, table)
            for table in self.tables
            if table.spec.name in parts_by_table
        ]
        writes.append(
            partial(self.escalations.append, escalations(outcomes_df), batch.name)
        )
        if self.outcomes:
            writes.append(
                partial(self.outcomes.append, outcomes_df.drop("payload"), batch.name)
            )
        run_concurrently(batch.spark, writes)

    def _decide(self, batch: Batch, decisions_dir: Folder) -> None:
        """Persist each table's repairs and part list, plus the remaining dead letters' outcomes."""
        names = [table.spec.name for table in self.tables]
        counts_sql = ", ".join(
            f"count_if(repairable AND target_table = {literal(name)})" for name in names
        )
        parsed = batch.scratch.save(
            parse_dead_letters(batch.payloads), aimed=f"array({counts_sql})"
        )
        target_tables = [
            table for table, count in zip(self.tables, parsed.figures["aimed"]) if count
        ]

        def compute_repairs(
            index: int, table: KeyedTable
        ) -> tuple[str, list[str] | None]:
            requests = build_repair_requests(
                parsed.rows, table.spec, carry=["appended_at", "payload"]
            )
            with table.turn:
                parts = table.parts()
                table_df = table.read(stamps=True)
                output_dir = decisions_dir / str(index)
                repair_in_order(
                    requests,
                    table_df,
                    table.spec,
                    batch.scratch,
                    self.retry,
                    output_dir,
                )
            return table.spec.name, parts

        save_unrouted = partial(
            (decisions_dir / _OTHERS).save, self._not_looked_up(parsed.rows)
        )
        repair_tasks = (
            partial(compute_repairs, *args) for args in enumerate(target_tables)
        )
        _, *table_parts = run_concurrently(batch.spark, [save_unrouted, *repair_tasks])
        (decisions_dir / _SEEN).write_text(json.dumps(dict(table_parts)))

    def _not_looked_up(self, dead_letters_df: DataFrame) -> DataFrame:
        """Return outcomes for dead letters that are not routed to any of this job's tables."""
        table_names = [table.spec.name for table in self.tables]
        known_tables_sql = literals([*table_names, *self.other_tables])
        outcome_rules = [
            (MALFORMED, "status = 'malformed'"),
            (
                UNKNOWN_TABLE,
                f"repairable AND nvl(target_table NOT IN ({known_tables_sql}), true)",
            ),
            (
                SKIPPED,
                f"NOT repairable OR target_table NOT IN ({literals(table_names)})",
            ),
        ]
        return (
            with_columns(dead_letters_df, outcome=first_matching_label(outcome_rules))
            .filter("outcome IS NOT NULL")
            .selectExpr(
                *MESSAGE_ID_COLUMNS,
                "appended_at",
                "payload",
                "IF(repairable, target_table, NULL) AS target_table",
                "outcome",
                "CAST(NULL AS STRING) AS row_key",
                "CAST(NULL AS INT) AS repaired_in_pass",
            )
        )


def escalations(outcomes_df: DataFrame) -> DataFrame:
    """Return unresolved dead letters for manual review, with only the table name removed."""
    unresolved_df = outcomes_df.filter(f"outcome NOT IN ('{REPAIRED}', '{SKIPPED}')")
    payload_sql = f"IF(envelope IS NULL, payload, {envelopes.envelope_to_json(put={TABLE_MEMBER: 'NULL'})})"
    return envelopes.parse_envelopes(unresolved_df, 0, keep=HEADER_SCHEMA).selectExpr(
        *MESSAGE_ID_COLUMNS, "appended_at", "outcome", f"{payload_sql} AS payload"
    )
