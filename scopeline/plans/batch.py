"""Batch job that loads delivered CSV files into the warehouse and publishes the master export and summary."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame

from scopeline.errors import ContractViolation
from scopeline.functions.emissions import contract_violations
from scopeline.operators.sizes import count_stored_rows
from scopeline.plans.loads import store_records
from scopeline.plans.publishing import export_master, publish_summary
from scopeline.quality.gate import validation_report
from scopeline.scratch import scratch_scope
from scopeline.session import run_concurrently
from scopeline.sources.delivery import Delivery
from scopeline.sources.literals import literal_table
from scopeline.sources.records import get_accepted_records
from scopeline.sources.versions import publish
from scopeline.sources.warehouse import Warehouse
from scopeline.tables import BATCH_TABLES, SCOPE_EMISSIONS, Table

RUN_REPORT = Table(
    "run_report",
    {"step_no": "int", "step": "string", "status": "string", "row_count": "bigint"},
)

_CHECKS = ("check_scope", "check_year")


class ValidationMode(StrEnum):
    """How to handle emissions whose scope or year violates the data contract."""

    QUARANTINE = "quarantine"
    STRICT = "strict"
    OFF = "off"


class StepResult(NamedTuple):
    """A step's outcome. ``status`` is ok, skipped, failed or not_run."""

    step: str
    status: str
    row_count: int | None = None


class BatchResult(NamedTuple):
    steps: list[StepResult]
    report: DataFrame

    def raise_for_failure(self) -> None:
        for step in self.steps:
            if step.status == "failed":
                raise ContractViolation(
                    step.step.removeprefix("check_"), step.row_count
                )


@dataclass(frozen=True)
class BatchJob:
    """Loads a delivery into the warehouse and publishes the derived outputs to ``output_dir``.

    By default, emissions that violate the contract are quarantined. In strict mode they fail the
    run instead, before any table or export is modified.

    A run with a ``run_id`` can be resumed under the same id after any interruption.
    Each table records the run that wrote it, so tables already committed are not reloaded.
    """

    delivery: Delivery
    warehouse: Warehouse
    output_dir: str
    validation: ValidationMode = ValidationMode.QUARANTINE
    run_id: str | None = None
    tables: Sequence[Table] = BATCH_TABLES

    def run(self, stop_after: int | None = None) -> BatchResult:
        """Run the job and publish its report. ``stop_after`` ends the run once that many tables are loaded."""
        spark = self.warehouse.spark
        planned_steps = [
            *map(_load_step_name, self.tables),
            *_CHECKS,
            "export",
            "summary",
        ]
        with scratch_scope(spark):
            results = {
                step.step: step
                for step in self._steps(self.tables[:stop_after], stop_after is None)
            }
        steps = [
            results.get(name, StepResult(name, "not_run")) for name in planned_steps
        ]
        records = [
            {"step_no": step_no, **step._asdict()}
            for step_no, step in enumerate(steps, start=1)
        ]
        report = publish(
            literal_table(spark, RUN_REPORT, records),
            f"{self.output_dir}/{RUN_REPORT.name}",
        )
        return BatchResult(steps, report)

    def _steps(self, tables: Sequence[Table], should_publish: bool) -> list[StepResult]:
        spark = self.warehouse.create().spark
        pending = [table for table in tables if not self._already_stands(table)]
        # Strict mode validates the delivered emissions even if the run will stop before loading them.
        required = [SCOPE_EMISSIONS] if self.validation == ValidationMode.STRICT else []
        to_validate = [
            table
            for table in self.tables
            if table in pending or table in required and not self._already_stands(table)
        ]
        validated = dict(
            zip(
                (table.name for table in to_validate),
                run_concurrently(spark, self._screen, to_validate),
                strict=True,
            )
        )
        checks = self._check(validated.get(SCOPE_EMISSIONS.name))
        checks_passed = all(check.status != "failed" for check in checks)

        def load(table: Table) -> StepResult:
            if table not in pending:
                return StepResult(
                    _load_step_name(table), "ok", self.warehouse.read(table).count()
                )
            records = validated[table.name]
            if checks_passed:
                row_count = store_records(
                    self.warehouse, table, records, run_id=self.run_id
                )
            else:
                row_count = (
                    None if records is None else get_accepted_records(records).count()
                )
            return StepResult(
                _load_step_name(table),
                "skipped" if row_count is None else "ok",
                row_count or 0,
            )

        load_results = run_concurrently(spark, load, tables)
        return [
            *load_results,
            *checks,
            *(self._publish() if checks_passed and should_publish else []),
        ]

    def _already_stands(self, table: Table) -> bool:
        return self.run_id is not None and self.warehouse.was_written_by(
            table, self.run_id
        )

    def _screen(self, table: Table) -> DataFrame | None:
        should_quarantine = (
            table == SCOPE_EMISSIONS and self.validation == ValidationMode.QUARANTINE
        )
        return self.delivery.screen(
            table, contract_violations() if should_quarantine else None
        )

    def _check(self, incoming: DataFrame | None) -> list[StepResult]:
        """In strict mode, check the incoming emissions (or the stored ones if none), stopping at the first failure."""
        if self.validation != ValidationMode.STRICT:
            return [StepResult(name, "skipped") for name in _CHECKS]
        emissions = (
            self.warehouse.read(SCOPE_EMISSIONS)
            if incoming is None
            else get_accepted_records(incoming)
        )
        steps = []
        for rule in validation_report(emissions).collect():
            steps.append(
                StepResult(
                    f"check_{rule.rule}",
                    "failed" if rule.blocks else "ok",
                    rule.violations,
                )
            )
            if rule.blocks:
                break
        return steps

    def _publish(self) -> list[StepResult]:
        company, scores, emissions, audits = map(self.warehouse.read, BATCH_TABLES)
        writers = {
            "export": lambda: export_master(
                company, emissions, scores, audits, self.output_dir
            ),
            "summary": lambda: count_stored_rows(
                publish_summary(emissions, self.output_dir)
            ),
        }
        return run_concurrently(
            self.warehouse.spark,
            lambda name: StepResult(name, "ok", writers[name]()),
            writers,
        )


def _load_step_name(table: Table) -> str:
    return f"load_{table.name}"
