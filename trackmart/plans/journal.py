"""Persisted state of a daily run, used to resume stopped runs and report on completed ones."""

import json
from datetime import date
from typing import Any

from trackmart.plans.intake import run_stamp
from trackmart.sources import files
from trackmart.warehouse.store import Warehouse


class RunJournal:
    """An append-only log in the warehouse, with one numbered JSON entry per event.

    Each entry contains the full run state, so only the latest one needs to be read.
    """

    def __init__(self, warehouse: Warehouse, run_date: date):
        self._spark = warehouse.spark
        self._folder = warehouse.path(f"runs/{run_stamp(run_date)}")
        entry_files = [
            name
            for name in files.list_entry_names(self._spark, self._folder)
            if name.endswith(".json")
        ]
        self._notes = len(entry_files)
        state = (
            json.loads(
                files.read_text_file(self._spark, f"{self._folder}/{entry_files[-1]}")
            )
            if entry_files
            else {}
        )
        self.outcomes: dict[str, dict[str, Any]] = state.get("outcomes", {})
        """The return value of each completed task, keyed by task name."""
        self.failure: dict[str, Any] = state.get("failure", {})
        """The failed task and its error details; empty unless the last event was a failure."""

    def record_start(self, keeping: tuple[str, ...] = ()) -> None:
        """Record a start or restart, leaving only the tasks in `keeping` marked as completed."""
        self._add({task: self.outcomes[task] for task in keeping}, {})

    def record_outcome(self, task: str, outcome: dict[str, Any]) -> None:
        """Record the outcome of a completed task."""
        self._add({**self.outcomes, task: outcome}, {})

    def record_failure(self, task: str, message: str, check_name: str | None) -> None:
        """Record the task failure that stopped the run."""
        self._add(
            self.outcomes, {"task": task, "message": message, "check_name": check_name}
        )

    def _add(
        self, outcomes: dict[str, dict[str, Any]], failure: dict[str, Any]
    ) -> None:
        entry = json.dumps({"outcomes": outcomes, "failure": failure}, indent=2)
        files.write_text_file(
            self._spark, f"{self._folder}/{self._notes:06d}.json", entry
        )
        self._notes += 1
        self.outcomes, self.failure = outcomes, failure
