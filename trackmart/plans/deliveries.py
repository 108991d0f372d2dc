"""Detect whether a delivery in an undated landing folder is new or already processed.

Deliveries are never moved or deleted. Instead, the run that archives one writes a receipt keyed by
a digest of its file names, sizes and timestamps, which stops other run dates from reprocessing it.
"""

import hashlib
import json
from dataclasses import dataclass
from datetime import date

from trackmart.sources import files, landing
from trackmart.warehouse.store import Warehouse


class NoDeliveryError(FileNotFoundError):
    """Raised when a run has no pending drop to process."""


@dataclass(frozen=True)
class Delivery:
    """The path of a drop and the digest of its current file listing."""

    path: str
    digest: str


def get_pending_delivery(
    warehouse: Warehouse, landing_dir: str, run_date: date
) -> Delivery:
    """Return the delivery a run should process. Rerunning the date that archived it is allowed."""
    path = landing.find_drop_path(warehouse.spark, landing_dir, run_date)
    if path is None:
        raise NoDeliveryError(f"no drop for {run_date} in {landing_dir}")
    listing = json.dumps(files.list_data_files(warehouse.spark, path))
    delivery = Delivery(path, hashlib.sha256(listing.encode()).hexdigest())
    archived_on = _get_archive_date(warehouse, delivery.digest)
    if archived_on not in (None, run_date):
        raise NoDeliveryError(
            f"no new drop for {run_date}: the one in {path} was published on {archived_on}"
        )
    return delivery


def write_receipt(warehouse: Warehouse, digest: str, run_date: date) -> None:
    """Record that a run has published and archived a delivery."""
    if _get_archive_date(warehouse, digest) is None:
        files.write_text_file(
            warehouse.spark, _get_receipt_path(warehouse, digest), run_date.isoformat()
        )


def _get_receipt_path(warehouse: Warehouse, digest: str) -> str:
    return warehouse.path(f"receipts/{digest}")


def _get_archive_date(warehouse: Warehouse, digest: str) -> date | None:
    if not files.exists(warehouse.spark, _get_receipt_path(warehouse, digest)):
        return None
    return date.fromisoformat(
        files.read_text_file(warehouse.spark, _get_receipt_path(warehouse, digest))
    )
