"""Load jobs for the population feed and the two manually maintained CSV files.

Each delivery overwrites the whole table, so only the latest valid one has to be written. A
malformed delivery is rejected in full and leaves the table unchanged.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from chargelens.plans.models import SOURCE_LAYERS
from chargelens.schemas import INPUT_TABLES
from chargelens.sources import population_feed
from chargelens.sources.csv_files import CsvFile
from chargelens.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class DeliveryStatus(NamedTuple):
    """The ids of a source's latest delivery and its latest valid delivery."""

    newest: int | None
    newest_loadable: int | None

    @property
    def is_current(self) -> bool:
        """Whether at least one delivery exists and the latest one is loadable."""
        return self.newest is not None and self.newest == self.newest_loadable


def summarize_deliveries(audits: DataFrame, id_col: str, source: str) -> DeliveryStatus:
    """Return the latest and latest valid delivery ids, read from `id_col` of the audit results."""
    is_loadable = col("is_loadable")
    *delivery_ids, rejected_count = audits.agg(
        F.max(id_col), F.max(when(is_loadable, col(id_col))), count_if(~is_loadable)
    ).first()
    status = DeliveryStatus(*delivery_ids)
    log.info("%s: %s, %d rejected", source, status, rejected_count)
    return status


def read_latest_valid_revision(
    csv: CsvFile, revisions: DataFrame
) -> tuple[DataFrame, DeliveryStatus]:
    """Return the rows of a file's latest valid revision (empty if none) and its delivery status."""
    status = summarize_deliveries(
        csv.audit_revisions(revisions), "revision_id", csv.file_name
    )
    latest_valid_df = revisions.filter(col("revision_id") == status.newest_loadable)
    return csv.read_rows(latest_valid_df), status


def load_csv(
    csv: CsvFile,
    revisions: DataFrame,
    warehouse: Warehouse,
    on_change: Callable[[], None] | None = None,
) -> DeliveryStatus:
    """Overwrite the target table of `csv` with the latest valid revision.

    `on_change` is called if the revision differs from the one already loaded. It runs before the
    write, so a failure cannot lose the notification.
    """
    df, status = read_latest_valid_revision(csv, revisions)
    loaded_revision_id = warehouse.table(SOURCE_LAYERS[csv.table], csv.table).note(
        "delivery"
    )
    if on_change and status.newest_loadable not in (None, loaded_revision_id):
        on_change()
    _publish(warehouse, csv.table, df, status)
    return status


def refresh_population(
    payloads: DataFrame, warehouse: Warehouse, acs_year: int
) -> DeliveryStatus:
    """Overwrite the raw population table, tagging its rows with the ACS year they cover."""
    status = summarize_deliveries(
        population_feed.audit_payloads(payloads), "payload_id", "population"
    )
    latest_valid_df = payloads.filter(col("payload_id") == status.newest_loadable)
    population_df = population_feed.read_population(latest_valid_df, acs_year)
    _publish(warehouse, "state_population", population_df, status)
    return status


def _publish(
    warehouse: Warehouse, name: str, df: DataFrame, status: DeliveryStatus
) -> None:
    layer = SOURCE_LAYERS[name]
    if status.newest_loadable is None:
        warehouse.ensure_table(layer, name, INPUT_TABLES[name])
    else:
        warehouse.publish_table(layer, name, df, delivery=status.newest_loadable)
