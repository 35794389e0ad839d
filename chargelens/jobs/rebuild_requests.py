"""Model rebuild requests issued by loads, persisted to storage so that they survive a restart."""

from pyspark.sql import SparkSession

from chargelens.storage.files import Folder


class RebuildRequests:
    """Requests stored as numbered marker files. A rebuild completes all those made before it began."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, f"{location}/rebuilds")

    def add(self) -> None:
        self._mark("requested", self._last("requested") + 1)

    def pending(self) -> int | None:
        """Return the id of the latest request, or None if no request is pending."""
        latest_request_id = self._last("requested")
        return (
            latest_request_id if latest_request_id > self._last("completed") else None
        )

    def complete(self, request_id: int) -> None:
        self._mark("completed", request_id)

    def _last(self, status: str) -> int:
        return int(self._folder.last_name(f"{status}/[0-9]*") or 0)

    def _mark(self, status: str, request_id: int) -> None:
        self._folder.create_text(f"{status}/{request_id:010d}", "")
