"""Track completed work so that reruns of a job are incremental."""

import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from readtrail.sources import files

log = logging.getLogger(__name__)

Version = str | int


class Journal:
    """Records the last version of each item, such as a shard, that each step has processed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def finished(self, step: str) -> dict[str, Version]:
        """Return the processed version of each item that ``step`` has completed."""
        entries = files.list_names(self._spark, f"{self._folder}/{step}")
        if not entries:
            return {}
        latest = json.loads(
            files.read_text(self._spark, f"{self._folder}/{step}/{entries[-1]}")
        )
        return {
            item: version for item, version in latest.items() if version is not None
        }

    def run(
        self,
        step: str,
        versions: Mapping[str, Version],
        action: Callable[[list[str]], object],
    ) -> None:
        """Run an idempotent step on the items that are new, changed or incomplete."""
        completed = self.finished(step)
        pending = sorted(
            item for item, version in versions.items() if completed.get(item) != version
        )
        log.info("%s: %d of %d due", step, len(pending), len(versions))
        if pending:
            self._record(step, completed | dict.fromkeys(pending))
            action(pending)
            self._record(step, completed | dict(versions))

    def _record(self, step: str, versions: Mapping[str, Version | None]) -> None:
        folder = f"{self._folder}/{step}"
        entry_id = len(files.list_names(self._spark, folder))
        files.create_text(
            self._spark, f"{folder}/{entry_id:08}.json", json.dumps(versions, indent=1)
        )
