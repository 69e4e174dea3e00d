"""Streaming ingestion of uploaded result files."""

from pyspark.sql import DataFrame

from peerbench.jobs import uploads
from peerbench.parallel import map_concurrently
from peerbench.rules import DEFAULT_RULES, Rules
from peerbench.scratch import checkpoint
from peerbench.sources.store import DraftVersion, Store
from peerbench.streaming.job import StreamJob


class UploadLedgerStream(StreamJob):
    """Appends an upload's accepted records, quarantined records and ledger row in one commit."""

    source = "assessment_uploads"

    def __init__(self, store: Store, rules: Rules = DEFAULT_RULES):
        super().__init__(store)
        self._rules = rules

    def result(self) -> DataFrame:
        return self.stored()[uploads.LEDGER]

    def _take_in(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        records = checkpoint(uploads.read_uploads(batch_df))
        outputs = {
            uploads.EVENTS: uploads.accepted(records),
            uploads.QUARANTINE: uploads.quarantined(records),
            uploads.LEDGER: uploads.ledger(records, self._rules),
        }
        map_concurrently(
            self.store.spark, lambda name: draft.append(name, outputs[name]), outputs
        )
