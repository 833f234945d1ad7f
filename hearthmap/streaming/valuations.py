"""Streaming job that values properties as valuation requests arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hearthmap.operators.valuation import Valuer
from hearthmap.sources.database import Database
from hearthmap.sources.scratch import scratch_scope
from hearthmap.streaming.runtime import start
from hearthmap.streaming.sinks import append_batch

VALUATIONS_TABLE = "streamed_valuations"


def value_requests(
    requests_df: DataFrame,
    valuer: Valuer,
    database: Database,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one result per request to ``streamed_valuations``. An invalid request gets a row with its status."""
    valuer.prepare()
    table = database.table(VALUATIONS_TABLE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.head().includes(VALUATIONS_TABLE, batch_id):
            with scratch_scope(batch_df.sparkSession):
                append_batch(
                    table,
                    valuer.models_for(batch_df).predictions(),
                    VALUATIONS_TABLE,
                    batch_id,
                )

    return start(requests_df, database, VALUATIONS_TABLE, write_batch, interval)
