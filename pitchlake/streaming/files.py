"""Streaming ingestion of event files."""

from pyspark.sql import DataFrame

from pitchlake.functions.columns import alias_columns
from pitchlake.ingest.deliveries import classify_files, extract_events, parse_files
from pitchlake.operators.joins import lookup_join
from pitchlake.streaming.runtime import Destination, LiveTable


def _build_batch_outputs(parsed: DataFrame) -> dict[str, DataFrame]:
    """Return each table's rows for a batch of parsed files. The log is last so it is written after the others."""
    return {
        "events": extract_events(
            parsed.select("delivery_id", "match_id", "records"), "delivery_id"
        ),
        "quarantine": parsed.filter("records IS NULL").select(
            "delivery_id", "file_path", "landed_at", "content"
        ),
        "log": parsed.select("delivery_id", "match_id", "status"),
    }


def ingest_event_files(deliveries: DataFrame, destination: Destination) -> LiveTable:
    """Append the flattened events of every valid file, quarantine malformed files, and log every delivery.

    Tables are written to the `events`, `quarantine` and `log` directories under the destination. The result is the
    log joined with per-delivery metrics for the stored events.
    """
    parsed = parse_files(classify_files(deliveries), "events").selectExpr(
        "* EXCEPT (content)",
        "if(records IS NULL, content, NULL) AS content",
        "if(records IS NULL, 'malformed', 'ok') AS status",
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            for table, df in _build_batch_outputs(batch_df.persist()).items():
                destination.write_batch(table, df, batch_id)
        finally:
            batch_df.unpersist()

    def read_table(table: str) -> DataFrame:
        return destination.read_batches(table, like=_build_batch_outputs(parsed)[table])

    def build_report() -> DataFrame:
        measures = {
            "rows_stored": "count(*)",
            "event_ids": "count(DISTINCT event_id)",
            "total_xg": "sum(shot_xg)",
        }
        delivery_metrics = (
            read_table("events").groupBy("delivery_id").agg(*alias_columns(**measures))
        )
        return lookup_join(read_table("log"), delivery_metrics, ["delivery_id"]).fillna(
            0, list(measures)
        )

    return LiveTable(destination.each_batch(parsed, append_batch), build_report)
