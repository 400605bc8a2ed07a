"""Standalone streaming queries for individual metrics, for use when the full application is not needed.

Running totals are kept in Spark state, a few rows per minute or province. There is no watermark, so an
order that arrives days late still updates the correct bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtally.operators import totals
from airtally.operators.messages import extract_orders_from_json
from airtally.operators.provinces import with_province
from airtally.operators.rankings import top_province_days
from airtally.sinks.counters import CounterStore
from airtally.sinks.table import WriteId, Table
from airtally.streaming.run import Run, small_state_conf

_METRICS = {
    "day": totals.daily_totals,
    "hour": totals.hourly_failures,
    "minute": totals.minute_orders,
}


def start_counters(
    records_df: DataFrame, bucket: str, store: CounterStore, run: Run
) -> StreamingQuery:
    """Maintain counters per 'day', 'hour' or 'minute'. Each micro-batch upserts the buckets it affects."""
    totals_df = _METRICS[bucket](extract_orders_from_json(records_df))
    with small_state_conf(records_df.sparkSession):
        return run.each_update(
            totals.unpivot_to_counters(totals_df, totals.get_counter_names(bucket)),
            store.put,
        )


def start_ranking(
    records_df: DataFrame, province_lookup_df: DataFrame, snapshot: Table, run: Run
) -> StreamingQuery:
    """Overwrite ``snapshot`` with the top ten province-days by volume after each micro-batch."""

    def write_snapshot(province_days_df: DataFrame, write_id: WriteId) -> None:
        snapshot.replace(top_province_days(province_days_df), write_id)

    totals_df = totals.province_days(
        with_province(extract_orders_from_json(records_df), province_lookup_df)
    )
    with small_state_conf(records_df.sparkSession):
        return run.each_update(totals_df, write_snapshot, "complete")
