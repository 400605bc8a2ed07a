"""Queries that parse, validate and land messages, and enrich them with province names."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.order_table import OrderTable
from airtally.jobs.redrive import Redrive
from airtally.operators import messages, provinces
from airtally.operators.offsets import OFFSET_KEYS
from airtally.plans.inputs import dictionary, read_landed_orders
from airtally.plans.playback import TopicPlayback
from airtally.plans.sql import statement
from airtally.sinks.reports import ReportStores
from airtally.sources.tables import read_table
from airtally.streaming.landing import DeadLetters, LandedOrders
from airtally.workspace import new_workspace_path


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic record into eight string fields, which are null if the payload is not a JSON object."""
    parsed = messages.parse_messages(read_table(spark, data_dir, "topic_records"))
    return parsed.drop("broker_time", "payload")


PARSED_EVENTS_SQL = statement("""
    SELECT topic, partition_no, record_offset, is_object, service_name, order_id, bussiness_rst, chargefee,
        inter_fac_rst, province_code, request_id, receive_notify_time
    FROM streamed
""")


def recharge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the typed order table from landed notifications and read it back. Invalid rows are quarantined."""
    table = OrderTable(spark, new_workspace_path(spark, "orders"))
    table.rebuild(read_table(spark, data_dir, "notifications"))
    return table.orders.read()


RECHARGE_ORDERS_SQL = statement("""
    SELECT record_id, order_id, request_id, province_code, bussiness_rst, inter_fac_rst, request_time,
        notify_time, day, hour, minute, succeeded, fee, amount, secs
    FROM landed_orders
""")


def topic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic records into a typed order table and return it."""
    playback = TopicPlayback(spark, data_dir)
    return playback.result_of(LandedOrders(spark, playback.output))


TOPIC_ORDERS_SQL = statement("""
    SELECT topic, partition_no, record_offset, order_id, request_id, province_code, request_time,
        notify_time, day, hour, minute, succeeded, fee, amount, secs
    FROM streamed_orders
""")


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic records and return each quarantined record with its raw payload and rejection reason."""
    playback = TopicPlayback(spark, data_dir)
    return playback.result_of(DeadLetters(spark, playback.output))


DEAD_LETTERS_SQL = statement("""
    SELECT topic, partition_no, record_offset, payload, verdict AS reason
    FROM streamed WHERE verdict NOT IN ('order', 'other_service')
""")


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore truncated messages from the archive, revalidate them and return each dead letter's redrive status."""
    job = Redrive(ReportStores(spark, new_workspace_path(spark, "redrive")))
    parsed = messages.parse_messages(read_table(spark, data_dir, "topic_records"))
    job.quarantine.append(
        messages.extract_dead_letters(messages.validate_messages(parsed))
    )
    redrive_results = job.run(read_table(spark, data_dir, "archive_lines"))
    order_exprs = [
        f"if(status = 'order', {column}, NULL) AS {column}"
        for column in ("order_id", "day", "amount")
    ]
    return redrive_results.selectExpr(
        *OFFSET_KEYS, "reason", "candidates", "status", "restored", *order_exprs
    )


DEAD_LETTER_REDRIVE_SQL = statement("""
    WITH texts AS (
        SELECT DISTINCT line_text, verdict AS judged, order_id, day, amount FROM archived WHERE is_object
    ), matched AS (
        SELECT topic, partition_no, record_offset, verdict AS reason, count(line_text) AS candidates,
            CASE WHEN count(line_text) = 1 THEN min(line_text) END AS restored
        FROM (SELECT * FROM streamed WHERE verdict NOT IN ('order', 'other_service'))
        LEFT JOIN texts ON verdict = 'bad_json' AND starts_with(payload, '{') AND starts_with(line_text, payload)
        GROUP BY 1, 2, 3, 4
    )
    SELECT topic, partition_no, record_offset, reason, candidates,
        CASE WHEN candidates = 0 THEN 'unmatched' WHEN candidates > 1 THEN 'ambiguous'
             WHEN t.judged IN ('order', 'other_service') THEN t.judged ELSE 'still_bad' END AS status,
        restored, o.order_id, o.day, o.amount
    FROM matched LEFT JOIN texts t ON t.line_text = restored
        LEFT JOIN texts o ON o.line_text = restored AND o.judged = 'order'
""")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders, other-service records and invalid records (by reason) per topic and arrival hour."""
    parsed = messages.parse_messages(read_table(spark, data_dir, "topic_records"))
    return messages.count_verdicts(messages.validate_messages(parsed))


INGEST_AUDIT_SQL = statement("""
    SELECT topic, strftime(broker_time, '%Y%m%d%H') AS arrival_hour, count(*) AS records,
        count(*) FILTER (verdict = 'order') AS orders,
        count(*) FILTER (verdict = 'other_service') AS other_service,
        count(*) FILTER (verdict = 'bad_json') AS bad_json,
        count(*) FILTER (verdict = 'missing_field') AS missing_field,
        count(*) FILTER (verdict = 'bad_time') AS bad_time,
        count(*) FILTER (verdict = 'bad_amount') AS bad_amount
    FROM streamed GROUP BY ALL
""")


def code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one province name per code, logging any lines that are not valid entries."""
    lines = read_table(spark, data_dir, "province_lines")
    provinces.warn_of_rejected_lines(lines)
    return provinces.build_dictionary(lines)


CODE_DICTIONARY_SQL = statement("SELECT code, name FROM dictionary")


def province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the province name for every landed recharge message, including invalid ones."""
    recharges = read_table(spark, data_dir, "notifications").filter(
        messages.IS_RECHARGE
    )
    enriched = provinces.with_province(recharges, dictionary(spark, data_dir))
    return enriched.select("record_id", "province_code", "province", "known")


PROVINCE_LOOKUP_SQL = statement("""
    SELECT record_id, province_code, province,
        coalesce(province_code IN (SELECT code FROM dictionary), false) AS known
    FROM landed WHERE lower(service_name) = 'rechargenotifyreq'
""")


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order volume per province code, flagging unknown codes and unused dictionary entries."""
    return provinces.compute_coverage(
        read_landed_orders(spark, data_dir), dictionary(spark, data_dir)
    )


DICTIONARY_COVERAGE_SQL = statement("""
    SELECT coalesce(code, province_code) AS code,
        CASE WHEN code IS NULL THEN 'unknown' WHEN province_code IS NULL THEN 'unused' ELSE 'used' END AS status,
        name, count(day) AS orders, coalesce(sum(amount), 0)::double AS amount,
        min(day) AS first_day, max(day) AS last_day
    FROM landed_orders FULL JOIN dictionary ON code = province_code GROUP BY 1, 2, 3
""")
