"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They reimplement the message parsing and validation rules independently of the Spark code:

- ``dictionary``: the province lookup table, with one ``name`` per ``code``.
- ``landed``, ``streamed``, ``archived``: all messages from a source, with raw fields, typed values,
  ``verdict``, time buckets and ``province``. The ``*_orders`` variants contain only valid orders.
- ``unread``, ``unread_orders``: streamed messages and orders not yet read by consumer group 'metrics'.
- ``sales``: the valid lines of the shop log.
"""

from textwrap import dedent


def _parse_time_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_matches({expr}, '^[0-9]{{17}}') AND left({expr}, 4) != '0000'
            THEN try_strptime(left({expr}, 17), '%Y%m%d%H%M%S%g') END"""


def _parse_amount_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(trim({expr}) AS decimal(18,2)) END"""


def _parse_json_sql(table: str, column: str) -> str:
    # DuckDB's JSON parser accepts trailing commas, NaN and Infinity, and uses the first value of a duplicate key.
    return rf"""(
    SELECT *, body IS NOT NULL AS is_object,
        list_reverse(json_keys(body)) AS names,
        list_reverse(json_extract_string(body, '$.*')) AS texts,
        texts[list_position(names, 'serviceName')] AS service_name,
        texts[list_position(names, 'orderId')] AS order_id,
        texts[list_position(names, 'bussinessRst')] AS bussiness_rst,
        texts[list_position(names, 'chargefee')] AS chargefee,
        texts[list_position(names, 'interFacRst')] AS inter_fac_rst,
        texts[list_position(names, 'provinceCode')] AS province_code,
        texts[list_position(names, 'requestId')] AS request_id,
        texts[list_position(names, 'receiveNotifyTime')] AS receive_notify_time
    FROM (
        SELECT *, CASE WHEN json_valid({column}) AND regexp_matches({column}, '^\s*[{{]') AND NOT regexp_matches(
            regexp_replace({column}, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}}\]]|nan|inf') THEN {column} END AS body
        FROM {table}))"""


def _messages_cte(name: str, source: str) -> str:
    return f"""
{name} AS (
    SELECT m.*, coalesce(d.name, '未知') AS province,
        {_parse_time_sql("request_id")} AS request_time,
        {_parse_time_sql("receive_notify_time")} AS notify_time,
        {_parse_amount_sql("chargefee")} AS fee,
        left(request_id, 8) AS "day", left(request_id, 10) AS "hour", left(request_id, 12) AS "minute",
        (bussiness_rst = '0000')::int AS succeeded,
        (fee * succeeded)::decimal(18,2) AS amount,
        epoch_ms(notify_time) - epoch_ms(request_time) AS duration_ms,
        duration_ms // 1000 AS secs,
        CASE WHEN NOT is_object THEN 'bad_json'
             WHEN service_name IS NULL THEN 'missing_field'
             WHEN lower(service_name) != 'rechargenotifyreq' THEN 'other_service'
             WHEN (order_id || bussiness_rst || chargefee || inter_fac_rst || province_code || request_id
                   || receive_notify_time) IS NULL THEN 'missing_field'
             WHEN duration_ms IS NULL THEN 'bad_time'
             WHEN fee IS NULL THEN 'bad_amount'
             ELSE 'order' END AS verdict
    FROM {source} m LEFT JOIN dictionary d ON d.code = m.province_code),
{name}_orders AS (SELECT * FROM {name} WHERE verdict = 'order')"""


_COMMON_CTES = rf"""
dictionary AS (
    SELECT regexp_extract(line_text, '^[^[:space:]]*') AS code,
        arg_max(regexp_extract(line_text, '[[:space:]]([^[:space:]]*)', 1), line_no) AS name
    FROM province_lines WHERE regexp_matches(line_text, '[[:space:]]') GROUP BY 1),
{_messages_cte("landed", "(SELECT *, true AS is_object FROM notifications)")},
{_messages_cte("streamed", _parse_json_sql("topic_records", "payload"))},
{_messages_cte("archived", _parse_json_sql("archive_lines", "line_text"))},
unread AS (
    SELECT * FROM streamed WHERE NOT EXISTS (
        SELECT 1 FROM saved_offsets
        WHERE group_id = 'metrics' AND topic_partition = topic || '-' || partition_no
            AND next_offset > record_offset)),
unread_orders AS (SELECT * FROM unread WHERE verdict = 'order'),
sales AS (
    SELECT tokens[3] AS goods, {_parse_amount_sql("tokens[5]")} AS money
    FROM (SELECT string_split(line_text, ' ') AS tokens FROM goods_log) WHERE money IS NOT NULL)
"""


def statement(query: str) -> str:
    """Wrap a query in a complete SQL statement that defines the shared CTEs."""
    return f"WITH {_COMMON_CTES}SELECT * FROM ({dedent(query)})"


def counters_sql(orders: str) -> str:
    """Build a query for the six counters over the ``orders`` relation, as (metric, bucket, value) rows."""
    return f"""
    SELECT 'up_orders' AS metric, day AS bucket, count(*)::double AS value FROM {orders} GROUP BY day
    UNION ALL SELECT 's_orders', day, sum(succeeded) FROM {orders} GROUP BY day
    UNION ALL SELECT 'moneys', day, sum(amount) FROM {orders} GROUP BY day
    UNION ALL SELECT 'up_times', day, sum(secs) FROM {orders} GROUP BY day
    UNION ALL SELECT 'up_mint_orders', minute, count(*) FROM {orders} GROUP BY minute
    UNION ALL SELECT 'up_f_h_orders', hour, count(*) FROM {orders} WHERE succeeded = 0 GROUP BY hour
    """


def top_province_days_sql(relation: str, orders: str = "1") -> str:
    """Build a query for the top ten (province, day) pairs by order count, counting ``orders`` per input row."""
    return f"""
    SELECT row_number() OVER (ORDER BY orders DESC, day, province)::int AS rank, *,
        succeeded / nullif(orders, 0) AS success_rate
    FROM (
        SELECT province, day, sum({orders})::bigint AS orders, sum(succeeded)::bigint AS succeeded
        FROM {relation} GROUP BY province, day)
    QUALIFY rank <= 10
    """
