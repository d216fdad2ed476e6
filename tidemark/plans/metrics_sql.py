"""Reference SQL (DuckDB dialect) for the metric topic jobs, over the view metric_messages.

Written independently of the Spark code; the fold is stated as an alternating sum with the
last reading counted positive.
"""

from __future__ import annotations

_V = "json_extract_string(payload, '$.value')"
_VT = "json_type(payload::JSON, '$.value')"

READINGS_CTE = f"""
records AS (
  SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, msg_key, payload FROM metric_messages
),
objects AS (
  SELECT * FROM records
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
),
readings AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, payload,
    json_extract_string(payload, '$.resource') AS resource,
    json_extract_string(payload, '$.resource_id') AS resource_id,
    json_extract_string(payload, '$.metric') AS metric,
    json_extract_string(payload, '$.parent_id') AS parent_id,
    CASE
      WHEN {_VT} IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST({_V} AS BIGINT)
      WHEN {_VT} = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({_V} AS DOUBLE)) AS BIGINT)
      WHEN {_VT} = 'VARCHAR' AND regexp_full_match({_V}, '-?[0-9]+') THEN TRY_CAST({_V} AS BIGINT)
    END AS value,
    to_timestamp((epoch_ms(kafka_ts) // 300000) * 300) AS window_start
  FROM objects
)"""

JSON_INGEST_LENIENT_SQL = f"""WITH {READINGS_CTE}
SELECT kafka_partition, kafka_offset, resource, resource_id, metric, value, parent_id FROM readings"""

METRIC_LATEST_SQL = f"""WITH {READINGS_CTE}
SELECT resource, resource_id, metric, value, parent_id FROM (
  SELECT *, row_number() OVER (PARTITION BY resource_id
                               ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM readings) WHERE rn = 1"""

METRIC_LATEST_GROUP_START_SQL = f"""WITH {READINGS_CTE},
starts AS (SELECT group_id, kafka_partition, arg_max(committed_offset, committed_at) AS start
           FROM topic_commits GROUP BY ALL),
left_over AS (
  SELECT g.group_id, r.* FROM readings r CROSS JOIN (SELECT DISTINCT group_id FROM topic_commits) g
  LEFT JOIN starts s ON s.group_id = g.group_id AND s.kafka_partition = r.kafka_partition
  WHERE r.kafka_offset >= coalesce(s.start, 0))
SELECT group_id, resource, resource_id, metric, value, parent_id FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, resource_id
                               ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM left_over) WHERE rn = 1"""

METRIC_LATEST_PER_METRIC_SQL = f"""WITH {READINGS_CTE}
SELECT resource, resource_id, metric, value, parent_id FROM (
  SELECT *, row_number() OVER (PARTITION BY resource_id, metric
                               ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM readings) WHERE rn = 1"""

DOCUMENT_IDS_SQL = f"""WITH {READINGS_CTE}
SELECT DISTINCT resource_id, metric,
  coalesce(resource_id, 'n/a') || '$' || coalesce(metric, 'n/a') AS doc_id
FROM readings"""

_RANKED = f"""WITH {READINGS_CTE},
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY resource_id, metric, window_start
                       ORDER BY kafka_ts, kafka_partition, kafka_offset) AS k,
    count(*) OVER (PARTITION BY resource_id, metric, window_start) AS n
  FROM readings
)"""

METRIC_TUMBLING_WINDOW_SQL = f"""WITH {READINGS_CTE}
SELECT resource_id, metric, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       COUNT(*) AS readings, MIN(kafka_ts) AS first_ts, MAX(kafka_ts) AS last_ts
FROM readings GROUP BY resource_id, metric, window_start"""

METRIC_WINDOW_FOLD_SQL = _RANKED + """
SELECT resource_id, metric, window_start,
  max(CASE WHEN k = 1 THEN resource END) AS resource,
  max(CASE WHEN k = 1 THEN parent_id END) AS parent_id,
  CASE WHEN count(value) = count(*)
       THEN CAST(sum(CASE WHEN (n - k) % 2 = 0 THEN value ELSE -value END) AS BIGINT) END AS value,
  count(*) AS readings
FROM ranked GROUP BY resource_id, metric, window_start"""

# Running result before reading k: acc(k-1) = sum over i < k of (-1)^(k-1-i) * v_i.
METRIC_ZERO_STEPS_SQL = _RANKED + """,
stepped AS (
  SELECT *,
    sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END) OVER w AS nulls_so_far,
    sum(CASE WHEN k % 2 = 0 THEN value ELSE -value END) OVER w AS prefix
  FROM ranked
  WINDOW w AS (PARTITION BY resource_id, metric, window_start ORDER BY k
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
judged AS (
  SELECT *, lag(prefix) OVER (PARTITION BY resource_id, metric, window_start ORDER BY k) AS prev_prefix
  FROM stepped
)
SELECT resource_id, metric, window_start,
  CAST(sum(CASE WHEN k >= 2 AND nulls_so_far = 0
                 AND value = (CASE WHEN (k - 1) % 2 = 0 THEN prev_prefix ELSE -prev_prefix END)
                THEN 1 ELSE 0 END) AS BIGINT) AS zero_steps
FROM judged GROUP BY resource_id, metric, window_start"""

_SQL_TS = r"regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
_ISO_TS = r"regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')"

JSON_INGEST_TIMESTAMP_FORMAT_SQL = f"""WITH {READINGS_CTE},
texts AS (
  SELECT kafka_partition, kafka_offset, json_extract_string(payload, '$.reported_at') AS t
  FROM objects WHERE json_type(payload::JSON, '$.reported_at') = 'VARCHAR'
)
SELECT kafka_partition, kafka_offset,
  CASE WHEN {_SQL_TS} THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS as_sql,
  CASE WHEN {_ISO_TS} THEN try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') END AS as_iso
FROM texts"""

JSON_DYNAMIC_FIELDS_SQL = f"""WITH {READINGS_CTE}
SELECT r.kafka_partition, r.kafka_offset, r.kafka_ts, r.resource_id, r.metric, r.value,
       list_sort(json_keys(r.payload)) AS field_names
FROM readings r"""

JSON_INGEST_POLICY_REPORT_SQL = f"""WITH {READINGS_CTE},
judged AS (
  SELECT rec.kafka_partition, rec.kafka_offset,
    r.kafka_offset IS NULL AS not_object,
    r.kafka_offset IS NOT NULL AND {_VT.replace('payload', 'r.payload')} IS NOT NULL
      AND {_VT.replace('payload', 'r.payload')} <> 'NULL' AND r.value IS NULL AS bad_value,
    r.kafka_offset IS NOT NULL AND NOT (
      json_exists(r.payload, '$.resource') AND json_exists(r.payload, '$.resource_id')
      AND json_exists(r.payload, '$.metric') AND json_exists(r.payload, '$.value')
      AND json_exists(r.payload, '$.parent_id')) AS missing
  FROM records rec
  LEFT JOIN readings r USING (kafka_partition, kafka_offset)
)
SELECT kafka_partition, kafka_offset,
  CASE WHEN not_object THEN 'skipped' ELSE 'ok' END AS outcome_ignore_errors,
  CASE WHEN not_object OR bad_value THEN 'error' ELSE 'ok' END AS outcome_default,
  CASE WHEN not_object OR bad_value OR missing THEN 'error' ELSE 'ok' END AS outcome_fail_on_missing
FROM judged"""

METRIC_INGEST_DEDUP_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, msg_key, payload FROM metric_messages"""

# Windows the event-time stream has closed: those ending at or before (latest kafka_ts - 1 hour).
METRIC_WINDOW_FOLD_STREAM_SQL = METRIC_WINDOW_FOLD_SQL.replace(
    "FROM ranked GROUP BY resource_id, metric, window_start",
    "FROM ranked GROUP BY resource_id, metric, window_start\n"
    "HAVING window_start + INTERVAL 5 MINUTE <= (SELECT max(kafka_ts) FROM metric_messages) - INTERVAL 1 HOUR")
