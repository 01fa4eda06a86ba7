"""DuckDB reference SQL defining the expected results of the monitoring queries."""

from barloom.queries.common_sql import RUN_STATES_CTES

_SUCCEEDED = "status IN ('COMPLETED', 'COMPLETED_WITH_WARNINGS')"

RUN_CURRENT_STATE = f"""WITH {RUN_STATES_CTES}
SELECT * EXCLUDE (event_id, max_trade_date, context_json, written_at),
    (SELECT count(DISTINCT event_id) FROM run_events e WHERE e.run_id = states.run_id) AS write_count
FROM states"""

RUN_QUALITY_STATUS = f"""WITH {RUN_STATES_CTES},
latest AS (
    SELECT job_name, run_id AS latest_run_id, status AS latest_run_status, valid_rows, rejected_rows,
        CASE WHEN valid_rows + rejected_rows > 0 THEN rejected_rows / (valid_rows + rejected_rows) ELSE 0 END
            AS rejection_rate
    FROM states QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT *, CASE WHEN latest_run_status = 'FAILED' OR rejection_rate > 0.05 THEN 'CRITICAL'
    WHEN latest_run_status IN ('RUNNING', 'COMPLETED_WITH_WARNINGS') OR rejection_rate > 0.01 THEN 'WARNING'
    ELSE 'HEALTHY' END AS status
FROM latest"""

RUN_CONTEXT_TYPING = """
WITH documents AS (
    SELECT DISTINCT event_id, run_id, CASE WHEN json_valid(context_json) THEN context_json END AS doc FROM run_events
)
SELECT event_id, run_id, TRY_CAST(json_extract(doc, '$.inputs') AS VARCHAR[]) AS input_paths,
    TRY_CAST(json_extract(doc, '$.limits') AS MAP(VARCHAR, INT)) AS limit_values,
    json_transform(json_extract(doc, '$.scheduler'), '{"task": "VARCHAR", "attempt": "INT"}') AS scheduler,
    TRY_CAST(json_extract(doc, '$.is_backfill') AS BOOLEAN) AS is_backfill
FROM documents"""

JOB_WATERMARK_UPSERT = f"""WITH {RUN_STATES_CTES}
SELECT job_name, run_id AS last_run_id, max_trade_date AS high_water_mark, written_at AS updated_at,
    max(max_trade_date) OVER (PARTITION BY job_name) > max_trade_date AS moved_back
FROM states WHERE {_SUCCEEDED} AND max_trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY written_at DESC, event_id DESC) = 1"""

METRIC_EVENT_APPEND = """
WITH events AS (SELECT DISTINCT * FROM metric_events),
entries AS (SELECT metric_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM events),
merged AS (
    SELECT metric_id, tag.tag_key AS k, tag.tag_value AS v FROM entries WHERE tag.tag_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY metric_id, tag.tag_key ORDER BY place DESC) = 1
)
SELECT metric_id, ts, make_timestamp(epoch_us(ts))::DATE AS event_date, metric_name, metric_type, metric_value,
    max(v) FILTER (k = 'job') AS job_name, max(v) FILTER (k = 'table') AS table_name,
    max(v) FILTER (k = 'layer') AS layer,
    map_from_entries(coalesce(list({'key': k, 'value': v}) FILTER (k NOT IN ('job', 'table', 'layer')), [])) AS tags
FROM events LEFT JOIN merged USING (metric_id) GROUP BY metric_id, ts, metric_name, metric_type, metric_value"""

REFRESH_LATEST_OUTCOME = """
SELECT * FROM refresh_results
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY finished_at DESC, run_id DESC) = 1"""

REFRESH_HISTORY = "SELECT * FROM refresh_results ORDER BY finished_at, run_id"

REFRESH_RELIABILITY = f"""
SELECT feed, count(*) AS total_refreshes, count(*) FILTER (status = 'COMPLETED') AS completed_count,
    count(*) FILTER (status = 'COMPLETED_WITH_WARNINGS') AS completed_with_warnings_count,
    count(*) FILTER (status = 'FAILED') AS failed_count, avg(({_SUCCEEDED})::INT) AS success_rate,
    max(finished_at) FILTER ({_SUCCEEDED}) AS latest_successful_finished_at
FROM refresh_results GROUP BY feed"""

REFRESH_HEALTH = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY finished_at DESC, run_id DESC) AS n FROM refresh_results
), feeds AS (
    SELECT feed, arg_min(run_id, n) AS latest_run_id, arg_min(status, n) AS latest_refresh_status,
        max(finished_at) AS latest_finished_at,
        coalesce(min(n) FILTER (status <> 'FAILED') - 1, count(*)) AS consecutive_failure_count
    FROM numbered GROUP BY feed
)
SELECT *, CASE WHEN consecutive_failure_count >= 2 THEN 'CRITICAL'
    WHEN latest_refresh_status IN ('FAILED', 'COMPLETED_WITH_WARNINGS') THEN 'WARNING' ELSE 'HEALTHY' END AS status
FROM feeds"""
