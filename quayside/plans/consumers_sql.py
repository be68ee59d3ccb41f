"""DuckDB reference queries for the expected results of the jobs in ``consumers``."""

from quayside.plans.common_sql import MESSAGES, build_query

STREAM_FAN_OUT = """
SELECT unnest(['load', 'register', 'reload']) AS consumer, message_id, count(*) AS n_deliveries,
       length(body) AS body_length
FROM notifications GROUP BY message_id, body"""

STREAM_HANDLER_RETRY = build_query(
    MESSAGES,
    """SELECT "user" AS principal, count(*) AS n_uploads, count(DISTINCT full_file_path) AS n_files,
              min(received_at) AS first_received, max(received_at) AS last_received
       FROM uploads GROUP BY principal""",
)

STREAM_OBJECT_STATE = build_query(MESSAGES, "SELECT * FROM object_states")

STREAM_UPLOAD_VOLUME = build_query(
    MESSAGES,
    """timed AS (
        SELECT dataset, size_bytes, coalesce(event_time, received_at) AS happened_at,
               epoch_us(received_at) - epoch_us(happened_at) AS delay
        FROM routes JOIN event_log USING (message_id) WHERE record_no = 1)""",
    """SELECT dataset, date_trunc('hour', happened_at) AS hour_start, count(*) AS n_uploads,
              coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
              count(*) FILTER (WHERE delay > 120000000) AS n_late, max(delay) AS max_delay_us
       FROM timed GROUP BY ALL""",
)

STREAM_DELIVERY_SESSIONS = build_query(
    MESSAGES,
    """marked AS (
        SELECT *, received_at > lag(received_at) OVER (PARTITION BY head_path ORDER BY received_at)
                                + INTERVAL 120 SECONDS AS starts
        FROM uploads)""",
    """SELECT head_path, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS n_uploads,
              count(DISTINCT full_file_path) AS n_files, max(message_id) AS last_message_id
       FROM (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY head_path ORDER BY received_at) AS delivery_no
             FROM marked)
       GROUP BY head_path, delivery_no""",
)
