"""DuckDB SQL reference queries for the jobs in ``registry``."""

from quayside.plans.common_sql import LISTING, MESSAGES, parent, build_query

_NEW_ETAGS = """
new_etags AS (
    SELECT etag, count(*) AS n_messages, min(message_id) AS first_message_id,
           arg_min(full_file_path, message_id) AS first_path
    FROM uploads ANTI JOIN etag_register USING (etag) WHERE length(etag) <= 50 GROUP BY etag)"""

REGISTER_NEW_ETAGS = build_query(MESSAGES, _NEW_ETAGS, "SELECT * FROM new_etags")

EVENT_REGISTER = build_query(
    MESSAGES,
    _NEW_ETAGS,
    """SELECT etag, count(*) AS n_rows, false AS is_new FROM etag_register WHERE etag IS NOT NULL GROUP BY etag
       UNION ALL SELECT etag, 1, true FROM new_etags""",
)

OBJECTS_TO_REPLAY = build_query(
    MESSAGES,
    LISTING,
    _NEW_ETAGS,
    """SELECT object_id, 'ingest/' || object_key AS full_file_path, etag, size_bytes
       FROM landed_csv ANTI JOIN etag_register USING (etag) ANTI JOIN new_etags USING (etag)
       WHERE length(etag) <= 50""",
)

MISSED_OBJECT_SWEEP = build_query(
    MESSAGES,
    LISTING,
    """SELECT object_id, object_key, etag, last_modified,
              CASE WHEN etag IN (SELECT etag FROM uploads) THEN 'queued'
                   WHEN object_key IN (SELECT src_file_path FROM uploads WHERE bucket = 'ingest') THEN 'stale'
                   ELSE 'unannounced' END AS state
       FROM landed_csv ANTI JOIN etag_register USING (etag)""",
)

REGISTER_AUDIT = build_query(
    MESSAGES,
    LISTING,
    "etags AS (SELECT etag FROM etag_register UNION SELECT etag FROM uploads UNION SELECT etag FROM landed_csv)",
    """SELECT etag,
              (SELECT count(*) FROM etag_register r WHERE r.etag = etags.etag) AS n_register_rows,
              (SELECT count(*) FROM uploads u WHERE u.etag = etags.etag) AS n_uploads,
              (SELECT count(*) FROM landed_csv o WHERE o.etag = etags.etag) AS n_objects,
              regexp_full_match(etag, '[0-9a-f]{32}(-[0-9]+)?') AS is_canonical
       FROM etags WHERE etag IS NOT NULL""",
)

NOTIFICATION_OUTAGES = build_query(
    MESSAGES,
    LISTING,
    """timeline AS (
        SELECT *, row_number() OVER arrival AS place, lead(last_modified) OVER arrival AS next_at
        FROM landed WINDOW arrival AS (ORDER BY last_modified, object_id))""",
    """silent AS (
        SELECT *, place - row_number() OVER (ORDER BY place) AS run
        FROM timeline ANTI JOIN event_log USING (bucket_name, object_key, etag))""",
    """SELECT arg_min(object_id, place) AS first_object_id, min(last_modified) AS started_at,
              max(last_modified) AS ended_at, count(*) AS n_objects, sum(size_bytes)::BIGINT AS total_bytes,
              last(next_at ORDER BY place) AS resumed_at
       FROM silent GROUP BY run HAVING n_objects > 1""",
)

LISTING_EVENT_RECONCILIATION = build_query(
    MESSAGES,
    LISTING,
    """SELECT object_key,
              CASE WHEN message_id IS NULL THEN 'never_announced'
                   WHEN object_id IS NOT NULL AND NOT is_present THEN 'announced_removed'
                   WHEN object_id IS NOT NULL AND states.etag IS DISTINCT FROM landed.etag THEN 'etag_differs'
                   WHEN object_id IS NULL AND is_present THEN 'vanished' END AS finding,
              object_id, landed.etag AS listed_etag, message_id, states.etag AS event_etag
       FROM landed FULL JOIN (SELECT * FROM object_states WHERE bucket_name = 'ingest') states USING (object_key)
       WHERE finding IS NOT NULL""",
)

STAGING_LEFTOVER_CLEANUP = """
SELECT split_part(object_key, '/', 2) AS dataset, split_part(object_key, '/', 3) AS load_id,
       'par.' || dataset || '_' || load_id AS staging_table,
       count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes, max(last_modified) AS last_written,
       IF(last_written + INTERVAL 168 HOURS < (SELECT max(last_modified) FROM store_objects), 'delete', 'keep')
           AS action
FROM store_objects
WHERE bucket_name = 'loading' AND regexp_full_match(object_key, 'ingest/[^/]+/[^/]+/[^/]+')
GROUP BY dataset, load_id"""

DUPLICATE_UPLOADS = build_query(
    LISTING,
    """SELECT object_id, object_key, etag, first(object_id) OVER copies AS original_id,
              first(object_key) OVER copies AS original_key, count(*) OVER (PARTITION BY etag) AS n_copies
       FROM landed WHERE size_bytes > 0
       WINDOW copies AS (PARTITION BY etag ORDER BY last_modified, object_id)
       QUALIFY object_id <> original_id""",
)

IDENTICAL_CONTENT_GROUPS = build_query(
    """contents AS (
        SELECT object_id, etag, list(line ORDER BY record_no) AS lines
        FROM store_objects JOIN csv_records USING (object_id) GROUP BY object_id, etag)""",
    """SELECT unnest(list(object_id)) AS object_id, min(object_id) AS group_id, count(*) AS n_objects,
              len(lines) AS n_lines, count(DISTINCT etag) AS n_etags
       FROM contents GROUP BY lines HAVING n_objects > 1""",
)

RESENT_DELIVERY_GROUPS = build_query(
    LISTING,
    f"placed AS (SELECT *, {parent('object_key')} AS folder FROM landed_csv WHERE contains(object_key, '/'))",
    """links AS (
        SELECT DISTINCT a.folder AS here, b.folder AS there
        FROM placed a JOIN placed b USING (etag) WHERE a.size_bytes > 0 AND b.size_bytes > 0)""",
    """reach(folder, reached) AS (
        SELECT folder, folder FROM placed UNION SELECT folder, there FROM reach JOIN links ON reached = here)""",
    """SELECT reach.folder, min(reached) AS group_folder, count(DISTINCT reached) AS n_folders, count(*) AS n_objects
       FROM reach JOIN placed ON reached = placed.folder GROUP BY reach.folder""",
)
