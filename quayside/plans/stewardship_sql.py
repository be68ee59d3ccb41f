"""DuckDB SQL reference queries for the jobs in ``stewardship``."""

from quayside.plans.common_sql import (
    FILES,
    LISTING,
    cast_if_fits,
    narrowest_type,
    build_query,
)
from quayside.plans.feed_schemas import EPISODES

FEED_VERSIONS = build_query(
    LISTING,
    """SELECT object_id, feed, version, file_no, count(*) OVER (PARTITION BY feed, version) AS n_version_files,
              version = arg_max(version, file_no) OVER (PARTITION BY feed) AS is_current
       FROM feed_files""",
)

FEED_CELLS = f"""{LISTING}, {FILES},
feed_columns AS (
    SELECT feed, file_no, file_columns.* REPLACE (lower(column_name) AS column_name)
    FROM feed_files JOIN file_columns USING (object_id)),
feed_cells AS (SELECT * FROM feed_columns LEFT JOIN cells USING (object_id, column_no))"""

FEED_SCHEMA_MERGE = build_query(
    FEED_CELLS,
    """feed_sizes AS (SELECT feed, count(*) AS n_sound FROM feed_files JOIN sound USING (object_id) GROUP BY feed)""",
    f"""SELECT feed, column_name, {narrowest_type()} AS column_type, count(DISTINCT object_id) AS n_files,
               n_files < n_sound AS is_optional,
               coalesce(list_sort(list(DISTINCT feed_cells.column_type) FILTER (WHERE n_values > 0)), []) AS file_types
        FROM feed_cells JOIN feed_sizes USING (feed) GROUP BY feed, column_name, n_sound""",
)

SCHEMA_DRIFT = build_query(
    FEED_CELLS,
    """pairs AS (
        SELECT feed, object_id, lag(object_id) OVER (PARTITION BY feed ORDER BY file_no) AS previous_id
        FROM feed_files JOIN sound USING (object_id) QUALIFY previous_id IS NOT NULL)""",
    """earlier AS (
        SELECT pairs.*, column_name, column_no AS old_no, column_type AS old_type, n_values AS n_old
        FROM pairs JOIN feed_columns ON previous_id = feed_columns.object_id)""",
    """later AS (
        SELECT pairs.*, column_name, column_no AS new_no, column_type AS new_type, n_values AS n_new
        FROM pairs JOIN feed_columns USING (object_id))""",
    """SELECT feed, object_id, previous_id, column_name,
              CASE WHEN old_no IS NULL THEN 'added' WHEN new_no IS NULL THEN 'dropped'
                   WHEN old_type <> new_type AND least(n_old, n_new) > 0 THEN 'retyped'
                   WHEN old_no <> new_no THEN 'moved' END AS change,
              old_no, old_type, new_no, new_type
       FROM earlier FULL JOIN later USING (feed, object_id, previous_id, column_name) WHERE change IS NOT NULL""",
)

VERSION_ROW_DIFF = build_query(
    LISTING,
    FILES,
    """versions AS (
        SELECT feed, version, lag(version) OVER (PARTITION BY feed ORDER BY min(file_no)) AS previous_version
        FROM feed_files GROUP BY feed, version QUALIFY previous_version IS NOT NULL)""",
    """counts AS (
        SELECT feed, version, line, count(*) AS n
        FROM lines JOIN feed_files USING (object_id) WHERE data_no > 0 GROUP BY ALL)""",
    """earlier AS (
        SELECT versions.feed, versions.version, line, n AS n_before
        FROM versions JOIN counts ON versions.feed = counts.feed AND previous_version = counts.version)""",
    """compared AS (
        SELECT feed, version, coalesce(n, 0) AS n, coalesce(n_before, 0) AS n_before
        FROM counts FULL JOIN earlier USING (feed, version, line)
        UNION ALL SELECT feed, version, 0, 0 FROM versions)""",
    """SELECT feed, version, previous_version, sum(n)::BIGINT AS n_rows, sum(least(n, n_before))::BIGINT AS n_kept,
              sum(greatest(n - n_before, 0))::BIGINT AS n_added, sum(greatest(n_before - n, 0))::BIGINT AS n_removed
       FROM versions JOIN compared USING (feed, version) GROUP BY ALL""",
)

_EPISODE_VALUES = ", ".join(
    f"max({cast_if_fits('value', sql_type)}) FILTER (WHERE column_name = '{name}') AS {name}"
    for name, sql_type in EPISODES.items()
)
_EPISODE_TYPE_MISMATCHES = " OR ".join(
    f"column_name = '{name}' AND v_{sql_type} IS NULL"
    for name, sql_type in EPISODES.items()
)
_EPISODES = f"""
episodes AS (
    SELECT object_id, record_no, {_EPISODE_VALUES}, count(value) FILTER (WHERE {_EPISODE_TYPE_MISMATCHES}) AS n_misfits
    FROM feed_cells WHERE feed = 'wards.episodes' AND record_no IS NOT NULL GROUP BY object_id, record_no)"""

FEED_UNION_BY_NAME = build_query(FEED_CELLS, _EPISODES, "SELECT * FROM episodes")

_VALIDATION = """
checks AS (
    SELECT f.object_id, rule_id, kind, sound.n_rows, count(column_no) > 0 AS has_column,
           CASE kind WHEN 'not_null' THEN count(record_no) - count(value)
                     WHEN 'unique' THEN count(value) - count(DISTINCT value)
                     WHEN 'between' THEN count(value) FILTER (
                         WHERE v_double IS NULL OR NOT isnan(low) AND v_double < low
                            OR NOT isnan(high) AND v_double > high)
                     WHEN 'one_of' THEN count(value) FILTER (WHERE NOT coalesce(list_contains(allowed, value), false))
           END AS n_failed
    FROM feed_files f JOIN sound USING (object_id) JOIN column_rules USING (feed)
    LEFT JOIN feed_cells c ON f.object_id = c.object_id AND column_name = field_name
    GROUP BY f.object_id, rule_id, kind, sound.n_rows),
validation AS (
    SELECT *, bool_and(status = 'passed') OVER (PARTITION BY object_id) AS file_passed
    FROM (SELECT object_id, rule_id, n_rows, IF(has_column, checks.n_failed, NULL) AS n_failed,
                 CASE WHEN checks.n_failed IS NULL THEN 'unknown_kind' WHEN NOT has_column THEN 'no_column'
                      WHEN checks.n_failed > 0 THEN 'failed' ELSE 'passed' END AS status
          FROM checks))"""

HOLDING_TABLE_VALIDATION = build_query(
    FEED_CELLS, _VALIDATION, "SELECT * FROM validation"
)

VALIDATED_FEED_MERGE = build_query(
    FEED_CELLS,
    _EPISODES,
    _VALIDATION,
    f"""SELECT {", ".join(EPISODES)}, object_id, count(*) OVER (PARTITION BY episode_id) AS n_versions
        FROM episodes JOIN feed_files USING (object_id)
        WHERE episode_id IS NOT NULL AND object_id NOT IN (SELECT object_id FROM validation WHERE NOT file_passed)
        QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY file_no DESC, record_no DESC) = 1""",
)

COLUMN_PROFILE = build_query(
    FEED_CELLS,
    """tops AS (
        SELECT feed, column_name, value AS top_value, count(*) AS top_count
        FROM feed_cells WHERE value IS NOT NULL GROUP BY feed, column_name, value
        QUALIFY row_number() OVER (PARTITION BY feed, column_name ORDER BY top_count DESC, value) = 1)""",
    """SELECT feed, column_name, count(record_no) AS n_rows, count(record_no) - count(value) AS n_nulls,
              count(DISTINCT value) AS n_distinct, max(length(value)) AS max_length, top_value, top_count,
              count(v_double) AS n_numeric, min(v_double) AS min_number, max(v_double) AS max_number
       FROM feed_cells LEFT JOIN tops USING (feed, column_name) GROUP BY feed, column_name, top_value, top_count""",
)

DELIVERY_SIZE_ANOMALIES = build_query(
    LISTING,
    """points AS (
        SELECT object_id, feed, size_bytes, ln(1 + size_bytes::DOUBLE) AS y, count(*) OVER whole AS n,
               epoch_us(last_modified) - min(epoch_us(last_modified)) OVER whole AS x
        FROM feed_files WHERE size_bytes >= 0 WINDOW whole AS (PARTITION BY feed)
        QUALIFY n >= 5 AND min(last_modified) OVER whole < max(last_modified) OVER whole)""",
    """fits AS (
        SELECT *, regr_intercept(y, x) OVER whole + regr_slope(y, x) OVER whole * x AS fitted
        FROM points WINDOW whole AS (PARTITION BY feed))""",
    """SELECT object_id, feed, size_bytes, exp(fitted) AS expected_bytes,
              CASE WHEN abs(y - fitted) <= greatest(2 * sqrt(sum((y - fitted) ^ 2) OVER whole / (n - 2)), 0.1)
                   THEN 'normal' WHEN y < fitted THEN 'small' ELSE 'large' END AS verdict
       FROM fits WINDOW whole AS (PARTITION BY feed)""",
)
