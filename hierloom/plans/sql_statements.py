"""The same results stated as plain SQL for DuckDB, over views named after the input tables.

These statements are an independent second statement of what the jobs compute: the
tests run both and compare. They follow the pipeline's default parameters (as-of
time, window, retrieve window). DuckDB's CSV reader is not used, since its parsing
rules are its own; lines are split and typed by hand exactly as the validate stage
does.
"""

# Parsing, rules and window of the validate stage, as common table expressions over {source}.
_VALIDATE_TEMPLATE = r"""
parsed AS (
  SELECT source_file, line_no, loaded_at, line, string_split(line, ',') AS f FROM {source}
),
fields AS (
  SELECT source_file, line_no, loaded_at, line, len(f) AS n_fields,
         nullif(trim(f[1], ' ' || chr(9)), '') AS k,
         nullif(trim(f[2], ' ' || chr(9)), '') AS v,
         nullif(trim(f[3], ' ' || chr(9)), '') AS t,
         coalesce(trim(line, ' ' || chr(9)) = '', true) AS blank
  FROM parsed
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(k, '[+-]?[0-9]+') THEN TRY_CAST(k AS BIGINT) END AS node_key,
    CASE WHEN regexp_full_match(v, 'NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(v AS FLOAT) END AS notional,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
         THEN TRY_CAST(replace(replace(t, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS event_time
  FROM fields
),
classified AS (
  SELECT *,
    CASE
      WHEN blank THEN 'blank'
      WHEN n_fields <> 3 OR (k IS NOT NULL AND node_key IS NULL) OR (v IS NOT NULL AND notional IS NULL)
           OR (t IS NOT NULL AND event_time IS NULL) THEN 'malformed'
      WHEN node_key IS NULL OR event_time IS NULL THEN 'null_required'
      WHEN event_time > TIMESTAMP '2024-04-01 00:00:00' THEN 'future'
      ELSE 'passed'
    END AS outcome,
    date_trunc('hour', event_time) AS partition_time
  FROM typed
),
passing AS (
  SELECT * FROM classified
  WHERE outcome = 'passed'
    AND partition_time BETWEEN TIMESTAMP '2023-10-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
),
validated AS (SELECT node_key, notional, event_time, partition_time FROM passing)
"""


def _validate_ctes(source: str = "fact_lines") -> str:
    return _VALIDATE_TEMPLATE.replace("{source}", source)


_VALIDATE_CTES = _validate_ctes()

# Breadth-first levels of the forest: distinct (key, depth) pairs, then every reached row.
_LEVELS_CTES = r"""
key_depths(node_id, depth) AS (
  SELECT DISTINCT node_id, 0 FROM location_nodes WHERE node_id IS NOT NULL AND parent_id IS NULL
  UNION
  SELECT DISTINCT n.node_id, d.depth + 1
  FROM location_nodes n JOIN key_depths d ON n.parent_id = d.node_id
  WHERE n.node_id IS NOT NULL AND d.depth < 1000
),
levels AS (
  SELECT node_id, parent_id, location, 0 AS depth FROM location_nodes
  WHERE node_id IS NOT NULL AND parent_id IS NULL
  UNION ALL
  SELECT n.node_id, n.parent_id, n.location, d.depth + 1 AS depth
  FROM location_nodes n JOIN key_depths d ON n.parent_id = d.node_id
  WHERE n.node_id IS NOT NULL
),
staged AS (
  SELECT v.node_key, v.notional, v.event_time, v.partition_time, l.location, l.depth
  FROM validated v JOIN levels l ON v.node_key = l.node_id
)
"""

VALIDATED_FACTS = f"WITH {_VALIDATE_CTES} SELECT * FROM validated"

PARSED_FACT_LINES = f"""WITH {_VALIDATE_CTES}
SELECT source_file, line_no, node_key, notional, event_time FROM classified
WHERE outcome NOT IN ('blank', 'malformed')"""

REJECTED_LINES = f"""WITH {_VALIDATE_CTES}
SELECT source_file, line_no, line, outcome AS reason FROM classified
WHERE outcome IN ('malformed', 'null_required', 'future')"""

OUTCOME_COUNTS_BY_FILE = f"""WITH {_VALIDATE_CTES}
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'blank') AS blank,
       count(*) FILTER (WHERE outcome = 'passed') AS passed,
       count(*) FILTER (WHERE outcome = 'malformed') AS malformed,
       count(*) FILTER (WHERE outcome = 'null_required') AS null_required,
       count(*) FILTER (WHERE outcome = 'future') AS future
FROM classified GROUP BY source_file"""

OUTCOME_COUNTS_BY_LOAD_DAY = f"""WITH {_VALIDATE_CTES}
SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'blank') AS blank,
       count(*) FILTER (WHERE outcome = 'passed') AS passed,
       count(*) FILTER (WHERE outcome = 'malformed') AS malformed,
       count(*) FILTER (WHERE outcome = 'null_required') AS null_required,
       count(*) FILTER (WHERE outcome = 'future') AS future
FROM classified GROUP BY 1"""

TREE_SNAPSHOT = "SELECT node_id, parent_id, location FROM location_nodes WHERE node_id IS NOT NULL"

TREE_ROOTS = "SELECT node_id, location FROM location_nodes WHERE node_id IS NOT NULL AND parent_id IS NULL"

ROOT_CHILDREN = """SELECT node_id, parent_id, location FROM location_nodes
WHERE node_id IS NOT NULL AND parent_id IN
  (SELECT node_id FROM location_nodes WHERE node_id IS NOT NULL AND parent_id IS NULL)"""

TREE_LEVELS = f"WITH RECURSIVE {_VALIDATE_CTES}, {_LEVELS_CTES} SELECT * FROM levels"

DEPTH_TWO_JOIN = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_LEVELS_CTES}
SELECT v.node_key, v.notional, v.event_time, v.partition_time, l.location
FROM validated v JOIN levels l ON v.node_key = l.node_id WHERE l.depth = 2"""

STAGED_FACTS = f"WITH RECURSIVE {_VALIDATE_CTES}, {_LEVELS_CTES} SELECT * FROM staged"

RETRIEVED_WINDOW = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_LEVELS_CTES}
SELECT node_key, notional, event_time, location, partition_time FROM staged
WHERE partition_time BETWEEN TIMESTAMP '2024-01-07 00:00:00' AND TIMESTAMP '2024-01-08 00:00:00'"""

TOP_NODES_BY_NOTIONAL = f"""WITH {_VALIDATE_CTES},
per_key AS (
  SELECT node_key, coalesce(sum(CASE WHEN NOT isnan(notional) THEN notional::DOUBLE END), 0) AS notional_sum,
         count(*) AS facts
  FROM validated GROUP BY node_key
)
SELECT CAST(row_number() OVER (ORDER BY notional_sum DESC, node_key ASC) AS INTEGER) AS rank,
       node_key, notional_sum, facts
FROM per_key ORDER BY notional_sum DESC, node_key ASC LIMIT 20"""

NOTIONAL_QUALITY_BY_HOUR = f"""WITH {_VALIDATE_CTES}
SELECT partition_time, count(*) AS facts,
       count(*) FILTER (WHERE notional IS NULL) AS null_notional,
       count(*) FILTER (WHERE isnan(notional)) AS nan_notional,
       count(*) FILTER (WHERE notional = 0) AS zero_notional,
       count(*) FILTER (WHERE notional < 0) AS negative
FROM validated GROUP BY partition_time"""

HOUR_PARTITION_MANIFEST = f"""WITH {_VALIDATE_CTES}
SELECT partition_time, count(*) AS rows, count(DISTINCT node_key) AS node_keys,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM validated GROUP BY partition_time"""

DUPLICATE_LANDING_ROWS = """SELECT source_file, line_no, count(*) AS copies FROM fact_lines
GROUP BY source_file, line_no HAVING count(*) > 1"""

FACT_COPIES = f"""WITH {_VALIDATE_CTES}
SELECT node_key, notional, event_time, min(partition_time) AS partition_time, count(*) AS copies
FROM validated GROUP BY node_key, notional, event_time"""

LATENESS_BY_EVENT_DAY = f"""WITH {_VALIDATE_CTES},
lags AS (SELECT CAST(event_time AS DATE) AS event_date,
                epoch_us(loaded_at) - epoch_us(event_time) AS lag FROM passing)
SELECT event_date, count(*) AS facts,
       count(*) FILTER (WHERE lag >= 0 AND lag < 3600000000) AS on_time,
       count(*) FILTER (WHERE lag >= 3600000000 AND lag < 172800000000) AS late_hours,
       count(*) FILTER (WHERE lag >= 172800000000) AS late_days,
       count(*) FILTER (WHERE lag < 0) AS early
FROM lags GROUP BY event_date"""

RESTATE_BY_LOAD_HOUR = f"""WITH {_VALIDATE_CTES}
SELECT to_timestamp(floor(epoch(loaded_at) / 3600) * 3600)::TIMESTAMPTZ AS load_hour, count(*) AS facts,
       count(DISTINCT partition_time) AS touched_hours,
       min(partition_time) AS oldest_hour, max(partition_time) AS newest_hour
FROM passing GROUP BY 1"""

OUT_OF_WINDOW_FACTS = f"""WITH {_VALIDATE_CTES}
SELECT source_file, line_no, node_key, notional, event_time FROM classified
WHERE outcome = 'passed'
  AND NOT (partition_time BETWEEN TIMESTAMP '2023-10-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00')"""

FILE_INVENTORY = f"""WITH {_VALIDATE_CTES},
files AS (SELECT source_file, min(loaded_at) AS loaded_at, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines
          FROM fact_lines GROUP BY source_file),
spans AS (SELECT source_file, min(partition_time) AS first_event_hour, max(partition_time) AS last_event_hour
          FROM passing GROUP BY source_file)
SELECT f.*, s.first_event_hour, s.last_event_hour FROM files f LEFT JOIN spans s USING (source_file)"""

RUNNING_NOTIONAL_BY_NODE = f"""WITH {_VALIDATE_CTES},
hourly AS (
  SELECT node_key, partition_time, count(*) AS facts,
         coalesce(sum(CASE WHEN NOT isnan(notional) THEN notional::DOUBLE END), 0) AS notional_sum
  FROM validated GROUP BY node_key, partition_time
)
SELECT *, sum(notional_sum) OVER (PARTITION BY node_key ORDER BY partition_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_notional
FROM hourly"""

MISSING_HOURS = f"""WITH {_VALIDATE_CTES},
calendar AS (SELECT range AS hour FROM range(TIMESTAMP '2023-10-01 00:00:00', TIMESTAMP '2024-04-01 00:00:00', INTERVAL 1 HOUR))
SELECT hour FROM calendar WHERE hour NOT IN (SELECT partition_time FROM validated)"""

UNMATCHED_FACTS = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_LEVELS_CTES}
SELECT v.*, CASE WHEN v.node_key IN (SELECT node_id FROM location_nodes WHERE node_id IS NOT NULL)
                 THEN 'unreachable' ELSE 'unknown_key' END AS reason
FROM validated v WHERE v.node_key NOT IN (SELECT node_id FROM levels)"""

FACT_FANOUT = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_LEVELS_CTES},
occ AS (SELECT node_id AS node_key, count(*) AS occurrences FROM levels GROUP BY 1 HAVING count(*) >= 2),
per_key AS (SELECT node_key, count(*) AS facts FROM validated GROUP BY 1)
SELECT o.node_key, CAST(o.occurrences AS INTEGER) AS occurrences, p.facts, p.facts * (o.occurrences - 1) AS extra_rows
FROM occ o JOIN per_key p USING (node_key)"""

NOTIONAL_BY_HOUR_AND_LABEL = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_LEVELS_CTES}
SELECT partition_time, location, count(*) AS facts,
       coalesce(sum(CASE WHEN NOT isnan(notional) THEN notional::DOUBLE END), 0) AS notional_sum
FROM staged GROUP BY partition_time, location"""

STAGED_ROWS_BY_DEPTH = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_LEVELS_CTES}
SELECT partition_time, depth, count(*) AS rows, count(DISTINCT node_key) AS node_keys
FROM staged GROUP BY partition_time, depth"""

MIXED_DEPTH_HOURS = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_LEVELS_CTES},
per_hour AS (SELECT partition_time, count(DISTINCT depth) AS depths, count(*) AS rows, max(depth) AS deepest
             FROM staged GROUP BY partition_time)
SELECT h.partition_time, CAST(h.depths AS INTEGER) AS depths, h.rows, h.deepest,
       (SELECT count(*) FROM staged s WHERE s.partition_time = h.partition_time AND s.depth < h.deepest) AS at_risk
FROM per_hour h WHERE h.depths > 1"""

DEPTH_PROFILE = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_LEVELS_CTES}
SELECT depth, count(*) AS nodes, count(DISTINCT node_id) AS distinct_keys,
       count(*) FILTER (WHERE node_id NOT IN (SELECT parent_id FROM location_nodes WHERE parent_id IS NOT NULL)) AS leaves
FROM levels GROUP BY depth"""

TREE_PROBLEMS = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_LEVELS_CTES},
keyed AS (SELECT * FROM location_nodes WHERE node_id IS NOT NULL)
SELECT node_id, 'duplicate_key' AS problem FROM keyed GROUP BY node_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT node_id, 'missing_parent' FROM keyed
WHERE parent_id IS NOT NULL AND (parent_id = 0 OR parent_id NOT IN (SELECT node_id FROM keyed))
UNION ALL
SELECT DISTINCT node_id, 'unreachable' FROM keyed WHERE node_id NOT IN (SELECT node_id FROM levels)"""

REQUEST_WINDOWS = r"""
WITH per_id AS (
  SELECT request_id, any_value(from_date) AS from_date, any_value(to_date) AS to_date, count(*) > 1 AS duplicated
  FROM retrieval_requests GROUP BY request_id
),
dates AS (
  SELECT request_id, duplicated,
    CASE WHEN regexp_full_match(trim(from_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(from_date) AS DATE) END AS d_from,
    CASE WHEN regexp_full_match(trim(to_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(to_date) AS DATE) END AS d_to
  FROM per_id
)
SELECT request_id,
  CASE WHEN d_from IS NULL OR d_to IS NULL THEN 'bad_date' WHEN d_from > d_to THEN 'reversed' ELSE 'ok' END AS status,
  CASE WHEN d_from IS NOT NULL AND d_to IS NOT NULL THEN CAST(d_from AS TIMESTAMP) END AS window_start,
  CASE WHEN d_from IS NOT NULL AND d_to IS NOT NULL THEN CAST(d_to AS TIMESTAMP) END AS window_end,
  CAST(CASE WHEN d_from IS NOT NULL AND d_to IS NOT NULL AND d_from <= d_to THEN (d_to - d_from) * 24 + 1 ELSE 0 END AS INTEGER) AS hours,
  duplicated
FROM dates"""


# The requests as CTE ``windows`` (one row per request id with status and bounds).
_REQUEST_CTES = """
per_id AS (
  SELECT request_id, any_value(from_date) AS from_date, any_value(to_date) AS to_date, count(*) > 1 AS duplicated
  FROM retrieval_requests GROUP BY request_id
),
dates AS (
  SELECT request_id, duplicated,
    CASE WHEN regexp_full_match(trim(from_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(from_date) AS DATE) END AS d_from,
    CASE WHEN regexp_full_match(trim(to_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(to_date) AS DATE) END AS d_to
  FROM per_id
),
windows AS (
  SELECT request_id, CAST(d_from AS TIMESTAMP) AS window_start, CAST(d_to AS TIMESTAMP) AS window_end
  FROM dates WHERE d_from IS NOT NULL AND d_to IS NOT NULL AND d_from <= d_to
)
"""

REQUEST_EXPORT_ROWS = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_LEVELS_CTES}, {_REQUEST_CTES}
SELECT w.request_id, s.node_key, s.notional, s.event_time, s.location, s.partition_time
FROM staged s JOIN windows w ON s.partition_time BETWEEN w.window_start AND w.window_end"""

REQUEST_EXPORT_COUNTS = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_LEVELS_CTES}, {_REQUEST_CTES},
rows AS (
  SELECT w.request_id, s.* FROM staged s JOIN windows w ON s.partition_time BETWEEN w.window_start AND w.window_end
)
SELECT w.request_id, count(r.request_id) AS rows, count(DISTINCT r.partition_time) AS hours,
       count(DISTINCT r.node_key) AS node_keys,
       coalesce(sum(CASE WHEN NOT isnan(r.notional) THEN r.notional::DOUBLE END), 0) AS notional_sum
FROM windows w LEFT JOIN rows r USING (request_id) GROUP BY w.request_id"""

_LANDED_BY_T1_RUN = "(SELECT * FROM fact_lines WHERE loaded_at <= TIMESTAMPTZ '2024-01-08 10:00:00+00')"

PREVIOUS_DAY_STAGED = f"""WITH RECURSIVE {_validate_ctes(_LANDED_BY_T1_RUN)}, {_LEVELS_CTES}
SELECT * FROM staged
WHERE partition_time >= TIMESTAMP '2024-01-07 00:00:00' AND partition_time < TIMESTAMP '2024-01-08 00:00:00'"""

_LANDED_BEFORE_SECOND_END = "(SELECT * FROM fact_lines WHERE loaded_at < TIMESTAMPTZ '2024-01-11 00:00:00+00')"
_FIRST_LOAD = "(SELECT * FROM fact_lines WHERE loaded_at < TIMESTAMPTZ '2024-01-10 00:00:00+00')"
_SECOND_LOAD = ("(SELECT * FROM fact_lines WHERE loaded_at >= TIMESTAMPTZ '2024-01-10 00:00:00+00' "
                "AND loaded_at < TIMESTAMPTZ '2024-01-11 00:00:00+00')")

LATE_RESTATED_HOURS = f"""WITH RECURSIVE {_validate_ctes(_LANDED_BEFORE_SECOND_END)}, {_LEVELS_CTES}
SELECT * FROM staged WHERE partition_time IN (
  SELECT partition_time FROM passing
  WHERE loaded_at >= TIMESTAMPTZ '2024-01-10 00:00:00+00' AND loaded_at < TIMESTAMPTZ '2024-01-11 00:00:00+00')"""

TWO_LOADS_REPLACED_BY_HOUR = f"""
WITH first_load AS (WITH {_validate_ctes(_FIRST_LOAD)} SELECT * FROM validated),
     second_load AS (WITH {_validate_ctes(_SECOND_LOAD)} SELECT * FROM validated)
SELECT * FROM first_load WHERE partition_time NOT IN (SELECT partition_time FROM second_load)
UNION ALL SELECT * FROM second_load"""

# Root-to-node chains of rows; identical rows give separate chains.
_CHAIN_CTES = """
chains(node_id, depth, root_id, path_ids, path) AS (
  SELECT node_id, 0, node_id, [node_id], coalesce(location, '') FROM location_nodes
  WHERE node_id IS NOT NULL AND parent_id IS NULL
  UNION ALL
  SELECT n.node_id, c.depth + 1, c.root_id, list_append(c.path_ids, n.node_id), c.path || '/' || coalesce(n.location, '')
  FROM location_nodes n JOIN chains c ON n.parent_id = c.node_id
  WHERE n.node_id IS NOT NULL AND c.depth < 1000
),
key_roots AS (SELECT DISTINCT node_id, root_id FROM chains),
pairs AS (
  SELECT DISTINCT c.path_ids[i] AS node_id, c.node_id AS desc_id, c.depth + 1 - i AS distance
  FROM chains c, range(1, c.depth + 2) AS t(i)
)
"""

ANCESTOR_PATHS = f"WITH RECURSIVE {_CHAIN_CTES} SELECT node_id, CAST(depth AS INTEGER) AS depth, root_id, path_ids, path FROM chains"

SUBTREE_SIZES = f"""WITH RECURSIVE {_CHAIN_CTES}
SELECT node_id, count(DISTINCT desc_id) FILTER (WHERE distance > 0) AS descendants,
       CAST(max(distance) AS INTEGER) AS height
FROM pairs GROUP BY node_id"""

SUBTREE_NOTIONAL = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_CHAIN_CTES},
per_key AS (SELECT node_key, count(*) AS facts,
                   sum(CASE WHEN NOT isnan(notional) THEN notional::DOUBLE END) AS notional_sum
            FROM validated GROUP BY node_key),
links AS (SELECT DISTINCT node_id, desc_id FROM pairs)
SELECT l.node_id, coalesce(sum(p.facts), 0) AS facts, coalesce(sum(p.notional_sum), 0) AS notional_sum
FROM links l LEFT JOIN per_key p ON p.node_key = l.desc_id GROUP BY l.node_id"""

DAILY_NOTIONAL_BY_ROOT = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_CHAIN_CTES}
SELECT CAST(v.partition_time AS DATE) AS event_date, k.root_id, count(*) AS facts,
       coalesce(sum(CASE WHEN NOT isnan(v.notional) THEN v.notional::DOUBLE END), 0) AS notional_sum
FROM validated v JOIN key_roots k ON v.node_key = k.node_id GROUP BY 1, 2"""

ROOT_HOUR_OVER_HOUR = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_CHAIN_CTES},
hourly AS (
  SELECT k.root_id, v.partition_time,
         coalesce(sum(CASE WHEN NOT isnan(v.notional) THEN v.notional::DOUBLE END), 0) AS notional_sum
  FROM validated v JOIN key_roots k ON v.node_key = k.node_id GROUP BY 1, 2
)
SELECT h.root_id, h.partition_time, h.notional_sum, coalesce(p.notional_sum, 0) AS previous_sum,
       h.notional_sum - coalesce(p.notional_sum, 0) AS change
FROM hourly h LEFT JOIN hourly p ON p.root_id = h.root_id AND p.partition_time = h.partition_time - INTERVAL 1 HOUR"""

FACTS_WITH_ANCESTRY = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_CHAIN_CTES}
SELECT v.node_key, v.notional, v.event_time, v.partition_time, CAST(c.depth AS INTEGER) AS depth, c.root_id, c.path
FROM validated v JOIN chains c ON v.node_key = c.node_id
WHERE v.partition_time BETWEEN TIMESTAMP '2024-01-07 00:00:00' AND TIMESTAMP '2024-01-08 00:00:00'"""

SHORTEST_CYCLES = """WITH RECURSIVE
edges AS (SELECT DISTINCT node_id, parent_id FROM location_nodes WHERE node_id IS NOT NULL AND parent_id IS NOT NULL),
walk(start_id, cur, steps) AS (
  SELECT node_id, parent_id, 1 FROM edges
  UNION
  SELECT w.start_id, e.parent_id, w.steps + 1 FROM walk w JOIN edges e ON e.node_id = w.cur
  WHERE w.cur <> w.start_id AND w.steps < (SELECT count(*) FROM edges)
)
SELECT start_id AS node_id, CAST(min(steps) AS INTEGER) AS cycle_length FROM walk WHERE cur = start_id GROUP BY start_id"""

NOTIONAL_OUTLIERS = f"""WITH {_VALIDATE_CTES},
usable AS (SELECT node_key, event_time, notional, notional::DOUBLE AS x FROM validated
           WHERE notional IS NOT NULL AND NOT isnan(notional)),
med AS (SELECT node_key, median(x) AS median FROM usable GROUP BY node_key HAVING count(*) >= 20),
mad AS (SELECT u.node_key, any_value(m.median) AS median, median(abs(u.x - m.median)) AS mad
        FROM usable u JOIN med m USING (node_key) GROUP BY u.node_key)
SELECT u.node_key, u.event_time, u.notional, m.median, m.mad
FROM usable u JOIN mad m USING (node_key) WHERE m.mad > 0 AND abs(u.x - m.median) > 10 * m.mad"""

HEAVY_HITTERS = f"""WITH {_VALIDATE_CTES}
SELECT node_key, count(*) AS est_count FROM validated GROUP BY node_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM validated)"""

LATE_LINE_ALERTS = f"""WITH {_VALIDATE_CTES}
SELECT source_file, line_no, node_key, event_time, loaded_at,
       (epoch_us(loaded_at) - epoch_us(event_time)) / 3600000000.0 AS lag_hours
FROM passing WHERE epoch_us(loaded_at) - epoch_us(event_time) > 48 * 3600000000"""

HOURLY_TOTALS = f"""WITH {_VALIDATE_CTES}
SELECT partition_time, count(*) AS facts,
       coalesce(sum(CASE WHEN NOT isnan(notional) THEN notional::DOUBLE END), 0) AS notional_sum
FROM validated GROUP BY partition_time"""

OUTCOMES_BY_LOAD_HOUR = f"""WITH {_VALIDATE_CTES}
SELECT to_timestamp(floor(epoch(loaded_at) / 3600) * 3600)::TIMESTAMPTZ AS load_hour, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'blank') AS blank,
       count(*) FILTER (WHERE outcome = 'passed') AS passed,
       count(*) FILTER (WHERE outcome = 'malformed') AS malformed,
       count(*) FILTER (WHERE outcome = 'null_required') AS null_required,
       count(*) FILTER (WHERE outcome = 'future') AS future
FROM classified GROUP BY 1"""

DISTINCT_LANDED_LINES = """SELECT source_file, line_no, any_value(loaded_at) AS loaded_at, any_value(line) AS line
FROM fact_lines GROUP BY source_file, line_no"""

FILE_ARRIVALS_BY_LOAD_HOUR = """SELECT to_timestamp(floor(epoch(loaded_at) / 3600) * 3600)::TIMESTAMPTZ AS load_hour,
       count(DISTINCT source_file) AS files,
       count(DISTINCT source_file) FILTER (WHERE source_file LIKE '%\\_resend.csv' ESCAPE '\\') AS resent_files,
       count(*) AS lines
FROM fact_lines GROUP BY 1"""

REBUILDS_BY_HOUR = f"""WITH {_VALIDATE_CTES}
SELECT partition_time, count(DISTINCT floor(epoch(loaded_at) / 3600)) AS loads,
       min(loaded_at) AS first_load, max(loaded_at) AS last_load,
       count(DISTINCT floor(epoch(loaded_at) / 3600)) - 1 AS rebuilds
FROM passing GROUP BY partition_time"""

# Landed lines that count once: no file that was sent again, one copy of each line.
_SINGLE_LINES = """(SELECT DISTINCT source_file, line_no, loaded_at, line FROM fact_lines WHERE source_file NOT IN
  (SELECT regexp_replace(source_file, '_resend\\.csv$', '.csv') FROM fact_lines WHERE ends_with(source_file, '_resend.csv')))"""

REPAIRED_HOURS = f"""WITH RECURSIVE
kept AS (WITH {_validate_ctes(_SINGLE_LINES)} SELECT * FROM passing),
doubled AS (
  WITH {_VALIDATE_CTES},
  copies AS (SELECT source_file, line_no, partition_time, count(*) AS n FROM passing GROUP BY ALL)
  SELECT DISTINCT partition_time FROM copies c
  WHERE n > 1 OR NOT EXISTS (SELECT 1 FROM kept k WHERE k.source_file = c.source_file AND k.line_no = c.line_no)
),
validated AS (SELECT node_key, notional, event_time, partition_time FROM kept), {_LEVELS_CTES}
SELECT * FROM staged WHERE partition_time IN (SELECT partition_time FROM doubled)"""

STALE_EXPORT_ROWS = f"""WITH RECURSIVE {_VALIDATE_CTES}, {_LEVELS_CTES}, {_REQUEST_CTES},
selected AS (
  SELECT w.request_id, p.node_key, p.notional, p.event_time, l.location, p.partition_time,
         p.loaded_at > (SELECT min(requested_at) FROM retrieval_requests r WHERE r.request_id = w.request_id) AS late
  FROM passing p JOIN levels l ON p.node_key = l.node_id
  JOIN windows w ON p.partition_time BETWEEN w.window_start AND w.window_end
)
SELECT request_id, node_key, notional, event_time, location, partition_time FROM selected
WHERE (request_id, partition_time) IN (SELECT (request_id, partition_time) FROM selected WHERE late)"""


def _roots_of(table: str) -> str:
    """Distinct (node_id, root_id) over the keys that a root of ``table`` reaches."""
    return f"""SELECT node_id, node_id AS root_id FROM {table} WHERE node_id IS NOT NULL AND parent_id IS NULL
  UNION
  SELECT n.node_id, r.root_id FROM {table} n JOIN {{name}} r ON n.parent_id = r.node_id WHERE n.node_id IS NOT NULL"""


REORGANISED_ROOTS = f"""WITH RECURSIVE {_VALIDATE_CTES},
before(node_id, root_id) AS ({_roots_of("location_nodes_previous").format(name="before")}),
after(node_id, root_id) AS ({_roots_of("location_nodes").format(name="after")}),
shares AS (
  SELECT coalesce(b.root_id, a.root_id) AS root_id, b.root_id IS NOT NULL AS was, a.root_id IS NOT NULL AS now,
         CASE WHEN isnan(v.notional) THEN NULL ELSE v.notional::DOUBLE END AS amount
  FROM before b FULL JOIN after a ON b.node_id = a.node_id AND b.root_id = a.root_id
  JOIN validated v ON v.node_key = coalesce(b.node_id, a.node_id)
)
SELECT root_id, count(*) FILTER (WHERE was) AS facts_before, count(*) FILTER (WHERE now) AS facts_after,
       count(*) FILTER (WHERE now AND NOT was) AS facts_in, count(*) FILTER (WHERE was AND NOT now) AS facts_out,
       coalesce(sum(amount) FILTER (WHERE was), 0) AS notional_before, coalesce(sum(amount) FILTER (WHERE now), 0) AS notional_after
FROM shares GROUP BY root_id"""
