"""Reference SQL (DuckDB dialect) for :mod:`trisk.plans.ledger`."""

from trisk.plans.graphs_sql import GRAPH_ROWS

REPORT_RUN_LEDGER = GRAPH_ROWS + """
, graph_input AS (
    SELECT e.graph_id, e.src IS NULL OR e.dst IS NULL AS bad
    FROM edges e JOIN graphs g ON g.graph_id = e.graph_id AND g.fmt = 'table'
    UNION ALL
    SELECT l.graph_id, l.src IS NULL OR l.dst IS NULL
    FROM line_checked l JOIN graphs g ON g.graph_id = l.graph_id AND g.fmt = 'text'
), trimmed AS (
    SELECT DISTINCT stream_id, seq, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM item_lines
), stream_input AS (
    SELECT stream_id, NOT regexp_full_match(t, '[+-]?[0-9]+') OR TRY_CAST(t AS BIGINT) IS NULL AS bad FROM trimmed
), requested AS (
    SELECT 'triangle' AS job, run_id, concat_ws('; ',
        CASE WHEN colors < 1 THEN 'colors is below 1' END, CASE WHEN reps < 1 THEN 'reps is below 1' END) AS reason,
        (SELECT count(*) FROM graph_input i WHERE i.graph_id = r.graph_id AND NOT bad) AS n_valid,
        (SELECT count(*) FROM graph_input i WHERE i.graph_id = r.graph_id AND bad) AS n_invalid
    FROM triangle_runs r
    UNION ALL
    SELECT 'frequency', run_id, concat_ws('; ',
        CASE WHEN depth < 1 THEN 'depth is below 1' END, CASE WHEN width < 1 THEN 'width is below 1' END,
        CASE WHEN top_k < 1 THEN 'top_k is below 1' END, CASE WHEN lo > hi THEN 'lo is above hi' END),
        (SELECT count(*) FROM stream_input i WHERE i.stream_id = r.stream_id AND NOT bad),
        (SELECT count(*) FROM stream_input i WHERE i.stream_id = r.stream_id AND bad)
    FROM sketch_runs r
)
SELECT job, run_id, reason = '' AS accepted, nullif(reason, '') AS reason, n_valid, n_invalid FROM requested
"""
