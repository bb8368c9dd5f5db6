"""Reference SQL (DuckDB dialect) for the jobs in :mod:`trisk.plans.communities` and :mod:`trisk.plans.compact`."""

from trisk.plans.graphs_sql import GRAPH_ROWS

VERTEX_CLUSTERING = GRAPH_ROWS + """
, both_ways AS (
    SELECT graph_id, src AS u, dst AS v FROM canon UNION ALL SELECT graph_id, dst, src FROM canon
), degrees AS (
    SELECT graph_id, u AS vertex, count(*) AS degree FROM both_ways GROUP BY ALL
), found AS (
    SELECT a.graph_id, a.u AS vertex, count(*) AS triangles
    FROM both_ways a JOIN both_ways b ON b.graph_id = a.graph_id AND b.u = a.u AND a.v < b.v
    JOIN canon c ON c.graph_id = a.graph_id AND c.src = a.v AND c.dst = b.v
    GROUP BY ALL
)
SELECT d.graph_id, d.vertex, d.degree::BIGINT AS degree, coalesce(f.triangles, 0)::BIGINT AS triangles,
       CASE WHEN d.degree > 1 THEN coalesce(f.triangles, 0) / (d.degree * (d.degree - 1) / 2) END AS clustering
FROM degrees d LEFT JOIN found f ON f.graph_id = d.graph_id AND f.vertex = d.vertex
"""

# The smallest vertex that a path of links leads to.
GRAPH_COMPONENTS = "WITH RECURSIVE" + GRAPH_ROWS.strip().removeprefix("WITH") + """
, both_ways AS (
    SELECT graph_id, src AS u, dst AS v FROM canon UNION ALL SELECT graph_id, dst, src FROM canon
), reached AS (
    SELECT graph_id, vertex, vertex AS other FROM vertices
    UNION
    SELECT r.graph_id, r.vertex, b.v FROM reached r JOIN both_ways b ON b.graph_id = r.graph_id AND b.u = r.other
)
SELECT graph_id, vertex, min(other) AS component, count(*)::BIGINT AS n_vertices FROM reached GROUP BY graph_id, vertex
"""

COMPACT_GRAPH_EXPORT = GRAPH_ROWS + """
, both_ways AS (
    SELECT graph_id, src AS u, dst AS v FROM canon UNION ALL SELECT graph_id, dst, src FROM canon
), numbers AS (
    SELECT graph_id, u AS vertex, row_number() OVER (PARTITION BY graph_id ORDER BY u) - 1 AS no
    FROM (SELECT DISTINCT graph_id, u FROM both_ways)
)
SELECT b.graph_id, (row_number() OVER (PARTITION BY b.graph_id ORDER BY s.no, d.no) - 1)::BIGINT AS position,
       s.no::BIGINT AS src_no, d.no::BIGINT AS dst_no
FROM both_ways b JOIN numbers s ON s.graph_id = b.graph_id AND s.vertex = b.u
JOIN numbers d ON d.graph_id = b.graph_id AND d.vertex = b.v
"""
