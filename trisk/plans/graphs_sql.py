"""Reference SQL (DuckDB dialect) for the graph jobs.

Each constant states what one job in :mod:`trisk.plans.graphs` returns, by
brute force over views named after the input tables. Tests run them on
small inputs and compare with the Spark results. Triangles are found with a
three-way self-join of the canonical edges, which is simple to check by
hand but quadratic on hubs; the Spark jobs use degree-ordered adjacency
intersection instead.
"""

# Characters trimmed from both ends of a parsed field: space, tab, CR, LF.
_BLANKS = "(' ' || chr(9) || chr(13) || chr(10))"

GRAPH_ROWS = f"""
WITH line_parts AS (
    SELECT graph_id, file_name, line_no, line, string_split(line, ',') AS parts
    FROM edge_lines
), line_fields AS (
    SELECT graph_id, file_name, line_no, line,
           CASE WHEN len(parts) >= 2 THEN trim(parts[1], {_BLANKS}) END AS f1,
           CASE WHEN len(parts) >= 2 THEN trim(parts[2], {_BLANKS}) END AS f2
    FROM line_parts
), line_checked AS (
    SELECT graph_id, file_name, line_no, line,
           CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS dst
    FROM line_fields
), valid_lines AS (
    SELECT graph_id, file_name, line_no, src, dst FROM line_checked
    WHERE src IS NOT NULL AND dst IS NOT NULL
), rejected_lines AS (
    SELECT graph_id, file_name, line_no, line FROM line_checked
    WHERE src IS NULL OR dst IS NULL
), graph_rows AS (
    SELECT e.graph_id, e.src, e.dst FROM edges e
    JOIN graphs g ON g.graph_id = e.graph_id AND g.fmt = 'table'
    WHERE e.src IS NOT NULL AND e.dst IS NOT NULL
    UNION ALL
    SELECT v.graph_id, v.src, v.dst FROM valid_lines v
    JOIN graphs g ON g.graph_id = v.graph_id AND g.fmt = 'text'
), canon AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_rows WHERE src <> dst
), runs AS (
    SELECT run_id, graph_id, colors, reps, flag, salt FROM triangle_runs
    WHERE colors >= 1 AND reps >= 1
), run_reps AS (
    SELECT r.run_id, r.graph_id, r.colors, h.rep, h.a, h.b
    FROM runs r JOIN (SELECT DISTINCT run_id, rep, a, b FROM hash_draws) h
      ON h.run_id = r.run_id AND h.rep >= 0 AND h.rep < r.reps
), vertices AS (
    SELECT graph_id, src AS vertex FROM canon UNION SELECT graph_id, dst FROM canon
)
"""


def _color(v: str, a: str = "a", b: str = "b", c: str = "colors") -> str:
    """Affine colour ((a*v + b) mod 8191) mod C with a non-negative residue."""
    return f"((({a} * ((({v} % 8191) + 8191) % 8191) + {b}) % 8191) % {c})"


CANONICAL_EDGES = GRAPH_ROWS + "SELECT graph_id, src, dst FROM canon"

VERTEX_DEGREES = GRAPH_ROWS + """
SELECT graph_id, vertex, count(*)::BIGINT AS degree FROM (
    SELECT graph_id, src AS vertex FROM canon UNION ALL SELECT graph_id, dst FROM canon
) GROUP BY graph_id, vertex
"""

TRIANGLE_COUNT_EXACT = GRAPH_ROWS + """
, tri AS (
    SELECT e1.graph_id, count(*) AS n
    FROM canon e1
    JOIN canon e2 ON e2.graph_id = e1.graph_id AND e2.src = e1.dst
    JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.src = e1.src AND e3.dst = e2.dst
    GROUP BY e1.graph_id
)
SELECT g.graph_id, coalesce(t.n, 0)::BIGINT AS triangles
FROM graphs g LEFT JOIN tri t ON t.graph_id = g.graph_id
"""

EDGE_QUALITY = GRAPH_ROWS + """
, raw AS (
    SELECT e.graph_id, (e.src IS NULL OR e.dst IS NULL) AS bad, (e.src = e.dst) AS loop
    FROM edges e JOIN graphs g ON g.graph_id = e.graph_id AND g.fmt = 'table'
    UNION ALL
    SELECT l.graph_id, (l.src IS NULL OR l.dst IS NULL), (l.src = l.dst)
    FROM line_checked l JOIN graphs g ON g.graph_id = l.graph_id AND g.fmt = 'text'
), counts AS (
    SELECT graph_id, count(*) AS n_rows, count(*) FILTER (WHERE bad) AS n_invalid,
           count(*) FILTER (WHERE NOT bad AND loop) AS n_self_loops
    FROM raw GROUP BY graph_id
), deg AS (
    SELECT graph_id, vertex, count(*) AS degree FROM (
        SELECT graph_id, src AS vertex FROM canon UNION ALL SELECT graph_id, dst FROM canon
    ) GROUP BY graph_id, vertex
), shape AS (
    SELECT graph_id, count(*) AS n_vertices, max(degree) AS max_degree FROM deg GROUP BY graph_id
), sizes AS (
    SELECT graph_id, count(*) AS n_canonical_edges FROM canon GROUP BY graph_id
)
SELECT g.graph_id, coalesce(c.n_rows, 0)::BIGINT AS n_rows,
       coalesce(c.n_invalid, 0)::BIGINT AS n_invalid,
       (coalesce(c.n_rows, 0) - coalesce(c.n_invalid, 0))::BIGINT AS n_edges,
       coalesce(c.n_self_loops, 0)::BIGINT AS n_self_loops,
       coalesce(s.n_canonical_edges, 0)::BIGINT AS n_canonical_edges,
       coalesce(h.n_vertices, 0)::BIGINT AS n_vertices,
       coalesce(h.max_degree, 0)::BIGINT AS max_degree
FROM graphs g
LEFT JOIN counts c ON c.graph_id = g.graph_id
LEFT JOIN sizes s ON s.graph_id = g.graph_id
LEFT JOIN shape h ON h.graph_id = g.graph_id
"""

VERTEX_COLORS = GRAPH_ROWS + f"""
SELECT r.run_id, r.rep::INTEGER AS rep, v.vertex, {_color('v.vertex', 'r.a', 'r.b', 'r.colors')}::INTEGER AS color
FROM vertices v JOIN run_reps r ON r.graph_id = v.graph_id
"""


def _mono_block(reps: str, color) -> str:
    """Single-colour edges, their triangles per run, rep and colour, and the estimates.

    ``reps`` names the table of run repetitions and ``color(v)`` gives the
    colour expression of vertex ``v`` for a repetition row ``r``.
    """
    return f"""
, mono AS (
    SELECT r.run_id, r.rep, r.colors, {color('c.src')} AS color, c.src, c.dst
    FROM canon c JOIN {reps} r ON r.graph_id = c.graph_id
    WHERE {color('c.src')} = {color('c.dst')}
), mono_tri AS (
    SELECT e1.run_id, e1.rep, e1.color, count(*) AS n
    FROM mono e1
    JOIN mono e2 ON e2.run_id = e1.run_id AND e2.rep = e1.rep AND e2.src = e1.dst
    JOIN mono e3 ON e3.run_id = e1.run_id AND e3.rep = e1.rep AND e3.src = e1.src AND e3.dst = e2.dst
    GROUP BY e1.run_id, e1.rep, e1.color
), color_est AS (
    SELECT r.run_id, r.rep, coalesce(sum(t.n), 0) AS mono_triangles,
           r.colors::BIGINT * r.colors * coalesce(sum(t.n), 0) AS estimate
    FROM {reps} r LEFT JOIN mono_tri t ON t.run_id = r.run_id AND t.rep = r.rep
    GROUP BY r.run_id, r.rep, r.colors
), color_median AS (
    SELECT ru.run_id, coalesce(quantile_cont(e.estimate::DOUBLE, 0.5), 0) AS estimate
    FROM runs ru LEFT JOIN color_est e ON e.run_id = ru.run_id
    GROUP BY ru.run_id
)
"""


_MONO = _mono_block("run_reps", lambda v: _color(v, "r.a", "r.b", "r.colors"))


def _coefficient(seed: str, role: str, rep: str, power: int) -> str:
    """First 15 hex digits of md5('seed,role,rep,power') modulo 2^31 - 1."""
    return (f"(('0x' || substr(md5(concat_ws(',', {seed}, '{role}', {rep}, {power})), 1, 15))"
            f"::BIGINT % 2147483647)")


def _poly(x: str, k: list[str]) -> str:
    """Degree-3 polynomial in Horner form modulo 2^31 - 1, reducing after every step."""
    p = "2147483647"
    xr = f"((({x}) % {p} + {p}) % {p})"
    acc = k[3]
    for c in (k[2], k[1], k[0]):
        acc = f"((({acc}) * {xr} + {c}) % {p})"
    return acc


_POLY_REPS = f"""
, poly_reps AS (
    SELECT r.run_id, r.graph_id, r.colors, i.i AS rep,
           {', '.join(_coefficient('r.salt', 'color', 'i.i', j) + f' AS k{j}' for j in range(4))}
    FROM runs r CROSS JOIN LATERAL (SELECT unnest(range(r.reps)) AS i) i
)
"""

_MONO_POLY = _POLY_REPS + _mono_block(
    "poly_reps", lambda v: f"({_poly(v, ['r.k0', 'r.k1', 'r.k2', 'r.k3'])} % r.colors)")

MONOCHROMATIC_EDGES = GRAPH_ROWS + _MONO + """
SELECT run_id, rep::INTEGER AS rep, color::INTEGER AS color, src, dst FROM mono
"""

TRIANGLE_ESTIMATE_COLORS = GRAPH_ROWS + _MONO + """
SELECT run_id, rep::INTEGER AS rep, mono_triangles::BIGINT AS mono_triangles,
       estimate::BIGINT AS estimate
FROM color_est
"""

TRIANGLE_ESTIMATE_MEDIAN = GRAPH_ROWS + _MONO + """
SELECT run_id, estimate::DOUBLE AS estimate FROM color_median
"""

TRIANGLE_ESTIMATE_MEDIAN_POLY = GRAPH_ROWS + _MONO_POLY + """
SELECT run_id, estimate::DOUBLE AS estimate FROM color_median
"""

_GROUPS = """
, grouped AS (
    SELECT r.run_id, r.colors, c.src, c.dst,
           (('0x' || substr(md5(concat_ws(',', r.salt, c.src, c.dst)), 1, 8))::BIGINT % r.colors)
               AS grp
    FROM canon c JOIN runs r ON r.graph_id = c.graph_id
), group_tri AS (
    SELECT e1.run_id, e1.grp, count(*) AS n
    FROM grouped e1
    JOIN grouped e2 ON e2.run_id = e1.run_id AND e2.grp = e1.grp AND e2.src = e1.dst
    JOIN grouped e3 ON e3.run_id = e1.run_id AND e3.grp = e1.grp AND e3.src = e1.src
                   AND e3.dst = e2.dst
    GROUP BY e1.run_id, e1.grp
), part_est AS (
    SELECT r.run_id, coalesce(sum(t.n), 0) AS same_group_triangles,
           r.colors::BIGINT * r.colors * coalesce(sum(t.n), 0) AS estimate
    FROM runs r LEFT JOIN group_tri t ON t.run_id = r.run_id
    GROUP BY r.run_id, r.colors
)
"""

EDGE_GROUPS = GRAPH_ROWS + _GROUPS + """
SELECT run_id, src, dst, grp::INTEGER AS grp FROM grouped
"""

TRIANGLE_ESTIMATE_PARTITIONS = GRAPH_ROWS + _GROUPS + """
SELECT run_id, same_group_triangles::BIGINT AS same_group_triangles, estimate::BIGINT AS estimate
FROM part_est
"""

TRIANGLES_BY_EDGE_GROUP = GRAPH_ROWS + _GROUPS + """
SELECT r.run_id, g.grp::INTEGER AS grp, coalesce(t.n, 0)::BIGINT AS triangles
FROM runs r CROSS JOIN LATERAL (SELECT unnest(range(r.colors)) AS grp) g
LEFT JOIN group_tri t ON t.run_id = r.run_id AND t.grp = g.grp
"""

_TRIPLES = f"""
, first_rep AS (SELECT * FROM run_reps WHERE rep = 0
), triples AS (
    SELECT f.run_id, c1.i AS c1, c2.i AS c2, c3.i AS c3
    FROM first_rep f
    CROSS JOIN LATERAL (SELECT unnest(range(f.colors)) AS i) c1
    CROSS JOIN LATERAL (SELECT unnest(range(c1.i, f.colors)) AS i) c2
    CROSS JOIN LATERAL (SELECT unnest(range(c2.i, f.colors)) AS i) c3
), colored AS (
    SELECT f.run_id, f.colors, c.src, c.dst,
           {_color('c.src', 'f.a', 'f.b', 'f.colors')} AS cu,
           {_color('c.dst', 'f.a', 'f.b', 'f.colors')} AS cv
    FROM canon c JOIN first_rep f ON f.graph_id = c.graph_id
), shards AS (
    SELECT c.run_id, c.src, c.dst, list_sort([c.cu, c.cv, i.i]) AS t
    FROM colored c CROSS JOIN LATERAL (SELECT unnest(range(c.colors)) AS i) i
)
"""

EDGES_BY_COLOR_TRIPLE = GRAPH_ROWS + _TRIPLES + """
SELECT run_id, t[1]::INTEGER AS c1, t[2]::INTEGER AS c2, t[3]::INTEGER AS c3, src, dst FROM shards
"""

COLOR_TRIPLE_SHARD_SIZES = GRAPH_ROWS + _TRIPLES + """
, sizes AS (
    SELECT run_id, t[1] AS c1, t[2] AS c2, t[3] AS c3, count(*) AS n FROM shards
    GROUP BY run_id, t[1], t[2], t[3]
)
SELECT x.run_id, x.c1::INTEGER AS c1, x.c2::INTEGER AS c2, x.c3::INTEGER AS c3,
       coalesce(s.n, 0)::BIGINT AS n_edges
FROM triples x LEFT JOIN sizes s
  ON s.run_id = x.run_id AND s.c1 = x.c1 AND s.c2 = x.c2 AND s.c3 = x.c3
"""

TRIANGLES_BY_COLOR_TRIPLE = GRAPH_ROWS + _TRIPLES + f"""
, tri AS (
    SELECT f.run_id,
           list_sort([{_color('e1.src', 'f.a', 'f.b', 'f.colors')},
                      {_color('e1.dst', 'f.a', 'f.b', 'f.colors')},
                      {_color('e2.dst', 'f.a', 'f.b', 'f.colors')}]) AS t
    FROM canon e1
    JOIN canon e2 ON e2.graph_id = e1.graph_id AND e2.src = e1.dst
    JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.src = e1.src AND e3.dst = e2.dst
    JOIN first_rep f ON f.graph_id = e1.graph_id
), counts AS (
    SELECT run_id, t[1] AS c1, t[2] AS c2, t[3] AS c3, count(*) AS n FROM tri
    GROUP BY run_id, t[1], t[2], t[3]
)
SELECT x.run_id, x.c1::INTEGER AS c1, x.c2::INTEGER AS c2, x.c3::INTEGER AS c3,
       coalesce(s.n, 0)::BIGINT AS triangles
FROM triples x LEFT JOIN counts s
  ON s.run_id = x.run_id AND s.c1 = x.c1 AND s.c2 = x.c2 AND s.c3 = x.c3
"""

COLOR_CLASS_LOADS = GRAPH_ROWS + _MONO + f"""
, grid AS (
    SELECT r.run_id, r.rep, c.i AS color FROM run_reps r
    CROSS JOIN LATERAL (SELECT unnest(range(r.colors)) AS i) c
), vcount AS (
    SELECT r.run_id, r.rep, {_color('v.vertex', 'r.a', 'r.b', 'r.colors')} AS color, count(*) AS n
    FROM vertices v JOIN run_reps r ON r.graph_id = v.graph_id GROUP BY ALL
), ecount AS (
    SELECT run_id, rep, color, count(*) AS n FROM mono GROUP BY ALL
)
SELECT g.run_id, g.rep::INTEGER AS rep, g.color::INTEGER AS color,
       coalesce(v.n, 0)::BIGINT AS n_vertices, coalesce(e.n, 0)::BIGINT AS n_edges,
       coalesce(t.n, 0)::BIGINT AS triangles
FROM grid g
LEFT JOIN vcount v ON v.run_id = g.run_id AND v.rep = g.rep AND v.color = g.color
LEFT JOIN ecount e ON e.run_id = g.run_id AND e.rep = g.rep AND e.color = g.color
LEFT JOIN mono_tri t ON t.run_id = g.run_id AND t.rep = g.rep AND t.color = g.color
"""

_EXACT = """
, tri AS (
    SELECT e1.graph_id, count(*) AS n
    FROM canon e1
    JOIN canon e2 ON e2.graph_id = e1.graph_id AND e2.src = e1.dst
    JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.src = e1.src AND e3.dst = e2.dst
    GROUP BY e1.graph_id
), row_counts AS (
    SELECT graph_id, count(*) AS n_edges FROM graph_rows GROUP BY graph_id
)
"""

TRIANGLE_ESTIMATE_ERROR = GRAPH_ROWS + _MONO + _GROUPS + _EXACT + """
SELECT r.run_id, coalesce(t.n, 0)::BIGINT AS exact, m.estimate::DOUBLE AS color_estimate,
       p.estimate::BIGINT AS partition_estimate,
       CASE WHEN coalesce(t.n, 0) <> 0 THEN abs(m.estimate - t.n) / t.n END AS color_rel_error,
       CASE WHEN coalesce(t.n, 0) <> 0 THEN abs(p.estimate - t.n)::DOUBLE / t.n END
           AS partition_rel_error
FROM runs r
LEFT JOIN tri t ON t.graph_id = r.graph_id
JOIN color_median m ON m.run_id = r.run_id
JOIN part_est p ON p.run_id = r.run_id
"""

TRIANGLE_ESTIMATOR_REPORT = GRAPH_ROWS + _MONO + _GROUPS + _EXACT + """
SELECT r.run_id, r.graph_id, coalesce(n.n_edges, 0)::BIGINT AS n_edges, r.colors::INTEGER AS colors,
       r.reps::INTEGER AS reps, m.estimate::DOUBLE AS color_estimate,
       p.estimate::BIGINT AS partition_estimate
FROM runs r
LEFT JOIN row_counts n ON n.graph_id = r.graph_id
JOIN color_median m ON m.run_id = r.run_id
JOIN part_est p ON p.run_id = r.run_id
"""

TRIANGLE_COUNT_REPORT = GRAPH_ROWS + _MONO + _EXACT + """
SELECT r.run_id, r.graph_id, coalesce(n.n_edges, 0)::BIGINT AS n_edges, r.colors::INTEGER AS colors,
       r.reps::INTEGER AS reps, CASE WHEN r.flag = 0 THEN 'estimate' ELSE 'exact' END AS method,
       CASE WHEN r.flag = 0 THEN m.estimate ELSE coalesce(t.n, 0) END::DOUBLE AS triangles
FROM runs r
LEFT JOIN row_counts n ON n.graph_id = r.graph_id
LEFT JOIN tri t ON t.graph_id = r.graph_id
JOIN color_median m ON m.run_id = r.run_id
"""

TRIANGLES_AS_OF_LOAD = """
WITH loads AS (SELECT DISTINCT graph_id, loaded_at FROM edges
), firsts AS (
    SELECT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst, min(loaded_at) AS t
    FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
    GROUP BY ALL
), tri AS (
    SELECT e1.graph_id, greatest(e1.t, e2.t, e3.t) AS t
    FROM firsts e1
    JOIN firsts e2 ON e2.graph_id = e1.graph_id AND e2.src = e1.dst
    JOIN firsts e3 ON e3.graph_id = e1.graph_id AND e3.src = e1.src AND e3.dst = e2.dst
)
SELECT l.graph_id, l.loaded_at,
       (SELECT count(*) FROM firsts f WHERE f.graph_id = l.graph_id AND f.t <= l.loaded_at)::BIGINT
           AS n_canonical_edges,
       (SELECT count(*) FROM tri x WHERE x.graph_id = l.graph_id AND x.t <= l.loaded_at)::BIGINT
           AS triangles
FROM loads l
"""

VERTEX_TRIANGLE_UPDATES = """
WITH firsts AS (
    SELECT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst, min(loaded_at) AS t
    FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
    GROUP BY ALL
), tri AS (
    SELECT e1.graph_id, greatest(e1.t, e2.t, e3.t) AS loaded_at, unnest([e1.src, e1.dst, e2.dst]) AS vertex
    FROM firsts e1
    JOIN firsts e2 ON e2.graph_id = e1.graph_id AND e2.src = e1.dst
    JOIN firsts e3 ON e3.graph_id = e1.graph_id AND e3.src = e1.src AND e3.dst = e2.dst
), gains AS (
    SELECT graph_id, loaded_at, vertex, count(*) AS gained FROM tri GROUP BY ALL
)
SELECT graph_id, loaded_at, vertex, gained::BIGINT AS gained,
       (sum(gained) OVER (PARTITION BY graph_id, vertex ORDER BY loaded_at))::BIGINT AS triangles
FROM gains
"""

EDGE_LINE_REJECTS = GRAPH_ROWS + """
SELECT graph_id, file_name, line_no, line FROM rejected_lines
"""

EDGE_LIST_INGEST = GRAPH_ROWS + """
SELECT graph_id, file_name, line_no, src, dst FROM valid_lines
"""

EDGE_FILE_VALIDATION = GRAPH_ROWS + """
SELECT file_name, min(graph_id) AS graph_id, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE src IS NULL OR dst IS NULL)::BIGINT AS n_invalid,
       min(line_no) FILTER (WHERE src IS NULL OR dst IS NULL) AS first_invalid_line,
       count(*) FILTER (WHERE src IS NULL OR dst IS NULL) = 0 AS passed
FROM line_checked GROUP BY file_name
"""

CANONICAL_EDGE_MERGE = """
SELECT graph_id, least(src, dst) AS u, greatest(src, dst) AS v, min(loaded_at) AS first_loaded_at,
       count(*)::BIGINT AS n_rows
FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
GROUP BY ALL
"""

CANONICAL_EDGE_EXPORT = GRAPH_ROWS + """
SELECT graph_id, src::VARCHAR || ',' || dst::VARCHAR AS line FROM canon
"""
