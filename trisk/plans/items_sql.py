"""Reference SQL (DuckDB dialect) for the frequency jobs.

Each constant states what one job in :mod:`trisk.plans.items` returns, by
direct aggregation over views named after the input tables. Tests run them
on small inputs and compare with the Spark results.
"""

# Characters trimmed from both ends of a line: space, tab, CR, LF.
_BLANKS = "(' ' || chr(9) || chr(13) || chr(10))"

_PRELUDE = f"""
WITH trimmed AS (
    SELECT stream_id, seq, recv_ts, line, trim(line, {_BLANKS}) AS t FROM item_lines
), checked AS (
    SELECT stream_id, seq, recv_ts, line,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS item
    FROM trimmed
), items AS (
    SELECT DISTINCT stream_id, seq, recv_ts, item FROM checked WHERE item IS NOT NULL
), runs AS (
    SELECT run_id, stream_id, depth, width, lo, hi, top_k, threshold FROM sketch_runs
    WHERE depth >= 1 AND width >= 1 AND top_k >= 1 AND lo <= hi
), draws AS (
    SELECT DISTINCT h.run_id, h.rep, h.a, h.b, r.width
    FROM hash_draws h JOIN runs r ON r.run_id = h.run_id AND h.rep >= 0 AND h.rep < r.depth
), stream_hist AS (
    SELECT stream_id, item, count(*) AS freq FROM items GROUP BY stream_id, item
), @HIST@
), @PROBES@
), cells AS (
    SELECT run_id, rep, bucket, sum(sgn * freq) AS counter,
           count(*) AS n_items, sum(freq) AS n_occurrences
    FROM probes GROUP BY run_id, rep, bucket
), est AS (
    SELECT p.run_id, p.item, p.freq, quantile_cont(p.sgn * c.counter, 0.5) AS est_freq
    FROM probes p JOIN cells c ON c.run_id = p.run_id AND c.rep = p.rep AND c.bucket = p.bucket
    GROUP BY p.run_id, p.item, p.freq
), ranked AS (
    SELECT h.run_id, h.item, h.freq, r.top_k,
           row_number() OVER (PARTITION BY h.run_id ORDER BY h.freq DESC, h.item) AS rank
    FROM hist h JOIN runs r ON r.run_id = h.run_id
), top AS (
    SELECT run_id, rank, item, freq, min(freq) OVER (PARTITION BY run_id) AS phi_k
    FROM ranked WHERE rank <= top_k
), top_est AS (
    SELECT t.run_id, t.rank, t.item, t.freq, e.est_freq
    FROM top t JOIN est e ON e.run_id = t.run_id AND e.item = t.item
), top_err AS (
    SELECT r.run_id, count(t.item) AS n_items,
           avg(abs(t.freq - t.est_freq) / t.freq) AS avg_rel_error
    FROM runs r LEFT JOIN top_est t ON t.run_id = r.run_id GROUP BY r.run_id
), f2_rep AS (
    SELECT d.run_id, d.rep, coalesce(sum(c.counter::HUGEINT * c.counter), 0)::DOUBLE AS sq
    FROM draws d LEFT JOIN cells c ON c.run_id = d.run_id AND c.rep = d.rep
    GROUP BY d.run_id, d.rep
), moments AS (
    SELECT t.run_id, t.n_in_range,
           coalesce((SELECT sum(h.freq::HUGEINT * h.freq) FROM hist h WHERE h.run_id = t.run_id), 0)
               AS f2,
           coalesce((SELECT quantile_cont(sq, 0.5) FROM f2_rep f WHERE f.run_id = t.run_id), 0)
               AS f2_est
    FROM totals t
)
"""

_WHOLE_STREAM = """hist AS (
    SELECT r.run_id, h.item, h.freq FROM stream_hist h
    JOIN runs r ON r.stream_id = h.stream_id AND h.item BETWEEN r.lo AND r.hi
), totals AS (
    SELECT r.run_id, r.stream_id,
           coalesce((SELECT sum(freq) FROM stream_hist s WHERE s.stream_id = r.stream_id), 0)
               AS n_total,
           coalesce((SELECT sum(freq) FROM hist h WHERE h.run_id = r.run_id), 0) AS n_in_range,
           (SELECT count(*) FROM hist h WHERE h.run_id = r.run_id) AS n_distinct
    FROM runs r"""

# Covered prefix of a bounded run: every arrival second of its stream up to
# and including the first after which the running item count reaches the
# threshold (all seconds when there is none or it is never reached).
_SECOND = "make_timestamp((floor(epoch_us({c}) / 1000000) * 1000000)::BIGINT)"

_COVERED_PREFIX = f"""seconds AS (
    SELECT DISTINCT stream_id, {_SECOND.format(c='recv_ts')} AS second FROM item_lines
), item_seconds AS (
    SELECT stream_id, {_SECOND.format(c='recv_ts')} AS second, count(*) AS n FROM items
    GROUP BY ALL
), run_seconds AS (
    SELECT r.run_id, r.threshold, s.second, coalesce(i.n, 0) AS n,
           sum(coalesce(i.n, 0)) OVER (PARTITION BY r.run_id ORDER BY s.second) AS cum
    FROM runs r JOIN seconds s ON s.stream_id = r.stream_id
    LEFT JOIN item_seconds i ON i.stream_id = s.stream_id AND i.second = s.second
), stops AS (
    SELECT run_id, min(second) FILTER (WHERE threshold IS NOT NULL AND cum >= threshold) AS cross,
           max(second) AS last
    FROM run_seconds GROUP BY run_id
), covered AS (
    SELECT r.run_id, i.item, i.item BETWEEN r.lo AND r.hi AS inr
    FROM items i JOIN runs r ON r.stream_id = i.stream_id
    JOIN stops s ON s.run_id = r.run_id
    WHERE {_SECOND.format(c='i.recv_ts')} <= coalesce(s.cross, s.last)
), hist AS (
    SELECT run_id, item, count(*) AS freq FROM covered WHERE inr GROUP BY run_id, item
), totals AS (
    SELECT r.run_id, r.stream_id,
           (SELECT count(*) FROM covered c WHERE c.run_id = r.run_id) AS n_total,
           coalesce((SELECT sum(freq) FROM hist h WHERE h.run_id = r.run_id), 0) AS n_in_range,
           (SELECT count(*) FROM hist h WHERE h.run_id = r.run_id) AS n_distinct
    FROM runs r"""

# Affine sketch hashes: r = (a*x + b) mod 8191, bucket r mod W, sign +1 for odd r.
_AFFINE_PROBES = """affine AS (
    SELECT h.run_id, h.item, h.freq, d.rep, d.width,
           (d.a * (((h.item % 8191) + 8191) % 8191) + d.b) % 8191 AS r
    FROM hist h JOIN draws d ON d.run_id = h.run_id
), probes AS (
    SELECT run_id, item, freq, rep, r % width AS bucket,
           CASE WHEN r % 2 = 1 THEN 1 ELSE -1 END AS sgn
    FROM affine"""


def _poly_coefficient(seed: str, role: str, rep: str, power: int) -> str:
    """First 15 hex digits of md5('seed,role,rep,power') modulo 2^31 - 1."""
    return (f"(('0x' || substr(md5(concat_ws(',', {seed}, '{role}', {rep}, {power})), 1, 15))"
            f"::BIGINT % 2147483647)")


def poly_hash_sql(x: str, k: list[str]) -> str:
    """Degree-3 polynomial in Horner form modulo 2^31 - 1, reducing after every step."""
    p = "2147483647"
    xr = f"((({x}) % {p} + {p}) % {p})"
    acc = k[3]
    for c in (k[2], k[1], k[0]):
        acc = f"((({acc}) * {xr} + {c}) % {p})"
    return acc


# Polynomial sketch hashes seeded by the run id: separate bucket and sign polynomials.
_POLY_PROBES = f"""poly_draws AS (
    SELECT r.run_id, i.i AS rep, r.width,
           {', '.join(_poly_coefficient('r.run_id', 'bucket', 'i.i', j) + f' AS b{j}' for j in range(4))},
           {', '.join(_poly_coefficient('r.run_id', 'sign', 'i.i', j) + f' AS s{j}' for j in range(4))}
    FROM runs r CROSS JOIN LATERAL (SELECT unnest(range(r.depth)) AS i) i
), probes AS (
    SELECT h.run_id, h.item, h.freq, d.rep,
           {poly_hash_sql('h.item', ['d.b0', 'd.b1', 'd.b2', 'd.b3'])} % d.width AS bucket,
           CASE WHEN {poly_hash_sql('h.item', ['d.s0', 'd.s1', 'd.s2', 'd.s3'])} % 2 = 1
                THEN 1 ELSE -1 END AS sgn
    FROM hist h JOIN poly_draws d ON d.run_id = h.run_id"""

ITEMS = _PRELUDE.replace("@HIST@", _WHOLE_STREAM).replace("@PROBES@", _AFFINE_PROBES)
BOUNDED_ITEMS = _PRELUDE.replace("@HIST@", _COVERED_PREFIX).replace("@PROBES@", _AFFINE_PROBES)
POLY_ITEMS = (_PRELUDE.replace("@HIST@", _WHOLE_STREAM).replace("@PROBES@", _POLY_PROBES)
              .replace("FROM draws d LEFT JOIN cells c", "FROM poly_draws d LEFT JOIN cells c"))

ITEMS_IN_RANGE = ITEMS + """
SELECT r.run_id, i.seq, i.item FROM items i
JOIN runs r ON r.stream_id = i.stream_id AND i.item BETWEEN r.lo AND r.hi
"""

ITEM_TOTALS = ITEMS + """
SELECT run_id, n_total::BIGINT AS n_total, n_in_range::BIGINT AS n_in_range FROM totals
"""

ITEM_FREQUENCIES = ITEMS + """
SELECT stream_id, item, freq::BIGINT AS freq FROM stream_hist
"""

ITEM_FREQUENCIES_IN_RANGE = ITEMS + """
SELECT run_id, item, freq::BIGINT AS freq FROM hist
"""

DISTINCT_ITEMS = ITEMS + """
SELECT run_id, n_distinct::BIGINT AS n_distinct FROM totals
"""

SECOND_MOMENT = ITEMS + """
SELECT run_id, f2::DECIMAL(38, 0) AS f2,
       CASE WHEN n_in_range > 0 THEN f2::DOUBLE / (n_in_range::DOUBLE * n_in_range) END AS f2_norm
FROM moments
"""

_SKETCH = """
, grid AS (
    SELECT d.run_id, d.rep, b.i AS bucket FROM draws d
    CROSS JOIN LATERAL (SELECT unnest(range(d.width)) AS i) b
)
SELECT g.run_id, g.rep::INTEGER AS rep, g.bucket::INTEGER AS bucket,
       coalesce(c.counter, 0)::BIGINT AS counter
FROM grid g LEFT JOIN cells c ON c.run_id = g.run_id AND c.rep = g.rep AND c.bucket = g.bucket
"""

COUNT_SKETCH = ITEMS + _SKETCH

COUNT_SKETCH_POLY = POLY_ITEMS + """
, grid AS (
    SELECT d.run_id, d.rep, b.i AS bucket FROM poly_draws d
    CROSS JOIN LATERAL (SELECT unnest(range(d.width)) AS i) b
)
SELECT g.run_id, g.rep::INTEGER AS rep, g.bucket::INTEGER AS bucket,
       coalesce(c.counter, 0)::BIGINT AS counter
FROM grid g LEFT JOIN cells c ON c.run_id = g.run_id AND c.rep = g.rep AND c.bucket = g.bucket
"""

SKETCH_BUCKET_LOAD = ITEMS + """
, grid AS (
    SELECT d.run_id, d.rep, b.i AS bucket FROM draws d
    CROSS JOIN LATERAL (SELECT unnest(range(d.width)) AS i) b
)
SELECT g.run_id, g.rep::INTEGER AS rep, g.bucket::INTEGER AS bucket,
       coalesce(c.n_items, 0)::BIGINT AS n_items,
       coalesce(c.n_occurrences, 0)::BIGINT AS n_occurrences,
       coalesce(c.counter, 0)::BIGINT AS counter
FROM grid g LEFT JOIN cells c ON c.run_id = g.run_id AND c.rep = g.rep AND c.bucket = g.bucket
"""

SKETCH_POINT_ESTIMATES = ITEMS + """
SELECT run_id, item, freq::BIGINT AS freq, est_freq::DOUBLE AS est_freq FROM est
"""

SECOND_MOMENT_ESTIMATE = ITEMS + """
SELECT run_id, f2_est::DOUBLE AS f2_est,
       CASE WHEN n_in_range > 0 THEN f2_est / (n_in_range::DOUBLE * n_in_range) END AS f2_est_norm
FROM moments
"""

TOP_K_ITEMS = ITEMS + """
SELECT run_id, rank::INTEGER AS rank, item, freq::BIGINT AS freq, phi_k::BIGINT AS phi_k FROM top
"""

TOP_K_ITEMS_WITH_TIES = ITEMS + """
, phi AS (SELECT DISTINCT run_id, phi_k FROM top)
SELECT k.run_id, k.rank::INTEGER AS rank, k.item, k.freq::BIGINT AS freq, p.phi_k::BIGINT AS phi_k
FROM ranked k JOIN phi p ON p.run_id = k.run_id WHERE k.freq >= p.phi_k
"""

TOP_K_ESTIMATES = ITEMS + """
SELECT run_id, rank::INTEGER AS rank, item, freq::BIGINT AS freq, est_freq::DOUBLE AS est_freq
FROM top_est
"""

TOP_K_ERROR = ITEMS + """
SELECT run_id, n_items::BIGINT AS n_items, avg_rel_error::DOUBLE AS avg_rel_error FROM top_err
"""

TOP_K_BY_ESTIMATE = ITEMS + """
, by_est AS (
    SELECT e.run_id, e.item, e.est_freq, e.freq, r.top_k,
           row_number() OVER (PARTITION BY e.run_id ORDER BY e.est_freq DESC, e.item) AS rank
    FROM est e JOIN runs r ON r.run_id = e.run_id
)
SELECT run_id, rank::INTEGER AS rank, item, est_freq::DOUBLE AS est_freq, freq::BIGINT AS freq
FROM by_est WHERE rank <= top_k
"""

SKETCH_ERROR_SUMMARY = ITEMS + """
SELECT r.run_id,
       count(e.item) FILTER (WHERE e.est_freq < e.freq)::BIGINT AS n_under,
       count(e.item) FILTER (WHERE e.est_freq > e.freq)::BIGINT AS n_over,
       count(e.item) FILTER (WHERE e.est_freq = e.freq)::BIGINT AS n_exact,
       avg(abs(e.est_freq - e.freq))::DOUBLE AS mean_abs_error,
       max(abs(e.est_freq - e.freq))::DOUBLE AS max_abs_error
FROM runs r LEFT JOIN est e ON e.run_id = r.run_id GROUP BY r.run_id
"""

_REPORT = """
SELECT r.run_id, r.stream_id, r.depth::INTEGER AS depth, r.width::INTEGER AS width, r.lo, r.hi,
       r.top_k::INTEGER AS k, t.n_total::BIGINT AS n_total, t.n_in_range::BIGINT AS n_in_range,
       t.n_distinct::BIGINT AS n_distinct, e.avg_rel_error::DOUBLE AS avg_rel_error,
       CASE WHEN t.n_in_range > 0 THEN m.f2::DOUBLE / (t.n_in_range::DOUBLE * t.n_in_range) END
           AS f2_norm,
       CASE WHEN t.n_in_range > 0 THEN m.f2_est / (t.n_in_range::DOUBLE * t.n_in_range) END
           AS f2_est_norm
FROM runs r JOIN totals t ON t.run_id = r.run_id JOIN top_err e ON e.run_id = r.run_id
JOIN moments m ON m.run_id = r.run_id
"""

FREQUENCY_REPORT = ITEMS + _REPORT
FREQUENCY_REPORT_POLY = POLY_ITEMS + _REPORT

ITEM_LINE_REJECTS = ITEMS + """
SELECT DISTINCT stream_id, seq, recv_ts, line FROM checked WHERE item IS NULL
"""

ITEM_STREAM_QUALITY = ITEMS + """
, deliveries AS (
    SELECT DISTINCT stream_id, seq, recv_ts, item IS NULL AS bad FROM checked
), late AS (
    SELECT d.stream_id, d.seq, d.bad,
           d.recv_ts > min(d.recv_ts) OVER (PARTITION BY d.stream_id ORDER BY d.seq DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_late
    FROM deliveries d
), per_stream AS (
    SELECT stream_id, count(*) AS n_deliveries, count(*) FILTER (WHERE bad) AS n_invalid,
           count(*) FILTER (WHERE is_late) AS n_late
    FROM late GROUP BY stream_id
), rows_per AS (SELECT stream_id, count(*) AS n_rows FROM item_lines GROUP BY stream_id)
SELECT p.stream_id, r.n_rows::BIGINT AS n_rows, p.n_deliveries::BIGINT AS n_deliveries,
       (r.n_rows - p.n_deliveries)::BIGINT AS n_redelivered, p.n_invalid::BIGINT AS n_invalid,
       (p.n_deliveries - p.n_invalid)::BIGINT AS n_items, p.n_late::BIGINT AS n_late
FROM per_stream p JOIN rows_per r ON r.stream_id = p.stream_id
"""

_DAY = "(DATE '1970-01-01' + (floor(epoch_us(recv_ts) / 86400000000))::INTEGER)"
_HOUR = "make_timestamp((floor(epoch_us({c}) / 3600000000) * 3600000000)::BIGINT)"

SKETCH_DAILY_FOLD = ITEMS + f"""
, days AS (
    SELECT r.run_id, d.day FROM runs r
    JOIN (SELECT stream_id, min({_DAY}) AS d0, max({_DAY}) AS d1 FROM items GROUP BY stream_id) s
      ON s.stream_id = r.stream_id
    CROSS JOIN LATERAL (SELECT unnest(range(s.d0, s.d1 + 1, INTERVAL 1 DAY))::DATE AS day) d
), daily AS (
    SELECT r.run_id, {_DAY} AS day, i.item, count(*) AS freq FROM items i
    JOIN runs r ON r.stream_id = i.stream_id AND i.item BETWEEN r.lo AND r.hi GROUP BY ALL
), dcells AS (
    SELECT h.run_id, h.day, d.rep, ((d.a * (((h.item % 8191) + 8191) % 8191) + d.b) % 8191) % d.width
               AS bucket,
           sum(CASE WHEN ((d.a * (((h.item % 8191) + 8191) % 8191) + d.b) % 8191) % 2 = 1
                    THEN h.freq ELSE -h.freq END) AS counter
    FROM daily h JOIN draws d ON d.run_id = h.run_id GROUP BY ALL
), grid AS (
    SELECT x.run_id, x.day, d.rep, b.i AS bucket FROM days x JOIN draws d ON d.run_id = x.run_id
    CROSS JOIN LATERAL (SELECT unnest(range(d.width)) AS i) b
)
SELECT g.run_id, g.day, g.rep::INTEGER AS rep, g.bucket::INTEGER AS bucket,
       sum(coalesce(c.counter, 0)) OVER (PARTITION BY g.run_id, g.rep, g.bucket ORDER BY g.day)::BIGINT
           AS counter
FROM grid g LEFT JOIN dcells c
  ON c.run_id = g.run_id AND c.rep = g.rep AND c.bucket = g.bucket AND c.day = g.day
"""

ITEM_DAILY_MOVERS = ITEMS + f"""
, daily AS (
    SELECT stream_id, item, {_DAY} AS day, count(*) AS freq FROM items GROUP BY ALL
), days AS (
    SELECT stream_id, unnest(generate_series(min(day) + 1, max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY stream_id
), changes AS (
    SELECT r.run_id, r.top_k, d.day, i.item, coalesce(now.freq, 0) AS freq, coalesce(prev.freq, 0) AS prev_freq
    FROM runs r JOIN days d ON d.stream_id = r.stream_id
    JOIN stream_hist i ON i.stream_id = r.stream_id AND i.item BETWEEN r.lo AND r.hi
    LEFT JOIN daily now ON now.stream_id = r.stream_id AND now.item = i.item AND now.day = d.day
    LEFT JOIN daily prev ON prev.stream_id = r.stream_id AND prev.item = i.item AND prev.day = d.day - 1
), ranked_changes AS (
    SELECT *, freq - prev_freq AS change,
           row_number() OVER (PARTITION BY run_id, day ORDER BY abs(freq - prev_freq) DESC, item) AS place
    FROM changes WHERE freq <> prev_freq
)
SELECT run_id, day, place::INTEGER AS rank, item, freq::BIGINT AS freq, prev_freq::BIGINT AS prev_freq,
       change::BIGINT AS change
FROM ranked_changes WHERE place <= top_k
"""

STREAM_HOURLY_PROGRESS = ITEMS + f"""
, hours AS (
    SELECT r.run_id, h.hour FROM runs r
    JOIN (SELECT stream_id, min(recv_ts) AS t0, max(recv_ts) AS t1 FROM item_lines
          GROUP BY stream_id) s ON s.stream_id = r.stream_id
    CROSS JOIN LATERAL (SELECT unnest(range({_HOUR.format(c='s.t0')},
                                            {_HOUR.format(c='s.t1')} + INTERVAL 1 HOUR,
                                            INTERVAL 1 HOUR)) AS hour) h
), timed AS (
    SELECT r.run_id, {_HOUR.format(c='i.recv_ts')} AS hour, i.item,
           i.item BETWEEN r.lo AND r.hi AS inr
    FROM items i JOIN runs r ON r.stream_id = i.stream_id
), hourly AS (
    SELECT run_id, hour, count(*) AS n, count(*) FILTER (WHERE inr) AS n_in FROM timed GROUP BY ALL
), first_seen AS (
    SELECT run_id, hour, count(*) AS n_new FROM (
        SELECT run_id, item, min(hour) AS hour FROM timed WHERE inr GROUP BY ALL
    ) GROUP BY ALL
), hcells AS (
    SELECT t.run_id, t.hour, d.rep,
           ((d.a * (((t.item % 8191) + 8191) % 8191) + d.b) % 8191) % d.width AS bucket,
           sum(CASE WHEN ((d.a * (((t.item % 8191) + 8191) % 8191) + d.b) % 8191) % 2 = 1
                    THEN 1 ELSE -1 END) AS delta
    FROM timed t JOIN draws d ON d.run_id = t.run_id WHERE t.inr GROUP BY ALL
), cell_path AS (
    SELECT run_id, rep, hour, delta,
           sum(delta) OVER (PARTITION BY run_id, rep, bucket ORDER BY hour) AS c
    FROM hcells
), sq_moves AS (
    SELECT run_id, rep, hour, sum(c::HUGEINT * c - (c - delta)::HUGEINT * (c - delta)) AS dsq
    FROM cell_path GROUP BY ALL
), rep_path AS (
    SELECT h.run_id, h.hour, d.rep,
           sum(coalesce(m.dsq, 0)) OVER (PARTITION BY h.run_id, d.rep ORDER BY h.hour)::DOUBLE AS sq
    FROM hours h JOIN draws d ON d.run_id = h.run_id
    LEFT JOIN sq_moves m ON m.run_id = h.run_id AND m.rep = d.rep AND m.hour = h.hour
), f2 AS (
    SELECT run_id, hour, quantile_cont(sq, 0.5) AS f2_est FROM rep_path GROUP BY ALL
)
SELECT h.run_id, h.hour,
       sum(coalesce(x.n, 0)) OVER w::BIGINT AS n_total,
       sum(coalesce(x.n_in, 0)) OVER w::BIGINT AS n_in_range,
       sum(coalesce(f.n_new, 0)) OVER w::BIGINT AS n_distinct,
       coalesce(q.f2_est, 0)::DOUBLE AS f2_est
FROM hours h
LEFT JOIN hourly x ON x.run_id = h.run_id AND x.hour = h.hour
LEFT JOIN first_seen f ON f.run_id = h.run_id AND f.hour = h.hour
LEFT JOIN f2 q ON q.run_id = h.run_id AND q.hour = h.hour
WINDOW w AS (PARTITION BY h.run_id ORDER BY h.hour)
"""

ITEM_STREAM_INGEST = ITEMS + """
SELECT stream_id, seq, recv_ts, item FROM items
"""

STREAM_BATCH_COUNTS = f"""
WITH per_second AS (
    SELECT stream_id, {_SECOND.format(c='recv_ts')} AS batch_start, count(*) AS batch_size
    FROM item_lines GROUP BY ALL
)
SELECT stream_id, batch_start, batch_size::BIGINT AS batch_size,
       sum(batch_size) OVER (PARTITION BY stream_id ORDER BY batch_start)::BIGINT AS n_received
FROM per_second
"""

STREAM_UNTIL_THRESHOLD = BOUNDED_ITEMS + """
SELECT r.run_id, s.cross IS NOT NULL AS reached, coalesce(s.cross, s.last) AS stop_batch,
       t.n_total::BIGINT AS n_total, t.n_in_range::BIGINT AS n_in_range,
       t.n_distinct::BIGINT AS n_distinct
FROM runs r JOIN totals t ON t.run_id = r.run_id LEFT JOIN stops s ON s.run_id = r.run_id
"""

STREAM_TOP_K_ESTIMATES = BOUNDED_ITEMS + """
SELECT run_id, rank::INTEGER AS rank, item, freq::BIGINT AS freq, est_freq::DOUBLE AS est_freq
FROM top_est
"""

STREAM_FREQUENCY_REPORT = BOUNDED_ITEMS + """
SELECT r.run_id, r.stream_id, r.depth::INTEGER AS depth, r.width::INTEGER AS width, r.lo, r.hi,
       r.top_k::INTEGER AS k, t.n_total::BIGINT AS n_total, t.n_in_range::BIGINT AS n_in_range,
       t.n_distinct::BIGINT AS n_distinct, e.avg_rel_error::DOUBLE AS avg_rel_error,
       CASE WHEN t.n_in_range > 0 THEN m.f2::DOUBLE / (t.n_in_range::DOUBLE * t.n_in_range) END
           AS f2_norm,
       CASE WHEN t.n_in_range > 0 THEN m.f2_est / (t.n_in_range::DOUBLE * t.n_in_range) END
           AS f2_est_norm,
       coalesce(s.cross, s.last) AS stop_batch
FROM runs r JOIN totals t ON t.run_id = r.run_id JOIN top_err e ON e.run_id = r.run_id
JOIN moments m ON m.run_id = r.run_id LEFT JOIN stops s ON s.run_id = r.run_id
"""

LIVE_SKETCH_SNAPSHOT = BOUNDED_ITEMS + _SKETCH
