"""Query-level jobs: each takes ``(spark, root)`` and returns a DataFrame.

``graphs`` and ``ingest`` cover edge data, ``items`` the frequency
statistics; ``graphs_sql`` and ``items_sql`` state the exact results in
SQL for tests.
"""
