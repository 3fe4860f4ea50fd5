"""Entry points that run each job on a data lake snapshot, as functions of ``(spark, sf_dir)``.

``sf_dir`` is the snapshot directory. It is never modified: jobs write to a fresh workspace.
Where a result can be expressed in SQL, a constant next to the function holds the DuckDB query.
"""
