"""Reference definitions of the jobs in DuckDB SQL over the landed tables.

``decoded_tables.sql`` decodes the landing into ``transactions``, ``token_transfers`` and
``registry`` CTEs; each ``<job>.sql`` continues that WITH list and ends in a SELECT. The
test suite runs them with DuckDB against the same Parquet files and compares the rows
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PRELUDE = "decoded_tables"

# Jobs with a reference definition. ingest_rejects is compared on its key columns only,
# since the wording of a reason is free.
REFERENCE_JOBS = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(job: str) -> str:
    """The full DuckDB statement for ``job``."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    body = (SQL_DIR / f"{job}.sql").read_text()
    return prelude.rstrip() + "\n" + body
