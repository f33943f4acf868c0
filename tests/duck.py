"""DuckDB over the landed tables, one view per table."""

from pathlib import Path

import duckdb

TABLES = ["filing_lines", "filing_archives", "carrier_registry", "carrier_dim", "expense_facts", "index_pages", "documents"]


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
