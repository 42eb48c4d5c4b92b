"""Reference SQL for the queries, in DuckDB's dialect.

Each ``caskflow/plans/NAME.sql`` states what query NAME returns over views named after
the raw tables (purchases, purchase_prices, retail_sales, vendor_invoice). The tests
run them on DuckDB and compare with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "plans"


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
