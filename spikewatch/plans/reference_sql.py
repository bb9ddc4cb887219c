"""Reference SQL (DuckDB) for the batch jobs, used to test them.

Each query's SQL lives in ``sql/<query>.sql`` and reads the log tables
``ticker_log`` and ``candle_log`` by name. A query body runs after the shared
decoding prelude (``sql/decoded_logs.sql``), which defines ``tick`` and
``candle``; bodies that need more steps start with further ``, name AS (...)``
definitions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "decoded_logs"


def body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def with_inputs(inputs: str, name: str) -> str:
    """A full statement: ``WITH <inputs>`` followed by the query body."""
    text = body(name).lstrip()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    text = "\n".join(lines).lstrip()
    return f"WITH {inputs.strip()}\n{text}"


def reference_sql(name: str) -> str:
    """The full DuckDB statement for a query over the log tables."""
    return with_inputs(body(PRELUDE), name)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)
