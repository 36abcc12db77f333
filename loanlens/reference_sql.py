"""Reference SQL kept beside the operators.

Some queries have a plain-SQL statement of what they return, written for
DuckDB over the same tables registered as views under their names. Tests
compare each Spark job with its statement.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Every reference statement in the package, by query name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def sql_text(name: str) -> str:
    return sql_files()[name].read_text()


# The per-table statements whose features the client feature table appends,
# in column order.
FEATURE_TABLE_PARTS = ("previous_application_features", "bureau_features",
                       "pos_cash_features", "installment_features")


def feature_table_sql() -> str:
    """The client feature table as one statement: every distinct application
    row, then each per-table statement's features, left-joined on the client."""
    parts = [f"LEFT JOIN (\n{sql_text(name)}\n) t{i} ON t{i}.SK_ID_CURR = a.SK_ID_CURR"
             for i, name in enumerate(FEATURE_TABLE_PARTS)]
    columns = ", ".join(["a.*"] + [f"t{i}.* EXCLUDE (SK_ID_CURR)" for i in range(len(parts))])
    return (f"SELECT {columns}\nFROM (SELECT DISTINCT * FROM application) a\n" + "\n".join(parts))
