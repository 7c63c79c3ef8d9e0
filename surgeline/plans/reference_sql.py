"""DuckDB statements that state what some jobs return, used to test them.

Each statement lives in ``sql/<what it computes>.sql`` beside this module and
reads the input tables as views of the same names.  Statements over the
change topic read ``decoded_changes``, which ``statement`` defines from
``sql/decoded_changes.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

TABLES = (
    "products", "shop_orders", "order_changes", "change_receipts", "order_snapshots", "feature_requests",
    "demand_requests", "drift_baseline", "model_runs", "run_params", "run_metrics",
)


def text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The full statement for ``name``, with the shared decoded-topic view inlined."""
    body = text(name)
    if "decoded_changes" not in body or name == "decoded_changes":
        return body
    lines = body.splitlines()
    comments = [ln for ln in lines if ln.startswith("--")]
    rest = "\n".join(ln for ln in lines if not ln.startswith("--")).lstrip()
    shared = f"decoded_changes AS ({text('decoded_changes')})"
    if rest.upper().startswith("WITH "):
        rest = f"WITH {shared},\n{rest[5:]}"
    else:
        rest = f"WITH {shared}\n{rest}"
    return "\n".join(comments + [rest])
