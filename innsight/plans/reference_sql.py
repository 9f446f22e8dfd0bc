"""Plain-SQL statements of what some jobs return, for checking them.

Each ``sql/<job>.sql`` file states a job's result in DuckDB SQL over the raw
extracts registered as views named after their tables. They share
``operational_tables.sql`` (the load's outcome as common table expressions)
and, for warehouse reports, ``booking_facts.sql``. They are deliberately
written independently of the Spark code, as row-at-a-time SQL, so that
agreement between the two is evidence both are right.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_PRELUDES = ("operational_tables", "booking_facts", "raw_rule_violations")
_USES_FACTS = {
    "quarterly_revenue",
    "loyalty_tier_summary",
    "monthly_occupancy",
    "room_type_revenue_mix",
    "reconcile_warehouse",
    "build_warehouse",
}
_USES_VIOLATIONS = {
    "validate_operational",
    "rejection_summary",
    "check_not_null",
    "check_value_rules",
    "check_lengths_and_types",
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()


# Jobs whose result equals another job's (a stream and its batch twin, an
# audit and the run it audits).
_SAME_AS = {
    "audit_operational": "load_operational",
    "resume_load_operational": "load_operational",
    "audit_warehouse": "build_warehouse",
    "resume_build_warehouse": "build_warehouse",
    "stream_monthly_hotel_revenue": "monthly_hotel_revenue",
    "stream_payment_trends": "payment_trends",
}
# The ten published reports of a nightly run.
_NIGHTLY_REPORTS = (
    "monthly_hotel_revenue",
    "top_guests",
    "available_rooms",
    "cancellation_rates",
    "payment_refund_summary",
    "quarterly_revenue",
    "loyalty_tier_summary",
    "payment_trends",
    "monthly_occupancy",
    "room_type_revenue_mix",
)


def available() -> list[str]:
    own = {p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _PRELUDES}
    return sorted(own | set(_SAME_AS) | {"nightly_refresh"})


def _with_ctes(body: str, facts: bool, violations: bool) -> str:
    ctes = [_read("operational_tables")]
    if facts:
        ctes.append(_read("booking_facts"))
    if violations:
        ctes.append(_read("raw_rule_violations"))
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n) AS result"


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job ``name``."""
    if name == "nightly_refresh":
        body = "\nUNION ALL\n".join(
            f"SELECT '{r}' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM ({_read(r)})"
            for r in _NIGHTLY_REPORTS
        )
        return _with_ctes(body, facts=True, violations=False)
    name = _SAME_AS.get(name, name)
    return _with_ctes(_read(name), name in _USES_FACTS, name in _USES_VIOLATIONS)

