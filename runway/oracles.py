"""Reference SQL by query name (see ``runway.plans.reference_sql``)."""

from runway.plans.reference_sql import QUERIES


def all_sql() -> dict[str, str]:
    return dict(QUERIES)
