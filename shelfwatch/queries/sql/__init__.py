"""Plain, unoptimised DuckDB statements of what the queries return. The tests compare the two.

They read the tables as views under their own names and work in epoch microseconds. A statement
may select from any shared step in ``steps/``, which ``load`` puts in front of it.
"""

import re
from importlib.resources import files

_ORDERED_STEPS = (
    "ledger",
    "rejections",
    "timeline",
    "timed_rejections",
    "hopping_hits",
    "hopping_counts",
    "closed_alerts",
)


def load(name: str) -> str:
    """The statement in ``<name>.sql``, complete with the steps it uses."""
    folder = files(__package__)
    statement = (folder / f"{name}.sql").read_text()
    steps: list[str] = []
    for step in reversed(_ORDERED_STEPS):
        if re.search(rf"\b(FROM|JOIN) {step}\b", statement + "".join(steps)):
            body = (folder / "steps" / f"{step}.sql").read_text()
            steps.insert(0, f"{step} AS MATERIALIZED (\n{body})")
    if not steps:
        return statement
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM (\n{statement})"
