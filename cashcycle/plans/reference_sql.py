"""Reference SQL kept beside the jobs it checks.

Each ``<job name>.sql`` file states, in plain SQL over the tables registered as
views under their own names, what the job of that name returns. They serve as
independent oracles in tests; jobs never execute them.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("cashcycle.operators", "cashcycle.sources", "cashcycle.plans")


def reference_sql() -> dict[str, str]:
    """Job name -> its reference SQL."""
    out = {}
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
