"""Names for helper columns that no column of the caller has."""

from __future__ import annotations

from collections.abc import Iterable


def free_names(taken: Iterable[str], *wanted: str) -> list[str]:
    """The wanted names, each with as many underscores appended as it takes to be new.  Case is ignored."""
    used = {name.lower() for name in taken}
    out = []
    for name in wanted:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        out.append(name)
    return out
