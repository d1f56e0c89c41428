"""Report definitions. Each report takes ``Tables`` and keyword parameters and returns a DataFrame."""

from carrel.reports import (
    audit,
    catalogue,
    circulation,
    counts,
    demand,
    habits,
    holdings,
    holds,
    housekeeping,
    interlibrary,
    items,
    loans,
    lookups,
    network,
    patrons,
    quality,
    readership,
    settings,
    stock,
    usage,
)

__all__ = [
    "audit",
    "catalogue",
    "circulation",
    "counts",
    "demand",
    "habits",
    "holdings",
    "holds",
    "housekeeping",
    "interlibrary",
    "items",
    "loans",
    "lookups",
    "network",
    "patrons",
    "quality",
    "readership",
    "settings",
    "stock",
    "usage",
]
