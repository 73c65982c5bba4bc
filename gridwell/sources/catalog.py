"""The sensor catalog: which files a recording holds and how they map onto a grid.

The catalog is a fixed, tiny table (one row per sensor file); it does not
grow with the data, so reading it to the driver to build column expressions
is safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Channel:
    """One grid column: the values of ``channel`` from (``sensor``, ``device``)."""

    name: str
    sensor: str
    device: str | None
    channel: str
    position: int


def catalog_rows(catalog: DataFrame) -> list[dict]:
    return [r.asDict() for r in catalog.collect()]


def grid_channels(catalog: DataFrame, family: str) -> list[Channel]:
    """Channel columns of a grid, sorted by prefix, then catalog channel order.

    Label files (whose prefix names an indicator family, not values) and
    files that are not loaded are left out.
    """
    out = []
    for r in catalog_rows(catalog):
        if r["family"] != family or not r["loaded"] or r["grid_prefix"] is None:
            continue
        if r["device"] is None:
            continue
        for i, ch in enumerate(r["channels"]):
            out.append(Channel(r["grid_prefix"] + ch, r["sensor"], r["device"], ch, i))
    return sorted(out, key=lambda c: (c.name[: len(c.name) - len(c.channel)], c.position))


def study_sensors(catalog: DataFrame) -> dict[str, list[str]]:
    """Loaded study sensors and their channel lists, by sensor name."""
    return {r["sensor"]: list(r["channels"]) for r in catalog_rows(catalog)
            if r["family"] == "study" and r["loaded"]}
