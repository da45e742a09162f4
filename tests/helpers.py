"""Helpers for building small message frames in tests."""

from __future__ import annotations

import datetime as dt

from relayform.sources.topics import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def frame(spark, values, headers=None, keys=None, timestamps=None):
    """A message frame of the given values: keys k0.., offsets 0.., topic "t", partition 0."""
    rows = []
    for i, v in enumerate(values):
        rows.append(
            (
                keys[i] if keys else f"k{i}",
                v,
                "t",
                0,
                i,
                timestamps[i] if timestamps else T0,
                0,
                headers[i] if headers else None,
            )
        )
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
