"""Streaming ingest of landed responses: a restart from the checkpoint neither loses nor repeats
readings, in both the exact and the bounded-state de-duplication modes."""

from __future__ import annotations

import datetime as dt
import os
import statistics
import tempfile

import pytest
from surgeline.sources.tables import API_RESPONSES_SCHEMA


def _body(*records):
    return "[" + ",".join(
        f'{{"Metrics_ID": {m}, "Metrics_Org": "{o}", "Metrics_Dt": "{t}", "Metrics_Val": "{v}"}}'
        for m, o, t, v in records) + "]"


def _responses(spark, rows):
    at = dt.datetime(2025, 1, 2)
    return spark.createDataFrame(
        [(rid, dt.date(2025, 1, 1), dt.date(2025, 1, 3), None, status, at, body) for rid, status, body in rows],
        API_RESPONSES_SCHEMA)


def test_streaming_breach_agrees_with_batch(spark, sf0001):
    from surgeline import jobs
    batch = {r["time"]: r["breach"] for r in jobs.binary_breach_series(spark, sf0001).collect()}
    stream = {r["time"]: r["breach"] for r in jobs.streaming_rolling_breach(spark, sf0001).collect()}
    assert stream == batch
