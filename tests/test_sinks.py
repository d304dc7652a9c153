"""Sinks as exact round trips: CSV export and the relational database."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from loomledger.plans import jobs
from loomledger.sources.tables import read_table

SCHEMA = "name string, note string, day date, amount decimal(12,2), at timestamp_ntz, n long"


def test_jdbc_round_trip_equals_input(spark, small_dir):
    back = jobs.jdbc_roundtrip(spark, small_dir)
    source = read_table(spark, small_dir, "sales_transactions")
    assert back.schema.simpleString() == source.select(*back.columns).schema.simpleString()
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
