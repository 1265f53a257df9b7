"""Readers, parsers, the keyed paper table and text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeloom.functions.ids import empty_if_null
