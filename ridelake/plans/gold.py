"""Gold tables of one source folder, each built from its own inputs when a question first reads it.

A table is written once as Parquet under the lake, in a folder named for the state of the
sources it reads.  Questions then scan only the columns they need, and a bad row
in one source can't fail a question that reads another.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.star import DEFAULT_AS_OF, dim_stations, dim_users, fact_payments, fact_trips
from ridelake.session import lake_root
from ridelake.sources.landing import entity_path, read_entity
from ridelake.sources.tables import source_state, stored_once


class SourceStar:
    """The four gold tables that questions read (see :class:`ridelake.operators.star.Star`)."""

    def __init__(
        self, spark: SparkSession, source_dir: str, fmt: str = "parquet", as_of: str | dt.date = DEFAULT_AS_OF, checked: bool = True
    ):
        """Without ``checked`` the facts keep rows that lack a required column, for audits to report."""
        self.spark, self.source_dir, self.fmt, self.as_of, self.checked = spark, source_dir, fmt, as_of, checked

    def _fact(self, name: str) -> str:
        return name if self.checked else f"unchecked_{name}"

    def _stored(self, table: str, build: Callable[..., DataFrame], *entities: str) -> DataFrame:
        states = [source_state(self.spark, entity_path(self.source_dir, e, self.fmt)) for e in entities]
        tag = hashlib.sha1(repr((states, str(self.as_of))).encode()).hexdigest()[:16]
        folder = f"{lake_root(self.spark)}/gold_by_source/{table}-{tag}"
        return stored_once(self.spark, folder, lambda: build(*(read_entity(self.spark, self.source_dir, e, self.fmt) for e in entities)))

    @cached_property
    def trips(self) -> DataFrame:
        build = lambda trips, riders: fact_trips(trips, riders, self.as_of, checked=self.checked)
        return self._stored(self._fact("trips"), build, "trips", "riders")

    @cached_property
    def payments(self) -> DataFrame:
        build = lambda payments, riders: fact_payments(payments, riders, self.checked)
        return self._stored(self._fact("payments"), build, "payments", "riders")

    @cached_property
    def users(self) -> DataFrame:
        return self._stored("users", dim_users, "riders")

    @cached_property
    def stations(self) -> DataFrame:
        return self._stored("stations", dim_stations, "stations")
