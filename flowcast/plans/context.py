"""Lazy access to one input folder's feeds and the tables derived from them.

Every accessor returns a lazy DataFrame built from the raw feeds, so a report
that needs the daily table plans the whole path (scan, version choice,
roll-up) and Catalyst prunes columns and pushes filters down to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from flowcast.config import DEFAULT, Settings
from flowcast.operators import daily as daily_ops
from flowcast.operators import ingest
from flowcast.sources import feeds
from flowcast.sources.calendar import clean_holidays
from flowcast.sources.schemas import RATE_COLUMNS, YIELD_COLUMNS
from flowcast.sources.store import Store


@dataclass
class Inputs:
    spark: SparkSession
    data_dir: str
    settings: Settings = field(default_factory=lambda: DEFAULT)

    @property
    def period(self):
        return self.settings.period

    def store(self) -> Store:
        return Store.for_inputs(self.spark, self.data_dir)

    # raw feeds
    def raw(self, name: str) -> DataFrame:
        return feeds.read_feed(self.spark, self.data_dir, name)

    def fingerprint(self, names: tuple[str, ...]) -> str:
        """Combined identity of several feeds' files ("" when one cannot be listed)."""
        try:
            return "+".join(feeds.fingerprint(self.spark, self.data_dir, n) for n in names)
        except Exception:
            return ""

    # cleaned tables
    def stored_ledger(self) -> DataFrame | None:
        """The ledger the ingest job stored, while the raw feed is unchanged since."""
        try:
            source = feeds.fingerprint(self.spark, self.data_dir, "ledger")
        except Exception:
            return None
        return self.store().read_fresh("ledger", source)

    def current_ledger(self) -> DataFrame:
        """The current ledger: the stored ingest output when fresh, else derived from the raw feed."""
        stored = self.stored_ledger()
        return stored if stored is not None else ingest.current_ledger(self.raw("ledger"))

    def span_ledger(self) -> DataFrame:
        """Current ledger rows of the modelling span; the span filter reaches the scan."""
        p = self.period
        stored = self.stored_ledger()
        if stored is not None:
            return ingest.in_span(stored, p.start, p.cutoff)
        raw = ingest.raw_day_between(self.raw("ledger"), p.start, p.cutoff)
        return ingest.in_span(ingest.current_ledger(raw), p.start, p.cutoff)

    def profiles(self) -> DataFrame:
        return ingest.stored_profiles(self.raw("profiles"))

    def fund_yields(self) -> DataFrame:
        return ingest.market_feed(self.raw("fund_yields"), YIELD_COLUMNS)

    def interbank_rates(self) -> DataFrame:
        return ingest.market_feed(self.raw("interbank_rates"), RATE_COLUMNS)

    def holidays(self) -> DataFrame:
        return clean_holidays(self.raw("holidays"))

    def daily(self) -> DataFrame:
        p = self.period
        return daily_ops.daily_totals(self.span_ledger(), p.start, p.cutoff)

    def ledger_with(self, cols: tuple[str, ...]) -> DataFrame:
        """Span ledger rows with profile attributes (NULL without a stored profile)."""
        return daily_ops.with_profile(self.span_ledger(), self.profiles(), cols)

    def city_daily(self) -> DataFrame:
        p = self.period
        rows = self.ledger_with(("city",))
        agg = daily_ops.daily_aggregates(
            rows, ("city",), sums=("total_purchase", "total_redeem"), balance=False
        )
        return daily_ops.densify(agg, p.start, p.cutoff, ("city",))
