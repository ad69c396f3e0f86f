"""Run configuration of the nightly jobs.

These are the parameters a scheduler passes to each job; the values are the
run of 2024-04-28 (day key 19841), whose week is 2024-04-22 to 2024-04-28 and
whose history span starts 2024-02-11 (day key 19764).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from shelfspark.operators.oos import GapRule, Versions

# Classification rule: min gap 3 days, history limit 365 days, spikes hold
# 14 days after reset, main threshold scaled by 0.8, retailers 1 and 2.
GAP_RULE = GapRule(
    min_gap=3, history_limit=365, spike_duration=14, threshold_factor=0.8, retailers=(1, 2)
)

RUN_DAY = 19841
# Parameter versions read by the run day: thresholds and spikes of the run
# day, velocity of the year ending on it (base = current - 364).
RUN_VERSIONS = Versions(
    threshold_day=19841, base_day=19477, curr_day=19841, spike_day=19841, reset_day=19841
)
WEEK = (19835, 19841)
HISTORY = (19764, 19841)

# Seed of the MD5 tie-breaks and the in-stock uplift of the relabelling.
SEED = 20200501
UPLIFT = Decimal("1.1")


@dataclass(frozen=True)
class OsaRun:
    """Dates of the on-shelf-availability loads."""

    today: date = date(2024, 4, 30)
    reload_days: int = 38
    regions: tuple[str, ...] = ("east", "west", "central", "north")
    lag_days: int = 2

    @property
    def visible_batch(self) -> int:
        """Deliveries up to today's batch id (``yyyyMMdd``) are visible."""
        return int(self.today.strftime("%Y%m%d"))


@dataclass(frozen=True)
class OosRun:
    """One run of the out-of-stock jobs over an inclusive day range."""

    first: int = WEEK[0]
    last: int = WEEK[1]
    rule: GapRule = GAP_RULE
    versions: Versions | None = RUN_VERSIONS
    seed: int = SEED
    uplift: Decimal = UPLIFT

    def key(self) -> str:
        v = self.versions
        parts = [self.first, self.last, self.rule, v, self.seed, self.uplift]
        return "|".join(str(p) for p in parts)
