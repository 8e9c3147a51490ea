"""The job that builds feed shards, ledger shards and exports from events, for one day or for several in order."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from afterclick.days import DayRange, Schedule, day_number
from afterclick.functions.times import first_run_day_at_or_after
from afterclick.operators.feeds import (
    DEFAULT_ACCOUNT,
    SecondaryAccount,
    last_touches,
    offered_ids,
    build_primary_feed,
    build_secondary_feed,
    filter_last_touches,
)
from afterclick.operators.ledger import (
    find_click_users,
    filter_unreported,
    users_among,
    users_behind,
)
from afterclick.operators.windows import DailyWindows
from afterclick.plans.environment import Environment
from afterclick.rule import DEFAULT_RULE, ActivationRule
from afterclick.session import run_concurrently
from afterclick.sources.inputs import Inputs
from afterclick.sources.shards import before
from afterclick.sources.workspace import Workspace

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedJob:
    """Builds feeds from ``events`` and writes them to ``env``.

    Daily runs are idempotent: each reads only earlier days' ledger shards and overwrites its own output, so it can be
    retried after a failure at any point.

    ``inherited_ledger`` holds ledger shards stored outside the environment; the environment's own shard for a day takes
    precedence. With a ``schedule``, each day uses only the events loaded by the start of its run.

    A ledger shard needs every user ever associated with a click id, which requires a full history scan. To avoid it,
    pass ``click_carriers``: an up-to-date table of ``operators.ledger.carriers``, such as the one maintained by
    ``stream_click_carriers``.

    If the previous run failed before writing its ledger shard, its users would be reported again. The job raises an
    error in that case, unless ``after_unfinished`` is set.
    """

    env: Environment
    events: DataFrame
    inherited_ledger: DataFrame | None = None
    click_carriers: DataFrame | None = None
    rule: ActivationRule = DEFAULT_RULE
    account: SecondaryAccount = DEFAULT_ACCOUNT
    schedule: Schedule | None = None
    with_secondary: bool = True
    with_exports: bool = True
    after_unfinished: bool = False

    @classmethod
    def over(cls, inputs: Inputs, env: Environment, **options: Any) -> FeedJob:
        """Create a job from a data folder's events, inheriting the folder's ledger if it has one."""
        ledger = inputs.stored_ledger() if inputs.has_stored_ledger() else None
        return cls(env, inputs.checked_events(), ledger, **options)

    @property
    def history(self) -> DataFrame:
        """The rows that map click ids to users."""
        return self.events if self.click_carriers is None else self.click_carriers

    def ledger_before(self, day: str) -> DataFrame:
        """Return the ledger entries before ``day``, whose users must be excluded from its primary feed.

        A missing ledger (e.g. from a mistyped root) raises an error, since treating it as empty would report every user
        again.
        """
        ledger = self.env.ledger.read()
        if self.inherited_ledger is not None:
            ledger = ledger.unionByName(self.env.ledger.lacking(self.inherited_ledger))
        elif not self.env.ledger.exists():
            raise FileNotFoundError(
                f"there is no ledger in {self.env.folder}; set the environment up first"
            )
        if unfinished_day := self.env.stopped_before(day):
            if not self.after_unfinished:
                raise RuntimeError(
                    f"the run of {unfinished_day} did not finish; run it again before {day}"
                )
            _log.warning(
                "the run of %s did not finish, so its users may be reported again",
                unfinished_day,
            )
        return before(ledger, day)

    def write_primary(self, day: str) -> None:
        """Overwrite only the day's primary shard."""
        days = DayRange(day, day)
        feed = build_primary_feed(
            last_touches(self.events, self._windows(days)), self.ledger_before(day)
        )
        self.env.mark_started(days)
        self.env.primary.replace_shard(day, feed)

    def write_secondary(self, days: DayRange) -> None:
        """Overwrite only the secondary shards for ``days``, in a single pass over the events."""
        click_ids = offered_ids(self.events, self._windows(days), self.account)
        with Workspace(self.env.spark) as workspace:
            click_ids = (
                workspace.store(click_ids, "day") if len(days) > 1 else click_ids
            )
            run_concurrently(
                self.env.spark,
                *(
                    partial(self._secondary_steps, day, click_ids, export=False)
                    for day in days
                ),
            )

    def run(self, days: DayRange) -> None:
        """Run each day in order, suppressing users recorded in the ledger on earlier days.

        Only the suppression is sequential. Events are aggregated once for all days, and the daily loop reads the small
        intermediate tables. The CSV export holds a single day, so the last day is published unless a later one exists.
        """
        windows = self._windows(days)
        ledger = self.ledger_before(days.first)
        partition_cols = ["day"] if len(days) > 1 else []
        self.env.mark_started(days)
        with Workspace(self.env.spark) as workspace:
            click_ids = None
            if self.with_secondary:
                click_ids = workspace.store(
                    offered_ids(self.events, windows, self.account), *partition_cols
                )
            touches = (
                last_touches(self.events, windows)
                if click_ids is None
                else filter_last_touches(click_ids)
            )
            candidates, click_users = filter_unreported(touches, ledger), None
            if partition_cols:
                candidates = workspace.store(candidates, *partition_cols)
                click_users = workspace.store(
                    find_click_users(
                        candidates.select("click_id").distinct(), self.history
                    )
                )

            finished_days: list[str] = []
            for day in days:
                steps = [
                    partial(
                        self._primary_steps,
                        day,
                        candidates,
                        click_users,
                        self.env.ledger.read_shards(*finished_days),
                    )
                ]
                if click_ids is not None:
                    steps.append(
                        partial(
                            self._secondary_steps,
                            day,
                            click_ids,
                            self.with_exports and day == days.last,
                        )
                    )
                run_concurrently(self.env.spark, *steps)
                self.env.mark_finished(day)
                finished_days.append(day)
                _log.info("finished %s in %s", day, self.env.folder)

    def resume(self, days: DayRange) -> None:
        """Resume from the first unfinished day in the range, if any."""
        if remaining_days := self.env.unfinished(days):
            self.run(remaining_days)

    def _windows(self, days: DayRange) -> DailyWindows:
        return DailyWindows(days, self.rule, self.schedule)

    def _primary_steps(
        self,
        day: str,
        candidates: DataFrame,
        click_users: DataFrame | None,
        recent_ledger: DataFrame,
    ) -> None:
        env, day_num = self.env, day_number(day)
        env.primary.replace_shard(
            day,
            build_primary_feed(candidates.filter(f"day = {day_num}"), recent_ledger),
        )
        shard = env.primary.read_shards(day)
        find_users, lookup = (
            (users_behind, self.history)
            if click_users is None
            else (users_among, click_users)
        )
        if self.schedule:
            lookup = lookup.filter(
                isnull("loaded_at")
                | (first_run_day_at_or_after("loaded_at", self.schedule) <= day_num)
            )
        steps = [partial(env.ledger.replace_shard, day, find_users(shard, lookup))]
        if self.with_exports:
            steps.append(partial(env.ndjson.replace_day, day, shard))
        run_concurrently(env.spark, *steps)

    def _secondary_steps(self, day: str, click_ids: DataFrame, export: bool) -> None:
        feed = build_secondary_feed(
            click_ids.filter(f"day = {day_number(day)}"), self.account
        )
        self.env.secondary.replace_shard(day, feed.drop("day"))
        if export:
            self.env.publish_secondary(day)
