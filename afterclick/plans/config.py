"""Per-advertiser feed configuration."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from afterclick.operators.feeds import DEFAULT_ACCOUNT, SecondaryAccount
from afterclick.plans.environment import Environment, click_carriers
from afterclick.plans.feed_job import FeedJob
from afterclick.rule import DEFAULT_RULE, ActivationRule
from afterclick.sources.exports import DEFAULT_API, DEFAULT_ENV, validate_label
from afterclick.sources.inputs import DataDir, Inputs
from afterclick.sources.schemas import SOURCES
from afterclick.sources.workspace import resolve_output_folder


@dataclass(frozen=True)
class FeedConfig:
    """An advertiser's source tables, activation rule, secondary account and upload profile (``api`` and ``env``).

    A configuration with a ``name`` stores its environments in ``root/name`` and does not inherit the data folder's
    ledger, which belongs to another advertiser. ``carriers`` is the folder maintained by ``stream_click_carriers``;
    if set, the ledger step reads it instead of the full history. The configuration is validated on construction.
    """

    name: str | None = None
    sources: tuple[str, ...] = SOURCES
    rule: ActivationRule = DEFAULT_RULE
    account: SecondaryAccount = DEFAULT_ACCOUNT
    api: str = DEFAULT_API
    env: str = DEFAULT_ENV
    carriers: str | None = None

    def __post_init__(self) -> None:
        validate_label(self.api)
        validate_label(self.env)
        if (
            isinstance(self.sources, str)
            or not self.sources
            or len(set(self.sources)) < len(self.sources)
        ):
            raise ValueError("sources must list at least one table, and none twice")
        for name in (*self.sources, *([] if self.name is None else [self.name])):
            if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
                raise ValueError(f"{name!r} cannot name a table or a folder")

    @classmethod
    def read(cls, path: str) -> FeedConfig:
        """Load a JSON config file, with ``rule`` and ``account`` as nested objects. Omitted keys use their defaults."""

        def lists_to_tuples(values: dict[str, Any]) -> dict[str, Any]:
            return {
                key: tuple(value) if isinstance(value, list) else value
                for key, value in values.items()
            }

        values = json.loads(Path(path).read_text("utf-8"), object_hook=lists_to_tuples)
        rule = ActivationRule(**values.pop("rule", {}))
        account = SecondaryAccount(**values.pop("account", {}))
        return cls(rule=rule, account=account, **values)

    def environment(self, spark: SparkSession, root: str | None) -> Environment:
        """Return the environment that holds this configuration's tables and exports."""
        root = resolve_output_folder(spark, root, "feeds")
        return Environment(
            spark, f"{root}/{self.name}" if self.name else root, self.env, self.api
        )

    def job(
        self, spark: SparkSession, data_dir: DataDir, root: str | None, **options: Any
    ) -> FeedJob:
        """Build a ``FeedJob`` with any extra ``options``. Fails before any write if a source lacks a feed column."""
        inputs = Inputs(spark, data_dir, self.sources)
        env = self.environment(spark, root)
        options |= {"rule": self.rule, "account": self.account}
        if self.carriers:
            carriers_table = click_carriers(spark, self.carriers)
            if not carriers_table.exists():
                raise FileNotFoundError(
                    f"there is no table of click carriers in {self.carriers}"
                )
            options["click_carriers"] = carriers_table.versions()
        return (
            FeedJob(env, inputs.checked_events(), **options)
            if self.name
            else FeedJob.over(inputs, env, **options)
        )


DEFAULT_CONFIG = FeedConfig()
