"""Model registry storage: an event log and the alias table derived from it.

The log is the source of truth. Each change is committed to it atomically before the derived tables are updated.
If a job is interrupted in between, rerunning it repairs the derived tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.operators import registry
from foldline.operators.ordering import Ordered
from foldline.session import run_concurrently, materialize
from foldline.sources.tables import FIRST_GENERATED_ID
from foldline.workspace import Workspace, utc_now

_ALIASES_SCHEMA = (
    "model_name string, n_versions bigint, champion bigint, challenger bigint, prev_champion bigint, "
    "last_call struct<occurred_at: timestamp_ntz, event_id: bigint>"
)
_PROMOTIONS_SCHEMA = "event_id bigint, model_name string, promoted boolean, old_champion bigint, new_champion bigint"


def read_history(workspace: Workspace, model_name: str | None = None) -> DataFrame:
    """Replay the events of all models, or only of ``model_name``, which must have a registered version."""
    return registry.replay_events(
        registry.filter_model_events(workspace.read("registry_events"), model_name)
    )


class Registry:
    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        # Registrations made through this class also record their source experiment.
        self.log = workspace.additions("registry_events", "experiment_id bigint")
        self.aliases = workspace.table(
            "registry_aliases", _ALIASES_SCHEMA, ["model_name"]
        )
        self.promotions = workspace.table(
            "registry_promotions", _PROMOTIONS_SCHEMA, ["event_id"]
        )

    def state(self) -> DataFrame:
        """Return the stored version count and aliases of each model."""
        return self.aliases.read().drop("last_call")

    def refresh(self, events: DataFrame) -> DataFrame:
        """Update aliases and return the replayed history. ``events`` must include all events for its models."""
        history = registry.replay_events(events)
        self.aliases.upsert(registry.state_with_last_event(history))
        return history

    def catch_up(self) -> None:
        """Copy pending events from the input table to the log and refresh every model's aliases."""
        if not (pending_events := self._uncopied()).isEmpty():
            self.log.append(pending_events)
        if self.log.exists():
            self.refresh(self.log.read())

    def absorb(self, incoming: DataFrame) -> None:
        """Ingest external events. Call ``catch_up`` first.

        Events are applied incrementally to the stored aliases. Only models with a late event are fully replayed.
        """
        self.log.append_new(
            _with_null_experiment_id(incoming), self.log.within(incoming, "occurred_at")
        )
        first_events = incoming.groupBy("model_name").agg(
            F.min(registry.event_order_key()).alias("first_call")
        )
        state = materialize(
            self.aliases.read(self.aliases.near(incoming, "model_name")).join(
                first_events, "model_name"
            )
        )
        in_order = F.col("first_call") > F.col("last_call")
        events = incoming
        models_to_replay = state.filter(~in_order)
        if not models_to_replay.isEmpty():
            events = incoming.unionByName(
                self.log.matching(models_to_replay, "model_name").drop("experiment_id")
            )
        self.aliases.upsert(
            registry.apply_events_to_state(state.filter(in_order), events)
        )

    def register(
        self, selected_runs: DataFrame, model_name: str, op: str = registry.REGISTER
    ) -> DataFrame:
        """Register (experiment_id, created_at, run_id) rows, oldest experiment first, skipping registered runs.

        Returns (experiment_id, run_id, version, alias) for all runs this store has registered as ``model_name``.
        """
        model_filter = F.col("model_name") == model_name
        new_runs = selected_runs.join(
            self.log.read(model_filter), ["experiment_id", "run_id"], "left_anti"
        )
        events = new_runs.select(
            "experiment_id",
            "created_at",
            "run_id",
            F.lit(model_name).alias("model_name"),
        )
        self._append(
            events.withColumn("op", F.lit(op)), ["created_at", "experiment_id"]
        )
        registered = (
            self.refresh(self.log.read())
            .filter(model_filter)
            .dropna(subset="experiment_id")
        )
        return registered.select(
            "experiment_id", "run_id", "version", F.col("alias_given").alias("alias")
        )

    def promote(
        self, models: DataFrame, keep_prev: bool = True, clear_challenger: bool = True
    ) -> None:
        """Promote the challenger of each ``model_name`` to champion."""
        options = {
            "op": registry.PROMOTE,
            "keep_prev": keep_prev,
            "clear_challenger": clear_challenger,
        }
        events = models.select(
            "model_name", *[F.lit(value).alias(name) for name, value in options.items()]
        )
        self._append(events, ["model_name"])
        history = materialize(registry.replay_events(self.log.read()))
        run_concurrently(
            self.workspace.spark,
            lambda: self.aliases.upsert(registry.state_with_last_event(history)),
            lambda: self.promotions.append_new(registry.promotions(history)),
        )

    def _append(self, events: DataFrame, order_by: Sequence[str]) -> None:
        """Commit pending input events, then ``events``, sequenced by ``order_by`` after all existing events."""
        pending_events = materialize(self._uncopied())
        last_id, event_time = (
            self.log.read()
            .unionByName(pending_events)
            .agg(
                F.zeroifnull(F.max("event_id")),
                F.greatest(F.max("occurred_at"), utc_now()).cast("string"),
            )
            .first()
        )
        first_id = max(last_id + 1, FIRST_GENERATED_ID)
        metadata = {
            "event_id": first_id + F.col("position"),
            "occurred_at": F.lit(event_time).cast("timestamp_ntz"),
        }
        sequenced_events = (
            Ordered.by(events, [], order_by).numbered("position").withColumns(metadata)
        )
        self.log.append(
            pending_events.unionByName(sequenced_events, allowMissingColumns=True)
        )

    def _uncopied(self) -> DataFrame:
        return self.log.unseen(
            _with_null_experiment_id(
                self.workspace.given("registry_events", optional=True)
            )
        ).distinct()


def _with_null_experiment_id(events: DataFrame) -> DataFrame:
    return events.withColumn("experiment_id", F.lit(None).cast("bigint"))
