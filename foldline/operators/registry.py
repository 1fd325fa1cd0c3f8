"""Model registry state, derived from the registry event log.

Events are applied in order of ``occurred_at``, then ``event_id``:

* ``register`` adds the next version as champion if there is none, otherwise as challenger;
* ``register_manual`` adds it as challenger, and ``register_bare`` adds it without an alias;
* ``promote`` makes the challenger, if any, the champion. Unless ``keep_prev`` is false, a different old champion
  becomes prev_champion. Unless ``clear_challenger`` is false, the challenger alias is cleared.

These rules are sequential, but because versions increase monotonically they can be expressed as three passes
of running aggregates. A single model's history can therefore be processed across any number of tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.functions.numeric import round_for_comparison, finite_or_null
from foldline.operators import artifacts, run_log
from foldline.operators.ordering import (
    Ordered,
    WindowFrame,
    running_max,
    running_min,
    total,
)

CHAMPION, CHALLENGER, PREV_CHAMPION = ALIASES = (
    "champion",
    "challenger",
    "prev_champion",
)
LATEST = "latest"
REGISTER = "register"
REGISTER_MANUAL = "register_manual"
PROMOTE = "promote"
REGISTRATION_OPS = (REGISTER, REGISTER_MANUAL, "register_bare")
DEFAULT_MODEL = "best_model"
_EVENT_ORDER_COLUMNS = ("occurred_at", "event_id")


def _number_events(events: DataFrame) -> Ordered:
    op = F.col("op")
    return Ordered.by(events.distinct(), ["model_name"], _EVENT_ORDER_COLUMNS).running(
        turn=total(),
        version=total(op.isin(*REGISTRATION_OPS)),
        n_plain=total(op == REGISTER),
        n_manual=total(op == REGISTER_MANUAL),
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Deduplicate and replay the events, annotating each with its effect.

    ``turn`` is the event's sequence number within its model, and ``version`` is the latest version after it.
    Registrations set ``alias_given``. Effective promotions set ``new_champion``, and ``old_champion`` if there was one.
    """
    op = F.col("op")
    version = F.col("version")
    n_plain = F.col("n_plain")
    is_promotion = op == PROMOTE
    annotated = _number_events(events).running(
        first_plain=running_min(F.when(op == REGISTER, version)),
        crowned_first=running_max(
            is_promotion & (F.col("n_manual") > 0) & (n_plain == 0)
        ),
        last_named=running_max(
            F.when(
                (op == REGISTER_MANUAL) | ((op == REGISTER) & (n_plain > 1)), version
            )
        ),
        cleared_up_to=running_max(
            F.when(is_promotion & _is_option_enabled("clear_challenger"), version),
            WindowFrame.BEFORE,
        ),
    )
    # The first `register` event sets the initial champion, unless a manual version was promoted before it.
    initial_champion = F.when(~F.col("crowned_first"), F.col("first_plain"))
    # The latest version ever set as challenger. It is champion after any promotion, even if the alias was cleared.
    latest_challenger = F.greatest(
        "last_named", F.when(F.col("crowned_first"), F.col("first_plain"))
    )
    takes_effect = is_promotion & (latest_challenger > F.zeroifnull("cleared_up_to"))
    alias_given = F.when(version == initial_champion, CHAMPION).when(
        version == latest_challenger, CHALLENGER
    )
    return annotated.running(
        last_crowned=running_max(
            F.when(is_promotion, latest_challenger), WindowFrame.BEFORE
        )
    ).rows.select(
        *events.columns,
        "turn",
        version,
        F.when(op.isin(*REGISTRATION_OPS), alias_given).alias("alias_given"),
        F.when(takes_effect, F.coalesce("last_crowned", initial_champion)).alias(
            "old_champion"
        ),
        F.when(takes_effect, latest_challenger).alias("new_champion"),
    )


def _is_option_enabled(name: str) -> Column:
    return F.coalesce(name, F.lit(True))


def _alias_update_rules() -> dict[str, tuple[Column, Column]]:
    """Map each alias to its (update condition, new version) over replayed events. A null version clears the alias."""
    alias_given = F.col("alias_given")
    old_champion = F.col("old_champion")
    new_champion = F.col("new_champion")
    promoted = new_champion.isNotNull()
    return {
        CHAMPION: (
            (alias_given == CHAMPION)
            | (promoted & ~new_champion.eqNullSafe(old_champion)),
            F.coalesce(new_champion, "version"),
        ),
        CHALLENGER: (
            (alias_given == CHALLENGER)
            | (promoted & _is_option_enabled("clear_challenger")),
            F.when(~promoted, F.col("version")),
        ),
        PREV_CHAMPION: (
            (old_champion != new_champion) & _is_option_enabled("keep_prev"),
            old_champion,
        ),
        LATEST: (F.col("op").isin(*REGISTRATION_OPS), F.col("version")),
    }


def get_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("op").isin(*REGISTRATION_OPS)).select(
        "model_name",
        "version",
        "event_id",
        "run_id",
        F.col("occurred_at").alias("registered_at"),
        "alias_given",
    )


def promotions(history: DataFrame) -> DataFrame:
    promoted = F.col("new_champion").isNotNull().alias("promoted")
    promotion_events = history.filter(F.col("op") == PROMOTE)
    return promotion_events.select(
        "event_id", "model_name", promoted, "old_champion", "new_champion"
    )


def state(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per model with its version count, the current version of each alias, and ``extra_aggs``."""
    alias_versions = [
        F.max_by(version, F.when(is_updated, F.col("turn"))).alias(name)
        for name, (is_updated, version) in _alias_update_rules().items()
        if name in ALIASES
    ]
    return history.groupBy("model_name").agg(
        F.max("version").alias("n_versions"), *alias_versions, *extra_aggs
    )


def event_order_key() -> Column:
    return F.struct(*_EVENT_ORDER_COLUMNS)


def state_with_last_event(history: DataFrame) -> DataFrame:
    """Return ``state`` plus ``last_call``, the ``event_order_key`` of each model's latest event."""
    return state(history, F.max(event_order_key()).alias("last_call"))


def apply_events_to_state(previous_state: DataFrame, events: DataFrame) -> DataFrame:
    """Incrementally compute ``state_with_last_event`` for the models in ``events``.

    Models in ``previous_state`` resume from that state; the rest start empty. Three synthetic events represent
    a model's prior history. They recreate its champion as version 1 and its challenger as version 2, or both as
    version 2 if they are the same. The actual version numbers are restored after the replay.
    """
    champion = F.col(CHAMPION)
    challenger = F.col(CHALLENGER)
    register_bare = REGISTRATION_OPS[-1]
    ops = F.array(
        F.when(
            champion.isNotNull() & ~champion.eqNullSafe(challenger), REGISTER
        ).otherwise(register_bare),
        F.when(challenger.isNotNull(), REGISTER_MANUAL).otherwise(register_bare),
        F.when(champion == challenger, PROMOTE).otherwise("none"),
    )
    synthetic_events = previous_state.select(
        "model_name", F.posexplode(ops).alias("event_id", "op")
    )
    all_events = events.unionByName(
        synthetic_events.withColumn("clear_challenger", F.lit(False)),
        allowMissingColumns=True,
    )
    previous = F.col("was")

    def restore_version(alias: str) -> Column:
        version = F.col(alias)
        restored = (
            F.when(previous.isNull(), version)
            .when(version == 1, previous[CHAMPION])
            .when(version == 2, previous[CHALLENGER])
        )
        return restored.otherwise(version - 2 + previous.n_versions)

    snapshot = previous_state.select(
        "model_name", F.struct("n_versions", *ALIASES).alias("was")
    )
    return (
        state_with_last_event(replay_events(all_events))
        .join(snapshot, "model_name", "left")
        .select(
            "model_name",
            (F.col("n_versions") + F.zeroifnull(previous.n_versions - 2)).alias(
                "n_versions"
            ),
            restore_version(CHAMPION).alias(CHAMPION),
            restore_version(CHALLENGER).alias(CHALLENGER),
            F.coalesce(restore_version(PREV_CHAMPION), previous[PREV_CHAMPION]).alias(
                PREV_CHAMPION
            ),
            "last_call",
        )
    )


def get_alias_changes(
    history: DataFrame, aliases: Sequence[str] = ALIASES
) -> DataFrame:
    """Return one row per alias change. The version is null when the alias is cleared."""
    changes = [
        F.when(
            is_updated, F.struct(F.lit(name).alias("alias"), version.alias("version"))
        )
        for name, (is_updated, version) in _alias_update_rules().items()
        if name in aliases
    ]
    return history.select(
        "model_name",
        *_EVENT_ORDER_COLUMNS,
        F.inline(F.array_compact(F.array(*changes))),
    )


def get_alias_periods(history: DataFrame) -> DataFrame:
    """Return the validity period of each alias assignment. ``valid_to`` is null for current assignments."""
    changes_desc = Ordered.by(
        get_alias_changes(history),
        ["model_name", "alias"],
        [F.desc(name) for name in _EVENT_ORDER_COLUMNS],
    )
    periods = changes_desc.running(
        valid_to=running_min(F.col("occurred_at"), WindowFrame.BEFORE)
    ).rows
    return periods.dropna(subset="version").select(
        "model_name",
        "alias",
        "event_id",
        "version",
        F.col("occurred_at").alias("valid_from"),
        "valid_to",
    )


def resolve_served_version(preferred: str, fallback: str) -> Column:
    """Resolve the (served_alias, version) to load from the ``state`` columns. Unknown aliases are treated as unset."""
    candidates = [
        (name, F.col(name)) for name in (preferred, fallback) if name in ALIASES
    ]
    candidates.append((LATEST, F.nullifzero("n_versions")))
    return F.coalesce(
        *[
            F.when(
                version.isNotNull(),
                F.struct(F.lit(name).alias("served_alias"), version.alias("version")),
            )
            for name, version in candidates
        ]
    )


def with_run_id(versions: DataFrame, history: DataFrame) -> DataFrame:
    """Add the source ``run_id`` of each (model_name, version)."""
    return versions.join(
        get_versions(history).select("model_name", "version", "run_id"),
        ["model_name", "version"],
        "left",
    )


def resolve_served_versions(
    history: DataFrame, preferred: str, fallback: str
) -> DataFrame:
    """Return (model_name, version, served_alias, run_id) per model. Only the name is set if it has no versions."""
    resolved = state(history).select(
        "model_name", resolve_served_version(preferred, fallback).alias("served")
    )
    return with_run_id(resolved.select("model_name", "served.*"), history)


def contenders(history: DataFrame) -> DataFrame:
    """Return (model_name, alias, version, run_id) for the champion and challenger of each model with a challenger."""
    with_challenger = state(history).dropna(subset=CHALLENGER)
    return with_run_id(
        with_challenger.unpivot(
            "model_name", [CHAMPION, CHALLENGER], "alias", "version"
        ),
        history,
    )


def decide_promotions(scored: DataFrame) -> DataFrame:
    """Pivot ``contenders`` scored with ``macro_auc`` to one row per model and add the promotion ``decision``.

    The decision is ``promoted`` if the challenger has a higher AUC or there is no champion, and ``kept``
    otherwise, including ties. It is ``unscored`` if the challenger or an existing champion has no AUC.
    """
    pivot_cols = [
        F.max(F.when(F.col("alias") == alias, F.col(column))).alias(f"{alias}{suffix}")
        for column, suffix in (("version", ""), ("macro_auc", "_auc"))
        for alias in (CHAMPION, CHALLENGER)
    ]
    no_champion = F.col(CHAMPION).isNull()
    decision = (
        F.when(
            F.col("challenger_auc").isNull()
            | (~no_champion & F.col("champion_auc").isNull()),
            "unscored",
        )
        .when(
            no_champion
            | (
                round_for_comparison("challenger_auc")
                > round_for_comparison("champion_auc")
            ),
            "promoted",
        )
        .otherwise("kept")
    )
    return (
        scored.groupBy("model_name").agg(*pivot_cols).withColumn("decision", decision)
    )


class ModelNotRegisteredError(LookupError):
    """Raised when the requested model has never been registered."""


def filter_model_events(events: DataFrame, model_name: str | None) -> DataFrame:
    """Return one model's events, or all events if ``model_name`` is None. Raise if the model has no versions."""
    if model_name is None:
        return events
    model_events = events.filter(F.col("model_name") == model_name)
    if model_events.filter(F.col("op").isin(*REGISTRATION_OPS)).isEmpty():
        raise ModelNotRegisteredError(f"The model {model_name!r} has no versions yet.")
    return model_events


def _get_registered_versions(events: DataFrame) -> DataFrame:
    return _number_events(
        events.filter(F.col("op").isin(*REGISTRATION_OPS))
    ).rows.select("model_name", "version", "run_id")


def _with_change_flag(versions: DataFrame, value_col: str, flag_col: str) -> DataFrame:
    """Flag whether ``value_col`` changed from the previous version. The flag is null if either value is missing."""
    previous = versions.select(
        "model_name",
        (F.col("version") + 1).alias("version"),
        F.col(value_col).alias("before"),
    )
    joined = versions.join(previous, ["model_name", "version"], "left")
    return joined.withColumn(flag_col, F.col(value_col) != F.col("before")).drop(
        "before"
    )


def build_lineage(
    events: DataFrame, runs: DataFrame, experiments: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Join each version to its run, experiment and dataset, and flag dataset changes between versions."""
    versions = _get_registered_versions(events)
    run_metadata = run_log.tagged(runs).join(
        experiments.drop("config"), "experiment_id", "left"
    )
    lineage = versions.join(run_metadata, "run_id", "left").select(
        *versions.columns, "architecture", "config", "experiment_name", "dataset"
    )
    accuracies = run_log.pivot_latest_metrics(
        metrics.join(versions, "run_id", "left_semi"), {"val_acc": "val_acc"}
    )
    return (
        _with_change_flag(lineage, "dataset", "dataset_changed")
        .join(accuracies, "run_id", "left")
        .select(
            *lineage.columns,
            finite_or_null(F.col("val_acc")).alias("val_acc"),
            "dataset_changed",
        )
    )


def detect_class_changes(events: DataFrame, files: DataFrame) -> DataFrame:
    """Return each version's class count, a digest of its ordered class names (null if none) and a change flag."""
    with_classes = artifacts.with_labels(_get_registered_versions(events), files)
    digest = F.when(
        F.size("classes") > 0, F.sha2(F.array_join("classes", "\n"), 256)
    ).alias("classes_digest")
    digests = with_classes.select(
        "model_name", "version", "run_id", F.size("classes").alias("n_classes"), digest
    )
    return _with_change_flag(digests, "classes_digest", "classes_changed")
