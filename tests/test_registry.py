import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from foldline.operators import registry
from foldline.plans import registry as plans
from foldline.plans import selection
from foldline.sources.stored import StoredTable, read_stored
from foldline.stores.registry import Registry
from foldline.workspace import Workspace
from tests import brute_force
from tests.odd_tables import registry_events
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    load,
    write_champion_challenger_tables,
    write_tables,
)


def brute_force_replay(events_df) -> list[tuple]:
    models = brute_force.registry([row.asDict() for row in events_df.collect()])
    return [
        (name, len(model["runs"]), *[model[alias] for alias in registry.ALIASES])
        for name, model in models.items()
    ]


def test_replay_matches_brute_force_for_all_short_histories(spark):
    operations = [(op, None, None) for op in registry.REGISTRATION_OPS]
    operations += product(["promote"], [True, False], [True, False])
    rows = [
        (5 * model_id + step, str(model_id), timestamp_at(step), op, None, *options)
        for model_id, history in enumerate(product(operations, repeat=5))
        for step, (op, *options) in enumerate(history)
    ]
    events_df = make_df(spark, "registry_events", rows)
    assert_rows_equal(
        registry.state(registry.replay_events(events_df)), brute_force_replay(events_df)
    )

    in_first_batch = F.col("event_id") % 5 < F.pmod(F.hash("model_name"), 5)
    initial_state_df = registry.state_with_last_event(
        registry.replay_events(events_df.filter(in_first_batch))
    )
    updated_state_df = registry.apply_events_to_state(
        initial_state_df, events_df.filter(~in_first_batch)
    )
    assert_rows_equal(updated_state_df.drop("last_call"), brute_force_replay(events_df))


@pytest.mark.parametrize("seed", range(4))
def test_replay_handles_history_split_across_tasks(spark, like_a_large_table, seed):
    events_df = make_df(
        spark, "registry_events", registry_events(random.Random(seed), 12, ["only"], [])
    )
    assert_rows_equal(
        registry.state(registry.replay_events(events_df)), brute_force_replay(events_df)
    )


def test_resolve_alias_raises_for_model_without_versions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        registry_events=[(1, "empty", timestamp_at(0), "promote", None, None, None)],
    )
    for name in ("empty", "absent"):
        with pytest.raises(registry.ModelNotRegisteredError):
            plans.resolve_alias(spark, data_dir, model_name=name)


def test_promotion_respects_model_names_and_options(spark, tmp_path):
    data_dir = write_champion_challenger_tables(tmp_path)
    result_df = plans.promote_challengers(
        spark, data_dir, model_names=["b"], keep_prev=False, clear_challenger=False
    )
    assert_rows_equal(result_df, [("a", False, 1, None, 2), ("b", True, 2, None, 2)])


def test_retrying_interrupted_promotion_is_idempotent(spark, tmp_path, stopped_at):
    data_dir = write_champion_challenger_tables(tmp_path)
    out_dir = tmp_path / "out"
    with stopped_at("registry_aliases"):
        plans.promote_challengers(spark, data_dir, out_dir)
    assert_rows_equal(
        plans.promote_challengers(spark, data_dir, out_dir),
        [(name, False, 2, 1, None) for name in "ab"],
    )
    promotions_df = read_stored(spark, f"{out_dir}/registry_promotions").select(
        "model_name", "old_champion", "new_champion"
    )
    assert_rows_equal(promotions_df, [("a", 1, 2), ("b", 1, 2)])


def test_state_includes_events_appended_to_input_table(spark, tmp_path):
    data_dir = write_champion_challenger_tables(tmp_path / "before")
    out_dir = tmp_path / "out"
    plans.promote_challengers(spark, data_dir, out_dir)
    all_events = [
        *load(data_dir, "registry_events"),
        (4, "c", timestamp_at(9), "register", None, None, None),
    ]
    state_df = plans.registry_state(
        spark, write_tables(tmp_path / "after", registry_events=all_events), out_dir
    )
    assert_rows_equal(
        state_df, [("a", 2, 2, None, 1), ("b", 2, 2, None, 1), ("c", 1, 1, None, None)]
    )


def test_label_sidecar_read_falls_back_on_malformed_files(spark, tmp_path):
    # The malformed documents are synthetic.
    malformed = [b'["a"] b', b"['a']", b"[NaN]", b'["\xe9"]', b'["a"', None]
    cases = [
        (b'{"classes": ["a", "a", " \\u00e9"]}', b"x", "json", ["a", "a", " é"]),
        (
            b'[700, 1.5, null, true, {"k": ["\xc3\xa9"]}]',
            None,
            "json",
            ["700", "1.5", "null", "true", '{"k":["é"]}'],
        ),
        (b"[]", b"x", "json", []),
        *[(bad_json, b" x \r\n\n y", "txt", ["x", "y"]) for bad_json in malformed],
        (b'{"classes": "all"}', b"", "txt", []),
        (b'["\\ud800"]', b"\xff", "none", []),
    ]
    files = [
        (str(n), f"onnx_model/labels.{extension}", 0, content)
        for n, case in enumerate(cases)
        for extension, content in zip(("json", "txt"), case)
    ]
    data_dir = write_tables(
        tmp_path,
        run_artifacts=[*files, ("other", "old/onnx_model/labels.json", 0, b"[]")],
    )
    assert_rows_equal(
        plans.label_sidecar_read(spark, data_dir),
        [(str(n), *case[2:]) for n, case in enumerate(cases)],
    )


def test_label_sidecar_write_overwrites_and_round_trips(spark, tmp_path):
    runs = [
        ("r", 1, "FINISHED"),
        ("s", 1, "FAILED"),
        ("t", 2, "FINISHED"),
        ("u", 1, "FINISHED"),
    ]
    tables = {
        "experiments": [
            (1, "e", "d", timestamp_at(0), None),
            (2, "f", "empty", timestamp_at(0), None),
        ],
        "runs": [
            (
                run_id,
                experiment_id,
                None,
                status,
                timestamp_at(0),
                None,
                {"architecture": "mlp"},
                None,
            )
            for run_id, experiment_id, status in runs
        ],
        "run_artifacts": [("u", "onnx_model/MLmodel", 1, None)],
    }
    names = ['say "ż"', "", "back\\slash", "🍜"]
    for i, body in enumerate(["old", "\n".join(names)]):
        data_dir = write_tables(
            tmp_path / str(i), class_lists=[("d", body), ("empty", "")], **tables
        )
        written_df = plans.label_sidecar_write(spark, data_dir, tmp_path / "out")
    assert_rows_equal(written_df.drop("body"), [("r", "onnx_model/labels.json", names)])
    assert_rows_equal(
        plans.label_sidecar_read(spark, data_dir, tmp_path / "out"),
        [("r", "json", names), ("u", "none", [])],
    )


def test_class_changes_between_versions(spark, small_data):
    labels = brute_force.labels(load(small_data, "run_artifacts"))
    expected = []
    for name, model in brute_force.registry(
        load(small_data, "registry_events")
    ).items():
        class_lists = [labels.get(run_id, (None, []))[1] for run_id in model["runs"]]
        for version, (previous, current) in enumerate(
            zip([[], *class_lists], class_lists), start=1
        ):
            expected.append(
                (
                    name,
                    version,
                    len(current),
                    previous != current if previous and current else None,
                )
            )
    assert_rows_equal(
        plans.version_class_changes(spark, small_data).drop("run_id", "classes_digest"),
        expected,
    )


def test_history_is_read_only_for_models_with_late_events(spark, tmp_path, monkeypatch):
    store = Registry(Workspace(spark, write_champion_challenger_tables(tmp_path)))
    replayed_models = []
    original_matching = StoredTable.matching

    def spy_matching(table: StoredTable, df, column: str):
        replayed_models.extend(row.model_name for row in df.collect())
        return original_matching(table, df, column)

    store.catch_up()
    monkeypatch.setattr(StoredTable, "matching", spy_matching)
    events = [
        (10, "a", timestamp_at(9), "promote"),
        (11, "b", timestamp_at(-1), "register"),
        (12, "c", timestamp_at(0), "register"),
    ]
    store.absorb(make_df(spark, "registry_events", events))
    assert replayed_models == ["b"]
    assert_rows_equal(
        store.state(),
        [("a", 2, 2, None, 1), ("b", 3, 1, 3, None), ("c", 1, 1, None, None)],
    )


def test_registration_persists_aliases_for_all_models(spark, small_data, tmp_path):
    selection.select_and_register(spark, small_data, tmp_path)
    workspace = Workspace(spark, small_data, tmp_path)
    assert_rows_equal(
        Registry(workspace).state(),
        brute_force_replay(workspace.read("registry_events")),
    )


def test_promotion_gate_promotes_only_better_challengers_exactly_once(
    spark, tmp_path, stopped_at
):
    run_pairs = {
        "better": "poor good",
        "worse": "good poor",
        "tie": "good good",
        "blind": "gone good",
    }
    registrations = [
        (name, "register", run_id)
        for name, runs in run_pairs.items()
        for run_id in runs.split()
    ]
    registrations += [
        ("alone", "register_manual", "poor"),
        ("settled", "register", "good"),
    ]
    events = [
        (n, name, timestamp_at(n), op, run_id)
        for n, (name, op, run_id) in enumerate(registrations)
    ]
    logits = [
        (run_id, "test", n, n, [0.5, sign * n])
        for run_id, sign in (("good", 1), ("poor", -1))
        for n in (0, 1)
    ]
    data_dir = write_tables(tmp_path, registry_events=events, eval_logits=logits)
    out_dir = tmp_path / "out"
    expected = [
        ("better", 1, 2, 0.0, 1.0, "promoted", 2, None, 1),
        ("alone", None, 1, None, 0.0, "promoted", 1, None, None),
        ("worse", 1, 2, 1.0, 0.0, "kept", 1, 2, None),
        ("tie", 1, 2, 1.0, 1.0, "kept", 1, 2, None),
        ("blind", 1, 2, None, 1.0, "unscored", 1, 2, None),
    ]
    assert_rows_equal(plans.promotion_gate(spark, data_dir), expected)
    assert_rows_equal(
        plans.promotion_gate(spark, data_dir, model_names=["better"]), expected[:1]
    )
    with stopped_at("registry_aliases"):
        plans.promotion_gate(spark, data_dir, out_dir)
    assert_rows_equal(plans.promotion_gate(spark, data_dir, out_dir), expected[2:])
    assert_rows_equal(
        read_stored(spark, f"{out_dir}/promotion_decisions", ["model_name"]),
        [row[:6] for row in expected],
    )
    assert_rows_equal(
        plans.promotion_history(spark, data_dir, out_dir).select("model_name"),
        [("better",), ("alone",)],
    )
    assert Registry(Workspace(spark, data_dir, out_dir)).state().count() == 6
