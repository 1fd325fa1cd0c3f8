"""Small synthetic tables with the edge cases seen in real logs: nulls, duplicates, ties and unusual names."""

import random

from tests.support import timestamp_at, make_tinted_image

NAN, INF = float("nan"), float("inf")
CLASSES = ["pie", "Pie", "soup ", "żur", "🍜", "～"]
DATASETS = ["a_tr70_va15_te15", "b/..", "c_tr1_va2_te3\n", "tr50_va25_te25"]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    runs = _make_runs(rng)
    run_ids = [run[0] for run in runs] + ["unknown"]
    return {
        "corpus_files": _make_corpus(rng),
        "dataset_files": _make_dataset_files(rng),
        "class_lists": list(
            zip(
                [*DATASETS[:3], "unused"],
                ["Pie\r\n pie\x0b\r\n\r\npie\nżur", "", "\n", "a\n  "],
            )
        ),
        "experiments": _make_experiments(rng),
        "runs": runs,
        "run_metrics": _with_duplicates(rng, _make_metrics(rng, run_ids)),
        "eval_logits": _with_duplicates(rng, _make_logits(rng, run_ids)),
        "saved_models": _make_models(run_ids),
        "run_artifacts": [
            (run_id, path, rng.randrange(100), None)
            for run_id in run_ids
            for path in rng.sample(
                [
                    "onnx_model/MLmodel",
                    "b.onnx",
                    "B.onnx",
                    "c.ONNX",
                    "onnx_model/x",
                    "d",
                    "e",
                ],
                2,
            )
        ],
        "registry_events": _with_duplicates(
            rng, registry_events(rng, 200, ["best_model", "m", "M"], run_ids)
        ),
        "uploads": _with_duplicates(rng, _make_uploads(rng)),
        "prediction_log": _with_duplicates(rng, _make_responses(rng)),
    }


def registry_events(
    rng: random.Random, count: int, models: list[str], run_ids: list[str]
) -> list[tuple]:
    ops = [
        "register",
        "register",
        "register_manual",
        "register_bare",
        "promote",
        "promote",
        "promote",
        "Promote",
    ]
    timestamps = [timestamp_at(n) for n in range(count // 3)]
    flags = [None, True, False]
    return [
        (n, *map(rng.choice, (models, timestamps, ops, [None, *run_ids], flags, flags)))
        for n in range(count)
    ]


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _make_corpus(rng: random.Random) -> list[tuple]:
    folders = ["", "pie", "pie/old", "Pie"]
    extensions = [".jpg", ".JPG", ""]
    contents = [
        b"",
        b"text",
        make_tinted_image(0, 0)[:-20],
        *[make_tinted_image(n % 3, n) for n in range(27)],
    ]
    return [
        (n, rng.choice(folders), f"{n}{rng.choice(extensions)}", timestamp_at(n), data)
        for n, data in enumerate(contents)
    ]


def _make_dataset_files(rng: random.Random) -> list[tuple]:
    folders = ["train", "val", "test", "Test"]
    folders += [
        "fold0/train",
        "fold0/val",
        "fold10/val",
        "fold2/train",
        "fold/test",
        "x/val",
    ]
    file_names = [
        "1.jpg",
        "2.JPEG",
        "deep/er/3.png",
        "4.jpg.tmp",
        ".jpg",
        "5.jpg\n",
        "6\n.jpg",
    ]
    paths = {
        (
            rng.choice(DATASETS[:3]),
            "/".join(map(rng.choice, (folders, CLASSES, file_names))),
        )
        for _ in range(500)
    }
    paths |= {
        (DATASETS[0], "fold_notes.txt"),
        (DATASETS[0], "fold9/notes.txt"),
        ("only notes", "train/1.jpg"),
    }
    paths |= {
        (DATASETS[3], path)
        for path in ("train/a/1.jpg", "train/a/2.jpg", "val/a/3.jpg", "test/a/4.jpg")
    }
    return [(*path, rng.choice([None, 999, *range(30)])) for path in sorted(paths)]


def _make_experiments(rng: random.Random) -> list[tuple]:
    valid_config = {
        "batch_size": 32,
        "num_epochs": 1,
        "image_size": 8,
        "learning_rates": [0.0001, 2.5e-05, 1.0, 0.0001],
        "hidden_units": [8, 8],
        "architectures": ["mlp", ""],
        "random_state": 0,
    }
    invalid_overrides = [{name: None} for name in valid_config] + [
        {"batch_size": 0, "random_state": -1},
        {"architectures": [None]},
    ]
    invalid_overrides += [
        {"learning_rates": rates, "hidden_units": [8, None]}
        for rates in ([], [NAN], [INF], [0.1, None], [0.0])
    ]
    configs = (
        [valid_config] * 6
        + [None]
        + [valid_config | override for override in invalid_overrides]
    )
    return [
        (n, f"launch {n}", rng.choice(DATASETS), timestamp_at(n % 2), config)
        for n, config in enumerate(configs)
    ]


def _make_runs(rng: random.Random) -> list[tuple]:
    configs = ["hu=8,lr=0.0001", "hu= 16 , lr=1e-05", "lr=auto,hu=x", "default", None]
    runs = []
    for n in range(240):
        architecture = rng.choice(["mlp", "MLP", "", None])
        tags = {
            "architecture": architecture,
            "config": rng.choice(configs),
            "fold": "fold0",
        }
        name = rng.choice(
            [
                None,
                "mlp_hu8_lr0.0001_fold0",
                "_hu8_lr2.5e-05_fold10",
                "mlp_hu8_lr1.0_fold2",
            ]
        )
        status = (
            rng.choice(["FINISHED"] * 6 + ["finished", "KILLED"])
            if name is None or n % 2
            else "FAILED"
        )
        timestamps = timestamp_at(rng.randrange(3)), rng.choice(
            [None, timestamp_at(1.005), timestamp_at(90_000.125), timestamp_at(1)]
        )
        tags_and_params = rng.choice([tags] * 9 + [None]), rng.choice(
            [None, {}, {"model": "same"}]
        )
        runs.append(
            (
                f"run{n:03}",
                rng.choice([0, 0, 1, 2, 3, 99]),
                name,
                status,
                *timestamps,
                *tags_and_params,
            )
        )
    return runs


def _make_metrics(rng: random.Random, run_ids: list[str]) -> list[tuple]:
    values = [0.25, 0.5, 0.5, 0.625, 0.75] * 6 + [NAN, INF, -INF]
    names = ["train_loss", "val_loss", "val_acc"] * 2 + [
        "train_acc",
        "train_time_sec",
        "Val_Loss",
        "system/é",
    ]
    return [
        (
            run_id,
            *map(
                rng.choice,
                (range(5), names, range(3), [timestamp_at(0), timestamp_at(1)], values),
            ),
        )
        for run_id in run_ids
        for _ in range(20)
    ]


def _make_logits(rng: random.Random, run_ids: list[str]) -> list[tuple]:
    logits = [
        [0.0, 1.0, 2.0],
        [1.0, 1.0, 1.0],
        [1000.0, 1002.0, -1000.0],
        [0.5, -0.0, 0.0],
        [2.0, 0.25],
        [3.0],
    ] * 3
    logits += [None, [], [1.0, None], [NAN, 1.0], [INF, 0.0], [0.0, -INF]]
    return [
        (
            run_id,
            split,
            file_id,
            rng.choice([0, 0, 0, 1, 1, 1, 2, 2, 3, -1, None]),
            rng.choice(logits),
        )
        for run_id in run_ids
        for split in ("test", "val")
        for file_id in range(150 if run_id == "run000" else rng.randrange(9))
    ]


def _make_models(run_ids: list[str]) -> list[tuple]:
    def make_layer(n_weights: int, bias: list | None = (0.0, 1.0)) -> dict:
        return {"weights": [0.5] * n_weights, "bias": bias}

    networks = [
        [make_layer(6)],
        [make_layer(6), make_layer(4)],
        [make_layer(6), make_layer(5)],
        [],
        [None],
        [make_layer(0, [])],
        [make_layer(6, None)],
    ]
    networks += [
        [make_layer(6, [NAN, 0.0])],
        [make_layer(6, [None, 0.0])],
        [{"weights": None, "bias": [1.0]}],
    ]
    model_specs = [(1, layers) for layers in networks] + [
        (size, [make_layer(6)]) for size in (-1, 0, 2, 2**31 - 1)
    ]
    return [
        (run_id, size, None, layers)
        for run_id, (size, layers) in zip(run_ids, model_specs * 10)
    ]


def _make_uploads(rng: random.Random) -> list[tuple]:
    mime_types = ["image/png"] * 3 + [
        "image/jpeg",
        "IMAGE/PNG",
        "image/png ",
        "(none)",
        None,
    ]
    contents = [
        make_tinted_image(0, 1),
        make_tinted_image(1, 2),
        make_tinted_image(2, 3)[:-1],
        b"",
        b"\xff\xd8\xff",
        b"\x89PNG",
    ]
    models = [None, "m", "M", "unknown"]
    return [
        (
            n,
            timestamp_at(n * 9000),
            rng.choice(models),
            None,
            *map(rng.choice, (mime_types, contents)),
        )
        for n in range(60)
    ]


def _make_responses(rng: random.Random) -> list[tuple]:
    aliases = ["champion", "challenger", "prev_champion", "latest", "other"]
    predictions = [
        None,
        [],
        [None],
        [{"class_id": 0, "class_name": "pie", "prob": NAN}],
    ]
    predictions += [
        [{"class_id": 1, "class_name": None, "prob": prob}] * 2 for prob in (0.5, 0.75)
    ]
    timestamps = [
        timestamp_at(seconds) for seconds in (-1, 0, 1, 2, 3, 5, 9, 86_400, 200_000)
    ]
    models = ["m", "M", "unknown"]
    versions = ["0", "1", "2", "3", "02"]
    choices = (
        timestamps,
        models,
        aliases,
        versions,
        predictions,
        [None, -1.0, NAN, INF, 0.0, 3.5, 80.0],
    )
    return [(f"request{n}", *map(rng.choice, choices)) for n in range(600)]
