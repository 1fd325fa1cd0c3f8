from pathlib import Path

import pytest

from foldline import cli
from foldline.workspace import Workspace
from tests.support import assert_rows_equal, make_tinted_image

CONF_DIR = Path(__file__).parents[1] / "conf"


@pytest.mark.parametrize(
    "arguments",
    [
        ["dance"],
        ["train", "--set", "config.colour=1"],
        ["auc_ovr", "--set", "k=1"],
        ["auc_ovr", "--config", "x.yaml"],
    ],
)
def test_unknown_modes_and_options_fail(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, "--data", "anywhere"])
    assert exc_info.value.code == 2


def test_end_to_end_from_image_import_to_serving(spark, tmp_path):
    colours = ["red", "green", "blue"]
    for label, name in enumerate(colours):
        for folder, seeds in (
            (tmp_path / "tree" / name, range(40)),
            (tmp_path / "inbox", [100 + label]),
        ):
            folder.mkdir(parents=True, exist_ok=True)
            for seed in seeds:
                (folder / f"{seed}.jpg").write_bytes(make_tinted_image(label, seed))

    def run_cli(mode: str, *options) -> None:
        cli.main(
            [
                mode,
                "--data",
                f"{tmp_path}/tree",
                "--out",
                f"{tmp_path}/out",
                *map(str, options),
            ],
            spark,
        )

    run_cli("import_corpus")
    run_cli("build_kfold_dataset", "--set", "n_folds=2")
    # One hidden unit underfits three colours, so the configurations score differently and exercise model selection.
    run_cli(
        "train",
        "--config",
        CONF_DIR / "training.yaml",
        "--set=config.image_size=8",
        "--set=config.hidden_units=[1, 16]",
    )
    inbox_args = ["--set", f"inbox={tmp_path}/inbox", "--set", "picture_files=true"]
    run_cli(
        "stream_serve",
        "--config",
        CONF_DIR / "serving.yaml",
        *inbox_args,
        "--save",
        tmp_path / "answers",
    )
    top_predictions_df = spark.read.parquet(f"{tmp_path}/answers").filter(
        "position = 1"
    )
    assert_rows_equal(
        top_predictions_df.select("class_name", "served_alias"),
        [(name, "champion") for name in colours],
    )
    params_df = (
        Workspace(spark, tmp_path / "tree", tmp_path / "out").run_log().params.read()
    )
    assert_rows_equal(
        params_df.filter("key = 'config_file'").select("value"),
        [(str(CONF_DIR / "training.yaml"),)],
    )
