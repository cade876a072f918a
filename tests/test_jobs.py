"""End-to-end tests for CLI jobs, covering their outputs and reruns."""

import json

import pandas as pd
import pytest

from returnscope.cli import main
from returnscope.plans.exploration import Exploration
from returnscope.queries import exploration, models, tables
from returnscope.queries.encoding_sql import SCORING_MATRIX, TRAINING_MATRIX
from returnscope.queries.exploration_sql import (
    BOX_STATISTICS,
    COUNTS_BY_LABEL,
    OUTLIERS,
)
from returnscope.schema import CSV_NAMES
from returnscope.sources import outputs
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.samples import make_predictable_lines

SMALL_TRAINING = {
    "learners": {
        "extra_trees": {"trees": 3, "max_depth": 1},
        "gradient_boosting": {"rounds": 5},
    },
    "folds": 2,
    "search": {
        "draws": 2,
        "folds": 2,
        "spaces": {"gradient_boosting": {"learning_rate": {"low": 0.2, "high": 0.5}}},
    },
}


def test_date_format_and_encoding_config_applies_to_training_and_scoring(
    spark, tmp_path
):
    lines = pd.DataFrame(make_predictable_lines(300, seed=4)).rename(columns=CSV_NAMES)
    lines.assign(OrderDate=lines.OrderDate + " 00:00:00").to_csv(tmp_path / "lines.csv")
    input_args = [
        "--history",
        f"{tmp_path}/lines.csv",
        "--new-lines",
        f"{tmp_path}/lines.csv",
    ]

    def run_cli(command, *options, date_formats):
        config = SMALL_TRAINING | {
            "encoding": "target",
            "dates": {"forms": date_formats, "strict": True},
        }
        (tmp_path / "config.json").write_text(json.dumps(config))
        main(
            [
                command,
                *options,
                "--config",
                f"{tmp_path}/config.json",
                "--output",
                str(tmp_path),
            ]
        )

    run_cli("run", *input_args, date_formats=["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss"])
    predictions = outputs.read_csv(spark, f"{tmp_path}/scoring/predictions").toPandas()
    assert predictions.scaled_customer_age.nunique() > 1
    assert predictions.product_department_rate.nunique() == 3
    model_path = f"{tmp_path}/training/model"
    for command in (
        ["train", *input_args[:2]],
        ["score", *input_args, "--model", model_path],
    ):
        with pytest.raises(Exception, match="Unreadable order_date"):
            run_cli(*command, date_formats=["yyyy-MM-dd"])


def test_scoring_uses_training_encoding_for_every_new_line(spark, awkward_dir):
    scored_df = models.score_new_lines(spark, awkward_dir)
    expected_sql = f"SELECT * EXCLUDE (width) FROM ({SCORING_MATRIX})"
    assert_matches_sql(
        scored_df.drop("return_probability", "prediction"), expected_sql, awkward_dir
    )
    assert scored_df.toPandas().return_probability.between(0, 1).all()


def test_report_reads_arbitrary_csv_and_counts_categories(spark, tmp_path):
    path = tmp_path / "predictions.csv"
    path.write_text("id,size,price,prediction\n1,S,2.5,0\n2,S,3.5,0\n3,M,9,1\n")
    main(["report", "--predictions", str(path), "--output", str(tmp_path)])
    kept_summary_df = outputs.read_csv(spark, f"{tmp_path}/summary_kept").select(
        "column_name", "mean"
    )
    assert_same_rows(kept_summary_df, [("price", 3.0), ("prediction", 0.0)])
    counts_df = outputs.read_csv(spark, f"{tmp_path}/category_counts")
    assert_same_rows(counts_df, [(0, "size", "S", 2, 1), (1, "size", "M", 1, 1)])
    assert outputs.read_csv(spark, f"{tmp_path}/histograms").count() == 4 * 30
    assert outputs.read_csv(spark, f"{tmp_path}/density_curves").count() == 200


def test_csv_exports_can_be_ingested_checked_and_backtested(spark, tmp_path, capsys):
    lines = pd.DataFrame(make_predictable_lines(300, seed=4)).rename(columns=CSV_NAMES)
    lines.to_csv(tmp_path / "train.csv")
    lines.drop(columns="Returned").to_csv(tmp_path / "test.csv", index=False)
    common_args = ["--history", f"{tmp_path}/train.csv", "--output", str(tmp_path)]
    main(["ingest", *common_args, "--new-lines", f"{tmp_path}/test.csv"])
    assert outputs.read_parquet(spark, f"{tmp_path}/lines").count() == 600
    main(
        [
            "check",
            *common_args,
            "--new-lines",
            f"{tmp_path}/test.csv",
            "--as-of",
            "2022-01-01",
        ]
    )
    future_count = (lines.OrderDate > "2022-01-01").sum()
    assert (
        outputs.read_parquet(spark, f"{tmp_path}/quarantine").count()
        == 2 * future_count
    )
    main(["backtest", *common_args, "--cutoff", "2022-01-02"])
    assert outputs.read_parquet(spark, f"{tmp_path}/backtest").count() == future_count
    assert "roc_auc" in capsys.readouterr().out


def test_exploration_report_outputs_match_query_results(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(exploration, "new_folder", lambda *_: str(tmp_path))
    manifest = to_tuples(exploration.exploration_report(spark, awkward_dir))
    assert {name for name, *_ in manifest} == {path.name for path in tmp_path.iterdir()}
    for name, row_count, column_count in manifest:
        table = outputs.read_csv(spark, f"{tmp_path}/{name}").toArrow()
        assert table.shape == (row_count, column_count) and row_count > 0
    sql_by_table = {
        "boxes": BOX_STATISTICS,
        "counts_by_label": COUNTS_BY_LABEL,
        "outliers": OUTLIERS,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(
            outputs.read_csv(spark, f"{tmp_path}/{name}"), sql, awkward_dir
        )


def test_exploration_reuses_order_shuffle_for_deduplication(
    spark, awkward_dir, shuffle_keys
):
    Exploration(tables.read(spark, awkward_dir, tables.HISTORY), shared=True)
    assert shuffle_keys == ["order_id", "customer_id"]
