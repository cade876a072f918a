"""Tests for order line ingestion, type conversion and data quality checks."""

import logging
from datetime import date

import pytest

from returnscope.operators.conversion import DateRules, convert_types
from returnscope.operators.quality import QualityRules, check_datasets
from returnscope.plans import ingestion
from returnscope.queries import loading, tables
from returnscope.schema import MissingColumnsError
from returnscope.sources import outputs
from tests.comparing import assert_same_rows, to_tuples
from tests.samples import HEADER, make_malformed_csv_exports, make_raw_lines

RULES = QualityRules(as_of=date(2025, 1, 1))

# Synthetic data with a deliberate data quality violation of each type.
DIRTY_CSV = f"""{HEADER}
a,o1,c1,Ohio,1980-05-01,2020-01-10,Mens,L,20,0.1,50,0
a,o1,c1,Ohio,not-a-date,2020-01-10,,M,-5,0.2,40,1
b,o2,,New York,1990-07-15,2099-01-01,Youth,S,10,150,-1,0
c,o3,N/A,Texas,1975-03-03,,Accessories,~,8,0.0,12,0
"""


def test_quality_checks_skip_missing_columns(spark):
    lines = make_raw_lines(spark, product_cost=[-1, 2]).select(
        "product_cost", "product_size"
    )
    report_df = check_datasets({"new": lines}, RULES)
    assert to_tuples(report_df) == [("new", "product_cost", "negative", 1)]


def test_conversion_requires_all_columns_except_label(spark):
    lines = make_raw_lines(spark, returned=[0])
    assert convert_types(lines.drop("returned")).count() == 1
    with pytest.raises(MissingColumnsError, match="order_date, product_size"):
        convert_types(lines.drop("order_date", "product_size"))


def test_strict_conversion_raises_on_unparseable_date(spark):
    valid_df = make_raw_lines(spark, order_date=["1/2/2020", None])
    strict_rules = DateRules(strict=True)
    assert convert_types(valid_df, strict_rules).count() == 2
    with pytest.raises(Exception, match="Unreadable order_date: 2021-02-30"):
        convert_types(
            make_raw_lines(spark, order_date=["2021-02-30"]), strict_rules
        ).count()


def test_ingestion_loads_or_rejects_every_record_idempotently(spark, tmp_path):
    (tmp_path / "train").mkdir()
    for file_name, lines in make_malformed_csv_exports().items():
        (tmp_path / "train" / file_name).write_text("\n".join(lines))
    (tmp_path / "test.csv").write_text(DIRTY_CSV)
    input_paths = {"train": str(tmp_path / "train"), "test": str(tmp_path / "test.csv")}
    for _ in range(2):
        ingestion.ingest_files(spark, input_paths, str(tmp_path / "out"))
    lines = outputs.read_parquet(spark, str(tmp_path / "out/lines"))
    assert_same_rows(lines.groupBy("dataset").count(), [("train", 9), ("test", 4)])
    malformed_df = outputs.read_parquet(spark, str(tmp_path / "out/malformed"))
    expected = [
        (2, "l,o5"),
        *list(enumerate(make_malformed_csv_exports()["dirty.csv"], start=1))[5:],
    ]
    assert_same_rows(malformed_df.select("line_no", "line_text"), expected)


def test_file_statuses(spark, awkward_dir):
    statuses_df = loading.check_order_files(spark, awkward_dir).select(
        "file_name", "status"
    )
    assert dict(to_tuples(statuses_df)) == {
        "blank.csv": "empty",
        "header_only.csv": "ok",
        "good.csv": "ok",
        "dirty.csv": "malformed",
        "indexed.csv": "missing_column",
        "broken_header.csv": "malformed",
    }


def test_every_line_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    quarantined_df = ingestion.quarantine(
        tables.read_datasets(spark, awkward_dir), str(tmp_path), RULES
    )
    output_df = outputs.read_parquet(spark, f"{tmp_path}/clean").union(
        quarantined_df.drop("failed_checks")
    )
    input_df = tables.read_all_lines(spark, awkward_dir).distinct()
    assert output_df.count() == input_df.count()
    assert input_df.exceptAll(output_df).isEmpty()
