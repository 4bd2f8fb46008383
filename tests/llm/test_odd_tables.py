"""Test every operator on nulls, duplicates, long texts, column name collisions and empty input."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from contractlake.llm import batches
from contractlake.llm.decontamination import find_contamination
from contractlake.llm.domains import fit_domain_model, with_domain_posteriors
from contractlake.llm.language import fit_language_model, identify_languages
from contractlake.llm.mixing import (
    MixtureConfig,
    fit_sampling_rates,
    with_sampling_rates,
)
from contractlake.llm.pii import find_personal_data
from contractlake.llm.repetition import judge_repetition
from contractlake.llm.sharding import assign_shards
from contractlake.llm.simhash import group_near_duplicates, with_fingerprints
from contractlake.llm.toxicity import ToxicityModel, score_toxicity
from contractlake.llm.url_filter import Rule, apply_url_rules
from tests.compare import get_executed_plan
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_clashing_columns
from tests.samples import make_df


def rated(rows: DataFrame) -> DataFrame:
    model = fit_domain_model(rows, rows, label="lang")
    scored_df = with_domain_posteriors(rows, model)
    return with_sampling_rates(
        scored_df,
        fit_sampling_rates(
            scored_df, model.domains, MixtureConfig({"ka": 1}), max_steps=3
        ),
    )


def searched(rows: DataFrame) -> DataFrame:
    return find_contamination(
        rows, make_df([(None, "same " * 5)], "item_id string, text string")
    )


ROW_WISE_OPERATORS = {
    "urls": lambda rows: apply_url_rules(rows, [Rule.site("block", "org")], url="text"),
    "toxicity": lambda rows: score_toxicity(rows, ToxicityModel({"words": 1})),
    "personal data": find_personal_data,
    "repetition": judge_repetition,
    "decontamination": searched,
    "language": lambda rows: identify_languages(rows, fit_language_model(rows)),
    "fingerprints": with_fingerprints,
}
OPERATORS = ROW_WISE_OPERATORS | {
    "mixing": rated,
    "sharding": lambda rows: assign_shards(rows, 3).withColumn(
        "slot", col("slot") >= 0
    ),
    "near duplicates": group_near_duplicates,
}


def collect_sorted(rows: DataFrame) -> list[str]:
    return sorted(map(str, rows.toArrow().to_pylist()))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count_and_handles_column_name_collisions(name):
    docs_df = make_df(EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    baseline_df = OPERATORS[name](docs_df)
    expected = collect_sorted(baseline_df)
    assert len(expected) == len(EDGE_CASE_ROWS)

    clashing_df = with_clashing_columns(docs_df, *baseline_df.columns)
    result_df = OPERATORS[name](clashing_df)
    table = result_df.toArrow()
    assert sorted(map(str, table.select(baseline_df.columns).to_pylist())) == expected
    if name != "near duplicates":
        assert sorted(result_df.columns) == sorted(clashing_df.columns)
        assert all(
            set(extra_col.to_pylist()) == {"own"}
            for extra_col in table.drop(baseline_df.columns)
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, tmp_path, name):
    make_df([], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "empty"))
    assert OPERATORS[name](spark.read.parquet(str(tmp_path / "empty"))).collect() == []


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_plan_has_single_arrow_udf_stage_and_no_shuffle(spark, folders, name):
    docs_df = spark.read.parquet(f"{folders['small']}/documents.parquet")
    result_df = OPERATORS[name](docs_df).drop("text", "lang", "source", "n_chars")
    plan = get_executed_plan(result_df.filter(F.hash(result_df.columns[-1]) > 0))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_slices_respect_byte_and_row_limits_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 100)
    texts = [
        "x" * size
        for size in [*np.random.default_rng(0).integers(0, 40, 200), 900, *[0] * 50]
    ]
    chunks = [
        chunk.to_pylist() for chunk in batches.slices(pa.array(texts), max_rows=10)
    ]
    assert sum(chunks, []) == texts
    assert all(len(chunk) <= 10 and len("".join(chunk[:-1])) < 100 for chunk in chunks)
