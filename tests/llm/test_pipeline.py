"""Test each pipeline stage on documents with injected defects. The toxic term is synthetic."""

from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from contractlake import Deliveries
from contractlake.llm import queries
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.samples import make_df, collect_rows

LABELS = "doc_id long, quality int, toxic int"
BENCHMARK = "item_id long, text string"
TOXIC = set(range(40))
COPIES = set(range(300, 320))
LEAKS = set(range(40, 50))
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    rng = Random(12)
    path = tmp_path_factory.mktemp("corpus")
    langs = ["de" if n % 3 else "en" for n in range(300)]
    texts = [random_text(rng, 200, "ol" if lang == "de" else "ka") for lang in langs]
    benchmark_items = {n: random_text(rng, 20, "ez") for n in LEAKS}
    for n in TOXIC | LEAKS:
        texts[n] += f" {benchmark_items.get(n, 'zorblat ' * 3)}"
    texts += [texts[n - 200].upper() + " \n" * (n % 2) for n in sorted(COPIES)]
    make_documents(texts, langs).write.parquet(f"{path}/documents.parquet")
    labels = [(n, 1, int(n in TOXIC)) for n in range(0, 300, 2)] + [(1, None, None)]
    make_df(labels, LABELS).write.parquet(f"{path}/labels.parquet")
    make_df(list(benchmark_items.items()), BENCHMARK).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_stages_remove_expected_documents_and_match_end_to_end_run(spark, folder):
    docs_df = Deliveries(spark, folder).table("documents")
    removed_ids = {}
    input_rows = collect_by_id(docs_df)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_rows = collect_by_id(stage(spark, docs_df, folder))
        assert all(row == input_rows[row["doc_id"]] for row in output_rows)
        removed_ids[name] = set(collect_by_id(docs_df, "doc_id")) - {
            row["doc_id"] for row in output_rows
        }
        docs_df = make_df(output_rows, DOCUMENT_SCHEMA)
    unsampled_ids = removed_ids.pop("mixing")
    assert removed_ids == {
        "toxicity": TOXIC,
        "near_duplicates": COPIES,
        "decontamination": LEAKS,
    }
    assert len(unsampled_ids) > 100 and {
        input_rows[n]["lang"] for n in unsampled_ids
    } == {"de"}
    assert collect_by_id(corpus_pipeline.run(spark, folder)) == collect_by_id(
        STAGES["sharding"](spark, docs_df, folder)
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_all_columns_of_edge_case_rows(spark, folder, name):
    docs_df = with_clashing_columns(
        make_df(EDGE_CASE_ROWS, DOCUMENT_SCHEMA), "score", "leaks", "rate", "copies"
    )
    result_df = STAGES[name](spark, docs_df, folder)
    assert result_df.drop("shard", "slot").dtypes == docs_df.dtypes
    output_rows = collect_rows(result_df, *docs_df.columns)
    input_rows = collect_rows(docs_df)
    if name == "near_duplicates":
        assert len(output_rows) == len({(row[1] or "").strip() for row in input_rows})
    assert (
        set(output_rows) <= set(input_rows)
        if name in ("near_duplicates", "mixing")
        else output_rows == input_rows
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.mixture_rates,
        queries.benchmark_leaks,
        queries.document_languages,
    ],
)
@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None, None)]], ids=["no rows", "nulls"]
)
def test_query_handles_empty_labels_and_benchmark(spark, tmp_path: Path, query, rows):
    make_df(rows, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    make_df([], BENCHMARK).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert collect_by_id(query(spark, str(tmp_path)), "doc_id") == [
        row[0] for row in rows
    ]
