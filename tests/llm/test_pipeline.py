"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import re
from collections import Counter
from unittest.mock import patch

import pytest

import corpus_pipeline
from marketframe.llm import frames, queries, simhash
from marketframe.llm.tables import read_table
from marketframe.session import write_scratch
from marketframe.sources.inputs import input_path
from tests.llm.support import (
    documents,
    read_fixture_table,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import get_data_dir


def run_stages(spark, docs_df, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = write_scratch(
            stage(spark, with_clashing_columns(docs_df), data_dir), name
        )
        assert (
            docs_df.columns == corpus_pipeline.COLUMNS
            or stage is corpus_pipeline.encode_and_decode
        )
        yield docs_df.collect()


def write_unlabelled_data(spark, data_dir, rows):
    documents(spark, rows).write.parquet(input_path(str(data_dir), "documents"))
    table(spark, "labels", []).write.parquet(input_path(str(data_dir), "labels"))
    return str(data_dir)


def test_every_stage_transforms_fixture_docs(spark):
    data_dir = get_data_dir("sf0.01")
    docs_df = read_table(spark, data_dir, "documents")
    filtered, cleaned, deduped, mixed, encoded = run_stages(spark, docs_df, data_dir)
    quality_by_doc = {
        row["doc_id"]: row["quality"]
        for row in read_fixture_table("labels").to_pylist()
    }
    passed_counts = Counter(quality_by_doc.get(row.doc_id) for row in filtered)
    label_counts = Counter(quality_by_doc.values())
    assert (
        passed_counts[1] > 0.98 * label_counts[1]
        and passed_counts[0] < 0.1 * label_counts[0]
    )

    assert (
        0.7
        < sum(len(row.text) for row in cleaned) / sum(len(row.text) for row in filtered)
        < 1
    )
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert set(deduped) < set(cleaned) and len({row.text for row in deduped}) == len(
        deduped
    )
    assert set(mixed) < set(deduped) and max(Counter(mixed).values()) in (2, 3)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.n_tokens == len(row.ids) == len(row.decoded.split()) for row in encoded
    )


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    rows = [*make_edge_case_rows(), (1, generate_text(1, 100_000))]
    data_dir = write_unlabelled_data(spark, tmp_path, rows)
    results = list(run_stages(spark, documents(spark, rows), data_dir))
    # Near-duplicate removal drops three texts with no words, two duplicate rows and two copies.
    assert [len(result) for result in results] == [len(rows)] * 2 + [len(rows) - 7] * 3


def test_drops_near_duplicates_already_shortened_by_line_dedup(spark, tmp_path):
    texts = [
        "\n".join(generate_text(8 * doc_id + line, 80) for line in range(8))
        for doc_id in range(60)
    ]
    rows = [
        *enumerate(texts),
        *((100 + n, text.replace(" ", " edited ", 1)) for n, text in enumerate(texts)),
    ]
    docs_df = documents(spark, rows)
    data_dir = write_unlabelled_data(spark, tmp_path, rows)
    representative_ids = {
        row.component_id for row in simhash.near_duplicate_groups(docs_df).collect()
    }
    assert set(range(60)) <= representative_ids and len(representative_ids) < 80

    line_deduped_df = write_scratch(
        corpus_pipeline.remove_repeated_lines(spark, docs_df, data_dir), "cut"
    )
    assert line_deduped_df.where("doc_id >= 100 AND text NOT LIKE '%\n%'").count() == 60
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, line_deduped_df, data_dir)
    assert {row.doc_id for row in deduped_df.collect()} == representative_ids
    # Unrelated texts that reuse the same ids must not be deduplicated based on the originals in data_dir.
    unrelated_df = documents(
        spark, [(doc_id, generate_text(-doc_id - 1000, 80)) for doc_id, _ in rows]
    )
    assert corpus_pipeline.drop_near_duplicates(
        spark, unrelated_df, data_dir
    ).count() == len(rows)


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_unlabelled_data(spark, tmp_path, [])).count()
        == 0
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.host_quality_verdicts,
        queries.source_mix,
        queries.url_verdicts,
        queries.deduplicated_lines,
    ],
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(spark, query, capsys):
    def explain_and_write(df, name):
        df.explain()
        return write_scratch(df, name)

    with patch.object(frames, "write_scratch", explain_and_write):
        query(spark, get_data_dir("sf0.001")).explain()
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
