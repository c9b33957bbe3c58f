"""Tests for the corpus pipeline stages. The email address is fake."""

import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from shelfworks.llm.__main__ import main
from shelfworks.sources.scratch import materialize
from tests.llm.texts import EDGE_CASE_ROWS, prose, with_conflicting_columns
from tests.support import (
    make_arrow_table,
    make_dataframe,
    collect_sorted_rows,
    sample_folder,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, tokenizer, tmp_path):
    text = prose(3_000)
    pii_text = f"{prose(50, 'letter')} Write to ann@mail.example now."
    texts_by_id = {
        10: text,
        11: text.lower(),
        12: f"{text} more",
        13: prose(200, "junk").replace(" ", " $$$ "),
        14: pii_text,
    }
    rows = [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    rows += [
        (doc_id, doc_text, "en", "web", len(doc_text))
        for doc_id, doc_text in texts_by_id.items()
    ]
    docs_df = input_df = with_conflicting_columns(
        make_dataframe(spark, DOCUMENTS_SCHEMA, rows)
    )

    doc_ids_by_stage = {}
    for name, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))
        ]
    assert doc_ids_by_stage == {
        "quality_rules": [None, 4, 5, 5, 6, 6, 10, 11, 12, 14],
        "exact_dedup": [None, 4, 5, 6, 6, 11, 12, 14],
        "simhash_dedup": [None, 4, 5, 6, 6, 11, 14],
        "personal_data": [None, 4, 5, 6, 6, 11, 14],
    }
    masked = pii_text.replace("ann@mail.example", "[EMAIL]")
    assert collect_sorted_rows(
        docs_df.filter("doc_id = 14").select("text", "n_chars")
    ) == [(masked, len(masked))]

    _, pack = STAGES[-1]
    chunks = collect_sorted_rows(
        pack(spark, docs_df, str(tmp_path)).select("doc_id", "start", "ids")
    )
    assert {doc_id for doc_id, *_ in chunks} == set(doc_ids_by_stage["personal_data"])
    packed_tokens = [
        token for doc_id, _, ids in chunks if doc_id == 14 for token in ids
    ]
    assert packed_tokens == [*tokenizer.encode(masked, add_special_tokens=False).ids, 1]


def test_handles_empty_input(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    assert run(spark, str(tmp_path)).collect() == []


def test_cli_runs_query_and_writes_output(spark, tmp_path):
    main(
        [
            "quality_rules",
            "--source",
            sample_folder("sf0.001"),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert pq.read_table(tmp_path / "out").num_rows == 200
