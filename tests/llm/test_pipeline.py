"""End-to-end tests for the corpus pipeline. The insults and the credential are synthetic."""

import pytest

import corpus_pipeline
from jsonquay.scratch import materialize
from jsonquay.session import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_test_df, generate_text


def write_corpus(spark, corpus_dir, rows):
    documents_df = create_test_df(spark, rows).selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    )
    labels = [(n, 1, int(n % 4 == 0)) for n in range(160)]
    tables = {
        "documents": documents_df,
        "labels": create_local_dataframe(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, generate_text(7000, 30))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return documents_df


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rows = [
        (n, generate_text(n, 80) + ". You idiot. You moron." * (n % 4 == 0), "a")
        for n in range(200)
    ]
    rows += [
        (200, generate_text(1, 80), "b"),
        (201, generate_text(2, 80) + " more", "b"),
        (202, f"{generate_text(202, 50)} {generate_text(7000, 11)}", "b"),
        (203, f"{generate_text(203, 50)} password: hunter2hunter2 end", "b"),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    stage_dfs = [write_corpus(spark, corpus_dir, rows + EDGE_CASE_DOCUMENTS)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(corpus_dir))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_filter_drops_only_expected_documents(stages):
    ids_by_stage = [{row.doc_id for row in rows} for rows in stages[:-1]]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(range(0, 200, 4)), {200, 201, 905}, {202}, set()]
    assert [len(rows) for rows in stages[:-1]] == [218, 168, 164, 163, 163]


def test_secrets_are_masked_and_other_rows_unchanged(stages):
    (masked_row,) = set(stages[4]) - set(stages[3])
    assert masked_row.text.endswith(
        "password: <SECRET> end"
    ) and masked_row.n_chars == len(masked_row.text)


def test_blocks_contain_only_cleaned_documents(stages):
    block_doc_ids = {doc_id for block in stages[5] for doc_id in block.doc_ids}
    assert 203 in block_doc_ids and block_doc_ids <= {row.doc_id for row in stages[4]}
    assert not any(
        "hunter2" in block.text or "idiot" in block.text for block in stages[5]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
