"""Tests for the corpus jobs and pipeline on the sample tables."""

import pytest

import corpus_pipeline
from sparkfit.llm import jobs, statements
from tests.llm import brute_force
from tests.llm.texts import index_by_doc_id, words

CONTAMINATED_DOCS_QUERY = (
    "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.substring_dedup, statements.WORDS_LEFT_AFTER_SUBSTRING_DEDUP),
        (jobs.jaccard_components, statements.JACCARD_COMPONENTS),
        (jobs.quality_verdicts, statements.QUALITY_VERDICTS),
    ],
    ids=["substrings", "jaccard", "quality"],
)
def test_job_matches_reference_sql(spark, data_dir, corpus_sql, job, statement):
    assert sorted(map(tuple, job(spark, data_dir).collect())) == sorted(
        corpus_sql(statement)
    )


def test_jaccard_components_include_link_counts(spark, documents, writer, tmp_path):
    text = writer.prose()
    texts = [text, text, f"{text} indeed", writer.prose()]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    components = index_by_doc_id(jobs.jaccard_components(spark, str(tmp_path)))
    assert [components[n].n_links for n in range(4)] == [2, 2, 2, 0]


def test_detects_all_verbatim_leaks_with_few_extra_matches(spark, data_dir, corpus_sql):
    flagged_ids = set(
        index_by_doc_id(
            jobs.benchmark_contamination(spark, data_dir).filter("contaminated")
        )
    )
    leak_ids = {doc_id for (doc_id,) in corpus_sql(CONTAMINATED_DOCS_QUERY)}
    assert (
        leak_ids
        and leak_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(leak_ids) + 1
    )


def test_detects_all_license_notices(spark, data_dir, corpus_sql):
    detected = index_by_doc_id(
        jobs.document_licenses(spark, data_dir).filter("category != 'unknown'")
    )
    grant = r"(This work is licensed|Licensed|Released) under .*(\d|License)"
    notice = rf"(?m)^(All rights reserved|{grant})\.$"
    expected = corpus_sql(
        f"SELECT doc_id FROM documents WHERE regexp_matches(text, '{notice}')"
    )
    assert expected and set(detected) == {doc_id for (doc_id,) in expected}


def test_each_stage_processes_its_entire_input(spark, data_dir, corpus_sql, folder):
    docs = jobs.read_documents(spark, data_dir)
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = folder.write_table(name, stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(
            {doc_id: row.text for doc_id, row in sorted(index_by_doc_id(docs).items())}
        )
    filtered, line_deduped, near_deduped, decontaminated = stage_outputs

    assert set(filtered) == {
        row[0] for row in corpus_sql(statements.QUALITY_VERDICTS) if row[7]
    }
    lines = [
        line
        for text in line_deduped.values()
        for line in text.split("\n")
        if words(line)
    ]
    assert len(lines) == len(set(lines)) and all(map(words, line_deduped.values()))
    components = brute_force.jaccard_components(line_deduped.values(), 5, 75)
    root_ids = [
        doc_id for doc_id, row in zip(line_deduped, components) if row[0] == row[2]
    ]
    assert list(near_deduped) == root_ids
    items = [
        text for (text,) in corpus_sql("SELECT text FROM benchmark WHERE text > ''")
    ]
    assert not any(item in text for item in items for text in decontaminated.values())
    assert 0.9 * len(near_deduped) < len(decontaminated) < len(near_deduped)
    assert docs.filter("n_chars != length(text)").isEmpty()
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, data_dir).collect()
    } == set(decontaminated)
