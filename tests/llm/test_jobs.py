"""Every job over the whole tables of a folder: columns, types and one row for each input row."""

import os

import pytest

from cairn.llm import jobs

DOCS = {
    jobs.simhash_near_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.token_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    jobs.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    jobs.repetition_rules: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                           "n_repeat_words bigint, base_failed boolean, kept boolean",
    jobs.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    jobs.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.personal_data_spans: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
                              "base_sha256 string, spans string",
    jobs.vector_near_duplicates: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
}


@pytest.mark.parametrize("job", DOCS, ids=lambda j: j.__name__)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_columns_and_rows(spark, job, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = job(spark, path).cache()
    assert dict(found.dtypes).items() >= {tuple(c.split(" ")) for c in DOCS[job].split(", ")}
    table = "embeddings" if job is jobs.vector_near_duplicates else "documents"
    assert found.count() == jobs.read_table(spark, path, table).count()
    assert not found.where(f"{found.columns[1]} is null").count()
    found.unpersist()
