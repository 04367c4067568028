"""End-to-end pipeline tests, using a corpus with one test case per stage."""

import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tariffmill.llm.documents import deduplicate_by_id
from tariffmill.llm.recipe import DOMAIN_SOURCES, DOMAIN_WEIGHTS
from tariffmill.workspace import stage
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edited,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    words,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    records,
    to_sorted_tuples,
)

SIZED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, n_chars long"
LABEL_SCHEMA = "doc_id long, toxic int"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = {
        doc_id: f"{random_text(doc_id, 120, 500)}\nAccept all cookies"
        for doc_id in range(200)
    }
    toxic_ids = set(range(0, 200, 5))
    # The insults are synthetic test data.
    texts |= {doc_id: f"you dolt you ninny {texts[doc_id]}" for doc_id in toxic_ids}
    texts |= {
        200: texts[1],
        201: edited(random_text(2, 120, 500), 0, 1),
        202: None,
        203: "",
    }
    texts |= {
        204: random_text(204, 50_000, 500),
        205: f"{random_text(205, 50_000, 500)} you dolt you ninny",
    }
    toxic_ids.add(205)
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(150)]
    pq.write_table(make_arrow_table(LABEL_SCHEMA, labels), tmp_path / "labels.parquet")
    rows = [
        (i, text, ("en", "de", None)[i % 3], f"src{i % 7}", 0)
        for i, text in texts.items()
    ]
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(make_df(spark, SIZED_DOCUMENT_SCHEMA, rows))
    )

    outputs = {}
    n_words = {}
    input_dtypes = docs.dtypes
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, str(tmp_path)))
        rows = records(docs)
        outputs[name] = {row["doc_id"]: row for row in rows}
        n_words[name] = sum(len(words(row.get("text"))) for row in rows)

    assert set(outputs["toxicity"]) == {None, *texts} - toxic_ids
    assert set(outputs["line_dedup"]) == set(texts) - toxic_ids
    assert outputs["line_dedup"][1]["text"] == random_text(1, 120, 500)
    assert outputs["line_dedup"][1]["n_chars"] == len(random_text(1, 120, 500))
    assert set(outputs["near_duplicates"]) == set(texts) - toxic_ids - {200, 201, 203}
    assert set(outputs["mixing"]) < set(outputs["near_duplicates"])
    assert (
        n_words["near_duplicates"]
        <= n_words["mixing"]
        < n_words["near_duplicates"] + 53_000
    )
    assert set(outputs["packing"]) == set(outputs["mixing"])


def test_training_sequences_match_recipe_domain_weights(spark, large_dir, monkeypatch):
    staged_dfs = []

    def stage_spy(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "stage", stage_spy)
    sequences = corpus_pipeline.training_sequences(spark, large_dir).toArrow()
    deduplicated, mixed = map(records, staged_dfs[2:4])
    domain_by_source = {
        source: domain
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
    }
    n_words = Counter()
    for row in mixed:
        n_words[domain_by_source.get(row["source"], "web")] += len(words(row["text"]))
    word_budget = sum(len(words(row["text"])) for row in deduplicated)
    assert n_words.total() == pytest.approx(word_budget, rel=0.05)
    domain_shares = {domain: n / n_words.total() for domain, n in n_words.items()}
    assert domain_shares == pytest.approx(DOMAIN_WEIGHTS, abs=0.01)

    doc_counts = Counter(row["doc_id"] for row in mixed)
    expected_epochs = [
        (doc_id, epoch) for doc_id, n in doc_counts.items() for epoch in range(n)
    ]
    assert_same_rows(
        staged_dfs[-1].filter("piece = 0").select("doc_id", "epoch"), expected_epochs
    )
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected_token_counts = Counter({2: len(mixed)})
    for encoding in tokenizer.encode_batch_fast(
        [r["text"] for r in mixed], add_special_tokens=False
    ):
        expected_token_counts.update(encoding.ids)
    assert (
        Counter(pc.list_flatten(sequences["ids"]).to_numpy().tolist())
        == expected_token_counts
    )
    assert pc.max(pc.list_value_length(sequences["ids"])).as_py() == 1024


def test_empty_input_tables_produce_empty_output(spark, tmp_path):
    pq.write_table(
        make_arrow_table(SIZED_DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    pq.write_table(make_arrow_table(LABEL_SCHEMA, []), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", "en"),
        (1, "b", "de"),
        (1, None, "fr"),
        (2, None, "es"),
        (None, "c", "en"),
    ]
    deduplicated_df = deduplicate_by_id(make_df(spark, DOCUMENT_SCHEMA, rows))
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text", "lang") == [
        (1, "b", "de"),
        (2, None, "es"),
    ]
