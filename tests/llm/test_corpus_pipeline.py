"""Every stage of the corpus pipeline, alone on odd rows and all of them in turn."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from panelcast.llm import bpe

# Made-up texts for the tests.
CLEAN = ("The council met on Tuesday to discuss the new bridge. Members agreed that the old one needs repair, "
         "and asked the engineers for a plan before the winter. ")
ROWS = [(i, CLEAN + f"Item {i} of the agenda was moved to the next meeting.", f"s{i % 3}") for i in range(12)] + [
    (20, CLEAN * 30, "s0"), (21, CLEAN.upper() * 30, "s1"), (22, CLEAN * 30 + "Done.", None), (23, None, None),
    (24, "", "s1"), (25, "word", "s2"), (25, "word", "s2"), (26, "z" * 20_000, "s2")]
SCHEMA = ("doc_id bigint, text string, source string, score double, digest string, keeper bigint, copy int, "
          "fingerprint bigint, component_id bigint, dropped_id bigint, rate double, id int, label int")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, None, "d", 1, 2, None, 3, 4, 0.5, 6, None) for r in ROWS], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:-1]], ids=lambda f: f.__name__)
def test_stage_returns_whole_rows_of_its_input(spark, docs, folder, stage):
    got = stage(spark, docs, folder)
    assert got.schema.simpleString() == docs.schema.simpleString()
    assert {tuple(r) for r in got.collect()} <= {tuple(r) for r in docs.collect()}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_copies_and_near_duplicates_leave_one_document(spark, docs, folder):
    exact = corpus_pipeline.drop_exact_copies(spark, docs, folder)
    ids = Counter(r.doc_id for r in exact.collect())
    assert ids == Counter([*range(12), 21, 22, 24, 25, 26])  # null and empty are one text
    near = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, exact, folder).collect()}
    assert len(near & {21, 22}) == 1 and {24, 25, 26} <= near


def test_pipeline_encodes_what_the_stages_keep(spark, folder):
    docs = corpus_pipeline.documents(spark, folder)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
    want = Counter((r.doc_id, r.n_tokens, bytes(r.ids)) for r in bpe.encode(docs, bpe.default_tokenizer()).collect())
    got = Counter((r.doc_id, r.n_tokens, bytes(r.ids)) for r in corpus_pipeline.run(spark, folder).collect())
    assert got == want and got
