"""Each stage of the corpus pipeline on made-up documents: no address in them is real."""

import os
import random

import corpus_pipeline as pipeline
import numpy as np
import pytest
import sentencepiece

WORDS = {
    "en": "the house and garden of this town were old when we came here with our friends to see them".split(),
    "de": "das haus und der garten von dieser stadt waren alt als wir mit unseren freunden hierher kamen".split(),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=60)), lang, "big" if i % 5 else "small") for i in range(200) for lang in (("en", "de")[i % 2],)]
    rows += [(200, rows[0][1], "en", "big"), (201, rows[0][1].title(), "en", "big"), (202, "123 ### 456", "en", "big"), (203, None, None, None),
             (204, rows[2][1] + " write to ann@mail.example.org", "en", "big")]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")


def kept(stage, spark, docs):
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    return {r.doc_id: r for r in out.collect()}


def test_texts_without_a_language_go(spark, docs):
    assert set(range(205)) - set(kept(pipeline.known_language, spark, docs)) == {202, 203}


def test_one_of_each_group_of_copies_stays(spark, docs):
    left = kept(pipeline.without_near_duplicates, spark, docs)
    assert len({0, 200, 201} & set(left)) == 1 and set(range(1, 200)) <= set(left)


def test_personal_data_is_replaced(spark, docs):
    left = kept(pipeline.without_personal_data, spark, docs)
    assert left[204].text.endswith("write to <EMAIL>") and left[204].n_chars == len(left[204].text)
    assert {i: r.text for i, r in left.items() if i < 204} == {r.doc_id: r.text for r in docs.collect() if r.doc_id < 204}


def test_small_sources_are_raised(spark, docs):
    out = pipeline.mixed_sources(spark, docs, "")
    assert out.columns == docs.columns
    rows = out.collect()
    assert {r.doc_id for r in rows} == set(range(205)) and len(rows) > 205
    small = [i for i, r in enumerate(rows) if r.source == "small"]
    assert 0.4 < np.mean(small) / len(rows) < 0.6  # spread over the whole mix


def test_ids_are_those_of_the_library(spark, docs, tmp_path):
    model = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in pipeline.piece_ids(spark, docs, "").join(docs.select("doc_id", "text"), "doc_id").collect()}
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in pipeline.piece_ids(spark, docs, "").collect()}
    assert got == {i: model.encode(t, add_bos=True, add_eos=True) for i, t in texts.items()}
    whole = pipeline.run(spark, str(tmp_path))
    assert {"ids", "n_tokens"} <= set(whole.columns) and whole.where("doc_id in (202, 203)").count() == 0
