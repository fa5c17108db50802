"""Piece ids and id files against the public libraries."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from feedworks.llm import id_files, pieces
from feedworks.llm.key_index import KeyIndex, fingerprints
from feedworks.llm.shared import STEP_BYTES, add_columns, saved, shared_folder, tokenizer_file

# Made-up texts with awkward spaces, unknown characters, repeats and long runs.
TEXTS = [None, "", " ", "  two  spaces ", "a" * 3000, "abcabc" * 200, "日本 😀 é\x00\n\tx", "▁▁x <s> </s>", "-=" * 300 + " " * 40,
         "Don't <|endoftext|> STOP\n\nnow 123", "★ star★ ★", "same", "same"]


def random_texts(count):
    rng = random.Random(3)
    parts = ["in", "the", "re", "ation", "=", "==", " ", "  ", "s", "\n", "É", "12", "'s"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(120))) for _ in range(count)]


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    texts = TEXTS + random_texts(300)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "i int, text string, ids string")
    got = pieces.decode(pieces.encode(docs, model), model).collect()
    assert len(got) == len(texts)
    for row in got:
        want = library.encode(texts[row.i] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want)
    assert pieces.encode(docs.limit(0), model).count() == 0


def test_bytes_that_are_no_text_decode_like_the_library():
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library, own, rng = SentencePieceProcessor(model_proto=model), pieces.PieceModel(model), random.Random(5)
    for _ in range(300):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(3, 259)]) for _ in range(8)]
        assert own.decode(np.array(ids)) == library.decode(ids)


def test_id_files_return_what_was_written(spark, monkeypatch):
    from tokenizers import Tokenizer

    definition = tokenizer_file("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(definition)
    texts = TEXTS + random_texts(100)
    keys = [None, None, 7, 7, 7, *range(100, 95 + len(texts))]
    docs = spark.createDataFrame(list(zip(keys, texts, strict=True)), "doc_id long, text string").repartition(3)
    written = saved(id_files.write_id_files(docs, definition, 1, shared_folder(spark)))
    got = id_files.read_id_files(written).collect()
    ids = lambda t: [*library.encode(t or "", add_special_tokens=False).ids, 1]
    crc = lambda t: zlib.crc32(np.array(ids(t), "<u4").tobytes())
    order = lambda k: -1 if k is None else k
    assert sorted((order(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == sorted((order(k), len(ids(t)), crc(t)) for k, t in zip(keys, texts))
    at = 0
    for row in sorted(got, key=lambda r: r.start):
        assert row.start == at
        at += row.n_tokens
    in_order = [order(r.doc_id) for r in sorted(got, key=lambda r: r.start)]
    assert in_order == sorted(in_order)
    assert saved(id_files.write_id_files(docs.limit(0), definition, 1, shared_folder(spark))).count() == 0


def test_key_index_is_minimal_and_rejects_other_keys():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 20_000)
    index = KeyIndex.build(keys)
    slots = index.slots(keys)
    assert sorted(slots) == list(range(len(keys)))
    prints = np.zeros(len(keys), np.uint32)
    prints[slots] = fingerprints(keys)
    other = keys + 1
    at = index.slots(other)
    assert ((at >= 0) & (prints[at] == fingerprints(other))).mean() < 0.001
    with pytest.raises(ValueError):
        KeyIndex.build(np.array([1, 1]))


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file("piece_bpe_32k.model", os.environ["TOKENIZER_DIR"])


def test_long_texts_are_computed_in_small_steps(spark):
    docs = spark.range(0, 90, 1, 1).select("id", F.repeat(F.lit("long "), 20_000).alias("text"))
    step = lambda texts: [pa.array([texts.nbytes] * len(texts), pa.int64())]
    rows = add_columns(docs, ["text"], [StructField("bytes", LongType())], step, ["id"]).collect()
    assert [r.id for r in rows] == list(range(90))
    assert max(r.bytes for r in rows) <= STEP_BYTES
