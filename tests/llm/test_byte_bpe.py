import hashlib

import numpy as np
import pytest

from cellarstar.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.rank_file())


def expected(codec, text):
    ids = codec.encode_ordinary(text or "")
    return (len(ids), hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest())


# Made-up texts: contractions, long runs, mixed scripts and white space.
TEXTS = [None, "", " ", "it's  we'll\n\n go", "a" * 300, "x1 " * 90, "!" * 70 + "'s" + " " * 60 + "end",
         "Größe: 12,5 m² — ça va? 漢字かな。" * 12, "\t \n5 \x1c\x1f!a" * 40, "don't'll've " * 40, "🙂🙃" * 50]


@pytest.mark.parametrize("chunk,overlap", [(32_768, 512), (40, 16), (25, 25)])
def test_ids_and_bytes_equal_encoding_at_once(spark, ranks, chunk, overlap):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string")
    got = byte_bpe.token_digests(docs, ranks, chunk, overlap).collect()
    codec = byte_bpe.encoding(ranks)
    assert {r[0]: tuple(r[1:]) for r in got} == {i: expected(codec, t) for i, t in enumerate(TEXTS)}


def test_repeated_and_missing_ids_keep_their_rows(spark, ranks):
    docs = spark.createDataFrame([(1, "a b " * 30), (1, "a b " * 30), (None, "c")], "doc_id long, text string")
    got = byte_bpe.token_digests(docs, ranks, 30, 10).groupBy("doc_id").count()
    assert {tuple(r) for r in got.collect()} == {(1, 2), (None, 1)}


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.token_digests(docs, ranks).count() == 0
