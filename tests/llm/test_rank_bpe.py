"""Encoding by merge ranks against the tiktoken library, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from carbonbook.llm import jobs, rank_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = ["'", "s", "re", "ll", "ve", "d", "t", " ", "  ", "\n", "\t", "a", "B", "1", "²", "é", "😀", "!", "　", "\x85", "_", "字", "\x00"]


@pytest.fixture(scope="module")
def library():
    ranks = rank_bpe.RankCoder(rank_bpe.rank_definition()).ranks
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts() -> list[str | None]:
    draw = random.Random(2)
    mixed = ["".join(draw.choice(SIGNS) for _ in range(draw.randint(1, 30))) for _ in range(3000)]
    return [None, "", " ", "it's 'street 'll we'reno", "x" * 30_000, "<|endoftext|>", "same same", "same same", *mixed]


def test_ids_offsets_and_decoded_texts(spark, library):
    texts = made_up_texts()
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)] + [(None, "no id", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int, offsets string").repartition(3)
    encoded = rank_bpe.encode_texts(docs, rank_bpe.rank_definition())
    places = {r.doc_id: r.offsets for r in encoded.collect()}
    found = rank_bpe.decode_tokens(encoded, rank_bpe.rank_definition()).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        ids = np.frombuffer(row.tokens, "<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert bytes(row.text) == text.encode()
        sizes = [len(library.decode_single_token_bytes(i)) for i in ids]
        assert places[row.doc_id] == np.cumsum([0, *sizes]).tolist()


def test_digests_of_documents(spark, library, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in jobs.encode_by_ranks(spark, sf001).collect():
        ids = np.array(library.encode_ordinary(texts[row.doc_id]), "<u4")
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert rank_bpe.decode_tokens(rank_bpe.encode_texts(none, rank_bpe.rank_definition()), rank_bpe.rank_definition()).count() == 0
