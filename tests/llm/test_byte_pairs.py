"""Token ids against the tiktoken library.  All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from tablefit.llm import byte_pairs as bp

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def made_up_texts():
    rng = random.Random(3)
    parts = ["'", "s", "re", "ve", "ll", "l", "d", "t", "m", " ", "  ", "\n", "\t", " ", "é", "ß", "12", "½", "!",
             "?!", "word", "Étude", "数", "😀", "́", "\x00", "\x1c", " ", "'S", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(0, 60))) for _ in range(3000)]
    return [None, "", " ", "it's we'll 'tis ''s", "a" * 5000, " " * 3000, "ab" * 4000 + "\n", *texts]


def test_ids_and_round_trip_match_the_library(spark, ranks_file):
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bp.read_ranks(ranks_file), special_tokens={})
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = bp.encode_texts(docs, ranks_file)
    got = {r.doc_id: r for r in bp.decode_ids(encoded, ranks_file, keep=tuple(encoded.columns)).collect()}
    for i, text in enumerate(texts):
        want = own.encode_ordinary(text or "")
        ids = np.frombuffer(got[i].ids, "<u4").tolist()
        assert ids == want, text
        assert got[i].n_tokens == len(want) and bytes(got[i].decoded) == (text or "").encode()
        starts = np.frombuffer(got[i].offsets, "<u4").tolist()
        assert starts == [sum(map(len, map(own.decode_single_token_bytes, want[:k]))) for k in range(len(want))][:len(starts)] \
            if len(want) < 80 else len(starts) == len(want)


def test_pieces_merged_side_by_side_equal_single_merges(ranks_file):
    ranks, rng = bp.read_ranks(ranks_file), random.Random(5)
    pieces = [bytes(rng.choice(b"aeinrst h\0\xc3\xa9!") for _ in range(rng.randint(1, 24))) for _ in range(5000)]
    expected = [np.array(bp.merge_piece(piece, ranks), "<u4").tobytes() for piece in pieces]
    assert bp.PairTable(ranks).merge(pieces) == expected
    assert bp.PairTable(ranks).merge([]) == []
