"""Byte-level BPE against tiktoken and token files against the tokenizers library."""

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablelab.llm import byte_bpe, token_files
from tests.llm.rows import SCHEMA, documents

RANKS = byte_bpe.read_ranks(byte_bpe.rank_path())
OURS = byte_bpe.ByteBPE(RANKS)
THEIRS = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=RANKS, special_tokens={})


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aeinst '\n.é "), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_ids_equal_the_merge_result(text):
    ids = OURS.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == THEIRS.encode_ordinary(text)
    assert OURS.decode(ids) == text.encode()


def test_long_piece_is_linear_and_exact():
    text = "abcdefgh" * 20_000
    assert np.frombuffer(OURS.encode(text), "<u4").tolist() == THEIRS.encode_ordinary(text)


def test_columns_round_trip(spark):
    path = byte_bpe.rank_path()
    coded = spark.createDataFrame(documents(), SCHEMA).select("text", byte_bpe.encode("text", path).alias("ids"))
    for r in coded.select("text", byte_bpe.decode("ids", path).alias("back")).collect():
        assert bytes(r["back"]) == (r["text"] or "").encode()


# Made-up pieces that the tokenizer treats in its own way: special tokens, unusual letters, marks and blanks.
PIECES = ["<|endoftext|>", "<|ENDOFTEXT|>", "\u0130", "e\u0301", "\u0301", "The", "don't", "'S", "\u00bd", "\u03a3", "\ufb01",
          " ", "\n", "\t", "\x1c", "\u3000", ".", "!!", "#", "|", "_", "</w>"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.one_of(st.sampled_from(PIECES), st.text(st.characters(exclude_categories=["Cs"]), max_size=5)), max_size=8)
                .map("".join), max_size=4))
def test_words_encode_as_in_whole_texts(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    library = token_files._tokenizer(path)[0]
    coded = [np.frombuffer(ids, "<u4").tolist() for ids in token_files.encode_block(texts, path, "<u4")]
    assert coded == [library.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("rows", [documents(), []])
def test_token_files_read_back(spark, tmp_path, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    rows = [*rows, (None, "no id", None, None, 0, 0, 0)] if rows else rows
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(spark.createDataFrame(rows, SCHEMA), folder, path, end_id=2, shards=3)
    read = token_files.read_tokens(token_files.keys(spark, folder), folder).orderBy("start").collect()
    library = Tokenizer.from_file(path)
    want = sorted((-1 if r[0] is None else r[0], library.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in rows)
    assert [(-1 if r["id"] is None else r["id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read] == want
    assert [r["start"] for r in read] == np.cumsum([0, *[len(ids) for _, ids in want]])[:-1].tolist()
    unknown = spark.createDataFrame([(10_000 + i, 0) for i in range(50)], "id long, copy int")
    assert token_files.read_tokens(unknown, folder).count() == 0
