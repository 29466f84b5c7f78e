"""Token ids against the tokenizer libraries, and exact round trips; the texts are made up."""

from __future__ import annotations

import base64
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from riskloom.llm import simple8b
from riskloom.llm.byte_pairs import SPLIT_PATTERN, encode_texts, load_ranks
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.session import new_run_dir


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    odd = [None, "", " ", "a  b", " x", "x ", "\n\n a", "a \n b\t c\xa0 d", "<|endoftext|> x", "a" * 5000, "the" * 3000,
           "don't we'll", "😀😀 é̀ 中文字符" * 50, "ab\r\n cd"]
    return dict(enumerate(odd + ["".join(rng.choices("ab th e\n\t'sdé ×1!2", k=rng.randrange(400))) for _ in range(150)]))


def test_byte_pairs_equal_the_library(make_docs, texts, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = encode_texts(make_docs(texts.items()).selectExpr("*", "1 as ids"), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert r["n_tokens"] == len(r["ids"]) // 4 and r["decoded"] == text.encode()
    assert encode_texts(make_docs([]), path).count() == 0


def test_one_long_pre_token(tokenizer_dir):
    content = open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb").read()
    pairs, _ = load_ranks(content)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    word = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzéü", k=100_000))
    assert np.frombuffer(pairs.merge([word.encode()])[0], "<u4").tolist() == library.encode_ordinary(word)


def test_token_files_round_trip(spark, make_docs, texts, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    folder = new_run_dir(spark, "token_files")
    write_token_files(make_docs(texts.items()).selectExpr("*", "1 as shard"), folder, path)
    start = 0
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["doc_id"])
    assert [r["doc_id"] for r in rows] == list(texts)
    for r in rows:
        want = np.array(library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert (r["start"], r["n_tokens"], zlib.crc32(r["ids"])) == (start, len(want) // 4, zlib.crc32(want))
        start += r["n_tokens"]


def test_token_files_of_odd_rows(spark, make_docs, tokenizer_dir):
    for docs in ([], [(None, "a"), (3, "b"), (3, "b")]):
        folder = new_run_dir(spark, "token_files")
        write_token_files(make_docs(docs), folder, f"{tokenizer_dir}/byte_bpe_50k.json")
        got = sorted((r["start"], r["doc_id"], r["n_tokens"]) for r in read_token_files(spark, folder).collect())
        assert got == [(2 * k, i, 2) for k, (i, _) in enumerate(docs)]


@pytest.mark.parametrize("ids", [
    [], [0], [0] * 1000, [2**32 - 1, 0, 5, 4095, 32767], list(range(0, 60000, 7)), [1] * 59 + [2**20], [40000] * 10 + [3] * 400])
def test_simple8b_round_trip(ids):
    coded = simple8b.encode(np.array(ids, np.uint32))
    assert simple8b.decode(*coded, len(ids)).tolist() == ids
