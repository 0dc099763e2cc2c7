"""Token files give back the ids that the tokenizer gives, in the order of the documents."""

import os
import random

import numpy as np
import pytest

from tallyhouse.llm.token_files import BLOCK, TokenFile, pack_block, read_token_files, unpack_block, write_token_files


def vocabulary(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("ids", [[0], [7] * 100, [2**32 - 1, 0], list(range(BLOCK)), [5] * 99 + [2**31], [49407, 1]])
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    block = pack_block(ids)
    assert (unpack_block(memoryview(block + b"more")) == ids).all()


def test_outliers_do_not_widen_a_block():
    ids = np.random.default_rng(1).integers(0, 256, BLOCK).astype(np.uint32)
    plain = len(pack_block(ids))
    ids[::100] = 2**31
    assert len(pack_block(ids)) == plain + 6 * len(ids[::100])


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("word_bpe_49k.json", False), ("byte_bpe_50k.json", False)])
def test_equals_the_tokenizer(spark, scratch, name, by_word):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    words = ["it's", "Straße", "éa", "́x", "漢字😀", "<|endoftext|>", "don't", "x y", "A1b2", "...", " ", "ΣΑΣ", "a\x1cb"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t", "\x0b", "\x0c\r"]) for _ in range(rng.randrange(400)))
             for _ in range(150)]
    texts += [None, "", " ", "word " * 900_000 + "x" * 1000]
    docs = [(1000 - i, text, "input") for i, text in enumerate(texts)]
    write_token_files(spark.createDataFrame(docs, "doc_id int, text string, start string").repartition(5), f"{scratch}/ids",
                      vocabulary(name), end_id=1, word_by_word=by_word)
    tokenizer, start = Tokenizer.from_file(vocabulary(name)), 0
    rows = {int(r.key): r for r in read_token_files(spark, f"{scratch}/ids").collect()}
    assert len(rows) == len(docs)
    for doc_id, text, _ in sorted(docs):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (rows[doc_id].start, rows[doc_id].n_tokens) == (start, len(ids))
        assert np.frombuffer(rows[doc_id].ids, "<u4").tolist() == ids
        start += len(ids)


def test_any_run_of_a_file(spark, scratch):
    docs = spark.createDataFrame([(i, "some words of text " * i) for i in range(100)], "doc_id int, text string")
    write_token_files(docs.coalesce(1), f"{scratch}/ids", vocabulary("word_bpe_49k.json"), end_id=1)
    file = TokenFile(spark.read.format("binaryFile").load(f"{scratch}/ids/part-*").first().content)
    ids = file.ids(0, int(file.sizes.sum()))
    assert len(ids) > 2 * BLOCK and (ids == 1).sum() == 100
    for first, last in ((0, 0), (5, 9), (BLOCK - 1, BLOCK + 1), (BLOCK, 2 * BLOCK), (7, len(ids))):
        assert (file.ids(first, last) == ids[first:last]).all()


def test_odd_rows(odd, spark, scratch):
    write_token_files(odd("key", "ids"), f"{scratch}/ids", vocabulary("word_bpe_49k.json"), end_id=1, word_by_word=True)
    rows = read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    assert [r.key for r in rows] == [None, "1", "1", "2", "3", "4", "5", "6", "7"]
    assert rows[1].ids == rows[2].ids and [rows[i].n_tokens for i in (3, 4, 5)] == [1, 1, 1]
    write_token_files(odd(rows=[]), f"{scratch}/none", vocabulary("word_bpe_49k.json"), end_id=1)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
