"""Word-end BPE against the tokenizers library on whole texts."""

import os

import pytest

from reviewhouse.llm import word_bpe

# Made-up rows: special tokens inside texts, other scripts, odd white space, long words, repeats, NULLs.
TEXTS = ["Hello, world's  été 東京", "a<|endoftext|>b", "", None, " <|startoftext|>", "ΑΣ İ", "DON'T 'S", "a b", "x\x00y",
         "a b\u0085c\x1cd", "na" * 20_000, "é" * 3000 + " é x ́y", "a\n b\t\t c  'LL  ", "ﬁ １２３ ①", "Hello, world's  été 東京",
         "one two  three " * 5000]


def test_equals_the_library_on_whole_texts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i // 2 or None, t, 7, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id bigint, text string, ids int, decoded string")
    got = word_bpe.decode_ids(word_bpe.encode_texts(docs, path), path).collect()
    expected = []
    for i, text in enumerate(TEXTS):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        expected.append((i // 2 or None, ids, whole.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert word_bpe.word_bpe_digests(docs.limit(0), path).count() == 0


def test_null_ids_stay_null(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = word_bpe.decode_ids(spark.createDataFrame([(1, None), (2, [])], "doc_id int, ids array<int>"), path).collect()
    assert [tuple(r) for r in got] == [(1, None, None), (2, [], "")]


@pytest.mark.parametrize("word", ["a", "abababab", "zzzzzzzzzz", "internationalization"])
def test_merging_equals_repeated_search_for_the_best_pair(word):
    encoder = word_bpe.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [encoder.vocab[c] for c in word[:-1]] + [encoder.vocab[word[-1] + "</w>"]]
    while True:
        ranks = [encoder.rank.get(p, float("inf")) for p in zip(ids, ids[1:])]
        if not ranks or min(ranks) == float("inf"):
            break
        at = ranks.index(min(ranks))
        ids[at:at + 2] = [encoder.merged[ranks[at]]]
    assert encoder.merge(word) == ids
