"""Near words and frequent spellings against a comparison of all words with each other."""

from collections import Counter

import numpy as np

from reviewhouse.llm.spelling_variants import SuffixRanks, document_words, spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up_words():
    rng = np.random.default_rng(5)
    base = ["".join(rng.choice(list("abé"), rng.integers(6, 11))) for _ in range(250)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "é" * 300, "é" * 301]
    chain = ["chained"] * 2 + ["chainedx"] * 25 + ["chainedxy"] * 300 + ["chainedxyz"] * 3000
    return chain + [w for i, w in enumerate(base) for _ in range(int(10 ** rng.integers(0, 4)) if i % 7 else 2)]


def test_variants_equal_comparing_all_words(spark):
    words = made_up_words()
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    forms, near = {}, {}
    for w in counts:
        near[w] = sorted((-counts[x], x) for x in counts if one_edit(w, x))
        forms[w] = near[w][0][1] if near[w] and -near[w][0][0] >= 10 * counts[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    expected = {(w, forms[w], root(w), n, len(near[w]), counts[forms[w]] if forms[w] else None) for w, n in counts.items()}
    table = spark.createDataFrame([(w, 1) for w in [*words, None, "", "short"]], "word string, n int")
    got = spelling_variants(table).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert any(r.form for r in got) and any(r.root != (r.form or r.word) for r in got)
    assert spelling_variants(table.limit(0)).count() == 0


def test_index_finds_all_pairs_beyond_the_exact_part():
    words = sorted(set(made_up_words()))
    found = {(words[a], words[b]) for x, y in SuffixRanks(words).near(words, np.zeros(len(words), int), at_once=50) for a, b in zip(x, y)}
    assert found == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_document_words(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ don't stop123Über"), (2, None), (3, ""), (None, "ab ab")], "doc_id int, text string")
    got = sorted(map(tuple, document_words(docs, 2).collect()), key=repr)
    assert got == sorted([(1, "Été"), (1, "ÉtÉ"), (1, "don"), (1, "stop"), (1, "Über"), (None, "ab"), (None, "ab")], key=repr)
