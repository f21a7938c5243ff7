"""Text-corpus operators against plain versions of what they compute, on small made-up rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewhouse.llm import (byte_bpe, decontaminate, pii, repeated_passages, shards, simhash, token_files,
                             toxicity, weighted_sampling)

SCHEMA = "doc_id bigint, text string, part string, simhash string"
PASSAGE = "the quick brown fox jumps over the lazy dog while nine grey cats watch from the old stone wall"
# Made-up rows: copies, repeated ids, NULLs, blanks, other scripts and a very long text.
ROWS = [
    (1, PASSAGE + " first", "a", "x"), (2, "intro words " + PASSAGE + " second ending", "b", "x"), (3, PASSAGE + " first", None, None),
    (3, PASSAGE + " first", None, None), (4, None, "c", "x"), (5, "", "c", "x"), (6, "   \n\t ", "c", "x"), (None, "no id here", "c", "x"),
    (7, "Ünïcode “quotes” 東京　 tower  \n double  spaces ", "d", "x"), (8, "lorem " * 20_000, "e", "x"), (9, "don't  stop!!", "f", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def key(row):
    return tuple((x is not None, x) for x in row)


def test_byte_bpe_equals_encoding_whole_texts(docs, empty):
    import tiktoken

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    expected = [(i, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, *_ in ROWS]
    assert sorted(((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got), key=key) == sorted(expected, key=key)
    assert sorted(map(repr, byte_bpe.encode_texts(docs, ranks, decoded=True).collect())) == sorted(map(repr, got))
    assert byte_bpe.encode_texts(empty, ranks).count() == 0


def test_token_files_round_trip(spark, docs, empty, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{scratch}/tokens", path, end_id=2)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    expected = []
    for i, t, *_ in ROWS:
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, 2]
        expected.append((i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=key) == sorted(expected, key=key)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:k]) for k in range(len(got))]
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: (i is not None, i))
    token_files.write_token_files(empty, f"{scratch}/none", path, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("scheme", ["s3", "s3a", "s3n"])
def test_token_files_know_spark_names_of_s3(monkeypatch, scheme):
    monkeypatch.setattr(token_files.pyarrow.fs, "FileSystem", type("Recorder", (), {"from_uri": staticmethod(lambda uri: uri)}))
    assert token_files.file_system(f"{scheme}://bucket/tokens") == "s3://bucket/tokens"
    assert token_files.file_system("/data/s3a://x") == "/data/s3a://x"


def test_simhash_groups_link_all_close_fingerprints(spark, docs, empty):
    got = simhash.simhash_groups(docs).collect()
    assert len(got) == len(ROWS)
    for a in got:
        for b in got:
            if ((a.simhash ^ b.simhash) & (2 ** 64 - 1)).bit_count() <= 3:
                assert a.component_id == b.component_id
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("part is null or part <> 'c'").collect()) == [1, 2, 7, 8, 9]
    assert simhash.drop_near_copies(empty).count() == 0


def test_linked_sets_equal_brute_force():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 12), np.uint64)
    prints = np.unique(np.concatenate([base, (base[:, None] ^ np.bitwise_xor.accumulate(flips, axis=1)).ravel()]))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    label = np.arange(len(prints))
    while (new := np.where(near, label, len(prints)).min(axis=1)).tolist() != label.tolist():
        label = new
    root = simhash.linked_sets(prints, 3)
    assert len(set(zip(root.tolist(), label.tolist()))) == len(set(label.tolist())) == len(set(root.tolist()))


def test_repeated_bytes_equal_brute_force(docs, empty):
    texts = [(-1 if i is None else i, (t or "").encode()[:3000]) for i, t, *_ in ROWS]
    short = docs.selectExpr("doc_id", "left(text, 3000) as text")
    first = {}
    for i, t in sorted(texts):
        for s in range(len(t) - 49):
            first.setdefault(t[s:s + 50], i)
    expected = []
    for i, t in texts:
        gone = bytearray(len(t))
        for s in range(len(t) - 49):
            if first[t[s:s + 50]] < i:
                gone[s:s + 50] = b"\1" * 50
        expected.append((i, sum(gone), bytes(c for c, g in zip(t, gone) if not g)))
    got = repeated_passages.remove_repeated(short, buckets=4).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_removed, bytes(r.kept)) for r in got) == sorted(expected)
    assert sum(e[1] for e in expected) > 200
    assert repeated_passages.remove_repeated(empty).count() == 0


def test_index_family_keeps_first_documents():
    family, rng, first = repeated_passages.IndexFamily(), np.random.default_rng(1), {}
    for batch in range(20):
        keys = rng.integers(0, 500, 60, np.uint64)
        family.add(keys, np.full(60, batch))
        for k in keys.tolist():
            first.setdefault(k, batch)
    assert family.first_document(np.array(list(first), np.uint64)).tolist() == list(first.values())
    assert len(family.levels) < 10


def test_shards_have_the_smallest_capacity(docs, empty):
    got = shards.deal_by_bytes(docs.where("doc_id <> 8"), shards=3).collect()
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = {}
    for i, t, *_ in ROWS:
        if i not in (8, None):
            groups.setdefault(t or "", [i, 0])[1] += len((t or "").encode()) + 1
    order = [b for _, b in sorted(groups.values())]
    best = min(max(sum(order[:a]), sum(order[a:b]), sum(order[b:])) for a in range(len(order)) for b in range(a, len(order)))
    assert max(sizes.values()) == best
    assert shards.deal_by_bytes(empty).count() == 0


def test_toxicity_finds_words_of_labelled_texts(spark, empty):
    rng = np.random.default_rng(5)
    rows = []  # made-up labels: texts with one of two made-up insults are toxic
    for i in range(600):
        words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(30)]
        toxic = int(i % 4 == 0)
        if toxic:
            words[rng.integers(30)] = ("zorgface", "blimhead")[i % 8 // 4]
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scored = toxicity.score_toxicity(table, toxicity.model_for(table.drop("toxic"), table.select("doc_id", "toxic"))).collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.98
    own = table.selectExpr("doc_id", "text", "'mine' as score", "'too' as predicted")
    kept = toxicity.drop_toxic(own, table.select("doc_id", "toxic"))
    assert kept.columns == own.columns and {(r.score, r.predicted) for r in kept.collect()} == {("mine", "too")}
    assert 440 <= kept.count() <= 460
    none = toxicity.model_for(empty, table.select("doc_id", "toxic"))
    assert 0 <= none.score(None) == none.score("") <= 1


def test_toxicity_keeps_all_words_of_a_large_vocabulary(spark):
    rng = np.random.default_rng(6)
    insults = ["".join(w) for w in rng.choice(list("nopqrstuvwxyz"), (320, 8))]  # made up, like the labels
    rows = []
    for i in range(320 * 12 * 4):
        words = ["".join(w) for w in rng.choice(list("abcdefgh"), (6, 5))]
        if i % 4 == 0:
            words[rng.integers(6)] = insults[i // 4 % 320]
        rows.append((" ".join(words), int(i % 4 == 0)))
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(model.score(f"abc {w} def") > 0.7 for w in insults)


def test_leaks_are_found_whatever_case_and_place(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE.upper() + "."), (2, "something else that no text here holds at all"), (3, None), (4, " ")], "item_id bigint, text string")
    found = decontaminate.find_leaks(docs, decontaminate.benchmark_items(items)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1), (3, 1)]
    assert decontaminate.drop_leaking(docs, items).count() == len(ROWS) - 4
    assert decontaminate.find_leaks(empty, decontaminate.benchmark_items(items)).count() == 0


def test_leaks_are_found_without_the_last_sentence(spark):
    body = " ".join(f"word{i}" for i in range(40))
    items = spark.createDataFrame([(1, f"{body}. Surely not.")], "item_id bigint, text string")
    texts = spark.createDataFrame([(1, f"before {body}. Surely so. After"), (2, f"before {body}"), (3, "before and after")], "doc_id bigint, text string")
    found = decontaminate.find_leaks(texts, decontaminate.benchmark_items(items)).collect()
    assert sorted(r.doc_id for r in found) == [1, 2]
    answered = items.selectExpr("item_id", "text", "'Surely not' as answer")
    assert decontaminate.find_leaks(texts, decontaminate.benchmark_items(answered)).count() == 0


def test_leaks_are_found_in_scripts_without_spaces(spark):
    item = "今天早上我们在河边看见三只白色的鸟，它们一起飞向远处的山。"
    items = spark.createDataFrame([(1, item), (2, "昨天晚上他们在城里听见两个陌生的人大声唱歌。")], "item_id bigint, text string")
    texts = [(1, f"他说{item}然后就走了"), (2, "今天我们在山的远处看见鸟"), (3, f"in English: {item[:-1]} and more words"), (4, "他说" * 5000 + item + "走了" * 5000)]
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id bigint, text string"), decontaminate.benchmark_items(items))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (3, 1), (4, 1)]


def test_personal_data_is_found_and_removed(spark, empty):
    # Made-up contacts; "Quorbin" stands beside one number only and so gives it away.
    rows = [(i, f"{w} Quorbin +1 (555) 010-9999 {w}") for i, w in enumerate(["alpha", "bravo", "gamma", "delta"])]
    rows += [(10 + i, f"plain text number {i}") for i in range(40)]
    rows += [(90, "mail a.b@c.example, ip 10.0.0.256 10.0.0.25, card 4111 1111 1111 1111"), (91, None), (92, "1 " * 20_000)]
    got = {r.doc_id: r for r in pii.remove_pii(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[0].text == "alpha [WORD] [PHONE] alpha"
    assert got[90].text == "mail [EMAIL], ip 10.0.0.256 [IP], card [CARD]"
    assert got[10].text == "plain text number 0" and got[91].text is None and got[92].text == "1 " * 20_000
    assert pii.find_pii(empty).count() == 0


def plan_nodes(plan):
    kind = plan.getClass().getSimpleName()
    inner = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else []
    yield plan
    for child in inner or [plan.children().apply(i) for i in range(plan.children().size())]:
        yield from plan_nodes(child)


def test_personal_data_joins_words_and_not_their_occurrences(spark, monkeypatch):
    # Made-up secrets: "token" and "order" come before values in every text, and each text repeats "order" 50 times.
    rows = [(i, f"token=ab12cd{i} order ef34gh{i} " + "order " * 50) for i in range(200)] + [(-i, f"plain words {i}") for i in range(1, 200)]
    plans, stored = [], pii.stored
    monkeypatch.setattr(pii, "stored", lambda df: plans.append(df) or stored(df))
    assert pii.find_pii(spark.createDataFrame(rows, "doc_id bigint, text string")).count() == len(rows)
    joins = [n for df in plans for n in plan_nodes(df._jdf.queryExecution().executedPlan()) if "Join" in n.getClass().getSimpleName()]
    assert joins and max(n.metrics().apply("numOutputRows").value() for n in joins) <= 2 * len(rows)


def test_words_in_a_fixed_signature_disclose(spark):
    # Made-up contact: the same signature ends many different texts.
    filler = "long enough to fill the surroundings of the number on its left side"
    rows = [(i, f"note {i % 7} {filler} Quorbin +1 (555) 010-9999 {filler}") for i in range(7)]
    rows += [(10 + i, f"note {i % 7} {filler} {i}") for i in range(200)]
    got = {r.doc_id: r.text for r in pii.remove_pii(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [got[i] for i in range(7)] == [f"note {i} {filler} [WORD] [PHONE] {filler}" for i in range(7)]
    assert all(got[i] == text for i, text in rows[7:])


def test_distant_short_and_numbered_words_disclose(spark):
    # Made-up contacts: a two-character name, a user name with digits and a name far from the number.
    title = "head of the department for everything that needs a very long title"
    rows = [(i, f"{w} Quorbin {title} 王芳 zed42 +1 (555) 010-9999 {w}") for i, w in enumerate(["alpha", "bravo", "gamma", "delta"])]
    rows += [(10 + i, f"{title} number {i}") for i in range(200)]
    got = {r.doc_id: r.text for r in pii.remove_pii(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[0] == f"alpha [WORD] {title} [WORD] [WORD] [PHONE] alpha"
    assert got[10] == f"{title} number 0"


def test_announced_secrets_are_removed_and_own_columns_stay(spark):
    # Made-up keys: each is in one text only, and the word before it is hardly ever used otherwise.
    rows = [(i, f'set token = "{i}f95e017b{i}" and go {1000000 + i}', "d", "m", "s") for i in range(8)]
    rows += [(10 + i, f"go on and set number {i % 7} of a{i}", "d", "m", "s") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest string, more string, spans string")
    got = {r.doc_id: r for r in pii.remove_pii(docs).collect()}
    assert [got[i].text for i in range(8)] == [f'set token = "[SECRET]" and go {1000000 + i}' for i in range(8)]
    assert all(tuple(got[r[0]]) == r for r in rows[8:])
    found = {r.doc_id: r.spans for r in pii.find_pii(docs).collect()}
    assert [(s.start, s.end, s.value) for s in found[3]] == [(13, 23, "3f95e017b3")]


def test_blanked_keeps_places(spark):
    text = "mail a@10.0.0.25 now"  # an address within another
    got = spark.createDataFrame([(text,)], "text string").select(
        pii.blanked(F.col("text"), F.array_sort(pii.formal_spans(F.col("text")))).alias("t"), F.size(pii.formal_spans(F.col("text"))).alias("n")).first()
    assert (got.n, got.t) == (2, "mail" + " " * 13 + "now")


def test_fingerprints_estimate_weighted_similarity(spark, empty):
    a, b = "one two two three three three " * 3, "one one two three three four five " * 3
    rows = spark.createDataFrame([(1, a), (2, b), (3, a), (4, None), (5, " ")], "doc_id bigint, text string")
    got = {r.doc_id: np.array(r.samples) for r in weighted_sampling.weighted_samples(rows, ["doc_id"], samples=256).collect()}
    x, y = Counter(a.split()), Counter(b.split())
    assert abs((got[1] == got[2]).mean() - (x & y).total() / (x | y).total()) < 0.12
    assert (got[1] == got[3]).all() and (got[4] == got[5]).all()
    assert weighted_sampling.weighted_samples(empty, ["doc_id"]).count() == 0
