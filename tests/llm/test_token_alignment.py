"""Token links against a plain version that encodes whole texts and keeps every pair of every document."""

import os
from collections import Counter, defaultdict

from reviewhouse.llm import token_alignment

# Made-up rows: repeats, NULLs, runs of white space, other scripts, special tokens as text, and the mark that stands for spaces.
TEXTS = ["Hello, world's  été 東京", "a<|endoftext|>b </s> <s>", "", None, " ", "  two  spaces   and more ", "no▁way", "fine", "fine", "▁",
         "tab\t x\n\n  y  z 　 w", "emoji 👩‍👩‍👧 naïve <0x41>", "the cat the dog the cat", "x" * 30_000, "ab cd " * 9000, "a\x00b \x7f c"]


def plain(texts, byte_file, piece_file):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    a_side.encode_special_tokens = True
    docs = []
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        raw = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_side.id_to_piece(i)]]
        if not text or b"".join(raw) != (" " + text).encode():
            docs.append(None)
            continue
        spans, at = [], 0
        for i in a:
            end = at + len(a_side.id_to_token(i))
            spans.append((i, at, end))
            at = end
        links, groups, at, k, held = [], [], 0, 0, ([], [])
        a_ends = {end for _, _, end in spans}
        for i, token in zip(b, raw):
            end = at + len(token)
            while k < len(spans) and spans[k][1] < end:
                links.append((spans[k][0], i))
                if spans[k][2] > end:
                    break
                held[0].append(spans[k][0])
                k += 1
            held[1].append(i)
            if end in a_ends:
                groups.append("|".join(",".join(map(str, side)) for side in held))
                held = ([], [])
            at = end
        docs.append((len(a), len(b), links, ";".join(groups)))
    count = Counter(pair for d in docs if d for pair in set(d[2]))
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    return [(*d[:2], d[3].count(";") + 1, len(d[2]), sum(count[p] == highest[p[0]] for p in d[2]), sum(count[p] for p in d[2]), d[3])
            if d else (0, 0, 0, 0, 0, 0, "") for d in docs]


def test_links_equal_a_plain_version(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i if i % 5 else None, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, groups string")
    expected = [(i if i % 5 else None, *row) for i, row in enumerate(plain(TEXTS, *files))]
    for source in (docs, docs.repartition(5, "text")):
        got = token_alignment.linked_tokens(source, *files, buckets=3).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert token_alignment.linked_tokens(docs.limit(0), *files).count() == 0
