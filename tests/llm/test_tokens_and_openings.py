"""Word-level BPE, token alignment and the prefix trie against plain versions. All texts and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sample_text import SENTENCE

from convlake.llm import prefix_trie, token_alignment, word_bpe

VOCABULARY = word_bpe.read_vocabulary()
MIXED = ["Here's  'STUFF', isn't it?! 123 <|endoftext|>x", "é é ΣΑΣ İ", "▁ no space", "a▁b", "<0x0A> <unk> </s>", "\x00 \x1c\x1d", "tab\there\r\n\n  x ",
         "日本語のテキスト", "ende.Anfang,mitte", " " * 50 + "a", "..) ,( a'b'c"]


def test_word_tokens_are_those_of_the_whole_text(table, odd_rows):
    whole = word_bpe._tokenizer(VOCABULARY)
    rows = [*odd_rows, *enumerate(MIXED, 20), (40, "".join(MIXED).replace(" ", "") * 9), (41, None)]
    for size, window in ((60, 16), (word_bpe.PART, word_bpe.WINDOW)):
        found = word_bpe.encode_texts(table(rows), VOCABULARY, size=size, window=window).withColumn("back", word_bpe.decode(F.col("ids"), VOCABULARY)).collect()
        want = Counter()
        for i, t in rows:
            ids = whole.encode(t or "", add_special_tokens=False).ids
            want[i, t or "", tuple(ids), whole.decode(ids, skip_special_tokens=False)] += 1
        assert Counter((r.doc_id, r.text or "", tuple(np.frombuffer(r.ids, "<u4").tolist()), r.back) for r in found) == want
    assert word_bpe.encode_texts(table(rows).limit(0), VOCABULARY).count() == 0


def test_joined_halves_equal_the_whole():
    draw = random.Random(5)
    for letters in ["ab", "a", "abcdefghijklmnopqrstuvwxyz", "aé'́s!.", "'ths", "日本語あ", "\U0001f389\U0001f3fd‍x", "İßΣςσ"]:
        for _ in range(150):
            text = "".join(draw.choice(letters) for _ in range(draw.randint(1, 120)))
            size = draw.randint(3, 20)
            parts = [word_bpe.Coded.of(text[i : i + size], VOCABULARY) for i in range(0, len(text), size)]
            joined = word_bpe.join_tree(parts, VOCABULARY, draw.randint(2, 8))
            assert joined.text == text and joined.ids.tolist() == word_bpe.Coded.of(text, VOCABULARY).ids.tolist()


def plain_alignment(texts: list[str | None], tok: token_alignment.Tokenizers) -> list[tuple]:
    """Tokens, groups and links of each text by comparing every two tokens."""
    tokens = []
    for t in texts:
        a = tok.long.encode(f" {t}", add_special_tokens=False).ids if t else []
        b = tok.pieces.encode(t) if t else []
        spelled = [[s.spell(np.array([i])).tobytes() for i in ids] for ids, s in ((a, tok.a), (b, tok.b))]
        tokens.append((a, b, *spelled) if t and all(b"".join(s) == f" {t}".encode() for s in spelled) else ([], [], [], []))
    linked, groups = [], []
    for a, b, spelled_a, spelled_b in tokens:
        ends = [np.cumsum([len(x) for x in s], dtype=int).tolist() for s in (spelled_a, spelled_b)]
        spans = [[(i, e - len(x), e) for i, x, e in zip(ids, s, at)] for ids, s, at in ((a, spelled_a, ends[0]), (b, spelled_b, ends[1]))]
        linked.append([(i, j) for i, s, e in spans[0] for j, u, v in spans[1] if s < v and u < e])
        cuts = [0, *sorted({*ends[0]} & {*ends[1]})]
        groups.append(";".join("|".join(",".join(str(i) for i, s, e in side if c <= s and e <= d) for side in spans) for c, d in zip(cuts, cuts[1:])))
    held = Counter(pair for links in linked for pair in set(links))
    best = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return [(len(a), len(b), g.count(";") + 1 if g else 0, len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), g)
            for (a, b, _, _), links, g in zip(tokens, linked, groups)]


def test_aligned_tokens(table, odd_rows):
    vocabularies = token_alignment.read_vocabularies()
    rows = [(i, t and t[:6000]) for i, t in odd_rows] + [*enumerate(MIXED, 20), (50, SENTENCE[5:60]), (51, SENTENCE[:40] + SENTENCE[30:])]
    want = plain_alignment([t for _, t in rows], token_alignment.Tokenizers(vocabularies))
    found = token_alignment.align(table(rows), vocabularies).collect()
    assert Counter(map(tuple, found)) == Counter((i, *w) for (i, _), w in zip(rows, want))
    assert token_alignment.align(table(rows).limit(0), vocabularies).count() == 0


def test_galloping_finds_the_same_places_as_a_plain_search():
    draw = np.random.default_rng(2)
    for n, m in ((0, 5), (1, 1), (3, 2000), (500, 700), (900, 901)):
        short, long = (np.sort(draw.choice(5000, k, replace=False)) for k in (n, m))
        assert token_alignment.gallop(short, long).tolist() == np.searchsorted(long, short).tolist()


def plain_trie(rows: list[tuple], ids: list[int]) -> Counter:
    turns = defaultdict(list, {i: [] for i in ids})
    for i, turn, role, text in rows:
        turns[i].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {i: [t[2:] for t in sorted(v)] for i, v in turns.items() if i is not None}
    members = defaultdict(list)
    for i, p in paths.items():
        for d in range(len(p) + 1):
            members[tuple(p[:d])].append(i)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1].encode()) if k else 0
            leaves[k[:d]] += k not in children
    return Counter((min(m), len(k), len(m), children[k], leaves[k], saved[k], hashlib.sha256(",".join(str(i) for i in sorted(m) if len(paths[i]) == len(k)).encode()).hexdigest(),
                    min(members[k[:-1]]) if k else None) for k, m in members.items())


@pytest.mark.parametrize("shard_turns", [5, 60, 1 << 19])
def test_shared_openings(spark, shard_turns):
    draw = random.Random(shard_turns)
    rows = [(i, k, draw.choice(["user", "bot", None]), draw.choice(["x", "yé", None, ""])) for i in range(60) for k in [None, *range(draw.randint(0, 7))]]
    rows += [(i, k, "user", "copy") for i in range(100, 300) for k in range(9 if i % 7 else 3)]  # copies of one conversation
    rows += [(400, k, "user", str(k)) for k in range(300)] + [(None, 1, "user", "x")]
    turns = spark.createDataFrame([(*r, "n", 1) for r in rows], "conv_id long, turn long, role string, text string, path string, shard int")
    ids = [*range(60), *range(100, 300), 400, 500, 501]  # the last two have no turns
    listed = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = prefix_trie.prefix_trie(turns, listed, shard_turns=shard_turns)
    assert Counter(map(tuple, found.collect())) == plain_trie(rows, ids)
    assert prefix_trie.prefix_trie(turns.limit(0), shard_turns=shard_turns).count() == 0
