"""Document operators against plain versions of their definitions, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from sample_text import SENTENCE

from convlake.llm import (bpe, decontaminate, exact_dedup, frequent_keys, language_id, language_model, near_dedup, repeats, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def random_texts(n: int, words: int = 40, seed: int = 3) -> list[str]:
    draw = random.Random(seed)
    base = [" ".join(draw.choice("abcdefghij") + draw.choice("klmnop") + draw.choice("rst") for _ in range(words)) for _ in range(n)]
    near = [" ".join(w if draw.random() > 0.03 else "new" for w in t.split()) for t in base[: n // 2] for _ in range(2)]
    parts = [f"{a[: len(a) // 2]} {b[len(b) // 2 :]}" for a, b in zip(base, base[1:])]
    return base + near + parts + [base[0], "one two", "one two", "aa " * 40, "aa " * 30]


@pytest.mark.parametrize("digest", [exact_dedup.text_digest, lambda t: F.lit("same")])
def test_exact_duplicates(table, odd_rows, digest):
    df = table(odd_rows)
    found = exact_dedup.duplicate_groups(df, digest=digest).collect()
    groups = Counter(t or "" for _, t in odd_rows)
    keep = {t: max((i for i, u in odd_rows if (u or "") == t and i is not None), default=None) for t in groups}
    want = Counter((i, keep[t or ""], groups[t or ""], i == keep[t or ""]) for i, t in odd_rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == want
    kept = exact_dedup.drop_duplicates(df, digest=digest)
    assert kept.columns == df.columns
    assert Counter((r.doc_id, r.text or "") for r in kept.collect()) == Counter((i, t) for t, i in keep.items())
    assert exact_dedup.duplicate_groups(df.limit(0)).count() == exact_dedup.drop_duplicates(df.limit(0)).count() == 0


def test_languages(table, odd_rows):
    vocabulary = {"aa": "lorem ipsum dolor sit amet", "bb": "zwölf große boxer jagen viktor"}
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choice(vocabulary[k].split()) for _ in range(12)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    df = table([r[:2] for r in rows]).join(table([]).sparkSession.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, lang string"), "doc_id")
    model = language_id.train(df.where("doc_id % 4 > 0"))
    found = df.where("doc_id % 4 = 0").select("lang", language_id.predict(F.col("text"), model).alias("p")).collect()
    assert len(found) == 20 and all(r.lang == r.p.lang and 0.5 < r.p.score <= 1 for r in found)
    for m in (model, language_id.train(df.limit(0))):
        odd = table(odd_rows).select("doc_id", language_id.predict(F.col("text"), m).alias("p")).collect()
        assert len(odd) == len(odd_rows)
        assert all((r.p.lang == "und") == (r.doc_id in (1, 2, 3, 4) or not m.languages) and 0 <= r.p.score <= 1 for r in odd)


def test_token_ids_are_those_of_the_whole_text(table, odd_rows):
    ranks = bpe.read_ranks()
    whole = tiktoken.Encoding("test", pat_str=bpe.PRETOKEN, mergeable_ranks=bpe._encoding(ranks)._mergeable_ranks, special_tokens={})
    rows = [(i, t and t[:20_000]) for i, t in odd_rows] + [(20, "we're  here\n\n  and   there's 'tis 12345 <|endoftext|> \x1c\x1c x" * 30), (21, " " * 700 + "a")]
    for chunk, overlap in ((100, 20), (1 << 16, 1 << 10)):
        found = bpe.encode_texts(table(rows), ranks, chunk=chunk, overlap=overlap).withColumn("back", bpe.decode(F.col("ids"), ranks)).collect()
        want = Counter((i, t or "", np.array(whole.encode_ordinary(t or ""), "<u4").tobytes()) for i, t in rows)
        assert Counter((r.doc_id, r.text or "", bytes(r.ids)) for r in found) == want
        assert all(bytes(r.back).decode() == (r.text or "") for r in found)


@pytest.mark.parametrize("text", ["a" + " " * 9000 + "b", " " * 5000, "a\n" + "\n \t" * 3000 + "!", "x" + "\u3000" * 6000 + "y  z"])
def test_long_white_space(text):
    encoding = bpe._encoding(bpe.read_ranks())
    assert bpe.token_ids(text, encoding) == encoding.encode_ordinary(text)
    assert encoding.decode(bpe.token_ids(text.replace(" ", " " * 300), encoding)) == text.replace(" ", " " * 300)


def test_likelihoods(table, odd_rows):
    rows = [*odd_rows, *enumerate(random_texts(12), 100)]
    corpus = [(i, t) for i, t in rows if i != 6]
    model = language_model.train(table(corpus), settled=0.1)
    counts = Counter(w for _, t in corpus for w in [*WORD.findall(lower(t)), None])
    n, v = sum(counts.values()), len(counts)
    found = language_model.score(table(rows), table(corpus), model).collect()
    want = Counter()
    for i, t in rows:
        own = [*WORD.findall(lower(t)), None]
        want[i, len(own), sum(counts[w] > 0 for w in own), n, round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), 3)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found) == want
    assert all(r.score <= 0 for r in found)
    nothing = language_model.score(table(rows), table([]), language_model.train(table([]))).collect()
    assert len(nothing) == len(rows) and all(r.n_known == 0 and r.score == 0 for r in nothing)


def test_forward_recursion_sums_over_all_state_paths():
    draw = np.random.default_rng(0)
    m = language_model.HiddenMarkov.from_counts(draw.uniform(0, 5, 2 + 4 + 6), 2, 3)
    seen = np.array([0, 2, 1, 1])
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        total += m.start[path[0]] * m.emit[seen[0], path[0]] * math.prod(m.move[a, b] * m.emit[k, b] for a, b, k in zip(path, path[1:], seen[1:]))
    assert m.log10(np.r_[1, seen], np.array([0, 1, 5]))[1] == pytest.approx(math.log10(total))
    before = m.log10(seen, np.array([0, 4]))[0]
    again = language_model.HiddenMarkov.from_counts(m.expected(seen, np.array([0, 4])) * 1e6, 2, 3)
    assert again.log10(seen, np.array([0, 4]))[0] > before  # a training round makes the text likelier


def test_toxicity(table, odd_rows, spark):
    draw = random.Random(5)
    plain = SENTENCE.split()
    rows = [(i, " ".join(draw.choices(plain, k=30) + (["grumpelwick" + draw.choice("aeiou")] if i % 5 == 0 else []) + draw.choices(plain, k=9))) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows] + [(1, 2), (2, -1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(table(rows[:200]), labels)
    found = table(rows[200:]).select("doc_id", toxicity.score(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id % 5 == 0) for r in found)
    for m in (model, toxicity.train(table([]), labels)):
        assert all(0 <= r.s <= 1 for r in table(odd_rows).select(toxicity.score(F.col("text"), m).alias("s")).collect())


def test_clause_grammar():
    assert toxicity.clause_matches(["target", "", "insult"]) == ["insult at target"]
    assert toxicity.clause_matches(["target", "negation", "insult", "insult"]) == ["insult at target, denied", "insult at target"]
    assert toxicity.clause_matches(["report", "", "threat"]) == ["threat, quoted"]
    assert toxicity.clause_matches(["target", "negation"]) == []


def test_clauses_are_read_from_their_beginning():
    model = toxicity.ToxicityModel(frozenset({"grump"}), np.zeros(len(toxicity.MATCHES) + 1))
    found = model.features(["you " + "word " * 200 + "grumpelwick", "you. " + "word " * 200 + "grumpelwick"])
    assert [toxicity.MATCHES[i] for i in found[:, :-1].argmax(axis=1)] == ["insult at target", "insult"]


@pytest.mark.parametrize("cell", [near_dedup.CELL, 60])
def test_near_duplicates(table, odd_rows, monkeypatch, cell):
    monkeypatch.setattr(near_dedup, "CELL", cell)
    rows = [*odd_rows, *enumerate(random_texts(20), 100)]
    sets = []
    for _, t in rows:
        w = WORD.findall(lower(t))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            root = [root[a] if r == root[b] else r for r in root]
    least = {r: min((i for (i, _), k in zip(rows, root) if k == r and i is not None), default=None) for r in root}
    want = Counter((i, len(s), least[r], i == least[r]) for (i, _), s, r in zip(rows, sets, root))
    df = table(rows)
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(df).collect()) == want
    if cell == near_dedup.CELL:
        kept = near_dedup.drop_near_duplicates(df)
        assert kept.columns == df.columns
        assert {r.doc_id for r in kept.collect()} == {i for i, _, _, own in want if own}
        assert near_dedup.near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize(("shared", "of"), [(3, 4), (6, 8), (12, 16), (24, 32), (30, 40), (33, 44)])
def test_similar_sets_of_few_shingles_share_a_band(shared, of):
    draw = np.random.default_rng(of)
    pairs = draw.integers(0, 1 << 64, (20_000, of), np.uint64)
    half = (of - shared) // 2
    keys = []
    for sets in (pairs[:, : shared + half], np.delete(pairs, np.s_[shared : shared + half], axis=1)):
        keys.append([np.frombuffer(k, np.uint64) for k in near_dedup.band_keys(sets.ravel(), np.arange(0, sets.size + 1, sets.shape[1]), 75)])
    assert all(set(a.tolist()) & set(b.tolist()) for a, b in zip(*keys))


def test_large_groups_lose_no_link(table, monkeypatch):
    monkeypatch.setattr(near_dedup, "CELL", 300)
    draw = random.Random(4)
    plain = [f"w{i}" for i in range(60)]
    chain = [plain[i : i + 40] for i in range(0, 20, 2)]  # neighbours are similar, the ends are not
    rows = [(i, " ".join([*draw.choice(chain), f"end{i}"])) for i in range(200)]
    apart = [f"v{i}" for i in range(40)]
    rows += [(1000 + i, " ".join([*apart, f"end{i}"])) for i in range(30)]
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table(rows)).collect()}
    assert found == {i: 0 if i < 1000 else 1000 for i, _ in rows}


def test_frequent_keys(spark):
    rows = spark.createDataFrame([(i, None if i % 7 == 0 else 5 if i % 2 else i) for i in range(3000)], "id int, k long")
    values = rows.where("k is not null and k % 3 <> 1").groupBy("k").agg(F.count("*").alias("times"), (F.col("k") * 2).alias("v"))
    found = frequent_keys.add_values(rows, values, ["k"], "times", 3000, ["id"])
    assert found.columns == ["id", "k", "v"]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.join(values.drop("times"), "k", "left").select("id", "k", "v").collect()))


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 55), (70, 70)]
    found = near_dedup.components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 41)} | {(55, 50), (60, 50)}


def test_repeats(table, odd_rows):
    rows = [*((i, t) for i, t in odd_rows if i is not None), *enumerate(random_texts(20), 100)]
    texts = [WORD.findall(t or "") for _, t in rows]
    first: dict[tuple, int] = {}
    for (i, _), w in zip(rows, texts):
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(i, first.get(tuple(w[k : k + 13]), i))
    want = Counter()
    for (i, _), w in zip(rows, texts):
        gone = set()
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        want[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    assert Counter(tuple(r) for r in repeats.remove_repeats(table(rows)).collect()) == want
    assert repeats.remove_repeats(table([])).count() == 0
    assert repeats.remove_repeats(table([(None, SENTENCE), (3, SENTENCE)])).where("doc_id is null and text = ''").count() == 1


def test_leaks_in_any_order(table, odd_rows, spark):
    words = SENTENCE.split()
    moved = " ".join(["before", *words[12:], "between", *words[:12], "after"])
    items = spark.createDataFrame([(1, SENTENCE), (1, SENTENCE), (2, None), (3, "the quick"), (4, "nothing of this is in any text here")], "item_id int, text string")
    rows = [*odd_rows, (20, moved), (21, " ".join(words[:8])), (22, "Well: " + SENTENCE.replace(" ", ", ").upper())]
    found = decontaminate.find_leaks(table(rows), items).collect()
    assert Counter((r.doc_id, r.item_id, r.tiles) for r in found) == Counter({(5, 1, 1): 4, (6, 1, 1): 2, (None, 1, 1): 2, (10, 1, 1): 2, (20, 1, 2): 2, (22, 1, 1): 2,
                                                                                (5, 3, 1): 2, **{(i, 3, 1): 1 for i in (6, None, 10, 20, 21, 22)}})
    assert Counter(r.doc_id for r in decontaminate.drop_leaks(table(rows), items, short=True).collect()) == Counter([1, 2, 3, 4, 7, 8, 9])
    assert Counter(r.doc_id for r in decontaminate.drop_leaks(table(rows), items).collect()) == Counter([1, 2, 3, 4, 7, 8, 9, 21])
    assert decontaminate.find_leaks(table(rows), items.limit(0)).count() == 0


def test_leaks_in_scripts_without_spaces(table, spark):
    items = spark.createDataFrame([(1, "小明有七个苹果，他吃了两个。还剩几个？"), (2, "りんごはいくつ残っていますか"), (3, "เหลือแอปเปิลกี่ผล")], "item_id int, text string")
    rows = [(1, "题目:小明有七个苹果,他吃了两个,还剩几个?答案是五"), (2, "問題。りんごはいくつ残っていますか。"), (3, "ถามว่าเหลือแอปเปิลกี่ผลครับ"), (4, "小红没有苹果"), (5, None)]
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(table(rows), items).collect()) == [(1, 1), (2, 2), (3, 3)]


def test_reference_sql(spark, table, odd_rows):
    duckdb = pytest.importorskip("duckdb")
    rows = [*((i, t) for i, t in odd_rows if i is not None and len(t or "") < 1000 and not (i == 5)), *enumerate(random_texts(6), 100)]
    c = duckdb.connect()
    c.register("documents", pa.table({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows]}))
    df = table(rows)
    assert set(c.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()) == {tuple(r) for r in exact_dedup.duplicate_groups(df).collect()}
    own = {(r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in repeats.remove_repeats(df).collect()}
    assert set(c.sql(repeats.REPEATS_SQL).fetchall()) == own


def test_environment_names_the_vocabulary():
    assert os.path.isfile(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
