"""Corpus, chat and token operators against plain-Python versions of their definitions."""

from __future__ import annotations

import brute
from compare import assert_same, rows_of

from convlake.operators import tokens
from convlake.plans import corpus as cp
from convlake.plans.common import first_value
from convlake.sources.tables import read_table


def test_split_counts(spark, base):
    assert_same(cp.split_counts(spark, base), brute.split_counts(rows_of(base, "corpus_lines")),
                ["dataset", "version", "split", "n_lines", "n_readable"])


def test_corrupt_lines(spark, base):
    assert_same(cp.corrupt_lines(spark, base), brute.corrupt_lines(rows_of(base, "corpus_lines")),
                ["line_id", "path", "line_no", "reason"])


def test_role_map(spark, base):
    assert_same(cp.role_map(spark, base), brute.role_map(rows_of(base, "corpus_lines")), ["line_id", "turn", "role", "content"])


def test_shape_profile(spark, base):
    assert_same(cp.shape_profile(spark, base), brute.shape_profile(rows_of(base, "corpus_lines")),
                ["dataset", "shape", "conversations", "has_system_first", "n_turns"])


def test_code_blocks(spark, base):
    assert_same(cp.code_blocks(spark, base), brute.code_blocks(rows_of(base, "corpus_lines")),
                ["line_id", "turn", "block_no", "lang", "code"])


def test_prefix_512(spark, base):
    assert_same(cp.prefix_512(spark, base), brute.prefix_512(rows_of(base, "corpus_lines")), ["line_id", "prefix", "n_chars"])


def test_chat_render(spark, base):
    lines = rows_of(base, "corpus_lines")
    assert_same(cp.chat_render(spark, base), brute.chat_render(lines), ["line_id", "text"])
    assert_same(cp.chat_render_prompt(spark, base), brute.chat_render(lines, True), ["line_id", "text"])


def test_render_failures(spark, base):
    assert_same(cp.render_failures(spark, base), brute.render_failures(rows_of(base, "corpus_lines")),
                ["line_id", "dataset", "reason"])


def test_tokenize_truncate(spark, base):
    assert_same(cp.tokenize_truncate(spark, base), brute.tokenize_truncate(rows_of(base, "corpus_lines")),
                ["line_id", "n_tokens", "n_kept", "truncated"])


def test_truncation_stats(spark, base):
    cols = ["dataset", "version", "split", "samples", "truncated", "truncated_rate", "min_tokens", "max_tokens",
            "mean_tokens", "p50_tokens", "p90_tokens"]
    assert_same(cp.truncation_stats(spark, base), brute.truncation_stats(rows_of(base, "corpus_lines")), cols)


def test_dup_audit_and_leak(spark, base):
    lines = rows_of(base, "corpus_lines")
    assert_same(cp.dup_audit(spark, base), brute.dup_audit(lines), ["dataset", "version", "first_line_id", "copies"])
    assert_same(cp.split_leak(spark, base), brute.split_leak(lines), ["dataset", "line_id", "split", "train_matches"])


def test_batch_padding(spark, base):
    ds = first_value(read_table(spark, base, "corpus_lines"), "dataset")
    assert_same(cp.batch_padding(spark, base), brute.batch_padding(rows_of(base, "corpus_lines"), ds),
                ["split", "batch_no", "samples", "max_len", "padded_len", "pad_tokens"])


def test_ngram_perplexity(spark, base):
    assert_same(cp.ngram_perplexity(spark, base), brute.ngram_perplexity(rows_of(base, "corpus_lines")),
                ["dataset", "samples", "loss", "perplexity"])


def test_label_mask_pads_to_batch(spark, base):
    rows = cp.label_mask(spark, base).collect()
    assert rows
    for r in rows:
        assert len(r.input_ids) == len(r.labels) == len(r.attention_mask) == r.padded_len
        assert r.padded_len % 8 == 0
        kept = sum(r.attention_mask)
        assert kept == r.n_tokens
        assert all(x == -100 for x in r.labels[kept:]) and r.labels[:kept] == r.input_ids[:kept]


def test_label_mask_keeps_every_token(spark, base):
    want = {r.line_id: r.n_tokens for r in cp.tokenize_truncate(spark, base).collect()}
    rows = tokens.label_mask(read_table(spark, base, "corpus_lines"), batch_size=3, max_tokens=16).collect()
    got, batches = {}, {}
    for r in rows:
        got[r.line_id] = got.get(r.line_id, 0) + r.n_tokens
        batches.setdefault((r.dataset, r.version, r.split, r.batch_no), []).append(r)
        assert r.n_tokens <= 16
    assert got == want and max(r.chunk_no for r in rows) > 0
    last = {}
    for k in batches:
        last[k[:3]] = max(last.get(k[:3], 0), k[3])
    for k, batch in batches.items():
        assert len({r.padded_len for r in batch}) == 1 and (len(batch) == 3 or k[3] == last[k[:3]])


def test_approx_quantiles_within_rank_error(spark, base):
    exact = {}
    for r in brute.tokenize_truncate(rows_of(base, "corpus_lines")):
        exact.setdefault(r["line_id"], r["n_tokens"])
    groups = {}
    for r in rows_of(base, "corpus_lines"):
        if r["line_id"] in exact:
            groups.setdefault((r["dataset"], r["version"], r["split"]), []).append(exact[r["line_id"]])
    for row in cp.approx_token_quantiles(spark, base).collect():
        xs = sorted(groups[(row.dataset, row.version, row.split)])
        assert row.samples == len(xs)
        lo = sum(x < row.value for x in xs)
        hi = sum(x <= row.value for x in xs)
        target = row.q * len(xs)
        assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1
