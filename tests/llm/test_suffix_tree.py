"""Suffix tree scores: exact base scores, a proper distribution, and gains on held-out text."""

import contextlib
import itertools
import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lakeshore.llm import storage, suffix_tree
from lakeshore.llm.suffix_tree import _END, _longer, grow_suffix_tree, held_out, score_texts, text_scores
from lakeshore.llm.words import hash_words


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def _check_base(rows, texts, train):
    counts = Counter(w for t in train for w in _words(t))
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        words = _words(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert r.base_score == pytest.approx(want)
    return total


def test_sample_documents(spark, sf):
    documents = spark.read.parquet(f"{sf}/documents.parquet")
    texts = {r.doc_id: r.text for r in documents.collect()}
    kept = {r.doc_id for r in documents.where(held_out(documents["doc_id"])).collect()}
    rows = text_scores(spark, sf).collect()
    assert len(rows) == len(texts) and {r.doc_id for r in rows if r.held_out} == kept
    assert _check_base(rows, texts, [t for i, t in texts.items() if i not in kept]) == rows[0].train_tokens
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


@pytest.fixture(scope="module")
def chain_texts():
    # An invented language in which the next word depends on the last one, and after "c" on the last two.
    rng = random.Random(4)
    follow = {"a": "bbbc", "b": "ccca", "ac": "aaab", "bc": "ddda", "d": "abcd"}
    texts = []
    for _ in range(300):
        words = ["a", "b"]
        for _ in range(60):
            last = words[-1]
            words.append(rng.choice(follow.get("".join(words[-2:]), follow.get(last, "abcd")) if last == "c" else follow[last]))
        texts.append(" ".join(words))
    return texts


def test_contexts_are_retained_where_they_tell_more(make_documents, chain_texts):
    tree = grow_suffix_tree(make_documents(chain_texts))
    rows = {r.key: r for r in tree.sequences.collect()}
    assert 4 <= sum(r.backoff is not None for r in rows.values()) < 40
    # After every context, the probabilities of all words, with all unknown ones as one, add up to one.
    codes = [*hash_words(pa.array(list("abcd"))), _END]

    def row(words):
        key = np.zeros(1, dtype=np.uint64)
        for word in words:
            key = _longer(key, word)
        return rows.get(int(key.view(np.int64)[0]))

    for context in (c for length in range(4) for c in itertools.product(codes[:4], repeat=length)):
        suffixes = [context[i:] for i in range(len(context))]
        left = sum(r.backoff or 0 for r in map(row, suffixes) if r)
        told = [sum(r.gain for r in (row((*x, word)) for x in [*suffixes, ()]) if r) for word in codes]
        assert sum(10 ** (left + x) for x in [*told, math.log10(tree.unknown_share)]) == pytest.approx(1)
    rows = {r.doc_id: r.score for r in score_texts(make_documents(["b c d", "b c b", "a c a", "a c d"]), tree).collect()}
    assert rows[0] > rows[1] + 0.8 and rows[2] > rows[3] + 0.8


def _plain_scores(train, texts):
    """Scores by a tree of plain dictionaries."""
    train = [_words(t) for t in train]
    root = Counter(w for t in train for w in t)
    total, once = sum(root.values()), sum(n == 1 for n in root.values())
    unknown = (once + 1) / (total + 2)
    after = defaultdict(Counter)
    for words in train:
        for i, word in enumerate(words):
            for k in range(1, min(i, 3) + 1):
                after[tuple(words[i - k : i])][word] += 1
    retained = {}

    def chance(word, context):
        while context and context not in retained:
            context = context[1:]
        if not context:
            return root[word] * (1 - unknown) / total if word in root else unknown
        size, share = retained[context]
        return max(after[context][word] - 1, 0) / size + share * chance(word, context[1:])

    for context in sorted(after, key=len):
        seen, size = after[context], sum(after[context].values())
        share = len(seen) / size
        gain = sum(n * math.log((n - 2) / size / chance(w, context[1:]) + share) if n > 1 else math.log(share) for w, n in seen.items())
        if gain > suffix_tree.LEAST_GAIN:
            retained[context] = size, share
    texts = [_words(t) for t in texts]
    return [sum(math.log10(chance(w, tuple(t[max(i - 3, 0) : i]))) for i, w in enumerate(t)) for t in texts]


def test_scores_equal_those_of_a_plain_tree(make_documents, chain_texts):
    texts = [*chain_texts[:20], "a b new c a", "c", "", "d d d d d"]
    rows = score_texts(make_documents(texts), grow_suffix_tree(make_documents(chain_texts))).collect()
    assert [r.score for r in sorted(rows, key=lambda r: r.doc_id)] == pytest.approx(_plain_scores(chain_texts, texts))


def test_rare_contexts_are_learned_in_a_large_corpus(make_documents):
    # Invented words: "key" is always followed by "lock", in 30 of 60,000 tokens.
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefgh", k=198)) for _ in range(300)]
    texts[::10] = [f"{text} key lock" for text in texts[::10]]
    tree = grow_suffix_tree(make_documents(texts))
    rows = {r.doc_id: r.score for r in score_texts(make_documents(["a key lock", "a lock key"]), tree).collect()}
    assert rows[0] > rows[1] + 3


def test_joined_and_shared_knowledge_agree(make_documents, chain_texts, monkeypatch):
    documents = make_documents([*chain_texts[:40], "a b zz c", None])
    tree = grow_suffix_tree(make_documents(chain_texts))
    shared = {r.doc_id: pytest.approx((r.n_known, r.base_score, r.score)) for r in score_texts(documents, tree).collect()}
    # With no sequence known to the tasks, everything comes from the join.
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", 2.0)
    joined = {r.doc_id: (r.n_known, r.base_score, r.score) for r in score_texts(documents, tree).collect()}
    assert joined == shared


def test_odd_texts(make_documents, odd_documents):
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    tree = grow_suffix_tree(odd_documents.selectExpr("*", "1 AS word", "2 AS state"))
    rows = score_texts(odd_documents, tree).collect()
    assert len(rows) == len(texts)
    _check_base(rows, texts, texts.values())
    nothing = grow_suffix_tree(make_documents([]))
    assert score_texts(make_documents([]), nothing).collect() == []
    (row,) = score_texts(make_documents(["x y"]), nothing).collect()
    assert (row.n_tokens, row.n_known) == (3, 0) and math.isfinite(row.score)
    copies = score_texts(make_documents(["word x", "word x", "word x", None, None], ids=[1, 1, 1, None, None]), tree).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in copies) == [("1", 3)] * 3 + [("None", 1)] * 2


def _shuffled(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {file.getName(): file.length() for file in map(files.apply, range(files.size())) if file.getName().endswith(".data")}


def test_scored_portions_leave_no_shuffle_files(spark, make_documents, chain_texts):
    tree = grow_suffix_tree(make_documents(chain_texts))
    before = _shuffled(spark)
    rows = score_texts(make_documents(chain_texts), tree).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(chain_texts)))
    # Spark deletes them in the background.
    for _ in range(50):
        left = _shuffled(spark).keys() - before.keys()
        if not left:
            break
        time.sleep(0.2)
    assert not left


def test_a_repeated_word_is_looked_up_once(spark, make_documents, monkeypatch):
    # Made-up texts of the same 500 words, each in an order of its own.
    random.seed(5)
    words = [f"word{i}" for i in range(500)]
    documents = make_documents([" ".join(random.sample(words, 500)) for _ in range(1000)]).coalesce(1)
    tree = grow_suffix_tree(make_documents([" ".join(words[:250])]))
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", 2.0)

    # Files of a finished step stay, so that they can be measured.
    monkeypatch.setattr(storage, "short_lived_shuffles", lambda _: contextlib.nullcontext())
    before = _shuffled(spark)
    assert {r.n_known for r in score_texts(documents, tree).collect()} == {251}
    # A place in a text takes little more than the two bytes that name the text.
    assert sum(size for name, size in _shuffled(spark).items() if name not in before) < 3 * 1000 * 500
