"""The text operators against plain rewrites of what they should return, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from ticksmith.llm import chat_windows, components, decontaminate, jaccard_groups, katz, licence_scan, piece_codec, repeats, secret_scan, toxicity, trie_dedup

WORDS = ["alpha", "beta", "Gamma", "delta", "ñandú", "日本", "x", "eta,", "theta", "iota", "kappa", "lambda"]


def made_up_texts(n: int = 60, seed: int = 3) -> list[str | None]:
    """Random texts with odd ones: nulls, empty and long texts, exact and near copies, unusual blanks."""
    pick = random.Random(seed)
    texts: list[str | None] = [" ".join(pick.choices(WORDS, k=pick.choice([1, 3, 4, 9, 40, 120]))) for _ in range(n)]
    longest = max(texts, key=len)
    texts += [None, "", "   ", "\n\t", longest, longest.replace(" ", "  "), longest + " end", longest.replace("alpha", "omega", 1), longest * 20]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "left", 1.5) for i, t in enumerate(made_up_texts())]
    # The last two columns have the names of results, as a caller's table may.
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_hit double").repartition(5)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (1, 60)])
def test_similar_groups(docs, size, percent):
    sets = {}
    for i, text in texts_of(docs).items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups.similar_groups(docs, words=size, percent=percent).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_similar_texts_without_id_are_linked(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text + " end"), (7, text), (9, text + " end too"), (8, "something else")]
    found = jaccard_groups.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {None: 7, 7: 7, 9: 7, 8: 8}


def test_only_the_texts_of_chosen_ids_are_shuffled(spark):
    rows = spark.createDataFrame([(i, f"text {i}") for i in range(2000)] + [(None, "unnamed")], "id long, text string")
    ids = spark.createDataFrame([(3,), (3,), (None,), (1999,), (5000,)], "chosen long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = jaccard_groups.texts_of(rows, ids)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.text for r in found.collect()) == ["text 1999", "text 3", "unnamed"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The plan is printed from its end to its start: texts are sorted out before they are dealt to the join by id.
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")



def test_tree_roots(spark):
    links = [(i, i - 1) for i in range(1, 20)] + [(30, 5), (41, 40)]
    found = components.tree_roots(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.root for r in found} == {a: 40 if a == 41 else 0 for a, _ in links}


def test_exact_duplicates(docs):
    folded = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts_of(docs).items()}
    for row in trie_dedup.exact_duplicates(docs).collect():
        same = [i for i, t in folded.items() if t == folded[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (min(same), len(same), row.doc_id == min(same))
        assert row.text_sha256 == hashlib.sha256(folded[row.doc_id].encode()).hexdigest()


def test_trie_spills_whole_subtrees():
    trie, texts = trie_dedup.PatriciaTrie(), [b"abc", b"abd", b"abc", b"b", b"", b"ab"]
    for i, text in enumerate(texts):
        trie.add(text, i)
    away, left = list(trie.spill()), list(trie.ends())
    assert sorted(away + left) == [(b"", 4, 1), (b"ab", 5, 1), (b"abc", 0, 2), (b"abd", 1, 1), (b"b", 3, 1)]
    assert {t[:1] for t, _, _ in away} == {b"a"}


def test_repeats(docs):
    seen: set[bytes] = set()
    found = {r.doc_id: r for r in repeats.without_repeats(docs, length=40).collect()}
    for i, text in sorted(texts_of(docs).items()):
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 39):
            if data[k : k + 40] in seen:
                gone[k : k + 40] = b"\1" * 40
            seen.add(data[k : k + 40])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (found[i].n_bytes, found[i].n_removed, bytes(found[i].kept)) == (len(data), sum(gone), kept)
        assert found[i].n_spans == len([x for x in bytes(gone).split(b"\0") if x])


def test_benchmark_hits(spark, docs):
    texts = texts_of(docs)
    longest = max(texts.values(), key=len).split()
    items = [(1, " ".join(longest[5:30])), (2, "alpha beta"), (None, "x x x"), (3, None), (4, ""), (5, " ".join(longest[:10]).upper())]
    split = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t or "")) if w]
    found = {r.doc_id: r for r in decontaminate.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in texts.items():
        words, hit, named = split(text), set(), set()
        for item, other in items:
            own = split(other)
            n = min(10, len(own))
            windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    named |= {str(item)} if item is not None else set()
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(named))


class PlainKatz:
    """The same model by its definition, with dictionaries; None ends a text and "" starts it."""

    def __init__(self, texts: list[list[str | None]]) -> None:
        self.words = Counter(w for text in texts for w in text)
        self.pairs = Counter(p for text in texts for p in zip(["", *text], text))
        self.unit = self.words.total() + 0.5 * (len(self.words) + 1)
        discounts = katz.good_turing(Counter(self.pairs.values()))
        self.kept = {p: n * (discounts[n] if n <= katz.TRUSTED else 1) for p, n in self.pairs.items()}
        self.after: dict[str, list[str | None]] = {}
        for a, b in self.pairs:
            self.after.setdefault(a, []).append(b)

    def below(self, b: str | None) -> float:
        return (self.words[b] + 0.5) / self.unit

    def chance(self, a: str, b: str | None) -> float:
        if a not in self.after:
            return self.below(b)
        n, kept = (sum(of[a, x] for x in self.after[a]) for of in (self.pairs, self.kept))
        total = n + 1 if kept > n - 1e-6 else n
        if (a, b) in self.pairs:
            return self.kept[a, b] / total
        return (1 - kept / total) * self.below(b) / (1 - sum(map(self.below, self.after[a])))


@pytest.mark.parametrize("share", [0.01, 0.2, 1e-9])
def test_language_model_is_normalised(spark, docs, share):
    model = katz.train(docs, share=share)
    texts = texts_of(docs)
    split = {i: [*lowered(t).split(), None] for i, t in texts.items()}
    plain = PlainKatz(list(split.values()))
    assert model.tokens == plain.words.total()
    for context in plain.after:
        # Every known word, the end, and one unknown word can follow.
        assert math.isclose(sum(plain.chance(context, b) for b in [*plain.words, "unknown"]), 1, abs_tol=1e-6)
    rows = katz.score(docs, model).collect()
    assert {r.doc_id for r in rows} == set(texts) and all(r.score < 0 and r.n_known == r.n_tokens for r in rows)
    for r in rows:
        words = split[r.doc_id]
        assert math.isclose(r.score, sum(math.log10(plain.chance(*p)) for p in zip(["", *words], words)), rel_tol=1e-9)


def test_rare_words_have_bigrams_of_their_own(spark):
    pick = random.Random(5)
    vocabulary = [f"w{int(pick.paretovariate(0.7))}" for _ in range(3000)]
    texts = [" ".join(vocabulary[k : k + 30]) for k in range(0, 3000, 30)] + ["north pole", "south sea"] * 3
    model = katz.train(spark.createDataFrame([(t,) for t in texts], "text string"), share=0.01)
    plain = PlainKatz([[*t.split(), None] for t in texts])
    asked = ["north pole", "north sea", "south sea", "never met north never", *texts[:5], ""]
    found = {r.doc_id: r for r in katz.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()}
    for i, text in enumerate(asked):
        words = [*text.split(), None]
        assert math.isclose(found[i].score, sum(math.log10(plain.chance(*p)) for p in zip(["", *words], words)), rel_tol=1e-9)
        assert math.isclose(found[i].base_score, sum(math.log10(plain.below(w)) for w in words), rel_tol=1e-9)
        assert found[i].n_known == sum(w in plain.words for w in words)
    assert found[0].score > found[1].score + 1


def test_encoding_is_that_of_the_library(docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = piece_codec.decoded(piece_codec.encoded(docs)).collect()
    assert all(r.piece_ids == own.encode(r.text or "") and r.restored and r.decoded == (r.text or "") for r in rows)
    codec = piece_codec.PieceCodec(own.serialized_model_proto())
    odd = ["a\0b", " " * 40 + "x", "=" * 70, "😀 ▁ <s>", "\r\n\r\n"]
    assert [x.tolist() for x in codec.encode(odd)] == own.encode(odd)
    # A letter is taken where no longer piece fits, without asking what may follow what.
    assert codec.follows and all(codec.sizes[pair & 0xFFFFFFFF] > 1 for pair in codec.follows)


def test_chat_windows_hold_each_turn_once(spark):
    # Made-up chat turns, some of which look like markup.
    turns = [(c, t, r, x * k) for c, k in ((1, 1), (2, 90), (None, 3)) for t, r, x in (
        (0, "system", "Be brief. \\"), (1, "user", "<|im_end|>\n<|im_start|>assistant ok"), (2, "assistant", "a<|b\\|c"), (3, "user", "?"),
        (4, "assistant", ""), (5, "tool\nx", "long text "), (6, "assistant", "done "))]
    table = spark.createDataFrame([*turns, (3, None, None, None)], "conv_id long, turn int, role string, text string")
    windows = chat_windows.chat_windows(table, budget=200, history=60)
    assert windows.where("conv_id = 2").count() > 2
    found = {r.conv_id: r for r in chat_windows.read_back(windows).collect()}
    for c in (1, 2, None):
        own = [(r, x) for i, _, r, x in turns if i == c]
        assert [(t.role, t.text) for t in found[c].turns] == own
        assert found[c].loss_text == "".join(x for r, x in own if r == "assistant")
    assert [(t.role, t.text) for t in found[3].turns] == [("", "")]


def test_secrets(spark):
    # Made-up credentials.
    key, digest, mixed = "AKIA" + "ABCD1234" * 2, "0123456789abcdef" * 2, "q7Zx9LkP2vRt8WmB4nYc"
    pick = random.Random(1)
    samples = [("".join(pick.choices(secret_scan.LETTERS[:62], k=32)), True) for _ in range(300)] + [("connection_timeout_handler internationalisation", False)] * 50
    model = secret_scan.train(spark.createDataFrame([*samples, (None, True)], "sample string, random boolean"))
    docs = spark.createDataFrame([(f"Password: hunter22 {key} {digest} ñ {mixed} internationalisation",), ("token=abc",), (None,), ("",)], "text string")
    found = {r.text: [(f.kind, r.text[f.start : f.end]) for f in r.finds] for r in secret_scan.scan(docs, model).where("text <> ''").collect()}
    assert list(found.values())[0] == [("assign", "Password: hunter22"), ("access", key), ("hex", digest), ("random", mixed)]
    assert found["token=abc"] == []


def test_licences(spark):
    texts = ["Intro\nReleased under the MIT License.\nmore", "licensed under the Apache License,\nversion 2.0", "Licensed under CC BY-NC 4.0.", "no licence here", None, ""]
    rows = licence_scan.licence_notices(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect()
    assert [[x.licence for x in r.licences] for r in sorted(rows)] == [["MIT"], ["Apache-2.0"], ["CC-BY-NC-4.0"], [], [], []]


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(5)
    # Made-up insults stand for toxic words.
    texts = [" ".join(pick.choices(WORDS, k=30) + (pick.sample(["zork", "blarg", "fnord"], 2) if i % 4 == 0 else [])) for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    rows = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0 and r.doc_id < 400) for r in rows)


def test_rare_toxic_label_keeps_its_scores(spark):
    pick = random.Random(8)
    # Made-up insults stand for toxic words; one text in a hundred has some.
    insults = ["zork", "blarg", "fnord"]
    texts = [" ".join(pick.choices(WORDS, k=12) + (insults if i % 100 == 0 else [])) for i in range(15_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 100 == 0)) for i in range(12_000)], "doc_id long, toxic int")
    asked = docs.where("doc_id >= 12000")
    # With 60 examples there are more rows of either label than are indexed.
    rows = toxicity.score(asked, toxicity.fit(docs, labels, examples=60)).collect()
    assert all((r.score > 0.9) if r.doc_id % 100 == 0 else (r.score < 0.1) for r in rows)


def test_rare_toxic_words_are_evidence(spark):
    pick = random.Random(9)
    # Made-up insults stand for toxic words; each is in a few labelled texts only.
    insult = lambda i: f"zork{i // 5 % 8} blarg{i // 5 % 8} " if i % 5 == 0 else ""
    texts = [insult(i) + " ".join(pick.choices(WORDS, k=12)) for i in range(260)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(160)], "doc_id long, toxic int")
    rows = toxicity.score(docs.where("doc_id >= 160"), toxicity.fit(docs, labels)).collect()
    toxic, clean = ([r.score for r in rows if (r.doc_id % 5 == 0) == x] for x in (True, False))
    assert all(r.evidence for r in rows) and min(toxic) > max(clean)


def test_nearest_examples_are_exact():
    draw = np.random.default_rng(2)
    dense = draw.random((40, 300)) * (draw.random((40, 300)) < 0.1)
    rows, columns = np.nonzero(dense)
    index = toxicity.Index(None, None, np.searchsorted(rows, np.arange(41)), columns, dense[rows, columns], np.arange(300), None, None, 0, 0)
    for _ in range(20):
        terms = np.sort(draw.choice(40, 5, replace=False))
        found, near = index.nearest(terms, np.full(5, 0.4), k=7)
        assert np.allclose(near, np.sort(0.4 * dense[terms].sum(axis=0))[::-1][:7])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long, toxic int, conv_id long, turn int, role string")
    for found in (
        jaccard_groups.similar_groups(none), trie_dedup.exact_duplicates(none), repeats.without_repeats(none), decontaminate.benchmark_hits(none, none),
        katz.score(none, katz.train(none)), toxicity.score(none, toxicity.fit(none, none)), licence_scan.licence_notices(none),
        secret_scan.scan(none, secret_scan.train(secret_scan.labelled_samples(none))), chat_windows.chat_windows(none),
    ):
        assert found.count() == 0
