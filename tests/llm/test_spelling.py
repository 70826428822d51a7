"""Near words and their common forms against comparing every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

from ticksmith.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_forms(n: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w, others in near.items():
        if others and n[best := min(others, key=lambda x: (-n[x], x))] >= 10 * n[w]:
            form[w] = best
    root = lambda w: root(form[w]) if w in form else w
    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_forms_of_made_up_words(spark):
    pick = random.Random(2)
    words = {"".join(pick.choices("abé", k=pick.choice([7, 8, 9, 15]))) for _ in range(150)} | {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa"}
    counts = {w: pick.choice([2, 3, 20, 25, 300, 4000]) for w in sorted(words)}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    expected = expected_forms(counts)
    assert sum(x[0] is not None for x in expected.values()) > 10
    assert {r.word: tuple(r)[1:] for r in got.select("word", "form", "root", "n", "n_near", "form_n").collect()} == expected


def test_words_of_odd_texts(spark):
    texts = [None, "", "Letters letters, LETTERS", "ÉÉletters élettErs ÉÉletters", "short " * 50, "a1b2", "x" * 30_000, "x" * 30_000, "letters" * 2, "×÷ÿÀàáâã ×÷ÿÀàáâã"]
    counts = Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    expected = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    docs = spark.createDataFrame([(t, 5) for t in texts], "text string, n int").repartition(3)
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == expected
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
