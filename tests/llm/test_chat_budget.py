"""Chat windows keep to their budget and repeat the turns just before them. The conversations are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ticksmith.llm.chat_windows import chat_windows, read_back, turns_in

TOKENS = lambda text: -(-len(text) // 4) + 4


def test_new_turns_fit_the_budget_and_history_comes_before_them(spark):
    rnd = random.Random(3)
    sizes = {1: [1996 * 4, 1996 * 4], 2: [40, 40, 5000 * 4, 40, 40], 3: [rnd.choice([0, 30, 300, 3000, 4500]) for _ in range(120)]}
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", f"{i:03d}" + "x" * n) for c, all_sizes in sizes.items() for i, n in enumerate(all_sizes)]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).persist()
    parts = windows.select("conv_id", "window", turns_in(windows["text"]).alias("turns"), turns_in(F.substring("text", F.col("new_from") + 1, F.length("text"))).alias("new"))
    found = sorted(parts.collect(), key=lambda r: (r.conv_id, r.window))
    assert sum(r.conv_id == 1 for r in found) == 2
    for r in found:
        assert len(r.new) == 1 or sum(TOKENS(t.text) for t in r.new) <= 2048
        # The repeated turns are exactly those that fit into 256 tokens before the first new one.
        first, told, wanted = int(r.new[0].text[:3]), 0, 0
        texts = [text for c, _, _, text in rows if c == r.conv_id]
        while wanted < first and told + TOKENS(texts[first - wanted - 1]) <= 256:
            told, wanted = told + TOKENS(texts[first - wanted - 1]), wanted + 1
        # Only turns of the window before are repeated.
        before = [x for x in found if x.conv_id == r.conv_id and x.window < r.window]
        wanted = min(wanted, len(before[-1].new)) if before else 0
        assert len(r.turns) - len(r.new) == wanted
    back = {r.conv_id: [t.text for t in r.turns] for r in read_back(windows).collect()}
    assert back == {c: [text for d, _, _, text in rows if d == c] for c in sizes}
