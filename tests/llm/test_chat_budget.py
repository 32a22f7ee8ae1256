"""Windows of conversations keep their token budget."""

import random

from dinerlens.llm import chat


def test_no_window_exceeds_its_budget(spark):
    """Made-up turns of up to 900 tokens, and one that is longer than a window."""
    draw = random.Random(4)
    rows = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], "x" * (4 * draw.randint(0, 900 if t else 100)))
            for c in range(6) for t in range(40)]
    rows.append((6, 0, "user", "y" * 8000))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.format_windows(turns).collect()
    repeating = 0
    for window in windows:
        said = chat._TURN.findall(window.text)
        new = [text for repeated, _, text in said if not repeated]
        total = sum(chat.turn_tokens(text) for _, _, text in said)
        assert total <= chat.WINDOW_TOKENS or (len(new) == 1 and window.conv_id == 6)
        again = [(role, text) for repeated, role, text in said if repeated]
        if window.window and window.conv_id % 2:
            assert again[0][0] == "system"
        assert sum(chat.turn_tokens(text) for role, text in again if role != "system") <= chat.HISTORY_TOKENS
        repeating += len(again) > 1
    assert repeating
    order = sorted(windows, key=lambda w: (w.conv_id, w.window))
    assert [turn for w in order for turn in chat.read_turns(w.text)] == [(role, text) for _, _, role, text in rows]
