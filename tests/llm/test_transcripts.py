"""Roles recovered from transcripts; all chat turns are made up for the test."""

import numpy as np
import pytest

from autoledger.llm import transcripts


@pytest.fixture(scope="module")
def talks():
    rng = np.random.default_rng(9)
    words = "tea rain over green stone house seven quick river note".split()

    def said(role):
        lines = [" ".join(rng.choice(words, rng.integers(3, 9) if role == "user" else rng.integers(12, 40))) for _ in range(1 if role == "user" else rng.integers(1, 4))]
        return "\n".join(lines) + ("?" if role == "user" and rng.random() < 0.6 else ".")

    return [[(r, said(r)) for r in (["system"] if rng.random() < 0.2 else []) + ["user", "assistant"] * int(rng.integers(1, 5))] for _ in range(150)]


def test_roles_by_markers_names_and_context(spark, talks):
    turns = spark.createDataFrame([(c, t, role, text) for c, talk in enumerate(talks[:100]) for t, (role, text) in enumerate(talk)] + [(None, None, None, None), (1, 99, "narrator", "x")], "conv_id long, turn long, role string, text string")
    model = transcripts.fit(turns)
    rng = np.random.default_rng(1)
    styles = [{"system": "System: ", "user": "User: ", "assistant": "Assistant: "}, {"system": "### Instruction\n", "user": "### Human\n", "assistant": "### AI\n"}, {"system": "[system] ", "user": "Mira: ", "assistant": "Tom: "}]
    rows = []
    for c, talk in enumerate(talks[100:]):
        style = styles[c % 3]
        rows.append((c, "\n".join(("" if t and c % 3 != 1 and rng.random() < 0.1 else style[role]) + text for t, (role, text) in enumerate(talk)), "old"))
    docs = spark.createDataFrame(rows + [(50, None, ""), (51, "", ""), (52, " \n", "")], "conv_id long, text string, chat string")
    found = {r.conv_id: r for r in transcripts.format_chats(docs, model).collect()}
    right = [found[c].roles == [role for role, _ in talk] for c, talk in enumerate(talks[100:])]
    assert np.mean(right) >= 0.9
    whole = [found[c].chat == transcripts.render(talk) for c, talk in enumerate(talks[100:]) if found[c].roles == [r for r, _ in talk]]
    assert np.mean(whole) >= 0.9
    assert found[50].chat is None and found[50].roles == [] and found[51].chat == found[52].chat == ""


def test_without_known_roles(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert transcripts.fit(turns).turns("User: hi\nAI: hello\nthere") == [("user", "hi"), ("assistant", "hello\nthere")]
