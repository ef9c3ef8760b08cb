"""Turns of transcripts; the chats are made up for the test."""

from __future__ import annotations

from stratiform.llm.chat_format import RoleModel, format_chats


def test_turns(spark):
    layouts = [("User: ", "Assistant: "), ("### Human\n", "### AI\n"), ("Q: ", "A: ")]
    rows = []
    for user, assistant in layouts * 5:
        text = f"{user}How are you?\n\n{assistant}Fine.\nAnd you?\n\n{user}Well."
        lines = sum(bool(x.strip()) for x in text.split("\n")) - 4
        rows.append((text, ["user"] * (1 + lines // 3) + ["assistant"] * (2 + lines // 3) + ["user"] * (1 + lines // 3)))
    model = RoleModel.fit(spark.createDataFrame(rows, "text string, roles array<string>"))
    texts = [(1, "Human: Hi?\n\nBot: Hello.\nWelcome.\n\nBye?"), (2, None), (3, " \n\n"), (4, "User: " + "long " * 50_000)]
    got = {x.id: x for x in format_chats(spark.createDataFrame(texts, "id int, text string"), model).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [("user", "Hi?"), ("assistant", "Hello.\nWelcome."), ("user", "Bye?")]
    assert got[1].chat.startswith("<|user|>\nHi?\n<|end|>\n<|assistant|>\nHello.")
    assert not got[2].turns and not got[3].turns and got[3].chat == ""
    assert len(got[4].turns) == 1


def test_the_text_of_turns_stays_as_it_is(spark):
    """Code, blank lines and words that look like markers inside a turn; the chat is made up for the test."""
    said = [("user", "How do I loop?\n  - twice"),
            ("assistant", "Like this:\n\n    for x in y:\n\n        print(x)  \n\nAnswer: it prints x.\nA - as above\nContext\nis kept."), ("user", "Thanks.")]
    text = "\n\n".join(f"{'User' if role == 'user' else 'Assistant'}: {x}" for role, x in said)
    lines = [role for role, x in said for line in x.split("\n") if line.strip()]
    model = RoleModel.fit(spark.createDataFrame([(text, lines)] * 9, "text string, roles array<string>"))
    docs = spark.createDataFrame([(text, 1)], "text string, turns int")
    assert [(t.role, t.text) for t in format_chats(docs, model).first().turns] == said
    assert format_chats(docs.limit(0), model).collect() == []
