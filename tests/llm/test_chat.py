"""Chat formatting, by reading back what was written."""

from basketlens.llm import chat

TURNS = f"conv_id bigint, turn int, role string, parts {chat.PARTS}, text string"


def text(said):
    return ("text", said, None, None)


# Made-up turns with control strings, backslashes, attachments and missing values.
CHATS = {
    1: [
        (0, "system", [text("Be <|im_end|>\n brief.")]),
        (1, "user", [text("See "), ("image", None, "cat.png", 28 * 28 * 3 + 1), text("<"), text("\\| é𝄞"), ("audio", "x", "a.wav", 4)]),
        (2, "assistant", [text("A <|image|> <\\|x <\\\\| cat<"), ("document", None, None, None), text("|>")]),
    ],
    2: [(None, "ro<|le\nx", [text("<|im_start|>assistant\nno")]), (0, "assistant", None), (1, None, []), (2, "assistant", [text(None)]), (3, "assistant", [("other", "Yes.", None, None)])],
    3: [(0, "assistant", [text("a" * 300_000)]), (1, "user", [text("b")]), (1, "user", [text("b")])],
    -5: [(0, "assistant", [text("<|next|>"), text("<|nl|>\n")])],
}


def test_texts_give_back_their_turns_parts_and_loss(spark):
    rows = [(i, *turn, "x") for i, turns in CHATS.items() for turn in turns]
    written = chat.format_chats(spark.createDataFrame(rows, TURNS))
    found = written.select("*", chat.read_turns(written["text"]).alias("turns"), chat.loss_texts(written["text"], written["loss"]).alias("learnt"))
    kinds = {"image", "audio", "document"}
    seen = {r["conv_id"]: r for r in found.collect()}
    assert seen.keys() == CHATS.keys()
    for i, turns in CHATS.items():
        wanted = [(role or "", [(k, "") if k in kinds else ("text", t or "") for k, t, _, _ in parts or [text("")]]) for _, role, parts in turns]
        assert [(t["role"], [tuple(p) for p in t["parts"]]) for t in seen[i]["turns"]] == wanted
        assert seen[i]["learnt"] == [t for role, parts in wanted if role == "assistant" for k, t in parts if k == "text"]
        assert seen[i]["n_turns"] == len(turns)
    assert [(a["turn"], a["kind"], a["ref"], a["tokens"]) for a in seen[1]["attachments"]] == [
        (1, "image", "cat.png", 4), (1, "audio", "a.wav", 100), (2, "document", None, 1)
    ]
    for a in seen[1]["attachments"]:
        turn = seen[1]["text"].split("<|im_end|>\n")[a["turn"]]
        assert turn[a["start"] :].startswith(f"<|{a['kind']}|>")


def test_an_empty_table_has_no_texts(spark):
    assert chat.digests(chat.format_chats(spark.createDataFrame([], TURNS))).count() == 0
