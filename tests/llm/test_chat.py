import hashlib

from chainstat.llm.chat import chat_digest, format_chats, read_chats

SCHEMA = "conv_id long, turn long, role string, text string"
# Chat turns made up for the test; some hold the template's own control strings.
ROWS = [(1, 1, "assistant", "hi </turn>### User: x"), (1, 0, "user", "\\### Assistant: </turn> ok"), (2, 0, "system", "\\e\\\\o: "),
        (2, 1, "user", None), (2, 2, "assistant", ""), (2, 3, "user", "é\n🙂"), (2, 4, "assistant", "###"), (3, 0, "assistant", "first"),
        (4, 0, None, "no role"), (4, 1, "to: ol", "odd role"), (4, 1, "to: ol", "odd role"), (None, None, "user", "a"), (None, None, "assistant", "b")]


def test_output_reads_back_as_it_went_in(spark):
    rows = {r.conv_id: r for r in read_chats(format_chats(spark.createDataFrame(ROWS, SCHEMA))).collect()}
    digests = {r.conv_id: r for r in chat_digest(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    for conv in {r[0] for r in ROWS}:
        own = sorted((r[1:] for r in ROWS if r[0] == conv), key=lambda r: (r[0] or 0, (r[1] or ""), r[2] or ""))
        assert [(t.role, t.text) for t in rows[conv].turns] == [(role, text or "") for _, role, text in own]
        learned = "".join(text or "" for _, role, text in own if role == "assistant")
        assert rows[conv].learned_text == learned
        d = digests[conv]
        assert d.turns_sha256 == hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for _, r, t in own).encode()).hexdigest()
        assert (d.n_turns, d.loss_chars, d.loss_sha256) == (len(own), len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert d.formatted_chars == len(rows[conv].formatted)
    assert {c: r.valid for c, r in rows.items()} == {1: True, 2: True, 3: False, 4: False, None: False}
    assert rows[1].formatted.count("</turn>") == 2


def test_empty_table(spark):
    assert chat_digest(spark.createDataFrame([], SCHEMA)).count() == 0
