"""Speaker labels, headings and transcripts in the text of turns."""

from millrace.llm.chat import fit_roles, recover_roles

SCHEMA = "conv_id int, turn int, role string, text string"


def rendered(spark, turns):
    table = spark.createDataFrame(turns, SCHEMA)
    return {(r.conv_id, r.turn): r.rendered for r in recover_roles(table, fit_roles(table)).collect()}


def test_headings_stay_where_the_speaker_is_known(spark):
    # Turns made up for the test.
    prompt = "Context: the report. Question: who wrote it?"
    turns = [(1, 0, "user", prompt), (1, 1, "assistant", "A: Paris"), (2, 0, "user", "User: hi"), (2, 1, None, "A: Paris")]
    assert rendered(spark, turns) == {
        (1, 0): f"<|user|>\n{prompt}\n<|end|>", (1, 1): "<|assistant|>\nA: Paris\n<|end|>",
        (2, 0): "<|user|>\nhi\n<|end|>", (2, 1): "<|assistant|>\nParis\n<|end|>",
    }


def test_transcripts_are_split_into_turns(spark):
    # Transcripts made up for the test.
    talk = "User: hi\nAssistant: hello\n\nthere\n\nassistant: you?\nUser: bye"
    quote = "An example:\nUser: hi\nAssistant: hello"
    turns = [(1, 0, None, talk), (1, 1, "assistant", quote), (2, 0, "user", talk), (3, None, None, "Q: who?\nA: Paris")]
    table = spark.createDataFrame(turns, SCHEMA)
    found = {(r.conv_id, r.part, r.turn): (r.role, r.rendered) for r in recover_roles(table, fit_roles(table)).collect()}
    said = [("user", "hi"), ("assistant", "hello\n\nthere\nyou?"), ("user", "bye")]
    want = {(conv, i, 0): turn for conv in (1, 2) for i, turn in enumerate(said)}
    want |= {(1, 0, 1): ("assistant", quote), (3, 0, None): ("user", "who?"), (3, 1, None): ("assistant", "Paris")}
    assert found == {at: (role, f"<|{role}|>\n{text}\n<|end|>") for at, (role, text) in want.items()}


def test_stated_roles_stay(spark):
    # Turns made up for the test; two assistants in a row are unusual, and the model knows no tools.
    turns = [(c, t, role, "Fine.") for c in range(9) for t, role in enumerate(["user", "assistant"] * 3)]
    turns += [(20, 0, "assistant", "Well?"), (20, 1, "assistant", "Fine."), (20, 2, " Tool ", "42"), (20, 3, "human", "Ok"), (20, 4, " ", "Fine.")]
    table = spark.createDataFrame(turns, SCHEMA)
    found = recover_roles(table, fit_roles(table)).where("conv_id = 20").orderBy("turn").collect()
    assert [r.role for r in found] == ["assistant", "assistant", "tool", "user", "assistant"]
    assert found[2].rendered == "<|tool|>\n42\n<|end|>"
