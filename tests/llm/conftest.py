import pytest

# Made-up rows for the tests: copies, near copies, blanks, nulls, repeated rows and a long text.
WORDS = [f"w{i * i % 997}x{i % 7}" for i in range(400)]
TEXTS = [
    " ".join(WORDS[:120]),
    " ".join(WORDS[:120]),
    "  ".join(WORDS[:120]),
    " ".join(WORDS[:119] + ["other"]),
    "A first line of seven words here\n" + " ".join(WORDS[60:100]) + "\nA First line of seven words here",
    " ".join(["again"] * 90),
    " ".join(WORDS[200:230]) + "\n" + " ".join(WORDS[20:70]),
    "one two",
    "One two",
    "",
    " \t\n ",
    None,
    "x" * 20_000 + " " + " ".join(WORDS * 8),
    "é ü ß 漢字   tail of a line that has no end",
]


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(TEXTS)]
    rows += [rows[0], rows[0], (None, TEXTS[0], None, None, None), (3, "same id, another text of its own", "en", "s1", 32)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Extra columns with names that the operators use themselves.
    for name in ("size", "node", "bucket", "mark"):
        frame = frame.withColumn(name, frame["n_chars"])
    return frame
