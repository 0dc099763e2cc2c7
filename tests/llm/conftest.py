import pytest

# Made-up rows that every operator must take: no id, no text, no words, repeats, a very long text.
LONG = " ".join(f"w{i % 5000}x{i % 7}" for i in range(60_000))
ODD = [
    (1, "one two three four five six seven eight nine ten eleven twelve thirteen fourteen", "b"),
    (1, "one two three four five six seven eight nine ten eleven twelve thirteen fourteen", "b"),
    (2, None, "a"),
    (3, "", None),
    (4, " \n\t ", "a"),
    (5, "!!! ???", "a"),
    (None, "no id at all", None),
    (6, LONG, "c"),
    (7, "é ñ ß 漢字 😀", "c"),
]


@pytest.fixture
def odd(spark):
    """The odd rows, with a further column for each name given, as a table that clashes with results has."""
    def build(*clashing, rows=ODD):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
        for name in clashing:
            docs = docs.selectExpr("*", f"'input' as {name}")
        return docs
    return build
