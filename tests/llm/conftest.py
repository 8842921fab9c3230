import pytest

# Invented texts: odd characters, white space of every kind, empties, copies and hard shapes.
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "one two three",
    "one two three",
    "A b\x0bc\x1cd e  F\r\nA b\x0bc\x1cd e  F\n\nA b",
    "é 漢字 😀 é 漢字 😀 é 漢字 😀\né 漢字 😀",
    "x" * 5000,
    "la " * 3000,
    "| a | b | c |\n| a | b | c |\n| a | b | c |\n# * $ % & | < >",
    "\n\nline\nline\nline \n line\n",
    "\x00 nul \x00 nul \x00 nul",
]


@pytest.fixture
def odd_documents(spark):
    """The odd texts as documents, with extra columns whose names operators might use themselves."""
    rows = [(i, text, None if i % 3 == 0 else f"host{i % 3}", "kept", 7) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string, component_id int")
