import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts; ids count from zero, and extra columns may clash with inner names."""
    def build(texts, **columns):
        names = ["doc_id", "text", "lang", "source", "n_chars", "count", "block"]
        rows = [
            (i, text, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["a"] * len(texts))[i],
             None if text is None else len(text), 1, "x")
            for i, text in enumerate(texts)
        ]
        types = ("bigint", "string", "string", "string", "bigint", "int", "string")
        return spark.createDataFrame(rows, ", ".join(f"`{n}` {t}" for n, t in zip(names, types, strict=True)))

    return build
