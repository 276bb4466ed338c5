"""Small invented documents with the odd cases that every operator must take."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard string, found string, __copy int"

PROSE = (
    "The harbour master counted seven boats before the fog came in and closed the bay. "
    "Nobody on the pier spoke, and the gulls had gone quiet long before the bell rang twice."
)


def documents(spark, texts, source="a"):
    """One row for each text, with extra columns whose names operators might use themselves."""
    rows = [(i, t, "en", source if i % 5 else None, len(t or ""), "x", "y", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD_TEXTS = [PROSE, PROSE, None, "", "   \n\t", "word", "two words", "ÉCOLE été", "\x1c\x85  ", PROSE.upper(), "a " * 30_000, "x" * 50_000, None]
