"""Small tables that the tests build. All texts are made up for the tests."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en", start=0):
    """Documents numbered from ``start``; an item may be a text or (text, lang)."""
    rows = []
    for i, item in enumerate(texts, start):
        text, language = item if isinstance(item, tuple) else (item, lang)
        rows.append((i, text, language, "made-up", None if text is None else len(text)))
    return spark.createDataFrame(rows, DOCS)


ODD_TEXTS = [None, "", " ", "\n\t", "a", "A.", "été 你好 \U0001f600", "it's <|endoftext|> x\x1cy z",
             "same words here", "same words here", "long " * 9000, "x" * 20000]
