import random

import pytest

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty and very long texts, repeated rows, and clashing extra columns."""
    base = prose(1, 200)
    texts = [base, base, base.replace("w1 ", "changed ", 1), prose(2, 200), None, "", "   \n\t ", "one two",
             "One TWO", prose(3, 30_000), "a\u00a0b  c\n\nd 'tis it's \u00e9t\u00e9 <|endoftext|>", prose(4, 60)]
    rows = [(i, t, "en", "s1", 1, "x") for i, t in enumerate(texts)]
    rows += [rows[3], (None, prose(5, 80), None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, "
                                       "kept int, text_counts string").repartition(3)
