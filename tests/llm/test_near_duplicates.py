"""Groups of near copies, on invented texts."""

import random

from stellarlake.llm.near_duplicates import near_duplicate_classes


def test_edited_copies_that_hold_a_third_of_the_rows_are_one_class(spark):
    """Each copy has three words of its own: plain similarity 0.86 to the original."""
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    original = rnd.choices(words, k=200)
    rows = [(0, " ".join(original))]
    for i in range(1, 100):
        copy = list(original)
        for place in (30, 90, 150):
            copy[place + rnd.randrange(20)] = f"edit{i}x{place}"
        rows.append((i, " ".join(copy)))
    rows += [(i, " ".join(rnd.choices(words, k=200))) for i in range(100, 300)]
    classes = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in classes.collect()} == {i: 0 if i < 100 else i for i in range(300)}
