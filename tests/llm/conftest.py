import random

import pytest

DOCUMENT = "doc_id long, text string, source string, score string, label int"


def prose(rng, n):
    return [rng.choice("alder birch cedar elm fir hazel larch maple oak pine rowan willow".split()) + str(rng.randrange(60)) for _ in range(n)]


@pytest.fixture(scope="package")
def documents(spark):
    """Made-up texts: edited copies, a shared passage, odd rows, and columns named like results."""
    rng = random.Random(3)
    base, passage = prose(rng, 200), prose(rng, 60)
    texts = {k: prose(rng, rng.randrange(1, 90)) for k in range(40)}
    for k in range(40, 52):
        copy = list(base)
        for _ in range((k - 40) % 4):
            copy[rng.randrange(200)] = "edit" + str(rng.randrange(999))
        texts[k] = copy
    for k in range(52, 60):
        texts[k] = prose(rng, 30) + passage + prose(rng, 30)
    rows = [(k, " ".join(t), f"s{k % 5}") for k, t in texts.items()]
    rows += [(100, None, "s0"), (101, "", None), (102, " \n\t ", "s1"), (103, "alone", "s1"), (104, "Alone", "s2"), (105, "é ü x <|endoftext|>", "s2")]
    rows += [(106, rows[0][1], "s0"), (106, rows[0][1], "s0"), (107, " ".join(prose(rng, 9000)), "s3"), (None, "no id here", "s3")]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], DOCUMENT).repartition(3).cache()
