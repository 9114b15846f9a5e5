"""Small tables with awkward rows, all made up for the tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, digest string, key string, row string"


def texts(seed: int = 1) -> list[str | None]:
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("abcdeéßñ中") for _ in range(rnd.randint(1, 9))) for _ in range(300)]
    plain = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 60))) for _ in range(40)]
    near = [plain[0] + " " + w for w in words[:3]]
    long = [" ".join(rnd.choice(words) for _ in range(30_000))]
    return [*plain, *near, *plain[:5], *plain[3:6], None, "", None, " \n\t ", " ", *long,
            "aaaa" * 500, "x", "Ünï " * 40]


def docs(spark, own: list[str | None] | None = None):
    """Documents with NULLs, copies, a repeated row and columns with clashing names."""
    own = texts() if own is None else own
    rows = [(i, t, None if i % 3 else "en", "d", None, "r") for i, t in enumerate(own)]
    rows += rows[2:3]
    return spark.createDataFrame(rows, DOCS).repartition(4)
