"""Small made-up corpora for the tests."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng, n, letters="aeiorstln"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def odd_rows():
    """Null, empty, blank, very long and repeated texts, and nulls in every other column."""
    rng = random.Random(7)
    long = "\n".join(prose(rng, 12) for _ in range(3000))
    rows = [(900, None), (901, ""), (902, " \t\n "), (903, long), (904, "!!! ???"), (905, "Ärger über Öl\x0b im Öl"), (906, "the")]
    return [(i, t, None, None, None) for i, t in rows] + [(906, "the", None, None, None)]


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def with_clashes(df, *names):
    """``df`` with extra columns named like the operator's own."""
    for name in names:
        df = df.selectExpr("*", f"'extra' as `{name}`")
    return df
