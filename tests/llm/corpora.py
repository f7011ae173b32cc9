"""Generators for small synthetic test corpora. All words are made up."""

import random

from tests.helpers import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka lo mi ren tu sha ve nor".split(),
    "bb": "zé qui oû bra fleu gnon pè ix".split(),
    "cc": "да ну ри сто ве жи ло мак".split(),
}


def random_words(count, seed, language="aa"):
    """Generate random words, varied enough that 4-grams rarely repeat by chance."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_passage(count, seed, language="aa"):
    return " ".join(random_words(count, seed, language))


def prose(lines, seed, language="aa"):
    """Generate text with one capitalized sentence per line."""
    rng = random.Random(seed)
    return "\n".join(
        f"{random_passage(rng.randint(8, 40), rng.random(), language).capitalize()}."
        for _ in range(lines)
    )


def junk(lines, seed):
    """Generate low-quality text whose lines are all caps, symbol-heavy or a single repeated word."""
    rng = random.Random(seed)
    corrupt = rng.choice(
        [
            lambda words: "!! ".join(words).upper(),
            "### ".join,
            lambda words: " ".join(words[:1] * len(words)),
        ]
    )
    return "\n".join(
        corrupt(random_words(rng.randint(10, 40), rng.random())) for _ in range(lines)
    )


def make_documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from tuples (trailing columns optional) or from texts, with IDs starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(num_partitions)


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)
