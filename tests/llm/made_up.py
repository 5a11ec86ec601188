"""Small made-up documents in invented languages, shared by the tests."""

import random

SYLLABLES = {"aa": ["ba", "ko", "ti", "mu"], "bb": ["schra", "wöl", "pf", "eng"], "cc": ["ção", "lhe", "quo", "im"]}


def words(rng: random.Random, language: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(n))


def documents(n: int, seed: int = 1) -> list[tuple[int, str, str]]:
    """(doc_id, text, lang) rows; the language is a fixed function of the id."""
    rng = random.Random(seed)
    names = sorted(SYLLABLES)
    return [(i, words(rng, names[i % 3], rng.randint(5, 60)), names[i % 3]) for i in range(n)]
