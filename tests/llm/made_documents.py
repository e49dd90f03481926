"""Small document tables made up for the tests, with the odd rows that operators must stand."""

import random

# All words, names and numbers here are invented.
SYLLABLES = ["ka", "lo", "mi", "ten", "ru", "sol", "Ba", "éi", "vex", "do"]
SCHEMA = "doc_id long, text string, lang string, source string, words int, kept string, _starts int"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(words))


def made_rows(seed: int = 3, count: int = 60) -> list[tuple]:
    """Prose with shared passages and lines, copies, nulls, empty and very long texts, and repeated rows.

    The last three columns clash with names that operators use.
    """
    rng = random.Random(seed)
    passage, line = prose(rng, 70), prose(rng, 8)
    texts = []
    for i in range(count):
        parts = [prose(rng, rng.randint(5, 120))]
        if i % 4 == 0:
            parts.insert(rng.randint(0, 1), passage)
        if i % 3 == 0:
            parts.append(f"  {line.upper()}\t")
        texts.append("\n".join(parts))
    texts += [texts[0], texts[0], texts[1] + " one more", "", "   \n\n ", None, "the same " * 400, prose(rng, 6000), "12 34 !!", "a"]
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 4}" if i % 5 else None, i, "clash", None) for i, t in enumerate(texts)]
    return [*rows, rows[2], rows[2]]
