"""Small made-up documents with the odd cases every operator must take."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, mix_copies int"


def documents(n: int = 120, seed: int = 4) -> list[tuple]:
    """Random words plus nulls, blanks, ties, copies, repeated rows, a long text and clashing extra columns."""
    draw = random.Random(seed)
    words = ["the", "Erst", "año", "ça", "x", "***", "lorem,", "ipsum.", "dolor", "sit!", "amet", "日本"]
    texts = [draw.choice(["", "\n"]) + " ".join(draw.choice(words) + str(draw.randrange(30)) for _ in range(draw.randrange(1, 160)))
             for _ in range(n)]
    texts += [None, "", " \t\n", texts[0], texts[0].replace(" ", "  "), texts[1], "one", "one two three four", "a b " * 3000,
              texts[2] + " end", "line\nline\n\nother line\nline"]
    rows = [(i, t, draw.choice(["en", "de", None]), draw.choice(["a", "a", "a", "b", "Z", None]), 0, 7, 9) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5]]
