"""A small corpus made up for the tests of the corpus operators."""

import random


def made_up_corpus():
    """Rows (doc_id, text): prose with copies, near copies, shared passages and odd texts, all made up."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "sa", "vé"]) for _ in range(rng.randint(1, 4)))
    text = lambda n: " ".join(word() + rng.choice(["", "", "", ".", ",", "\n"]) for _ in range(n))
    shared, texts = text(70), [text(rng.choice([3, 30, 120, 400])) for _ in range(60)]
    texts += [f"{text(40)} {shared} {text(20)}" for _ in range(6)]
    texts += [texts[3]] * 5 + [texts[2] + " more", texts[2].replace("ka", "lo", 1)]
    texts += [None, "", "  \n\t ", "one", "a b " * 200, "x\n" * 50, "\n".join([text(12)] * 4), text(30_000)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[at]) for i, at in enumerate(order)]
