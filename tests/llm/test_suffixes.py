import random

from innsight.llm.suffixes import suffix_array


def test_order_equals_plain_sorting():
    rng = random.Random(9)
    texts = [b"", b"a", b"banana", b"aaaaaa", b"abababab", b"bbaabbaabb", b"mississippi", b"cba" * 5, b"abc" * 5]
    texts += [bytes(rng.choice(b"abc"[: rng.randint(1, 3)]) for _ in range(rng.randrange(60))) for _ in range(3000)]
    for text in texts:
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:]), text
