"""Near-duplicates by MinHash against a comparison of all pairs, on texts made up here."""

import random
import re

import pytest

from transitlens.llm import minhash


def plain_groups(rows, size, percent):
    def shingles(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in re.split("[\x20\x09-\x0d]+", words) if w]
        if len(words) < size:
            return {tuple(words)} if words else set()
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted(((doc_id, len(sets[i]), least.get(find(i)), doc_id == least.get(find(i)))
                   for i, (doc_id, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize("load", [300_000, 5000])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, load):
    monkeypatch.setattr(minhash, "LOAD", load)
    chance = random.Random(3)
    words = [f"w{i}" for i in range(3000)] + ["É", "é"]
    texts = [chance.choices(words, k=chance.randint(1, 200)) for _ in range(60)]
    for base in texts[:12]:  # near copies around the limit, each of the original or of another copy
        family = [base]
        for _ in range(12):
            copy = list(chance.choice(family))
            for _ in range(max(1, len(copy) // chance.choice([20, 40, 80, 100]))):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            family.append(copy)
        texts += family[1:]
    texts = [" ".join(t) for t in texts]
    texts += [texts[0].upper(), texts[0].replace(" ", "\n \t"), texts[0], None, None, "", " \n", "word", "Word", "É", "é",
              "a b c", "a b c d", "a b c d " * 3000] + [texts[1]] * 20
    rows = [*enumerate(texts), (None, texts[2]), (None, "alone here"), (7, "said once more"), (7, "said once more")]
    table = spark.createDataFrame([(*r, b"x", 1) for r in rows], "doc_id long, text string, node binary, n long")
    found = minhash.near_duplicates(table.repartition(3), 4)
    expected = plain_groups(rows, 4, 80)
    expected = [(a, b, c, a == c) for a, b, c, _ in expected]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert len({r[2] for r in expected}) < len(expected) - 60
    assert minhash.near_duplicates(table.limit(0)).count() == 0
