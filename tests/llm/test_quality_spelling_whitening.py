"""Line rules, spelling variants and whitening against plain versions on small tables with odd rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from povista.llm import fmindex, linerules, spelling, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    """Words, their characters, symbols, copied lines and words in repeated windows, counted one by one."""
    text = text or ""
    words, seen, copies, windows = WORD.findall(text), set(), 0, {}
    for line in text.split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_document_counts_equal_a_plain_count(spark):
    # Made-up texts: odd spaces, empty lines, accents, repeated passages and one very long text.
    rng = random.Random(5)
    pick = lambda n: "".join(rng.choice(["a", "é b", "cc", " ", "\n", "\n\n", "\t", "\x0b", " ", "#", "日本", "."]) for _ in range(n))
    texts = [None, "", " ", "\n", "a", "one two three four five six seven eight " * 2, "same\nsame\nsame \n", *[pick(rng.randrange(200)) for _ in range(150)],
             "word " * 300_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = {r.doc_id: r for r in linerules.clean(df, keep=["doc_id"], cleaned=None).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        n = counts(t)
        assert tuple(found[i][c] for c in linerules.COUNTS) == n, t
        assert found[i].base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0])


def test_bad_lines_go_and_hollow_documents_with_them(spark):
    # Made-up pages.
    prose = "The tide came in slowly, and the boats along the quay began to lift one by one."
    more = "Nobody on the pier had expected the ferry before noon, so the crates were still wet."
    last = ("Salt, rope and letters came off first, then two goats and a piano in a crate.\n"
            "The harbour master counted everything twice because his ledger had gone missing in spring.\n"
            "By evening only gulls were left, arguing over a torn bag of oats near the crane.\n"
            "Someone had chalked tomorrow's sailing times on the wall, though half of them were already wrong.")
    page = f"Home | News | Sport | Weather\n{prose}\nAll rights reserved.\n{more}\n{prose}\nBUY NOW LIMITED OFFER TODAY\n{last}"
    menu = f"{prose}\n" + "\n".join(f"Home{i} | News{i} | Sport{i} | Weather{i} | Mail{i}" for i in range(9))
    df = spark.createDataFrame([(1, page), (2, menu), (3, f"{prose} {more}")], "doc_id long, text string")
    got = {r.doc_id: r for r in linerules.clean(df).collect()}
    assert got[1].clean_text == f"{prose}\n{more}\n{last}" and got[1].kept
    assert got[2].clean_text == prose and not got[2].kept and not got[2].base_failed
    assert got[3].clean_text == f"{prose} {more}" and got[3].kept
    assert linerules.clean(df.limit(0)).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) if len(a) < len(b) else near(b, a)


@pytest.mark.parametrize("small", [False, True])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, small):
    if small:
        # Many blocks and chunks instead of one.
        monkeypatch.setattr(spelling, "INDEX_CHARACTERS", 300)
        monkeypatch.setattr(spelling, "LOOKED_UP", 40)
    rng = random.Random(2)
    n = {"".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))): rng.choice([3, 3, 4, 7, 15, 40]) for _ in range(250)}
    got = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(n.items()), "word string, n long")).collect()}
    forms = {}
    for word in n:
        close = [x for x in n if near(word, x)]
        best = min(close, key=lambda x: (-n[x], x), default=None)
        forms[word] = best if best and n[best] >= 2 * n[word] else None
        assert (got[word].n_near, got[word].form, got[word].form_n) == (len(close), forms[word], n.get(forms[word]))
    assert set(got) == set(n)
    for word in n:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root


def test_words_are_runs_of_latin_letters(spark):
    df = spark.createDataFrame([("Hello hello HELLO world-world wörld",), (None,), ("",), ("world ÉCOLE École école école école",)], "text string")
    assert {tuple(r) for r in spelling.count_words(df).collect()} == {("hello", 3), ("world", 3), ("école", 3)}


def test_lookup_of_words_finds_none_in_an_unrelated_index():
    letters = lambda *words: np.array([list(w.encode()) for w in words], np.uint8)
    assert len(fmindex.near_words(letters("zzzzz"), letters("aaaaa", "bbbbb"))) == 0


def test_whitening_equals_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    x = np.rint(rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * 40).astype(int) + 1_000_000
    x = np.concatenate([x, np.repeat(x[:1], 400, 0)])
    x = np.concatenate([x, np.full((len(x), 1), 7)], 1)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(-1, None, "x"), (-2, [1, None, 3, 4, 5, 6], "x"), (-3, [], "x"), (-4, [1, 2], "x")]
    df = spark.createDataFrame(rows + odd, "id long, v array<long>, whitened string")
    got = {r.id: r for r in whitening.whiten(df, "id", "v").collect()}
    assert set(got) == set(range(len(x)))
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    # The sixth entry never varies, so there are five components.
    plain = ((x - sums / n) @ directions[:, :0:-1]) / np.sqrt(values[:0:-1])
    white = np.array([got[i].whitened for i in range(n)])
    assert white.shape == (n, 5)
    assert np.allclose(np.abs(white), np.abs(plain), atol=1e-7) and np.allclose(white.T @ white / n, np.eye(5), atol=1e-7)
    assert np.allclose(got[0].explained, values[:0:-1] / values.sum()) and got[0].identity_error < 1e-9
    assert all(got[i].deviation == int(((n * x[i].astype(object) - sums) ** 2).sum()) for i in range(n)) and got[0].n == n
    once = whitening.whiten(df, "id", "v", components=2, count_copies=False).first()
    assert once.n == len(np.unique(x, axis=0)) and len(once.whitened) == 2 and once.identity_error < 1e-9
    assert whitening.whiten(df.where("id < 0 AND id > -4 AND id <> -2"), "id", "v").count() == 0
