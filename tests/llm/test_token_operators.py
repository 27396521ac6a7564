"""Infilling texts, periodic runs and token counts against plain versions, on
rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from souk.llm import infilling, periodic_runs, token_counts

BYTE_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    None, "", " ", "\n\n\t ", "one", " one", "one ", "it's Don't 'tis we'll they'Re ''s 's  's !'s x'", "a  b\n\nc \n d\t\te  ",
    "tab\tword  no-break　wide  line", "<|endoftext|>", "end<|endoftext|> next  <|endoftext|>", "<P> marked", "half <P and S>",
    "naïve 日本語、テスト१२३ ²½ 3.14 x2", "é 🙂🙂 family 👨‍👩‍👧", "x" * 3000, "<", "P> other", "a\x1cb \x85c\x0bd",
]


def _prose(seed: int, n: int, vocabulary: int = 60) -> str:
    rng = random.Random(seed)
    return "".join(f"w{rng.randrange(vocabulary)}{rng.choice([' ', ' ', ' ', '. ', chr(10), '  '])}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    texts = ODD + [_prose(k, 80) for k in range(60)] + [_prose(99, 200_000)] + ["same row"] * 2
    return [(i if i < len(texts) - 2 else 10_000, t) for i, t in enumerate(texts)] + [(None, "no id here")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With extra columns that share names with results and helper columns."""
    table = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, output string, n long, row long")
    return table.repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _infilled(doc_id: int | None, text: str) -> tuple:
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_texts_and_their_restoration(docs, rows, empty):
    made = infilling.restore_texts(infilling.fill_in_middle(docs)).collect()
    expected = sorted((str(i), *map(str, _infilled(i, t or "")), t or "") for i, t in rows)
    assert sorted((str(r.doc_id), str(r.n), r.form, str(r.prefix_chars), str(r.middle_chars), r.output, r.restored) for r in made) == expected
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert infilling.restore_texts(infilling.fill_in_middle(empty)).count() == 0


def _slow_runs(words: list) -> list[tuple[int, int, int]]:
    """Every longest stretch with a period, which no smaller period explains."""
    found: dict = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end - start + q >= max(24, 3 * q):
                found.setdefault((start, end - start + q), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def _collapse(words: list, runs: list) -> str:
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def repetitive():
    """Made-up texts: repeats of all periods, at the shortest lengths that count and
    one word below them, nested, overlapping and next to each other."""
    rng, texts = random.Random(4), [None, "", "a " * 23, "a " * 24, "a b " * 12, "a b c\n" * 8 + "a b"]
    for q in (1, 2, 7, 8, 9, 15, 16, 17, 31, 32, 33, 50, 64, 65):
        block = [f"v{k}" for k in range(q)]
        for extra in (-1, 0, 1, q):
            size = max(24, 3 * q) + extra
            texts.append(" ".join(["before", "it"] + [block[i % q] for i in range(size)] + ["after", "it"]))
    for _ in range(150):
        words: list = []
        while len(words) < 250:
            block = [rng.choice("abcd") for _ in range(rng.randint(1, 20))]
            words += (block * 9)[: rng.randint(1, 90)]
        texts.append(" ".join(words))
    nested = ("a " * 30 + "b ") * 4
    return [*texts, nested, nested * 3, _prose(5, 3000, 8)]


def test_runs_match_a_search_of_every_period(spark, repetitive, empty):
    found = periodic_runs.periodic_runs(spark.createDataFrame(list(enumerate(repetitive)), "doc_id long, text string").repartition(3)).collect()
    assert len(found) == len(repetitive)
    for r in found:
        words = (repetitive[r.doc_id] or "").split()
        expected = _slow_runs(words)
        assert [tuple(x) for x in r.runs] == expected, r.doc_id
        assert r.collapsed == _collapse(words, expected) and r.n_words == len(words)
    assert periodic_runs.periodic_runs(empty).count() == 0


def test_summary_names_the_run_with_most_repeats(spark):
    texts = [(1, "a b " * 20 + "x " + "c d e " * 12 + "y " + "f g " * 20), (2, None), (2, None)]
    found = {r.doc_id: r for r in periodic_runs.run_summary(periodic_runs.periodic_runs(spark.createDataFrame(texts, "doc_id long, text string"))).collect()}
    one, none = found[1], found[2]
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 0, 40, 2, 20000)
    assert one.runs_sha256 == hashlib.sha256(b"0,40,2\n41,36,3\n78,40,2\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b x c d e y f g").hexdigest()
    assert none.n_runs == 0 and none.start is none.exponent_milli is None and none.runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_very_long_periodic_text_is_one_run():
    period = np.random.default_rng(1).integers(0, 2**63, 100_000).astype(np.uint64)
    assert periodic_runs.find_runs(np.tile(period, 5), np.array([0, 500_000])).tolist() == [[0, 0, 500_000, 100_000]]


@pytest.mark.parametrize("frequent", [0, 40, token_counts.FREQUENT])
def test_token_counts_equal_the_tokenizer_s(docs, rows, empty, frequent):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER)
    expected = sorted((str(i), len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    found = token_counts.count_tokens(docs, BYTE_TOKENIZER, 100, frequent).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected
    assert all(r.over_limit == (r.n_tokens > 100) for r in found)
    assert token_counts.count_tokens(empty, BYTE_TOKENIZER).count() == 0


def test_pieces_equal_the_tokenizer_s_for_random_characters():
    """Made-up strings of characters that the cutting rules treat apart."""
    from tokenizers import Tokenizer

    rng, cutter = random.Random(7), Tokenizer.from_file(BYTE_TOKENIZER).pre_tokenizer
    texts = ["".join(rng.choices("  \n\t'stmdrevlLa1२!é 　日", k=rng.randint(1, 30))) for _ in range(5000)]
    found: list = [[] for _ in texts]
    for block in token_counts.Splitter([]).blocks(texts):
        for i, owner in enumerate(block.owners):
            found[owner].append(block.piece(i))
    assert found == [[t[a:b] for _, (a, b) in cutter.pre_tokenize_str(t)] for t in texts]


def test_other_tokenizers_are_refused(docs):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
