"""Long texts are worked on in pieces, with the results of the whole text."""

import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from certloom.llm import common, language, simhash, toxicity


def plain_ngrams(text: str) -> Counter:
    """N-grams of one to three letters, words padded with a blank."""
    words = "".join(ch if ch.isalpha() else " " for ch in text.lower())
    if not words.split():
        return Counter()
    # A trailing run of other characters leaves its own blank before the closing one.
    chars = " " + " ".join(words.split()) + (" " if words[-1] == " " else "") + " "
    found = Counter(ch for ch in chars if ch != " ")
    return found + Counter(chars[i : i + n] for n in (2, 3) for i in range(len(chars) - n + 1))


def unpacked(codes, counts) -> Counter:
    def text(code):
        return "".join(chr(code >> shift & 0x1FFFFF) for shift in (42, 21, 0) if code >> shift)

    return Counter({text(int(code)): int(n) for code, n in zip(codes, counts)})


@settings(max_examples=200, deadline=None)
@given(st.text("ab é漢 .\n", max_size=60), st.integers(1, 12))
def test_ngrams_in_pieces(text, size):
    whole = language.ngram_counts(text.encode())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "text_pieces", lambda t, **how: common.text_pieces(t, size, **how))
        pieces = language.ngram_counts(text.encode())
    assert unpacked(*whole) == unpacked(*pieces) == plain_ngrams(text)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from(["a", "bb", "c,d", "é", "\n"]), max_size=40), st.integers(1, 12))
def test_toxicity_in_pieces(words, size):
    text = " ".join(words).encode()
    rng = np.random.default_rng(1)
    filters = [rng.normal(size=(w, toxicity.DIMENSIONS, toxicity.FILTERS)) for w in toxicity.WIDTHS]
    model = toxicity.ToxicityModel(
        rng.normal(size=(toxicity.BUCKETS, toxicity.DIMENSIONS)), filters, [np.zeros(toxicity.FILTERS)] * len(filters),
        rng.normal(size=toxicity.FILTERS * len(filters)),
    )
    ids = toxicity.hashed_words(text)
    whole = float(np.maximum(model.responses(ids)[0], 0) @ model.output)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "text_pieces", lambda t: common.text_pieces(t, size))
        patch.setattr(toxicity, "WORDS_AT_ONCE", size)
        assert (toxicity.hashed_words(text) == ids).all()
        assert model.logit(ids) == pytest.approx(whole, abs=1e-4)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from(["A", "bb", "c,d", "é", "\n", "e\tf"]), max_size=40), st.integers(1, 12), st.integers(1, 4))
def test_fingerprints_in_pieces(words, size, shingle_words):
    text = " ".join(words).encode()
    words = text.lower().split()
    shingles = [b" ".join(words[i : i + shingle_words]) for i in range(max(len(words) - shingle_words + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "text_pieces", lambda t: common.text_pieces(t, size))
        assert simhash.fingerprint(text, shingle_words) == expected


def test_a_text_of_40_mb_needs_less_than_a_gigabyte():
    code = """
import resource
from certloom.llm import language, simhash, toxicity
text = b"words of a very long text, " * 1_500_000
language.ngram_counts(text)
toxicity.hashed_words(text)
simhash.fingerprint(text)
print(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss)
"""
    used = int(subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout)
    assert used < 1 << 20
