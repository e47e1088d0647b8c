"""Cuts and token ids of packed sequences against plain versions, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfrank.llm import packing


def cost(places, costs, cuts, length):
    at = dict(zip(places, costs))
    total = 0
    for a, b in zip(cuts, cuts[1:]):
        total += at[b] + (0 if b - a in (length // 2, length // 4) else length - (b - a))
    return total


def least_cost(places, costs, length):
    """Tries every way to cut."""
    best = [0] + [10**9] * (len(places) - 1)
    for i in range(1, len(places)):
        for j in range(i):
            size = places[i] - places[j]
            if size <= length:
                best[i] = min(best[i], best[j] + costs[i] + (0 if size in (length // 2, length // 4) else length - size))
    return best[-1]


def test_cuts_are_the_best():
    rng = random.Random(4)
    for _ in range(300):
        places = [0]
        for _ in range(rng.randint(1, 25)):
            places.append(places[-1] + rng.randint(1, 16))
        costs = [rng.choice([0, 2, 9]) for _ in places]
        cuts = packing.best_cuts(places, costs, 16)
        assert cuts[0] == 0 and cuts[-1] == places[-1] and all(b - a <= 16 for a, b in zip(cuts, cuts[1:]))
        assert cost(places, costs, cuts, 16) == least_cost(places, costs, 16)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_equal_those_of_whole_texts(tokenizer):
    rng = random.Random(1)
    texts = ["don't ''t x's! \"'s\" 'tis", "A.B.C. 3.5 a1b2c3 é, éx K-9 …!?..", "Ünï,ÇÖ-x ſ K İi", "<|endoftext|> x<|startoftext|>y a<b", "<|ENDOFTEXT|> A<|endoftext|>B ", None, "", "\x00a\x1fb  \x85 c　d ,e",
             "it'S I'LL we'Ve x''s ,'s ','", "a|b$$$%%% 12,345.67", "unbelievable " * 3 + "z" * 200]
    texts += ["".join(rng.choice("aB1'.,-é́ st<|") for _ in range(40)) for _ in range(500)]
    texts += [" ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 14))) for _ in range(300))]
    ids, ends, _ = packing.PieceTokens(tokenizer, 2).tokens(pa.array(texts))
    start = 0
    for text, end in zip(texts, ends):
        assert ids[start:end].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        start = end
