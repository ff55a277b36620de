"""What a worker remembers of texts it has tokenized stays bounded, and the ids stay right."""

import random
import sys

import pytest
from tokenizers import Tokenizer

from tideline.llm import tokens


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_memory_stays_bounded_over_ever_new_words(monkeypatch, name):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 400_000)
    monkeypatch.setattr(tokens, "BLOCK_CHARACTERS", 10_000)
    rng = random.Random(4)
    file = tokens.tokenizer_file(name)
    encoder, plain = tokens.Encoder(file), Tokenizer.from_str(file)
    common = ["the", " of", "Été", "x-ray,", "1999."]
    for _ in range(40):
        texts = [" ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("abcdeé-7", k=rng.randint(3, 40))) for _ in range(300)) for _ in range(5)]
        texts += ["", None, "long " * 3000]
        ids, sizes = encoder.encode(texts, 7)
        expected = [[*plain.encode(t or "", add_special_tokens=False).ids, 7] for t in texts]
        assert ids.tolist() == sum(expected, []) and sizes.tolist() == [len(x) for x in expected]
        # One block of new words comes on top of the limit.
        held = sum(map(sys.getsizeof, encoder.known)) + encoder.ids.nbytes + encoder.sizes.nbytes + encoder.uses.nbytes + encoder.bytes.nbytes
        assert encoder.bytes.sum() < 400_000 + 2 * 10_000 * tokens.UNIT_BYTES and held < encoder.bytes.sum()
    assert " the" in encoder.known


def test_no_texts():
    ids, sizes = tokens.Encoder(tokens.tokenizer_file("byte_bpe_50k.json")).encode([], 1)
    assert not len(ids) and not len(sizes)
