import base64
import hashlib
import os
import random

import pytest
import tiktoken

from tabml.llm.byte_pairs import PATTERN, VOCABULARY, Codec, decode, encode, encode_documents, with_tokens


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def peer(vocabulary):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("peer", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_long_pieces_and_random_text(vocabulary, peer):
    codec, draw = Codec(vocabulary), random.Random(2)
    texts = ["".join(draw.choices("abcde", k=30_000)), "é" * 4_001, " " * 3_000 + "x", "ab" * 20_001, "thethe" * 500, "<|endoftext|>"]
    texts += ["".join(draw.choices("aAtheing 'sl12.\n\t\x85\x1c　é世😀", k=60)) for _ in range(300)]
    for text in texts:
        assert codec.encode(text).tolist() == peer.encode_ordinary(text)


def test_texts_that_share_a_queue_do_not_affect_each_other(vocabulary, peer):
    codec, draw = Codec(vocabulary), random.Random(3)
    for _ in range(4):
        texts = ["".join(draw.choices("aabcthe \n'é漢ing0😀", k=draw.randrange(60))) for _ in range(400)]
        texts += ["", "a" * 47, "ab" * 23, " ", texts[0], "x" * 1_000]
        assert [ids.tolist() for ids in codec.encode_all(texts)] == [peer.encode_ordinary(t) for t in texts]
