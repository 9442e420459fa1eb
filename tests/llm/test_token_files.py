import os
import random

import numpy as np
from tokenizers import Tokenizer

from tabml.llm.token_files import END, TOKENIZER, Words, read_tokens, write_tokens
from tabml.session import new_folder


def test_repeated_and_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None), (1, "c"), (1, "c")], "doc_id long, text string")
    for rows in (docs, docs.where("false")):
        folder = new_folder(spark, "token-test")
        write_tokens(rows, folder)
        assert read_tokens(spark, folder).count() == rows.count()


def test_words_give_the_ids_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        model = file.read()
    peer, words, draw = Tokenizer.from_str(model), Words(model), random.Random(7)
    texts = ["".join(draw.choices("abTHE'sl.,,.  12!\n\té\u0130Σ\x85<|>-", k=40)) for _ in range(3_000)]
    texts += ["a.", "A,", ".", ",", "..", "a.,", "a1.", "don't.", "it's,", "<|endoftext|>.", "x<|endoftext|>,"]
    for text in texts:
        assert np.frombuffer(words.encode(text, END), "<u4").tolist() == [*peer.encode(text, add_special_tokens=False).ids, END], text


def test_plain_words_need_only_the_merges():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        model = file.read()
    peer, words, draw = Tokenizer.from_str(model), Words(model), random.Random(8)
    plain = ["Straße!!", "déjà-vu,&&&", "x1½²3", "ÀÉŸ.", "A_b", "ſŉ"]
    expected = [[*peer.encode(word, add_special_tokens=False).ids, END] for word in plain]
    whole, words._tokenizer = words._tokenizer, None
    assert [np.frombuffer(words.encode(word, END), "<u4").tolist() for word in plain] == expected
    words._tokenizer = whole
    for _ in range(3_000):
        text = "".join(map(chr, draw.choices(range(0x260), k=12)))
        assert np.frombuffer(words.encode(text, END), "<u4").tolist() == [*peer.encode(text, add_special_tokens=False).ids, END], ascii(text)
