"""Words encoded together get the ids that each has on its own."""

import numpy as np

from pulsewatch.llm import token_store


def test_words_that_go_in_together_keep_their_own_ids(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_store, "WORDS_TOGETHER", 4)
    monkeypatch.setattr(token_store, "MEMO_WORDS", 3)
    with open(token_store.tokenizer_path(), encoding="utf-8") as f:
        definition = f.read()
    alone = Tokenizer.from_str(definition)
    # Made up for the test; some hold special tokens or letters that change when normalized.
    words = ["don't", "a<|endoftext|>b", "<|endoftext|>", "İx", "क़", " ", "́e", "a,b", "2026", "plain", "<|startoftext|>"]
    want = {w.encode(): np.array(alone.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words}
    assert token_store.word_encoder(definition)([*want]) == want
    ids_of = token_store.word_tokenizer.__wrapped__(definition)
    for _ in range(2):  # the second time, only some words are remembered
        for text, ids in zip([*want, b" ".join(want)], ids_of([*want, b" ".join(want)])):
            assert ids.tobytes() == b"".join(want[w] for w in text.split())
