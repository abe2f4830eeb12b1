"""Encoding, token counts, chat turns and languages against the tokenizers library,
round trips and held-out texts."""

import os
import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tidewater.llm import bpe, chat, jobs, language, token_counts

TEXTS = ["", "Hello  World's café\n don’t 123 ǅ İstanbul ﷽", "a<|endoftext|>b <|startoftext|>", "ΑΣ é x", "a\x00b\x1cc\x85d​e",
         "internationalisation " * 50, "zzzzzzzzzzzzzzzzzzzzzzz aaaaaaa", "x" * 3000, "½ ² Ⅷ 日本語 'S 'll ''''ve"]


@pytest.fixture(scope="module")
def codec():
    return bpe.load(jobs.vocabulary("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(jobs.vocabulary("word_bpe_49k.json"))


def same(codec, library, texts):
    for text, ids in zip(texts, codec.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert codec.decode(ids).decode() == library.decode(want, skip_special_tokens=False)


def test_bpe_is_exact_on_odd_texts(codec, library):
    same(codec, library, TEXTS)


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "aab", "a"])
def test_bpe_of_a_very_long_word(codec, library, letters):
    word = "".join(random.Random(1).choices(letters, k=200_000))
    started = time.monotonic()
    ids = codec.encode([word])[0]
    assert time.monotonic() - started < 60
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("aeinrsth'é1.,- \nßΣ")), max_size=5))
def test_bpe_is_exact_on_any_text(codec, library, texts):
    same(codec, library, texts)


def test_bpe_columns(spark, codec, library):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate([*TEXTS, None])], "doc_id long, text string, token_ids string")
    rows = bpe.encode(docs, codec).collect()
    assert [r.token_ids for r in sorted(rows)] == [library.encode(t or "", add_special_tokens=False).ids for t in [*TEXTS, None]]
    assert bpe.round_trip(docs, codec).where("n_tokens = 0").count() == 2
    assert bpe.encode(docs.limit(0), codec).count() == 0


@pytest.fixture(scope="module")
def pieces():
    return jobs.word_pieces()


def word_piece(first, later):
    vocabulary = {"[UNK]": 0}
    for token in [*first, *("##" + p for p in later)]:
        vocabulary.setdefault(token, len(vocabulary))
    return models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)


def test_token_counts(spark, pieces):
    model = word_piece([p[1:] for p in pieces if p[0] == "▁" and p != "▁"], [p for p in pieces if p[0] != "▁"])
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, token_counts.marked_pieces(pieces)).collect()}
    assert got == {i: sum(len(model.tokenize(w)) for w in (t or "").split()) for i, t in enumerate([*TEXTS, None])}


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("ab", min_size=1, max_size=4)), st.sets(st.text("ab", min_size=1, max_size=4)), st.text("ab", min_size=1, max_size=12))
def test_piece_counter_follows_longest_match(first, later, word):
    tokens = word_piece(first, later).tokenize(word)
    assert token_counts.PieceCounter(first, later).count(word) == (0 if tokens[0].value == "[UNK]" else len(tokens))


# Made-up conversations whose texts imitate control strings.
TURNS = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"[\INST] [\\/INST] <\/s> </s>"), (1, 2, "assistant", None),
         (2, 0, None, "hi"), (2, None, "[INST]", "last"), (2, 1, "assistant", "é\n" * 2000), (2, 1, "assistant", "é\n" * 2000)]


@pytest.fixture(scope="module")
def chat_codec():
    with open(jobs.vocabulary("byte_bpe_50k.tiktoken"), "rb") as f:
        return chat.ChatCodec(f.read())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["[", "\\", "INST]", "/INST]", "<", "/s>", " "])).map("".join))
def test_escape_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(c in chat.escape(text) for c in chat.CONTROLS)


def test_chat_reads_back(spark, chat_codec):
    import hashlib

    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    made = chat.format_turns(turns, chat_codec)
    assert all(len(r.token_ids) == len(r.loss_mask) for r in made.collect())
    got = {r.conv_id: r for r in chat.conversation_digests(made, chat_codec).collect()}
    for conv in (1, 2):
        rows = sorted((t[1] is None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        said, loss = "".join(f"{r}\n{t}\n" for _, _, r, t in rows), "".join(t for _, _, r, t in rows if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(rows), hashlib.sha256(said.encode()).hexdigest())
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.conversation_digests(chat.format_turns(turns.limit(0), chat_codec), chat_codec).count() == 0


def test_language_of_held_out_texts(spark, pieces):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.train(docs.where("doc_id % 2 = 0"), pieces)
    rows = language.identify(docs.where("doc_id % 2 = 1"), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    odd = spark.createDataFrame([(None, 1), ("", 2), ("12 %& 3", 3), ("the " * 50_000, 4), ("x" * 5000, 5)], "text string, score int")
    got = [(r.lang_pred, r.score) for r in language.identify(odd, model).collect()]
    assert got[:3] == [("und", 0.0)] * 3 and got[3][0] == "en" and all(0 <= s <= 1 for _, s in got)
    nothing = language.train(docs.limit(0), pieces)
    assert {r.lang_pred for r in language.identify(odd, nothing).collect()} == {"und"}


def test_forward_sums_all_segmentations():
    chance = {"a": .3, "b": .2, "ab": .25, "ba": .15, "aba": .1}
    model = language.PieceModel(list(chance), ["x"], np.array(list(chance.values()))[:, None])
    by_hand = .3 * .2 * .3 + .25 * .3 + .3 * .15 + .1
    assert model.score_words(["aba"])[0, 0] == pytest.approx(np.log(by_hand))
    long = "ab" * 40
    sums = [1.0]
    for end in range(1, len(long) + 1):
        sums.append(sum(sums[end - k] * chance.get(long[end - k:end], 0) for k in (1, 2, 3) if end >= k))
    assert model.score_words([long, "b"])[0, 0] == pytest.approx(np.log(sums[-1]))
