import os
import random
from array import array
from zlib import compress, crc32

import numpy as np
import pytest

from order_insights.llm import packing, piece_counts, piece_transducer, range_coder, token_files, word_ids

ODD_TEXTS = [
    "", " ", "a", "  two  blanks\n\n and\tlines \r\n", "don't I'll l'eau, (x) \"y\"...", "ΣΑΣ İstanbul naïve é ﬁ", "\x1c\x85　​ wide",
    "<|endoftext|> <s> <0x0A>", "see  <|endoftext|> here<|endoftext|>.  \n<|startoftext|>\n", "x" * 3000, "日本語のテキスト 🙂🙂", " " * 40 + "end" + " " * 9,
]  # invented, to cover unusual characters and lengths


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts(n=300):
    r = random.Random(5)
    return ODD_TEXTS + ["".join(r.choice("abcdeth stнекao  \n.,;()=0123") for _ in range(80)) for _ in range(n)]


def _docs(spark, texts):
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(len(texts), None, None), (None, "no id", "x"), (0, texts[0], "extra")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, length string")


@pytest.mark.parametrize("name, blanks_count", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_word_wise_ids_equal_whole_text_ids(name, blanks_count):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(_tokenizer(name))
    by_word = word_ids.WordIds(_tokenizer(name), blanks_count, keep=200)
    for text in _texts() * 2:
        assert array("I", by_word.encode(text)).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_texts_given_together_learn_their_new_words_in_one_call():
    from tokenizers import Tokenizer

    class Counted:
        calls = 0

        def encode_batch_fast(self, *args, **options):
            self.calls += 1
            return letters_only.encode_batch_fast(*args, **options)

    whole = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    by_word = word_ids.WordIds(_tokenizer("byte_bpe_50k.json"), blanks_count=True)
    letters_only, by_word._letters_only = by_word._letters_only, Counted()
    texts = [
        "one two, three", "Löwe\nÀ la carte.\nend", None, "", "a\n\nb", "a\n b\n\n c", "a \nb \n", "\na", " a", "a ", "a  b", "a\xa0b \xa0c",
        "it's 'quoted' x1\n2y ªµº àà à", "\n", "a\tb \tc", "a\r\nb", "see <|endoftext|>\nnow", "b\x85 c \x1cd", "p" * 90 + " " + "q" * 90,
    ]  # made up, to cover blanks and line ends in all places
    for _ in range(2):
        ids = by_word.encode_all(texts)
        assert [array("I", x).tolist() for x in ids] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert by_word._letters_only.calls <= 2  # the second time for the longest words, which are not kept


def test_transducer_equals_the_model_and_restores_texts():
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=_tokenizer("piece_bpe_32k.model"))
    machine = piece_transducer.PieceTransducer(_tokenizer("piece_bpe_32k.model"), keep=100)
    for text in _texts():
        ids = machine.encode(text)
        assert array("I", ids).tolist() == model.encode(text)
        assert machine.decode(ids) == text


def test_piece_rows(spark):
    out = {r.doc_id: r for r in piece_transducer.encode_pieces(_docs(spark, ["ab", ""]), _tokenizer("piece_bpe_32k.model"), with_ids=True).collect()}
    assert out[2].n_pieces == 0 and out[1].n_pieces == 0 and out[0].restored and len(out[0].ids) == out[0].n_pieces > 0


def test_longest_match_counts_equal_a_plain_search():
    pieces = {bytes([b]) for b in range(256)} | {b"ab", b"abc", b"bcd", b"cd", b"abcdx", b" a", b"dd"}
    automaton = piece_counts.PieceCounter(pieces, keep=50)

    def greedy(word):
        n = 0
        while word:
            size = next(k for k in range(len(word), 0, -1) if word[:k] in pieces)
            word, n = word[size:], n + 1
        return n

    r = random.Random(2)
    for _ in range(2000):
        word = bytes(r.choice(b"abcdx ") for _ in range(r.randint(0, 12)))
        assert automaton.match(word) == greedy(word)
    assert automaton.count(None) == automaton.count("") == (0, 0)
    with pytest.raises(ValueError):
        piece_counts.PieceCounter([b"a"])


def test_range_coder_round_trip():
    rng = np.random.default_rng(1)
    blocks = [np.zeros(3000, int), np.array([65535]), np.array([], int), rng.integers(0, 65536, 700), np.tile(rng.permutation(60_000)[:50], 40)]
    coded = range_coder.encode(blocks)
    assert all((a == b).all() for a, b in zip(range_coder.decode(coded, [len(b) for b in blocks]), blocks, strict=True))
    assert len(coded[0]) < 100 and len(coded[4]) < 600
    assert range_coder.encode([blocks[3]])[0] == coded[3]  # a block does not depend on its neighbours
    with pytest.raises(ValueError):
        range_coder.encode([np.array([65536])])


def test_coded_ids_take_less_room_than_zlib():
    r = random.Random(8)
    words = [r.randrange(50_000) for _ in range(400)]
    blocks = [np.array(r.choices(words, [1 / (k + 1) for k in range(400)], k=2048)) for _ in range(6)]
    coded = range_coder.encode(blocks)
    assert all((a == b).all() for a, b in zip(range_coder.decode(coded, [2048] * 6), blocks, strict=True))
    assert sum(map(len, coded)) < 0.9 * sum(len(compress(b.astype("<u2").tobytes(), 9)) for b in blocks)


def test_token_files_hold_all_documents_in_order(spark, tmp_path):
    docs = _docs(spark, _texts(50)).where("doc_id is not null").dropDuplicates(["doc_id"])
    token_files.write(docs.repartition(5), str(tmp_path / "t"), _tokenizer("byte_bpe_50k.json"), end_id=0, segment_ids=500)
    out = token_files.read(spark, str(tmp_path / "t"), with_ids=True).orderBy("doc_id").collect()
    encoder, start = word_ids.WordIds(_tokenizer("byte_bpe_50k.json"), True), 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert [r.doc_id for r in out] == sorted(texts)
    for r in out:
        ids = [*array("I", encoder.encode(texts[r.doc_id])), 0]
        assert (r.start, r.n_tokens, r.ids, r.ids_crc32) == (start, len(ids), ids, crc32(array("I", ids)))
        start += len(ids)


def test_packing_places_every_token_once(spark):
    docs = _docs(spark, _texts(200) + ["word " * 2000])
    rows = packing.pack_documents(docs.coalesce(2), _tokenizer("word_bpe_49k.json"), end_id=2, capacity=256, block=4, with_ids=True).collect()
    sequences, documents = {}, {}
    for r in rows:
        assert len(r.ids) == r.length > 0 and crc32(array("I", r.ids)) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
    for pieces in sequences.values():
        pieces.sort()
        size = sum(n for _, n in pieces)
        assert size <= 256 and size & (size - 1) == 0
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
    for doc_id, pieces in documents.items():
        copies = 2 if doc_id == 0 else 1
        assert sum(n for _, n, _ in pieces) == copies * pieces[0][2]
    assert len(documents) == docs.select("doc_id").distinct().count()


def test_packing_evens_out_cost():
    lengths = [900] * 8 + [100] * 88
    pieces = [packing.Piece(k, memoryview(bytes(4 * n)), 0, n) for k, n in enumerate(lengths)]
    dealt = packing.deal(pieces, [2000] * 8, width=10)
    assert [sum(p.length == 900 for p in s) for s in dealt] == [1] * 8


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack_documents(none, _tokenizer("word_bpe_49k.json"), 2).count() == 0
    assert piece_counts.count_pieces(none, _tokenizer("byte_bpe_50k.tiktoken")).count() == 0
    token_files.write(none, str(tmp_path / "t"), _tokenizer("byte_bpe_50k.json"), end_id=0)
    assert token_files.read(spark, str(tmp_path / "t")).count() == 0
