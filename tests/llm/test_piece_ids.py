import os
import random

import pytest

from tessera.llm.piece_ids import decode_pieces, encode_pieces, library_differences, model_path, piece_digests


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_path())


def odd_texts():
    rng = random.Random(3)
    letters = "aabeeinorstthe  .,'\n\t0123<>ABs/é▁ñ中文😀 \x00​"
    fixed = [None, "", " ", "   ", "a", " a  b ", "</s>", "<s> <0x0A> <unk>", "\n", "▁x", "aaaaaaaaaaaaaaaa",
             "abc" * 3000, "word " * 4000, "中文字符測試", "é", "tail  "]
    return fixed + ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 80))) for _ in range(600)]


def test_ids_and_texts_equal_the_library(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    encoded = encode_pieces(docs, model_path(), ["doc_id"])
    got = {r.doc_id: (r.piece_ids, r.decoded)
           for r in decode_pieces(encoded, model_path(), ["doc_id", "piece_ids"]).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert got[i] == (ids, library.decode(ids)), repr(text)
    assert library_differences(docs, model_path(), ["doc_id"]).count() == 0


def test_decoding_any_ids_equals_the_library(spark, library):
    rng = random.Random(4)
    lists = [None, [], [2], [1, 2], [1, 2, 450], [229, 133], [0, 300], [29871, 13, 300], [3 + 0xE2, 3 + 0x82, 350]]
    lists += [[rng.choice([0, 1, 2, rng.randrange(3, 259), rng.randrange(259, 32000)]) for _ in range(rng.randrange(9))]
              for _ in range(300)]
    encoded = spark.createDataFrame(list(enumerate(lists)), "n long, piece_ids array<int>")
    for row in decode_pieces(encoded, model_path(), ["n"]).collect():
        assert row.decoded == library.decode(lists[row.n] or []), lists[row.n]


def test_documents_equal_the_library(spark, data_root, library):
    import hashlib

    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    expected = []
    for row in docs.select("doc_id", "text").collect():
        ids = library.encode(row.text or "", add_eos=True)
        expected.append((row.doc_id, len(ids), *(hashlib.sha256(t.encode()).hexdigest()
                                                 for t in (" ".join(map(str, ids)), library.decode(ids)))))
    assert sorted(map(tuple, piece_digests(spark, tables).collect()), key=str) == sorted(expected, key=str)


def test_other_models_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as messages

    from tessera.llm.piece_ids import read_model

    model = messages.ModelProto()
    model.trainer_spec.model_type = messages.TrainerSpec.UNIGRAM
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError):
        read_model(str(tmp_path / "other.model"))
