"""Piece encoding against all segmentations, and exact round trips."""

import hashlib
import os
import random
import struct

import duckdb
import pyarrow as pa
import pytest
import sentencepiece

from climaframe.llm.pieces import (Encoder, Pieces, best_segmentations, decode_column, decode_ids, document_pieces_job, encode_texts,
                                   load_pieces, segmentations)

TEXTS = [None, "", " ", "a", "  two  spaces ", "line\nbreak\t\r\n", "漢字 é ² m². x_1", "▁ is a sign", "\u0000﷐", "🙂" * 3,
         "a" * 3_000, "word " * 20_000, "Ends here. "]


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def all_ways(unit, pieces):
    if not unit:
        return [(0.0, ())]
    ways = [(s + score, (i, *rest)) for n in range(1, len(unit) + 1) if unit[:n] in pieces.ids
            for i, s in [pieces.ids[unit[:n]]] for score, rest in all_ways(unit[n:], pieces)]
    return [(round(score, 9), ids) for score, ids in ways]


def test_the_best_segmentations_come_in_order():
    rng = random.Random(4)
    for _ in range(100):
        names = {"a", "b", "c", *("".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(8))}
        own = Pieces({p: (k, -rng.random() * 9) for k, p in enumerate(sorted(names))}, [], [0] * 256, "")
        unit = "".join(rng.choices("abc", k=7))
        want = sorted(all_ways(unit, own), reverse=True)[:6]
        got = [(round(score, 9), ids) for score, ids in segmentations(unit, own, 6)]
        assert [s for s, _ in got] == pytest.approx([s for s, _ in want])
        ids, sizes, scores, losses = best_segmentations(["c", unit, "ab"], own)
        assert (want[0][0], tuple(ids[sizes[0]:sizes[:2].sum()])) in want and len(ids) == sizes.sum()
        assert (scores[1], scores[1] - losses[1]) == pytest.approx((want[0][0], want[1][0] if len(want) > 1 else float("-inf")))
        assert len(set(got)) == len(want) and {i for _, i in got} <= {i for _, i in all_ways(unit, own)}


def test_units_do_not_change_the_best_segmentations(pieces):
    text = "The m². of (1_a), oh"
    ids, offsets, (_, ways, _) = Encoder(pieces, 4).encode(["of", text, None])
    whole = segmentations(" " + text, pieces, 4)
    assert [w["score"] for w in ways] == pytest.approx([s for s, _ in whole])
    assert offsets[2] - offsets[1] == len(whole[0][1])


def test_equally_good_segmentations_come_once_each():
    own = Pieces({"a": (0, -1.0), "b": (1, -1.0), "ab": (2, -2.0), " ": (3, 0.0)}, [], [0] * 256, r" *\w+")
    ids, _, (ways,) = Encoder(own, 2).encode(["ab"])
    alternatives = [tuple(ids)] + [tuple(c["ids"]) for w in ways for c in w["changes"]]
    assert sorted(alternatives) == [(3, 0, 1), (3, 2)]


def test_round_trip_of_whole_texts_and_of_every_alternative(spark, pieces):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoded = encode_texts(docs, pieces).cache()
    assert {r.doc_id: r.text for r in decode_ids(encoded, pieces).collect()} == dict(enumerate(TEXTS))
    for row in encoded.where("size(ids) < 5000").collect():
        for way in row.n_best:
            ids = list(row.ids)
            for change in reversed(way.changes):
                ids[change.start:change.start + change.length] = change.ids
            assert b"".join(pieces.data[i] for i in ids)[1:].decode() == TEXTS[row.doc_id]
    assert encode_texts(docs.limit(0), pieces).count() == 0


def test_every_stored_document_is_decoded_again(spark, pieces, scratch):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = document_pieces_job(spark, scratch).collect()
    assert len(rows) == len(TEXTS) and all(r.restored for r in rows)
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {
        i: None if t is None else hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(TEXTS)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    return bytes([number << 3, value]) if isinstance(value, int) else bytes([number << 3 | 2, len(value)]) + value


def test_a_unigram_model_gives_the_ways_and_scores_of_its_own_library(scratch):
    # A model written by hand: made-up pieces with made-up log-probabilities.
    rng = random.Random(7)
    names = ["a", "b", "c", "▁", *sorted({rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 3))) for _ in range(25)} - set("abc"))]
    listed = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((n, -1 - 8 * rng.random(), 1) for n in names)]
    model = b"".join(_field(1, _field(1, n.encode()) + _field(2, score) + _field(3, kind)) for n, score, kind in listed)
    model += _field(2, _field(3, 1)) + _field(3, _field(1, b"identity") + _field(3, 1) + _field(4, 0) + _field(5, 1))
    with open(f"{scratch}/unigram.model", "wb") as file:
        file.write(model)
    library = sentencepiece.SentencePieceProcessor(model_file=f"{scratch}/unigram.model")
    own = load_pieces(f"{scratch}/unigram.model")
    for _ in range(50):
        text = " ".join("".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(3))
        want = [(sum(library.get_score(i) for i in ids), tuple(ids)) for ids in library.nbest_encode_as_ids(text, 5)]
        got = segmentations(" " + text, own, 5)
        assert [score for score, _ in got] == pytest.approx([score for score, _ in want], abs=1e-4)
        # Of ways that score as much as the last one, either side may take any.
        assert {ids for s, ids in got if s > got[-1][0] + 1e-4} == {ids for s, ids in want if s > want[-1][0] + 1e-4}


def test_merge_ranks_give_about_as_few_pieces_as_merging(data_root, pieces):
    texts = [t for t, in duckdb.sql(f"SELECT text FROM '{data_root}/sf0.01/documents.parquet' WHERE text IS NOT NULL").fetchall()]
    merged = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert len(Encoder(pieces, 1).encode(texts)[0]) <= 1.02 * sum(map(len, merged.encode(texts)))


def test_ids_that_end_within_a_character(pieces):
    ids = pa.array([[pieces.ids[" a"][0], pieces.byte_ids[0xC3]], None, []], pa.list_(pa.int32()))
    assert decode_column(ids, pieces).to_pylist() == ["a\ufffd", None, ""]
