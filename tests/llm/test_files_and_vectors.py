"""Token files, packing, web archives and vector search: exact round trips and plain versions."""

import base64
import hashlib
import io
import os
import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from citystream.llm import metric_tree, packing, token_files, web_archive
from citystream.llm.tokens import TOKENIZER_FILE, Encoder, read_tokenizer, shared_encoder

PIECES = ["a", "B", "é", "ß", " ", "  ", "\n", "\t", " ", "1", "23", "'s", "!?", "　", "日", "\u0085", "😀", "word", "the", "\r\n", "<|endoftext|>", "\x00"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(2)
    made = ["".join(pick.choices(PIECES, k=pick.randint(0, 15))) for _ in range(2000)]
    return [*made, None, "", "many words " * 3000]


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_word_by_word_encoding_equals_that_of_whole_texts(texts, ids):
    assert [x.tolist() for x in Encoder(read_tokenizer()).encode(pa.array(texts))] == ids


def test_a_word_is_learned_once_whatever_mark_follows():
    text = "a tree, a tree. A tree; a tree: (a tree) isn't one,'s tree?! é, 日. x<|endoftext|>.\n.a ,b"
    encoder = Encoder(read_tokenizer())
    plain = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert [x.tolist() for x in encoder.encode(pa.array([text]))] == [plain]
    known = len(encoder.known)
    list(encoder.encode(pa.array(["a tree; a tree, a tree. a tree?!"])))
    assert len(encoder.known) == known


def test_later_tasks_of_a_process_know_the_words_of_earlier_ones():
    definition = read_tokenizer()
    assert shared_encoder(definition) is shared_encoder(definition)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bits_round_trip(bits):
    values = np.random.default_rng(bits).integers(0, 1 << bits, 1000, dtype=np.uint64)
    packed = token_files.pack_bits(values, bits)
    assert len(packed) == 16 * bits
    assert (token_files.unpack_bits(packed, bits)[:1000] == values).all()


def test_token_file_reads_any_range():
    pick = np.random.default_rng(0)
    rows = [(None, np.arange(3)), *((i, pick.integers(0, 50257, n)) for i, n in enumerate([0, 1, 40_000, 5, 70_000]))]
    target = io.BytesIO()
    token_files.write_tokens(target, rows, 50257)
    file = token_files.TokenFile(pa.BufferReader(target.getvalue()))
    everything = np.concatenate([x for _, x in rows])
    assert (file.bits, file.n_ids) == (16, len(everything))
    for start, end in [(0, 0), (0, 5), (16383, 16385), (30_000, 90_000), (len(everything) - 1, len(everything))]:
        assert (file.ids(start, end) == everything[start:end]).all()
    assert [(i, x.tolist()) for i, _, x in file.documents(1000)] == [(i, x.tolist()) for i, x in rows]


def test_token_files_hold_all_documents_in_order(spark, texts, ids):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = token_files.read_token_files(spark, token_files.write_token_files(documents, end_id=2)).collect()
    at = 0
    for row, own in zip(sorted(found, key=lambda r: r.doc_id), ids, strict=True):
        assert (row.start, row.n_tokens) == (at, len(own) + 1)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*own, 2]
        at += row.n_tokens
    assert token_files.read_token_files(spark, token_files.write_token_files(documents.limit(0), end_id=2)).count() == 0


def test_packing_places_every_token_once(spark, texts, ids):
    documents = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string").repartition(2)
    rows = packing.pack_documents(documents, end_id=1, sequence_tokens=256).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    assert len(pieces) == len(texts) + 1
    for doc_id, own in enumerate(ids):
        parts = sorted(pieces[doc_id], key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in parts]).tolist() == [*own, 1]
        assert [r.start for r in parts] == np.cumsum([0, *(r.length for r in parts[:-1])]).tolist()
        assert {r.doc_tokens for r in parts} == {len(own) + 1}
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0, *(r.length for r in parts[:-1])]).tolist()
        assert sum(r.length for r in parts) <= 256
    assert sum(r.length for r in rows) > 0.95 * 256 * len(sequences)
    assert packing.pack_documents(documents.limit(0), end_id=1).count() == 0


def test_differencing_balances_and_keeps_every_item():
    pick = random.Random(4)
    sizes = [pick.randint(1, 500) for _ in range(400)]
    found = packing.difference(sizes, 50)
    sums = [sum(sizes[i] for i in items) for items in found]
    assert sorted(i for items in found for i in items) == list(range(400))
    assert max(sums) - min(sums) < 25
    assert packing.difference([], 3) == []
    assert len(packing.windows_within([6, 6, 6], 10)) == 3


def test_captures_come_back_from_archives(spark):
    """Invented pages with equal, empty and missing payloads."""
    pages = [(3, "http://a/3", "same é"), (1, "http://a/1", "same é"), (2, None, None), (7, "http://b\r\nX: y", ""), (8, "http://c", "\r\n\r\nWARC/1.1\r\n"), (None, "http://d", "same é")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    for least, stored in ((0, {3: 1, 7: 2}), (5, {3: 1}), (100, {})):
        files = web_archive.write_archives(table, least)
        found = web_archive.assemble_captures(web_archive.read_records(spark, files)).collect()
        assert len(found) == len(pages)
        of = {r.page_id: r for r in found}
        for page_id, _, html in pages:
            payload, row = (html or "").encode(), of[page_id]
            assert row.response.payload_bytes == len(payload)
            assert row.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            refers = stored.get(page_id)
            assert (row.refers_to, row.response.record_type) == (refers, "revisit" if refers else "response")
            assert row.response.payload == (None if refers else payload)
    assert web_archive.write_archives(table.limit(0)) == []
    assert web_archive.assemble_captures(web_archive.read_records(spark, [])).count() == 0


def test_vector_search_equals_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "BLOCK_ROWS", 300)
    pick = np.random.default_rng(1)
    centres = pick.integers(-60, 60, (12, 8))
    vectors = centres[pick.integers(0, 12, 900)] + pick.integers(-3, 4, (900, 8))
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [1, None]), (2100, []), (2150, [1, 2]), (None, vectors[0].tolist()), rows[100]]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    found = {}
    for row in metric_tree.nearest_by_product(table, table.where("vec_id % 50 = 0"), k=5).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = (row.vec_id, row.score)
    assert set(found) == set(range(0, 900, 50))
    for query in found:
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:5]
        assert [found[query][k] for k in range(1, 6)] == [(i, scores[i]) for i in best]
    assert metric_tree.nearest_by_product(table.limit(0), table).count() == 0


@pytest.mark.parametrize("largest, length, count", [(60, 16, 1500), (2, 2, 300), (2**29, 3, 400), (1, 4, 3)])
def test_one_tree_answers_many_queries_together(largest, length, count):
    pick = np.random.default_rng(2)
    vectors = pick.integers(-largest, largest, (count, length))
    vectors[count // 2 :: 3] = vectors[0]
    ids = pick.integers(-count, count, count)  # some repeat
    tree = metric_tree.Tree(ids, vectors)
    found = sorted(zip(*(column.tolist() for column in tree.search(ids, vectors, 5))))
    expected = []
    for query_id, query in zip(ids.tolist(), vectors):
        others = sorted((-score, i) for score, i in zip((vectors @ query).tolist(), ids.tolist()) if i != query_id)
        expected += [(query_id, i, -score) for score, i in others[:5]]
    assert found == sorted(expected)


def test_trees_are_sent_without_a_second_copy_of_their_vectors():
    vectors = np.random.default_rng(3).integers(-60, 60, (2000, 64))
    assert len(pickle.dumps(metric_tree.Tree(np.arange(2000), vectors))) < 1.5 * vectors.nbytes


def test_repeated_queries_do_not_pass_through_one_machine(spark):
    table = spark.range(200).selectExpr("id AS vec_id", "array(id, 200 - id) AS vector")
    found = metric_tree.nearest_by_product(table, table.where("vec_id % 50 = 0"), k=5)
    assert found.count() == 20
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
