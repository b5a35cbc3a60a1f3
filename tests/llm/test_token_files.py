import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from adpulse.llm.token_files import SequenceFile, open_folder, read_token_files, write_token_files
from adpulse.llm.tokens import WordCachedEncoder
from tests.llm.texts import ODD_TEXTS


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_cached_encoding_equals_whole_text_encoding(tokenizer, tokenizer_file, spark, small_dir):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    encoder = WordCachedEncoder(tokenizer_file)
    for _ in range(2):  # first without the cache, then from it
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_every_kind_of_character_is_cut_like_in_whole_texts(tokenizer, tokenizer_file):
    characters = [chr(c) for c in [*range(0x600), *range(0x2000, 0x2100), 0x3000, 0x4E2D, 0x1F600]]
    shapes = ["x a{0}b {0}c d{0} {0} 1{0}2 '{0}s e", "x it's{0}ll we'{0}re.\n{0}Go,{0}{0}on ***{0}\n\n{0}f"]
    texts = [shape.format(character) for character in characters for shape in shapes]
    encoder = WordCachedEncoder(tokenizer_file)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_words_of_known_parts_are_not_tokenized_again(tokenizer, tokenizer_file, monkeypatch):
    encoder = WordCachedEncoder(tokenizer_file)
    encoder.encode(["x remarkable undertaking!\nFurthermore nevertheless###"])
    sent = []

    class Watched:
        def __init__(self, watched):
            self._watched = watched

        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return self._watched.encode_batch_fast(texts, **options)

    for name, value in list(vars(encoder).items()):
        if isinstance(value, Tokenizer):
            monkeypatch.setattr(encoder, name, Watched(value))
    text = "x undertaking###Furthermore nevertheless!\nFurthermore remarkable###"
    (ids,) = encoder.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sent == ["x"]


def test_forgotten_words_are_encoded_again(tokenizer, tokenizer_file, monkeypatch):
    monkeypatch.setattr("adpulse.llm.tokens._CACHED_WORDS", 20)
    encoder = WordCachedEncoder(tokenizer_file)
    for i in range(30):
        text = f"x the number{'s' * (i % 7)} of item{i}.\nAfter all, " + "lengthy" * i
        (ids,) = encoder.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_come_back_from_the_files(make_docs, tokenizer, tokenizer_file, scratch, spark):
    rows = [(3 * i, text) for i, text in enumerate(ODD_TEXTS)] + [(6, "repeated"), (6, "repeated"), (None, "no id")]
    folder = f"file:{scratch}/tokens"
    write_token_files(make_docs(rows), folder, tokenizer_file, sequence_length=64)
    back = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    expected = {}
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.setdefault(doc_id, []).append(zlib.crc32(np.array(ids, "<u4").tobytes()))
    found, start = {}, 0
    for row in back:
        found.setdefault(row.doc_id, []).append(zlib.crc32(row.ids))
        assert row.start == start and row.n_tokens == len(row.ids) // 4
        start += row.n_tokens
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    ids = [row.doc_id for row in back]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_sequences_are_views_of_a_memory_map(make_docs, tokenizer_file, scratch):
    files = write_token_files(make_docs([(1, "a b c " * 300), (2, "d")]), scratch + "/out", tokenizer_file, 32).collect()
    for file in files:
        with pa.memory_map(f"{scratch}/out/{file.file}.tokens.arrow") as source:
            sequences = SequenceFile(source)
            assert len(sequences) == file.n_sequences
            masks = [sum(sequences.sequence(i)[1].to_pylist()) for i in range(len(sequences))]
            assert sum(masks) == file.n_tokens and set(masks[:-1]) <= {32}
            ids, _ = sequences.sequence(len(sequences) - 1)
            assert ids.dtype == np.uint16 and not ids.flags.owndata


def test_empty_table(make_docs, tokenizer_file, scratch, spark):
    write_token_files(make_docs([]), scratch + "/none", tokenizer_file)
    assert read_token_files(spark, scratch + "/none").count() == 0


def test_folder_paths():
    assert open_folder("file:/a/b")[1] == open_folder("file:///a/b")[1] == open_folder("/a/b")[1] == "/a/b"
