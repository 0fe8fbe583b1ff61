"""Token operators against the tokenizer libraries, texts with odd white space included."""

import base64
import os

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from tablegate.llm import byte_pairs, piece_counts, token_records
from tablegate.plans.workspace import run_folder

TEXTS = [
    "", " ", "a", "  a", "a  b", "a \n b", "don't 'such 's", "x" * 300 + " " + "ab" * 400, "=-" * 600,
    "日本語 テキスト 123 ４５", "▁a b", "tail ", "\n\n\n", "É" * 500, "a\x1cb \x85 c", "<|endoftext|> a</s>", "It's ﬁne, K.", "a",
]


def model(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_byte_pairs_equal_the_library_and_decode_to_the_text():
    raw = model("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text, ids in zip(TEXTS, byte_pairs.BytePairs(raw).encode(pa.array(TEXTS)), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert byte_pairs.decode(ids.tobytes(), raw) == text.encode()


def test_piece_counts_equal_the_library():
    raw = model("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=raw)
    assert piece_counts.count_pieces(pa.array(TEXTS), raw).tolist() == [len(library.encode(t)) for t in TEXTS]


def test_records_come_back_in_order_with_their_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(len(TEXTS) - i, t) for i, t in enumerate(TEXTS)] + [(0, None)]
    folder = run_folder(spark, "test-records").rstrip("/")
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    token_records.write_token_records(docs, folder, path, end_id=2)
    found = token_records.read_token_records(spark, folder).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(path), 0
    for row, (_, text) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_token_columns_of_empty_and_clashing_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(None, None, "old")], "doc_id long, text string, n_tokens string")
    assert byte_pairs.with_token_ids(docs, path).first()["n_tokens"] == 0
    assert byte_pairs.with_token_ids(docs.limit(0), path).count() == 0


def test_ids_of_a_tokenizer_that_keeps_case_and_space():
    raw = model("byte_bpe_50k.json")
    library, texts = Tokenizer.from_buffer(raw), ["Hello world, a test", "HELLO  hello", ""]
    found = token_records.WordEncoder(raw).encode(pa.array(texts))
    assert [ids.tolist() for ids in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]
