import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.token_files import (BLOCK, END_ID, TOKENIZER_FILE, TokenFile, encode_texts, pack, token_file,
                                      token_file_documents, unpack, write_token_files)
from quayside.session import work_dir


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 32).flatmap(lambda w: st.tuples(st.just(w), st.lists(st.integers(0, 2 ** w - 1)))))
def test_packed_ids_come_back(case):
    width, ids = case
    data = pack(np.array(ids, np.uint32), width)
    assert len(data) == -(-len(ids) * width // 8)
    assert unpack(data, len(ids), width).tolist() == ids


def test_file_gives_any_range_and_every_document():
    rng = np.random.default_rng(3)
    docs = [rng.integers(0, 49408, n).astype("<u4") for n in (5, 0, 3 * BLOCK, 1, BLOCK - 6, 70)]
    ids = [7, None, 8, 8, -3, 9]
    file = TokenFile(np.frombuffer(token_file(ids, [d.tobytes() for d in docs], 16) + b"\n", np.uint8))
    every = np.concatenate(docs)
    for start, stop in ((0, 5), (BLOCK - 2, BLOCK + 2), (2 * BLOCK, 4 * BLOCK), (9, 9), (len(every) - 1, len(every) + 9)):
        assert (file.ids(start, stop) == every[start:stop]).all()
    found = list(file.documents())
    assert [i for i, _, _ in found] == ids
    assert [s for _, s, _ in found] == np.cumsum([0, *map(len, docs)])[:-1].tolist()
    assert all((a == b).all() for (_, _, a), b in zip(found, docs))


def _tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


ODD_TEXTS = ["It's a <|endoftext|> test,\tÉCOLE école 12.5% ΣΣ", "", "   \n", None, "́a 'S x'll y \U0001f600\U0001f600",
             "a" * 3000, "word " * 2000]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.sampled_from("aB \n\t'séĺ Σ 1<|>.,漢")), max_size=4))
def test_words_encoded_apart_give_the_ids_of_whole_texts(texts):
    tokenizer = _tokenizer()
    assert encode_texts(tokenizer, texts + ODD_TEXTS, {}) == encode_texts(tokenizer, texts + ODD_TEXTS, None)


def test_written_files_hold_all_documents_in_order(spark):
    rows = [(i % 40 if i % 13 else None, ODD_TEXTS[i % len(ODD_TEXTS)], i) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long")
    folder = work_dir(spark, "token-files-test")
    write_token_files(docs.repartition(5), folder, words_apart=True)
    found = token_file_documents(spark, folder).orderBy("start").collect()
    tokenizer = _tokenizer()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    sums = [zlib.crc32(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [END_ID], "<u4").tobytes())
            for _, t, _ in rows]
    assert sorted((r.doc_id or -1, r.ids_crc32) for r in found) == sorted((r[0] or -1, s) for r, s in zip(rows, sums))


def test_empty_table_gives_no_documents(spark):
    folder = work_dir(spark, "token-files-test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert token_file_documents(spark, folder).collect() == []
