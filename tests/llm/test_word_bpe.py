import os

import numpy as np
from tokenizers import Tokenizer

from paystar.llm.word_bpe import encode_texts
from rows import by_id, documents

#: Made up for the test: white space, letters of many scripts, special tokens, contractions, digits, symbols.
ODD = [
    None, "", " \n\t", "Hello  WORLD", "it's we'LL don't", "<|endoftext|>a<|startoftext|> b", "< |endoftext|", "ΑΣ Σ σς",
    "İstanbul ǅ ß ﬁ", "é é", "東京 12345 ١٢٣", "a b c​d", "👩‍👩‍👧 🏳️‍🌈", "$$$ %%% a$$$", "x" * 3_000, "ab " * 20_000, "\0\x01\x1f\x7f",
    "a\u08dd\u08d0", "\u0628\u08d0\u08dd\u064b", "e\u0323\u0301 e\u0301\u0323",
]


def test_encoding_equals_the_tokenizers_library(spark, data_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    known.no_truncation()
    known.no_padding()
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    texts = dict(enumerate(ODD)) | {1_000 + r.doc_id: r.text for r in table.collect()}
    found = by_id(encode_texts(documents(spark, texts.items(), extra=["token_ids", "decoded"]), path))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].token_ids, "<u4").tolist() == ids, text
        assert found[i].n_tokens == len(ids)
        assert found[i].decoded == known.decode(ids, skip_special_tokens=False)
    assert encode_texts(documents(spark, []), path).collect() == []
