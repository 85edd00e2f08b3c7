import os
import random
import time

import pytest
from tokenizers import Tokenizer

from ringledger.llm import bpe
from tests.llm.samples import documents, odd_texts, prose

VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_joined_chunks_equal_the_whole(tokenizer):
    codec = bpe.Codec(bpe.read_vocabulary())
    rng = random.Random(3)
    parts = ["'s", " ", "  ", "\n", " ", "漢字漢字", "<|endoftext|>", "123 456", "é", "...", "\t\t", "don't", "\U0001F600", "漢。", "字，漢字", "\u3000 ", "слово ", "คำ ", "。", "あ、", "\u00a0 ", "\u2003\n", "९ "]
    for _ in range(150):
        text = "".join(rng.choice([prose(rng, 12), rng.choice(parts)]) for _ in range(rng.randint(1, 60)))
        data, start, shared = text.encode(), 0, {}
        for end in bpe.chunk_ends(data):
            if rng.random() < 0.6:
                shared[data[start:end]] = codec.plain(data[start:end])
            start = end
        ids = codec.encode(data, shared)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_documents_round_trip(spark, tokenizer):
    texts = odd_texts() + ["before <|endoftext|> after"]
    ids = {r["doc_id"]: r["ids"] for r in bpe.encode_documents(documents(spark, texts), bpe.read_vocabulary()).collect()}
    for i, text in enumerate(texts):
        assert ids[i] == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_shared_chunks_are_found_once(spark):
    passage = prose(random.Random(8), 3000)
    docs = documents(spark, [f"{i} {passage} {i}" for i in range(6)])
    shared = bpe.shared_chunks(docs, bpe.read_vocabulary())
    assert shared and all(chunk in passage.encode() for chunk in shared)


def test_text_without_spaces_takes_little_longer_than_in_one_go(tokenizer):
    codec, rng = bpe.Codec(bpe.read_vocabulary()), random.Random(6)
    for stops in ("", "。，"):
        text = "".join(chr(rng.randrange(0x5000, 0x8000)) if rng.random() < 0.9 or not stops else rng.choice(stops) for _ in range(200_000))
        data, start, shared = text.encode(), 0, {}
        for end in bpe.chunk_ends(data):
            shared[data[start:end]] = codec.plain(data[start:end])
            start = end
        began = time.process_time()
        whole = codec.plain(data)
        plain = time.process_time() - began
        assert codec.encode(data, shared).tolist() == whole.tolist()
        assert time.process_time() - began - plain < 3 * plain + 1
