import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from disclosure_signals.llm.tokens import Encoder
from disclosure_signals.llm.words import distinct, shingle_hashes, split_words, text_bytes

ODD = ["  a  b \n", "", None, " ", "x\x1c y", "Ab\n\n c's 12, it's!", "\t", "a  b", "a <|endoftext|> b", "é, È!\r\nß" * 40]


def test_shingles_of_odd_texts():
    texts = pa.array(["Ab cd  ab", None, "ab", "", "cd ab\x0bAB cd", "ab cd"])
    hashes, offsets = shingle_hashes(split_words(*text_bytes(texts)), 2)
    sets = [set(hashes[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])]
    assert [len(s) for s in sets] == [2, 0, 1, 0, 3, 1]
    assert sets[5] < sets[0] and sets[0] < sets[4] and sets[2].isdisjoint(sets[0])
    assert distinct(hashes).tolist() == sorted(set(hashes.tolist()))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("texts", [ODD, [t for t in ODD if "\xa0" not in (t or "")],
                                   [t for t in ODD if not set(t or "") & set("\xa0|")]])
def test_ids_equal_those_of_whole_texts(name, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, plain = Encoder(path), Tokenizer.from_file(path)
    for _ in range(2):  # the second time from the known pieces
        ids, offsets = encoder.encode(pa.array(texts))
        got = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
        assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
