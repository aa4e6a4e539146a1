import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chemledger.llm import alignment
from chemledger.llm.tokens import byte_characters, tokenizer_path
from helpers import no_documents, odd_documents, sentence

FILES = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
EXTRA = ["x <|endoftext|> y", "<s> hi </s>", "naïve ▁ piece", "two  spaces\n\nand lines\nnext  ", " leading", "\nfirst",
         "日本語のテキスト 🙂🙂 ok", "tab\there", "unbelievable antidisestablishmentarianism", "a\x00b", "the cat the cat"]


def brute_force(rows):
    """Tokens by the libraries' own calls, links by comparing every pair of byte ranges."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    back = {c: x for x, c in byte_characters().items()}

    def ranges(parts):
        ends = [sum(map(len, parts[:i + 1])) for i in range(len(parts))]
        return [(e - len(p), e) for p, e in zip(parts, ends)]

    texts, holders = {}, defaultdict(set)
    for i, text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        parts_a = [bytes(back[c] for c in a.id_to_token(x)) for x in ids_a]
        parts_b = [bytes([int(b.id_to_piece(x)[3:5], 16)]) if b.is_byte(x) else
                   b.id_to_piece(x).replace("▁", " ").encode() for x in ids_b]
        if b"".join(parts_a) != b"".join(parts_b) or b"".join(parts_a) != (" " + (text or "")).encode():
            ids_a, ids_b, parts_a, parts_b = [], [], [], []
        ra, rb = ranges(parts_a), ranges(parts_b)
        links = [(x, y) for x, (s, e) in zip(ids_a, ra) for y, (t, f) in zip(ids_b, rb) if s < f and t < e]
        cuts, groups, start = sorted({e for _, e in ra} & {e for _, e in rb}), [], 0
        for end in cuts:
            side = lambda ids, rs: ",".join(str(x) for x, (s, e) in zip(ids, rs) if start <= s and e <= end)
            groups.append(f"{side(ids_a, ra)}|{side(ids_b, rb)}")
            start = end
        texts[i] = (len(ids_a), len(ids_b), len(groups), links, ";".join(groups))
        for link in set(links):
            holders[link].add(i)
    count, best = {k: len(v) for k, v in holders.items()}, Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return {i: (na, nb, ng, len(links), sum(count[k] == best[k[0]] for k in links), sum(count[k] for k in links), g)
            for i, (na, nb, ng, links, g) in texts.items()}


@pytest.mark.parametrize("characters", [300, 16_000_000])
def test_matches_comparing_all_byte_ranges(spark, monkeypatch, characters):
    monkeypatch.setattr(alignment, "BLOCK_CHARACTERS", characters)
    docs = odd_documents(spark, EXTRA).filter(F.length("text").isNull() | (F.length("text") < 3000))
    got = alignment.align_tokenizers(docs, *FILES).collect()
    want = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)


def test_stretches_jump_only_over_common_ends():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randrange(1, 60)
        a, b = ([i for i in range(1, n) if rng.random() < p] + [n] for p in (0.8, 0.7))
        runs = np.array(alignment.common_ends(a, b)).reshape(-1, 3).tolist()
        assert [a[i + k] for i, _, m in runs for k in range(m)] == sorted(set(a) & set(b))
        assert all(a[i:i + m] == b[j:j + m] for i, j, m in runs)


def test_empty_table(spark):
    assert alignment.align_tokenizers(no_documents(spark), *FILES).count() == 0
