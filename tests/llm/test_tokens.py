"""Token ids, the alignment of two tokenizers and the tree of common beginnings, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from tickgrid.llm import alignment, bpe
from tickgrid.llm.prefix_tree import prefix_tree
from tickgrid.llm.skew import join_many

# Made-up texts: letters of many kinds, all sorts of white space, special tokens' strings, and a very long word.
LETTERS = "aA bB\n\t\r\x0b\x1c\u0085　 éÉ日本ΣςÅ̸<>|😀́ﬁ٣½'sTll.,--▁\x00"


def odd_texts(n: int) -> list[str | None]:
    pick = random.Random(1)
    texts = ["".join(pick.choice(LETTERS) for _ in range(pick.randint(0, 30))) for _ in range(n)]
    return [*texts, None, "", " ", "a<|endoftext|>b <|startoftext|> <s> <0x0A>", "ab" * 20_000, "don't can't'll", "same words here", "same words here", "ends in\t ", "\n"]


def table(spark, texts):
    rows = [(None if i == 5 else i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string")  # "ids" clashes with a result column


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_ids_equal_the_library(spark):
    from tokenizers import Tokenizer

    texts, plain = odd_texts(1500), Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    got = {r["doc_id"]: r for r in bpe.encode(table(spark, texts), tokenizer("word_bpe_49k.json")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids, row = plain.encode(text or "", add_special_tokens=False).ids, got[None if i == 5 else i]
        assert (row["ids"], row["decoded"]) == (ids, plain.decode(ids, skip_special_tokens=False))
    assert bpe.encode(table(spark, texts).limit(0), tokenizer("word_bpe_49k.json")).count() == 0


def plainly_aligned(text, a, b):
    """Groups of ids found by comparing byte positions token by token."""
    if not text:
        return []
    whole = (" " + text).encode()
    sides = [(side.encode(t)[0].tolist(), side.bytes.to_pylist()) for side, t in ((a, " " + text), (b, text))]
    ends = []
    for ids, values in sides:
        if b"".join(values[i] for i in ids) != whole:
            return []
        at = 0
        ends.append([at := at + len(values[i]) for i in ids])
    groups, last = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple(tuple(i for i, e in zip(ids, of) if last < e <= cut) for (ids, _), of in zip(sides, ends)))
        last = cut
    return groups


@pytest.mark.parametrize("block_words", [40, 400_000])
def test_alignment_equals_a_plain_one(spark, block_words):
    texts = odd_texts(400)
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    a, b = alignment.byte_level_side(paths[0]), alignment.piece_side(paths[1])
    groups = [plainly_aligned(t, a, b) for t in texts]
    links = [[(x, y) for g in gs for x in g[0] for y in g[1]] for gs in groups]
    counts = Counter(pair for each in links for pair in set(each))
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    got = {r["doc_id"]: r for r in alignment.align(table(spark, texts), *paths, block_words=block_words).collect()}
    assert len(got) == len(texts)
    for i, (gs, each) in enumerate(zip(groups, links)):
        row = got[None if i == 5 else i]
        assert row["groups"] == ";".join("|".join(",".join(map(str, side)) for side in g) for g in gs)
        assert (row["n_a"], row["n_b"]) == tuple(sum(len(g[k]) for g in gs) for k in (0, 1))
        assert (row["n_groups"], row["n_links"], row["count_sum"]) == (len(gs), len(each), sum(counts[p] for p in each))
        assert row["n_best"] == sum(counts[p] == highest[p[0]] for p in each)
    assert alignment.align(table(spark, texts).limit(0), *paths).count() == 0


def plain_tree(conversations: dict) -> set:
    members, children, found = defaultdict(list), defaultdict(list), {}
    for conv in sorted(conversations):
        for d in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:d])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        held, ends = members[node], [str(c) for c in members[node] if len(conversations[c]) == len(node)]
        saved = (len(held) - 1) * len(node[-1][1].encode()) if node else 0
        found[node] = (held[0], len(node), members[node[:-1]][0] if node else None, len(held), len(children[node]),
                       sum(found[c][5] for c in children[node]) or 1, saved + sum(found[c][6] for c in children[node]),
                       hashlib.sha256(",".join(ends).encode()).hexdigest())
    return set(found.values())


@pytest.mark.parametrize("layer", [7, 100_000])
def test_prefix_tree_equals_a_plain_one(spark, layer):
    pick = random.Random(3)  # made-up turns, with equal conversations, a long one, null texts and one without turns
    rows = [(c, t, "user", pick.choice(["a", "bé", None])) for c in range(80) for t in range(pick.choice([0, 1, 3, 9]))]
    rows += [(200 + c, t, None, "a") for c in range(30) for t in range(4)] + [(300, t, "user", "a") for t in range(60)] + [(None, 1, "user", "a")]
    ids = [*range(80), *range(200, 230), 300]
    conversations = {c: [(r or "", x or "") for conv, _, r, x in rows if conv == c] for c in ids}
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(3)
    got = prefix_tree(turns, spark.createDataFrame([(c,) for c in ids], "conv_id bigint"), layer=layer).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == plain_tree(conversations)
    assert prefix_tree(turns.limit(0)).count() == 0


def test_join_with_a_key_that_holds_most_rows(spark):
    many = spark.createDataFrame([(0 if i % 3 else i, i) for i in range(9000)], "key bigint, value bigint")
    one = spark.createDataFrame([(i, -i) for i in range(0, 9000, 2)], "key bigint, other bigint")
    assert sorted(join_many(many, one, "key").collect()) == sorted(many.join(one, "key").collect())
    assert join_many(many, one, "key", "left").count() == 9000
