"""Aligned tokens, pieces and periodic runs against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from folioflow.llm import alignment, periods, pieces, queries

BYTE_LEVEL, PIECES = (queries.read_vocabulary(name=name) for name in (queries.BYTE_LEVEL_MODEL, queries.PIECE_MODEL))
PARTS = ["a", "the", "ing", " ", "  ", "\n", "é", "ß", "日本", "😀", "'s", "1", "23", "!", "...", "\t", "д", "x" * 9, "<|endoftext|>", "\0", " house", " Haus", " ", "　", " \n ", " "]


def made_up_texts(seed: int, count: int) -> list:
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randrange(60))) for _ in range(count)] + [None, "", " ", "a ", "a▁b", "▁ x", "word " * 3000, "no spaces" + "ab," * 4000]


def aligned_one_by_one(texts):
    """Each text's groups by walking along both token lists, and the counts of all links."""
    first, second = tokenizers.Tokenizer.from_str(BYTE_LEVEL.decode()), pieces.processor(PIECES)
    first.encode_special_tokens = True
    both = alignment.aligner(BYTE_LEVEL, PIECES)
    found, count, best = [], Counter(), defaultdict(int)
    for text in texts:
        groups = [([], [])]
        sides = [first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        entries = [[table[i].as_py() for i in ids] for ids, table in zip(sides, (both.a_bytes, both.b_bytes))]
        if text and all(b"".join(e) == f" {text}".encode() for e in entries):
            ends = [np.cumsum([len(x) for x in e]).tolist() for e in entries]
            for end in range(1, ends[0][-1] + 1):
                for side in (0, 1):
                    if end in ends[side]:
                        groups[-1][side].append(sides[side][ends[side].index(end)])
                if end in ends[0] and end in ends[1]:
                    groups.append(([], []))
        groups.pop()
        links = Counter((a, b) for one, two in groups for a in one for b in two)
        count.update(links.keys())
        found.append((groups, links))
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    for groups, links in found:
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total(),
            sum(n for pair, n in links.items() if count[pair] == best[pair[0]]), sum(n * count[pair] for pair, n in links.items()),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        )


@pytest.mark.parametrize("part_bytes, frequent", [(alignment.PART_BYTES, alignment.FREQUENT), (100, 20)])
def test_alignment_matches_a_walk_along_both_tokenizations(spark, part_bytes, frequent):
    """Also with texts cut into many ranges and nearly all counts met in the join."""
    texts = [t for t in made_up_texts(2, 150) if t is None or len(t) < 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = alignment.aligned_documents(docs, BYTE_LEVEL, PIECES, part_bytes=part_bytes, frequent_pairs=frequent)
    got = {r[0]: tuple(r[1:]) for r in rows.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()}
    assert [got[i] for i in range(len(texts))] == list(aligned_one_by_one(texts))


def test_fragments_compose_in_any_order(spark):
    """Token ends cut into byte ranges anywhere, so that groups stay open on both sides."""
    draw = random.Random(6)
    kind = "array<" + alignment.FRAGMENT + ">"
    rows, want = [], []
    for _ in range(60):
        size = draw.randrange(3, 60)
        ends = [np.array(sorted({*draw.sample(range(1, size), draw.randrange(1, size)), size})) for _ in range(2)]
        cuts = sorted({0, size, *draw.choices(range(size), k=5)})

        def fragment(low, high, ends=ends):
            own = [e[(e > low) & (e <= high)] for e in ends]
            _, a, b = alignment.sizes_between(*own)
            return [x.tolist() for x in (*own, a, b)]

        rows.append(([fragment(i, j) for i, j in zip(cuts, cuts[1:])],))
        want.append(tuple(fragment(0, size)))
    parts = spark.createDataFrame(rows, f"parts {kind}").coalesce(1)
    left = F.aggregate(F.slice("parts", 2, 99), F.element_at("parts", 1), alignment.composed)
    right = F.aggregate(F.slice(F.reverse("parts"), 2, 99), F.element_at("parts", -1), lambda later, earlier: alignment.composed(earlier, later))
    for composed in (left, right):
        assert [tuple(r.f) for r in parts.select(composed.alias("f")).collect()] == want


def runs_by_every_period(words):
    """Runs found by trying every period at every place."""
    found = []
    for q in range(1, len(words) // periods.LEAST_PERIODS + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(periods.LEAST_WORDS, periods.LEAST_PERIODS * q) and not any(words[i : j + q - p] == words[i + p : j + q] for p in range(1, q)):
                found.append((i, length, q))
            i = max(j, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))
