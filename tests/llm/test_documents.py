"""Document operators against plain versions of their rules, on small made-up rows and odd ones."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from catalog_etl.llm import simhash
from catalog_etl.llm.decontamination import contaminated_documents, with_benchmark_matches
from catalog_etl.llm.packing import PackingPlan, pack_documents
from catalog_etl.llm.piece_counts import count_pieces
from catalog_etl.llm.quality import MEASURES, beta_prior, judged
from catalog_etl.llm.sharding import difference, shard_documents
from catalog_etl.llm.simhash import near_duplicates, trie_links
from catalog_etl.llm.token_files import decode_block, encode_block, token_file_digests

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SENTENCE = "The quick brown fox jumps over the lazy dog, and nobody at the old mill seems to mind it much."
#: Made up: odd white space, repeated rows and texts, special strings, several scripts, long texts.
TEXTS = [
    None, "", " ", "a", "A  b\n\nc\t d ", SENTENCE, SENTENCE, SENTENCE + " Really", "it's, we'll. <|endoftext|> <s>x</s>",
    "ΑΣ Σ. İ é é  x　y", "漢字かな交じり文", "😀😀 \x1c \x00", "x" * 30_000, " ".join(f"w{i % 700}" for i in range(9_000)),
    "\n".join([SENTENCE] * 5), "# * $ % & | < >",
]
SCHEMA = "doc_id long, text string, source string, size long, `odd name` string, row string, base string"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 5 == 0 else f"host{i % 2}", 1, "x", "y", "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, SENTENCE, "host1", 1, "x", "y", "z")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(documents):
    return Counter((r["doc_id"], r["text"]) for r in documents.collect())


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_keeps_every_token_and_overfills_no_sequence(documents, texts, encode):
    rows = pack_documents(documents, WORD_TOKENIZER).collect()
    want = Counter()
    for (doc_id, text), n in texts.items():
        ids = [*encode(text), 0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            want[doc_id, piece, at, len(ids[at : at + 2048]), checksum(ids[at : at + 2048])] += n
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 2048


@pytest.mark.parametrize("capacity, most", [(10, 10), (100, 60), (2048, 2048)])
def test_packing_plan_is_near_the_lower_bound(capacity, most):
    lengths = np.random.default_rng(3).integers(1, most + 1, 5000)
    plan = PackingPlan(Counter(lengths.tolist()), capacity)
    large = 2 * sum(2 * n > capacity for n in lengths.tolist()) // 2
    assert plan.sequences <= 1.02 * max(large, -(-int(lengths.sum()) // capacity)) + 1


def test_shards_are_even_and_keep_equal_texts_together(documents, texts):
    rows = shard_documents(documents, 4).collect()
    size = lambda text: len((text or "").encode()) + 1
    crc = lambda text: zlib.crc32((text or "").encode())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        {(d, size(t), crc(t)): n for (d, t), n in texts.items()}
    )
    homes, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        homes[r["text_crc32"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_differencing_beats_the_largest_item_gap():
    loads = np.random.default_rng(5).integers(1, 100_000, 3000).tolist()
    places, sums = difference([[n] for n in loads], 16)
    found = [0] * 16
    for (place,), load in zip(places, loads):
        found[place] += load
    assert found == sums and max(sums) - min(sums) < 100


def test_piece_counts_match_the_tokenizer_library(documents, texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=PIECE_MODEL)
    want = {(d, t): (len((t or "").encode()), len(model.encode(t or ""))) for d, t in texts}
    rows = count_pieces(documents, PIECE_MODEL, limit=50).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in rows) == Counter(
        {(d, *want[d, t], want[d, t][1] > 50): n for (d, t), n in texts.items()}
    )


def test_token_files_give_back_all_ids_in_document_order(documents, texts, encode):
    rows = token_file_digests(documents, WORD_TOKENIZER).collect()
    at, want = 0, []
    for (doc_id, text), n in sorted(texts.items(), key=lambda x: (x[0][0] is not None, x[0][0] or 0)):
        for _ in range(n):
            ids = [*encode(text), 2]
            want.append((doc_id, at, len(ids), checksum(ids)))
            at += len(ids)
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == want


@pytest.mark.parametrize("most", [1, 255, 257, 70_000])
def test_blocks_round_trip(most):
    ids = np.random.default_rng(most).integers(0, most, 100_001).astype("<u4")
    assert (decode_block(*encode_block(ids), len(ids)) == ids).all()


def plain_fingerprint(text: str | None) -> int:
    from xxhash import xxh64_intdigest

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(documents, texts):
    prints = {(d, t): plain_fingerprint(t) for d, t in texts}
    reached = {p: {p} for p in prints.values()}
    for _ in reached:
        for p in reached:
            reached[p] |= {q for r in reached[p] for q in reached if (q ^ r).bit_count() <= 2}
    lowest = {p: min(d for (d, _), q in prints.items() if q in reached[p] and d is not None) for p in reached}
    rows = near_duplicates(documents).collect()
    assert Counter(map(tuple, rows)) == Counter({(d, f"{prints[d, t]:016x}", lowest[prints[d, t]]): n for (d, t), n in texts.items()})


def test_trie_join_finds_all_close_pairs():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**64, 400, dtype=np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64) for _ in range(3)]
    prints = np.unique(np.concatenate([base, base ^ flips[0], base ^ flips[0] ^ flips[1], base ^ flips[0] ^ flips[1] ^ flips[2]]))
    left, right = trie_links(np.zeros(len(prints), int), prints, 2)
    close = np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2, 1)
    assert sorted(zip(np.minimum(left, right), np.maximum(left, right))) == list(zip(*np.nonzero(close)))


def test_links_survive_repeated_splits_of_crowded_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TRIE_ROWS", 8)
    rng = np.random.default_rng(3)
    free = [~m % 2**64 for first in simhash._blocks(0, 3) for m in simhash._blocks(first % 2**64, 3)]
    pairs, prints = set(), set()
    for i, j in rng.permutation([(i, j) for i in range(64) for j in range(i)])[:150].tolist():
        one = int(rng.integers(0, 2**64, dtype=np.uint64))
        other = one ^ (1 << i) ^ (1 << j)
        # Others that agree with the pair on two blocks of bits, so that every part with the pair is split.
        crowd = [one ^ (int(rng.integers(0, 2**64, dtype=np.uint64)) & bits) for bits in free for _ in range(9)]
        prints |= {one, other, *crowd}
        pairs.add((min(one, other), max(one, other)))
    values = np.array(sorted(prints), np.uint64)
    for at, value in enumerate(values):
        near = values[at + 1 :][np.bitwise_count(values[at + 1 :] ^ value) <= 2]
        pairs |= {(int(value), int(v)) for v in near}
    table = spark.createDataFrame([(v,) for v in values.view(np.int64).tolist()], "fingerprint long")
    found = {tuple(sorted((r["src"] % 2**64, r["dst"] % 2**64))) for r in simhash.linked_prints(table, 2).collect()}
    assert found == pairs


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    repeated = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_plain_rules(documents, texts):
    rows = judged(documents, ["doc_id", "row"]).select("row.doc_id", *MEASURES, "base_failed", "kept").collect()
    want = Counter()
    for (doc_id, text), n in texts.items():
        measures = plain_measures(text)
        want[doc_id, *measures, measures[0] < 20 or 100 * measures[4] > 30 * measures[0]] += n
    assert Counter(tuple(r)[:-1] for r in rows) == want
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_documents_of_a_failing_host_go_but_a_small_host_is_spared(spark):
    good, bad = SENTENCE + " It was a fine day for all of them.", "short"
    rows = [(i, good, f"good{i % 4}") for i in range(200)] + [(i, bad if i % 10 else good, "bad") for i in range(200, 300)]
    rows += [(300, bad, "small"), (301, good, "small"), (302, good, None)]
    kept = {r["doc_id"] for r in judged(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"]).where("kept").select("row.doc_id").collect()}
    assert kept == {*range(200), 301, 302}


def test_reordered_benchmark_passages_are_found(spark):
    passages = ["alpha beta gamma delta epsilon zeta", "one two three four five six seven", "red green blue white black pink brown"]
    items = [(1, ". ".join(passages)), (1, ". ".join(passages)), (2, None), (3, "too short"), (4, "entirely other words stand in this item here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = {
        1: f"Intro, {passages[2].upper()}; then {passages[0]} - and {passages[1]}!", 2: passages[0], 3: None, 4: "", 5: "too short",
        6: f"{passages[0]} {passages[1]}", 7: "alpha one red " * 2000,
    }
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {(r["doc_id"], r["item_id"]): r["coverage"] for r in contaminated_documents(documents, benchmark).collect()}
    assert rows == {(1, 1): 1.0, (6, 1): pytest.approx(13 / 20), (5, 3): 1.0}
    assert with_benchmark_matches(documents, benchmark.limit(0)).where("size(benchmark_matches) > 0").count() == 0


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = [(1, "capital of Peru?"), (2, "水は何度で沸騰しますか"), (3, "..."), (4, "Lima")]
    texts = {1: "What is the capital of Peru? Lima!", 2: "capital of old Peru", 3: "問題:水は何度で沸騰しますか。答えは百度", 4: "今日は天気がいいですね", 5: None}
    tables = spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    rows = {(r["doc_id"], r["item_id"]): r["coverage"] for r in contaminated_documents(*tables).collect()}
    assert rows == {(1, 1): 1.0, (1, 4): 1.0, (3, 2): 1.0}


def test_hosts_that_differ_get_a_weak_prior(spark):
    def prior(hosts):
        n = sum(d for d, _ in hosts)
        return beta_prior(len(hosts), n, sum(f for _, f in hosts), sum(d * d for d, _ in hosts), sum(f * f / d for d, f in hosts))

    rng = np.random.default_rng(3)
    sizes = rng.integers(5, 200, 3000)
    drawn = [(int(n), int(rng.binomial(n, p))) for n, p in zip(sizes, rng.beta(2, 6, 3000))]
    assert prior(drawn) == (pytest.approx(0.25, abs=0.01), pytest.approx(8, rel=0.1))
    assert prior([(100, 10)] * 50)[1] > 1000 and prior([(10, 0), (10, 10)])[1] < 0.1
    assert prior([(5, 0)]) == (0, 1e6) and beta_prior(0, None, None, None, None) == (0, 1e6)


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    for result in (
        pack_documents(none, WORD_TOKENIZER), shard_documents(none), count_pieces(none, PIECE_MODEL, 1), near_duplicates(none),
        token_file_digests(none, WORD_TOKENIZER), judged(none, ["doc_id"]), contaminated_documents(none, spark.createDataFrame([(1, SENTENCE)], "item_id long, text string")),
    ):
        assert result.count() == 0
