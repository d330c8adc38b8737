"""Operators on texts, with nulls, empty and long texts, repeated rows and columns of clashing names."""
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import language, line_dedup, packing, severity, sharding, simhash, subword_samples, token_counts
from marketlens.llm.packing_plan import plan_packing
from marketlens.llm.sampling import hash_limit
from marketlens.llm.text_blocks import split_words
from marketlens.session import materialiser, ship_library

WORDS = "river stone cloud paper window garden silver morning letter bridge".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, nulls, blanks and one long text."""
    ship_library(spark)
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=n)) for n in (5, 40, 80, 300, 9000)]
    texts += [None, None, "", " \n\t", "one", "two words", texts[3] + " end", texts[3].upper(), texts[1], "é\x1cü 中文 <|endoftext|> a  b"]
    rows = [(i, t, "site" if i % 2 else None, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, slot int").cache()


def test_shards_are_as_even_as_the_best_contiguous_cut():
    rng = random.Random(1)
    for _ in range(40):
        groups = [(f"{rng.getrandbits(20):05x}", rng.choice([1, 5, 40, 400])) for _ in range(rng.randrange(1, 60))]
        sizes = {}
        for key, size in groups:
            sizes[key] = sizes.get(key, 0) + size
        cells = lambda digits: sharding.Cells([(p, sum(s for k, s in sizes.items() if k.startswith(p)), sum(k.startswith(p) for k in sizes)) for p in {k[:digits] for k in sizes}])
        exact = cells(5)
        best = exact.capacity(exact.known_end, 4)
        cuts = exact.cuts(4)
        loads = [sum(s for k, s in sizes.items() if sum(k >= c for c in cuts) == i) for i in range(4)]
        assert max(loads) == best and sum(loads) == sum(sizes.values())
        coarse = cells(1)  # bounds from coarse cells must enclose the true capacity
        assert coarse.capacity(coarse.possible_end, 4) <= best <= coarse.capacity(coarse.known_end, 4)


def test_sharding_of_odd_rows(spark, docs):
    rows = sharding.shard_by_bytes(docs, materialiser(spark, "test"), 3).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    where = {}
    assert all(where.setdefault(texts[r.doc_id], r.shard) == r.shard for r in rows)
    assert sharding.shard_by_bytes(docs.limit(0), materialiser(spark, "test"), 3).count() == 0


def test_only_lines_frequent_on_their_host_are_dropped(spark):
    rows = [(i, f"menu\nstory {i}\n\nmenu ", "a", 1) for i in range(10)] + [(10 + i, f"menu\nnews {i}" if i == 0 else f"news {i}", "b", 1) for i in range(20)]
    rows += [(40, None, "a", 1), (41, "menu\nfree", None, 1), (42, "", "a", 1)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string, lines_dropped int")
    got = {r.doc_id: (r.text, r.lines_dropped) for r in line_dedup.drop_boilerplate(pages, materialiser(spark, "test"), max_ratio=0.3).collect()}
    assert len(got) == len(rows)
    assert got[3] == ("story 3\n", 2) and got[10] == ("menu\nnews 0", 0)
    assert got[40] == (None, 0) and got[41] == ("menu\nfree", 0) and got[42] == ("", 0)


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, materialiser(spark, "test")).collect()}
    prints = {i: r.print & (1 << 64) - 1 for i, r in got.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if bin(prints[i] ^ prints[j]).count("1") <= 2)
    assert {i: r.component_id for i, r in got.items()} == group
    assert prints[5] == prints[7] == prints[8] == 0 and prints[3] == prints[12]


def test_blocks_and_the_distance_table_lose_no_link():
    rng = np.random.default_rng(5)
    base = int(rng.integers(0, 1 << 63))
    prints = [base]
    for _ in range(200):
        prints.append(prints[int(rng.integers(len(prints)))] ^ (1 << int(rng.integers(20))) ^ (1 << int(rng.integers(20))))
    prints = np.unique(np.array(prints, dtype=np.uint64))
    member, root = simhash.linked_members(np.arange(len(prints)), prints.view(np.int64))
    assert set(root) == {0} and set(member) == set(range(1, len(prints)))
    for a, b in ((0, 3), (1 << 40, 1 << 63), (0, 1 << 63 | 1)):
        assert any(a & m == b & m for m in simhash._finer(0)) and any(a & m == b & m for f in simhash._finer(0) if a & f == b & f for m in simhash._finer(f))


def test_counts_and_pieces_equal_the_tokenizers(spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    counting, packing_file = (os.path.join(folder, n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    tokenizer, encoder = Tokenizer.from_file(counting), token_counts.ChunkEncoder(counting)
    other, ids_of = Tokenizer.from_file(packing_file), packing.WordIds(packing_file)
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\x1c", "\x85", "a", "É", "9", "é", "!", ".", "'s", "<|endoftext|>", "<|endof", "中", "x" * 40, "̈", "İ", "Σ", "Ab"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 30)))
        count = len(tokenizer.encode(text, add_special_tokens=False))
        assert encoder.count(text) == count, repr(text)
        # chunks shorter than a word, and overlaps that must be widened
        assert all(encoder.count(text, chunk, overlap) == count for chunk, overlap in ((9, 3), (40, 20), (1, 1))), repr(text)
        ids = np.array(other.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert b"".join(map(ids_of.__getitem__, split_words(text))) == ids, repr(text)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in docs.select("doc_id", token_counts.token_count(F.col("text"), counting).alias("n")).collect():
        assert r.n == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False))
    rows = packing.pack_documents(docs, materialiser(spark, "test"), packing_file, capacity=64).collect()
    for doc, text in texts.items():
        ids = np.array(other.encode(text, add_special_tokens=False).ids + [1], dtype="<u4")
        wanted = [(i, s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes())) for i, s in enumerate(range(0, len(ids), 64))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc) == wanted
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_a_plan_places_every_document_in_nearly_full_sequences():
    rng = random.Random(4)
    for capacity in (10, 64, 4096):
        counts = {n: rng.randrange(1, 50) for n in rng.sample(range(1, capacity + 1), min(capacity, 300))}
        runs, sequences = plan_packing(counts, capacity)
        held, placed = {}, {}
        for run in runs:
            assert run.first == placed.get(run.length, 0)
            placed[run.length] = run.first + run.count
            for i in range(run.count):
                held.setdefault(run.sequence + i, []).append((run.offset, run.length))
        assert placed == counts and sorted(held) == list(range(sequences))
        for parts in held.values():
            parts.sort()
            assert all(a[0] + a[1] == b[0] for a, b in zip(parts, parts[1:])) and sum(parts[-1]) <= capacity and parts[0][0] == 0
        # a sequence has room for one document of over half its length
        least = max(sum(n * c for n, c in counts.items()) / capacity, sum(c for n, c in counts.items() if 2 * n > capacity))
        assert sequences <= 1.09 * least
    lengths = np.random.default_rng(0).lognormal(6.6, 1.0, 50_000).clip(1, 4096).astype(int)  # as those of texts
    _, sequences = plan_packing(dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)))), 4096)
    assert sequences <= 1.002 * lengths.sum() / 4096
    assert plan_packing({}, 64) == ([], 0)


def test_samples_are_drawn_without_replacement_from_all_segmentations(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = subword_samples.Vocabulary(path)
    lattice, rng = subword_samples.Lattice(vocabulary, [" the", " cat"]), np.random.default_rng(1)
    every, _ = subword_samples.top_segmentations(lattice, np.array([0, 1]), 1000, rng)
    chances = {tuple(lattice.ids[s.edges]): np.exp(s.log_probability) for s in every}
    assert len(chances) == len(every) and abs(sum(chances.values()) - 1) < 1e-9
    counts = {}
    for _ in range(4000):
        second = subword_samples.top_segmentations(lattice, np.array([0, 1]), 2, rng)[0][1]
        counts[tuple(lattice.ids[second.edges])] = counts.get(tuple(lattice.ids[second.edges]), 0) + 1
    for ids, p in chances.items():
        wanted = sum(q * p / (1 - q) for other, q in chances.items() if other != ids)
        assert abs(counts.get(ids, 0) / 4000 - wanted) < 0.04
    rows = subword_samples.sample_segmentations(docs, path, 2).collect()
    assert all(r.decodes for r in rows) and {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}


def test_language_and_severity_on_held_out_and_odd_texts(spark, docs):
    rng = random.Random(6)
    vocabulary = {"aa": "der die und nicht haben werden".split(), "bb": "le la que nous avons pour".split()}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=30)) + (" awful wretch" if i % 5 == 0 else ""), lang, int(i % 5 == 0)) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    known, held_out = table.where("doc_id < 150"), table.where("doc_id >= 150")
    model = language.fit_language(known)
    found = held_out.select("lang", language.language(F.col("text"), model).alias("f")).collect()
    assert all(r.f.lang == r.lang and not r.f.rejected and 0 <= r.f.score <= 1 for r in found)
    odd = {r.doc_id: r.f for r in docs.select("doc_id", language.language(F.col("text"), model).alias("f")).collect()}
    assert odd[5].lang == odd[7].lang == odd[8].lang == "und" and odd[9].lang in ("aa", "bb")
    store = materialiser(spark, "test")
    judge = severity.fit_severity(known.drop("toxic"), known.select("doc_id", "toxic"), store)
    found = held_out.select("toxic", severity.severity(F.col("text"), judge).alias("f")).collect()
    assert all(r.f.toxic == bool(r.toxic) for r in found)
    assert not any(r.f.toxic for r in docs.select(severity.severity(F.col("text"), judge).alias("f")).collect())
    none = severity.fit_severity(known.drop("toxic"), known.select("doc_id", "toxic").limit(0), store)
    assert not any(r.f.toxic for r in held_out.select(severity.severity(F.col("text"), none).alias("f")).collect())
    assert language.fit_language(known.limit(0)).languages == ()


def test_fingerprints_of_long_texts_split_words_at_ascii_white_space_only():
    """Made-up texts beyond a block, in which only other white space is near the cut."""
    for gap in ("\xa0", "　", "\x85"):
        text = "word " * 209_715 + f"left{gap}right " + f"more{gap}words " * 50_000
        words = text.encode().lower().split()
        hashes = [simhash.xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
        votes = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=int)
        assert simhash.fingerprint(text) == sum(1 << i for i in range(64) if 2 * votes[i] > len(hashes))


def test_samples_of_any_table_are_near_their_size():
    for rows in (0, 1, 800, 801, 10**6, 10**12, 10**18):
        limit = hash_limit(rows, 800)
        assert -(1 << 63) <= limit < 1 << 63
        assert min(rows, 800) * 0.999 <= (limit + 1 + (1 << 63)) / (1 << 64) * rows <= 800


def test_segmentations_do_not_depend_on_the_other_texts(spark, docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = lambda frame: {(r.doc_id, r.sample): r.ids for r in subword_samples.sample_segmentations(frame, model).collect()}
    together = rows(docs.coalesce(1))
    assert all(together[key] == ids for i in (0, 3, 14) for key, ids in rows(docs.where(F.col("doc_id") == i)).items())
    nameless = spark.createDataFrame([(None, "some text"), (0, "some text")], "doc_id long, text string")
    assert len({tuple(r.ids) for r in subword_samples.sample_segmentations(nameless, model, samples=1).collect()}) == 1
