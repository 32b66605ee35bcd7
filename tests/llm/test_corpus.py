"""Corpus operators against brute force, exact round trips and held-out texts, on small made-up rows."""

from __future__ import annotations

import io
import os
import random
import re
import time
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlake.llm import (
    decontamination,
    hilbert_shards,
    importance_resampling,
    language_mixture,
    line_dedup,
    pseudonyms,
    quality_rules,
    sequence_packing,
    simhash_dedup,
    token_files,
    tokenizing,
)
from reviewlake.llm.tokenizing import TextEncoder

WORDS = [a + b for a in "ba ke li mo nu ra se ti vo wu".split() for b in "dar fin gol hem jis kup lat mer nos".split()]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, kept string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts: list, **more):
    """A documents table with odd rows around ``texts``: nulls, empty and repeated texts, clashing columns."""
    rows = [(i, t, more.get("lang", "en"), f"src{i % 3}", 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD = [None, "", " \n\t ", "one", "one", "word " * 3000, "été \U0001f600 中文", None]


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(5)
    out = ["\n".join(sentence(rng, rng.randrange(4, 15)) for _ in range(rng.randrange(1, 6))) for _ in range(60)]
    out += [t.replace("badar", "bafin", 1) for t in out[:20]] + out[5:10]
    return out + ODD


def test_rule_measurements(spark, texts):
    got = {r.doc_id: r for r in quality_rules.measure_rules(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = {w: windows.count(w) for w in set(windows)}
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_policies_and_ablation(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (8,)], "failures long")
    assert [r.kept for r in quality_rules.apply_policy(ledger, "base").orderBy("failures").collect()] == [
        True, False, False, False, True]
    found = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablate(ledger, "base").collect()}
    assert found == {"few_words": (3, 2), "repeated_words": (1, 0)}


def test_hilbert_curve_visits_neighbours(spark):
    points = spark.range(512).select(*((F.shiftright("id", 3 * i) % 8).cast("int").alias(c) for i, c in enumerate("xyz")))
    rows = points.select("x", "y", "z", hilbert_shards.hilbert_index([F.col(c) for c in "xyz"], 3).alias("i"))
    rows = sorted(rows.collect(), key=lambda r: r.i)
    assert [r.i for r in rows] == list(range(512))
    assert all(sum(abs(a[k] - b[k]) for k in range(3)) == 1 for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("count", [0, 5, 93])
def test_shards_are_equal_runs_of_the_curve(spark, texts, count):
    rows = hilbert_shards.shard_by_curve(table(spark, texts[:count]), "doc_id", ["source", "lang", "n_chars"], 16).collect()
    assert len(rows) == count
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(16)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    ordered = sorted(rows, key=lambda r: (r.shard, r.slot))
    assert [r.curve for r in ordered] == sorted(r.curve for r in rows)


def test_languages_of_unseen_and_mixed_texts(spark):
    # Two made-up languages that share no syllable.
    rng = random.Random(1)
    other = [w.translate(str.maketrans("aeiou", "yyqqx"))[::-1] for w in WORDS]
    first = [" ".join(rng.choices(WORDS, k=30)) for _ in range(20)]
    second = [" ".join(rng.choices(other, k=30)) for _ in range(20)]
    model = language_mixture.LanguageModel(language_mixture.count_trigrams(
        table(spark, first, lang="aa").union(table(spark, second, lang="bb")).union(table(spark, ODD, lang=None))))
    mixed = " ".join(rng.choices(WORDS, k=30) + rng.choices(other, k=10))
    found = {r.doc_id: r for r in language_mixture.identify_languages(
        table(spark, [sentence(rng, 9), " ".join(rng.choices(other, k=9)), mixed, *ODD]), model).collect()}
    assert [found[i].lang_pred for i in range(3)] == ["aa", "bb", "aa"]
    assert found[2].languages["bb"] == pytest.approx(0.25, abs=0.05)
    assert all(found[3 + i].lang_pred == "und" and found[3 + i].score == 0 for i in (0, 1, 2, 7))
    assert all(0 <= r.score <= 1 for r in found.values())


def test_a_text_may_mix_all_languages(spark):
    # Made-up languages, each with letters of its own.
    kinds = ["ab", "cd", "ef", "gh"]
    def words(k: str, n: int) -> list[str]:
        return ["".join(rng.choices(k, k=5)) for _ in range(n)]
    rng = random.Random(2)
    docs = table(spark, [], lang="x")
    for k in kinds:
        docs = docs.union(table(spark, [" ".join(words(k, 40)) for _ in range(5)], lang=k))
    model = language_mixture.LanguageModel(language_mixture.count_trigrams(docs))
    [found] = language_mixture.identify_languages(table(spark, [" ".join(w for k in kinds for w in words(k, 30))]), model).collect()
    assert set(found.languages) == set(kinds) and all(0.2 < x < 0.3 for x in found.languages.values())


def test_top_k_takes_the_highest_and_ties(spark):
    rows = spark.createDataFrame([(float(x),) for x in [5, -3, 7.5, 7.5, 0, 1e9, -1e9]], "score double")
    for k, want in ((0, []), (1, [1e9]), (2, [1e9, 7.5, 7.5]), (4, [1e9, 7.5, 7.5, 5]), (99, [1e9, 7.5, 7.5, 5, 0, -3, -1e9])):
        assert sorted((r.score for r in importance_resampling.top_k(rows, "score", k).collect()), reverse=True) == want


def test_resampling_prefers_what_reads_like_good_texts(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(WORDS[:8], k=300)) for _ in range(80)]
    texts[60:] = [t.replace(" ", "*** ") for t in texts[60:]]
    docs = table(spark, texts + ODD)
    found = {r.doc_id for r in importance_resampling.resample(docs, docs.where("doc_id < 30")).collect()}
    assert len(found & set(range(60))) >= 57
    assert not found & set(range(60, 80))


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_places_each_piece_once(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 101, rng.integers(1, 800))
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    fill, placed = {}, {}
    for length, first, end, sequence, start in sequence_packing.plan_packing(counts, 100):
        assert placed.get(length, 0) == first
        placed[length] = end
        for s in range(sequence, sequence + end - first):
            assert fill.get(s, 0) == start
            fill[s] = start + length
    assert placed == counts and max(fill.values()) <= 100
    rooms = []
    for length in sorted(lengths, reverse=True):  # best fit, longest first
        best = min((r for r in rooms if r >= length), default=None)
        if best is not None:
            rooms.remove(best)
        rooms.append((100 if best is None else best) - length)
    assert len(fill) <= 1.02 * len(rooms) + 1


@pytest.mark.parametrize("special", [True, False])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(texts, name, special, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_CHARS", 300)  # words are forgotten on the way
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), special)
    odd = ["a  b", " a", "a ", "a\n\nb", "x\t y", "a \n b", "I'll it's y 's", "<|endoftext|> a<|endoftext|>b", "\n",
           "a <|startoftext|> b", "<|ENDOFTEXT|>", "x\t", " ", "é \x85b", "a▁b"]
    sample = [t or "" for t in texts] + odd
    encoder.encode(sample[:50])
    ids, bounds = encoder.encode(sample)
    want = [x.ids for x in encoder.tokenizer.encode_batch(sample, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want


def test_packed_documents(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = sequence_packing.pack_documents(table(spark, texts), path, 64).collect()
    assert len({(r.doc_id, r.piece) for r in rows}) == len(rows) and len({r.doc_id for r in rows}) == len(texts)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset and r.offset + r.length <= 64
        ends[r.sequence_id] = r.offset + r.length


def test_contamination_survives_edits(spark):
    rng = random.Random(3)
    items = [sentence(rng, 30) for _ in range(5)] + [None, "", "two words"]
    edited = items[1].split()
    edited[4:5], edited[12:12], edited[20:21] = ["changed"], ["added"], []
    texts = [sentence(rng, 100) for _ in range(20)]
    texts[3] += " " + items[0].upper() + "! " + sentence(rng, 50)
    texts[7] = sentence(rng, 500) + " " + " ".join(edited) + "."
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(9, items[0])], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in
             decontamination.find_contamination(table(spark, texts + ODD), benchmark).collect()}
    assert set(found) == {(3, 0), (7, 1)}
    assert found[3, 0].score == 1 and found[3, 0].end_word == 130
    assert 0.75 < found[7, 1].score < 1


def test_pseudonyms_keep_format_and_can_be_undone(spark):
    # Made up for the test: no real person's data.
    values = ["9807915762804490", "4539 1488 0343 6467", "+1 (974) 555-3436", "97.51.17.173", "2024-02-29",
              "1999/12/31", "2023-02-30", "someone.14@mail9.example.com", "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"]
    rows = spark.createDataFrame([(v,) for v in values], "value string").select(
        "value", pseudonyms.pseudonym(F.col("value"), F.lit("key")).alias("new")).select(
        "value", "new", pseudonyms.pseudonym(F.col("new"), F.lit("key"), undo=True).alias("back")).collect()
    def shape(x):
        return re.sub(r"\d", "9", x)

    for r in rows[:7]:
        assert r.back == r.value and shape(r.new) == (shape(r.value) if r.value != values[3] else shape(r.new))
    assert all((r.new == r.value) == (r.value == "2023-02-30") for r in rows)

    def luhn(x):
        digits = [int(d) for d in re.sub(r"\D", "", x)][::-1]
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10
    assert [luhn(r.new) for r in rows[:2]] == [luhn(r.value) for r in rows[:2]]


def test_pseudonymised_texts(spark):
    # Made up for the test: no real person's data.
    texts = ["born 1999-12-31, card 9807915762804495.", "card 9807915762804495", *ODD]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(table(spark, texts), pseudonyms.hidden(spark, "key")).collect()}
    assert [rows[i].n_replaced for i in range(3)] == [2, 1, 0]
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, card (\d{16})\.", rows[0].text)[1] == rows[1].text[5:]
    assert [rows[i + 2].text for i in range(len(ODD))] == ODD


def test_long_texts_without_mail_addresses_take_little_time(spark):
    # Made up for the test: no real person's address.
    long = ["a" * 1_000_000, "x@" + ".".join(["ab"] * 20_000), "1234 " * 5_000, "." * 100_000, "a@b" * 50_000]
    docs = table(spark, long)
    start = time.monotonic()
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, pseudonyms.hidden(spark, "key")).collect()}
    assert time.monotonic() - start < 60
    assert [rows[i].text == long[i] for i in range(5)] == [True, False, True, True, True]


def test_the_key_is_in_no_plan(spark):
    found = pseudonyms.pseudonymise(table(spark, ["card 9807915762804495"]), pseudonyms.hidden(spark, "open sesame"))
    found.collect()
    assert "sesame" not in found._jdf.queryExecution().toString()


def test_only_valid_numbers_get_pseudonyms(spark):
    # Made up for the test: no real person's data.
    card, other = "4539 1488 0343 6467", "9807915762804495"
    texts = ["order 9807915762804490, part 123456789", "card 4539 1488 0343 6468.", f"until 2024 {card} or {other}", f"{card} {card}"]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(table(spark, texts), pseudonyms.hidden(spark, "key")).collect()}
    assert [rows[i].n_replaced for i in range(4)] == [0, 0, 2, 2]
    assert [rows[i].text for i in range(2)] == texts[:2]
    new = re.fullmatch(r"until 2024 (\d{4} \d{4} \d{4} \d{4}) or (\d{16})", rows[2].text)
    assert new[1] != card and new[2] != other and rows[3].text == f"{new[1]} {new[1]}"


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack_bits(packed, bits, 1001) == ids).all()


def test_token_reader_finds_any_document():
    rng = np.random.default_rng(0)
    docs = [rng.integers(0, 50_000, n).astype(np.uint32) for n in (3, 0, 150_000, 1, 70_000)]
    out = io.BytesIO()
    close, out.close = out.close, lambda: None
    writer = token_files.TokenWriter(out, 16)
    for i, ids in enumerate(docs):
        writer.add([i], ids, np.array([len(ids)]))
    writer.close()
    reader = token_files.TokenReader(pa.PythonFile(io.BytesIO(out.getvalue()), "r"))
    close()
    assert all((reader.document(i) == ids).all() for i, ids in enumerate(docs))


@pytest.mark.parametrize("some", [slice(0, 0), slice(None)])
def test_token_files_round_trip(spark, texts, tmp_path, some):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(table(spark, texts[some]), f"file://{tmp_path}", path)
    got = sorted(token_files.read_token_files(files).collect())
    encoder, start = TextEncoder(path).tokenizer, 0
    for r, text in zip(got, texts[some], strict=True):
        ids = np.array(encoder.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


def test_repeated_lines_equal_brute_force(spark, texts, monkeypatch):
    def want():
        seen, out = [], {}
        for i, text in enumerate(texts):
            for k, line in enumerate((text or "").split("\n")):
                words = set(re.findall(r"[^\x20\x09-\x0D]+", line))
                if words:
                    if any(len(words & o) >= 0.8 * len(words | o) - 1e-9 for o in seen):
                        out.setdefault(i, []).append(k)
                    seen.append(words)
        return out
    for neighbours in (1, 1024):  # with 1, the join finds what is left
        monkeypatch.setattr(line_dedup, "NEIGHBOURS", neighbours)
        assert {r.doc_id: r.lines for r in line_dedup.repeated_lines(table(spark, texts)).collect()} == want()


def test_short_lines_repeat_too(spark):
    texts = ["All rights reserved.\nyes\none two three four", "yes\nno\nAll rights reserved.\n每行都是一个词",
             "one two three four five\nAll rights\n每行都是一个词\none two three six"]
    found = {r.doc_id: r.lines for r in line_dedup.repeated_lines(table(spark, texts)).collect()}
    assert found == {1: [0, 2], 2: [0, 2]}


def test_removing_repeated_lines_keeps_rows_and_columns(spark):
    line = "five different words stand here"
    texts = [f"a\n{line}\nb", f"{line}\nc\n\n{line} too", None, ""]
    rows = line_dedup.remove_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].__fields__ == table(spark, []).columns
    assert [r.text for r in rows] == [texts[0], "c\n", None, ""]


def test_rows_with_missing_or_repeated_ids_are_documents_of_their_own(spark, tmp_path):
    line = "five different words stand here"
    ids = [None, None, None, 7, 7, 8]
    own = [sentence(random.Random(i), 12) for i in range(6)]
    docs = spark.createDataFrame([(i, f"{o}\n{line}") for i, o in zip(ids, own)] + [(None, own[5])], "doc_id long, text string")
    left = line_dedup.remove_repeated_lines(docs.repartition(3)).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 0, 0, 0, 7, 7, 8]
    assert sorted(x for r in left for x in r.text.split("\n") if x) == sorted([*own, line])
    assert sum(len(r.lines) for r in line_dedup.repeated_lines(docs).collect()) == 6

    spark.createDataFrame([(0, own[1]), (1, own[3])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text.split("\n")[0] for r in kept) == sorted([own[0], own[2], own[4], own[5], own[5]])


def test_stages_judge_rows_that_share_an_id_one_by_one(spark, tmp_path):
    rng = random.Random(8)
    copied, own = sentence(rng, 40), sentence(rng, 40)
    docs = spark.createDataFrame([(3, copied), (7, copied), (7, own), (8, "x y z"), (8, "x y z")], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, left.collect())) == [(3, copied), (7, own), (8, "x y z")]

    texts = [" ".join(rng.choices(WORDS[:8], k=300)) for _ in range(60)]
    texts[40:] = [t.replace(" ", "*** ") for t in texts[40:]]
    rows = [(i if i < 40 else i - 20, t, "a", 0) for i, t in enumerate(texts)]  # good and bad texts share ids
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.choose_quality(
        spark, spark.createDataFrame(rows, "doc_id long, text string, _row string, _number int"), str(tmp_path)).collect()
    assert len(kept) >= 38 and not any("*" in r.text for r in kept)
    assert kept[0].__fields__ == ["doc_id", "text", "_row", "_number"]


def test_simhash_components_equal_brute_force(spark, texts, monkeypatch):
    def value(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [value(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min(least[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    for block in (8, 4096):  # with 8, groups are cut into parts
        monkeypatch.setattr(simhash_dedup, "BLOCK", block)
        found = simhash_dedup.near_duplicates(table(spark, texts)).collect()
        assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == [
            (i, prints[i], least[i]) for i in range(len(texts))]


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_bit_planes_give_all_close_pairs(radius):
    rng = np.random.default_rng(radius)
    a = rng.integers(0, 1 << 63, 70, np.uint64)
    b = np.concatenate([a[:50] ^ np.uint64(1 << 40 | 1), a[50:], a[:9] ^ np.uint64(0x1F), rng.integers(0, 1 << 63, 30, np.uint64)])
    skip = np.zeros((len(a), -(-len(b) // 64) * 64), np.uint8)
    skip[:, len(b):] = 1
    x, y = simhash_dedup.close_pairs(a, b, radius, np.packbits(skip, axis=1).view(np.uint64))
    assert set(zip(x.tolist(), y.tolist())) == {
        (i, j) for i in range(len(a)) for j in range(len(b)) if int(a[i] ^ b[j]).bit_count() <= radius}


def test_empty_tables(spark):
    docs = table(spark, [])
    assert importance_resampling.resample(docs, docs).count() == 0
    assert line_dedup.repeated_lines(docs).count() == 0
    assert simhash_dedup.near_duplicates(docs).count() == 0
    assert quality_rules.measure_rules(docs).count() == 0
    assert decontamination.find_contamination(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert language_mixture.identify_languages(
        docs, language_mixture.LanguageModel(language_mixture.count_trigrams(docs))).count() == 0
    assert sequence_packing.pack_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
