"""Token alignment, SentencePiece round trips and source divergences against plain Python, on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2, sentencepiece_pb2
from tokenizers import Tokenizer

from reviewlake.llm import sentence_pieces, source_divergence, token_alignment, tokenizing
from tests.llm.test_corpus import ODD, sentence, table

TEXTS = [*ODD, " a", "a ", "a  b", "a\n\nb", "\na\n", "▁a▁▁b", "<s> </s> <unk> <0x41> <|endoftext|>", "\x00 \x01",
         "ﬁ ① ｱ  ﾊﾟ x　y ", "㍿ ½\t\tx \r\n", "    ", "don't I'll 3,000.50 (x), \"y\"; https://a.example/b?c=d", "e\u0301 ǅ İ"]


def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(9)
    return TEXTS + ["\n".join(sentence(rng, rng.randrange(1, 20)) for _ in range(3)) for _ in range(40)]


@pytest.mark.parametrize("rule,trim", [(None, False), ("nmt_nfkc", True), ("nmt_nfkc", False), ("nfkc_cf", True)])
def test_pieces_and_their_bytes_equal_the_library(texts, tmp_path, rule, trim):
    path = f"{folder()}/piece_bpe_32k.model"
    if rule:
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        other = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        rules = sentencepiece_model_pb2.ModelProto.FromString(other).normalizer_spec
        rules.remove_extra_whitespaces, rules.add_dummy_prefix, rules.escape_whitespaces = trim, True, True
        model.normalizer_spec.CopyFrom(rules)
        path = f"{tmp_path}/other.model"
        with open(path, "wb") as file:
            file.write(model.SerializeToString())
    encoder = sentence_pieces.PieceEncoder(path)
    assert encoder.by_word == (rule is None)
    sample = [t or "" for t in texts]
    ids, widths, bounds = encoder.encode(sample)
    for text, a, b in zip(sample, bounds, bounds[1:]):
        want = sentencepiece_pb2.SentencePieceText.FromString(encoder.library.encode(text, out_type="serialized_proto")).pieces
        assert (ids[a:b].tolist(), np.cumsum(widths[a:b]).tolist()) == ([p.id for p in want], [p.end for p in want])


def test_documents_as_pieces_and_back(spark, texts):
    model = f"{folder()}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = sentence_pieces.encode_documents(table(spark, texts), model)
    rows = {r.doc_id: r for r in sentence_pieces.decode_documents(encoded, model).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "") + [library.eos_id()]
        assert (rows[i].ids, rows[i].text) == (ids, library.decode(ids))
        assert rows[i].ends[-1] == len((text or "").encode())


def test_few_lists_of_ids_are_decoded_at_once(spark, tmp_path, monkeypatch):
    def count_rows(rows, model):
        def count(batches):
            for batch in batches:
                yield batch.append_column("text", pa.array([str(batch.num_rows)] * batch.num_rows))
        return rows.mapInArrow(count, StructType([*rows.schema, StructField("text", StringType())]))

    monkeypatch.setattr(sentence_pieces, "decode_documents", count_rows)
    table(spark, ["some text"] * 1200).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    found = sentence_pieces.round_trip_pieces(spark, str(tmp_path)).collect()
    few = {sha256(str(n).encode()).hexdigest() for n in range(1, 501)}
    assert len(found) == 1200 and {r.decoded_sha256 for r in found} <= few


@pytest.mark.parametrize("sizes", [(0, 0), (1, 1), (5, 90), (300, 7), (200, 200)])
def test_galloping_alignment_finds_all_overlaps(sizes):
    rng = np.random.default_rng(sum(sizes))
    a, b = (np.unique(np.append(rng.integers(1, 1000, n), 1000)[:n + 1] if n else np.empty(0, np.int64)) for n in sizes)
    found = token_alignment.align(a, b)
    assert a[found.ends_a].tolist() == b[found.ends_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    first_a, first_b = np.append(0, a)[:-1], np.append(0, b)[:-1]
    assert sorted(zip(found.link_a.tolist(), found.link_b.tolist())) == [
        (i, j) for i in range(len(a)) for j in range(len(b)) if first_a[i] < b[j] and first_b[j] < a[i]]


@pytest.mark.parametrize("most", [1 << 20, 50])
def test_documents_cut_by_two_tokenizers(spark, texts, monkeypatch, most):
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", most)  # with 50, most counts are joined
    paths = f"{folder()}/byte_bpe_50k.json", f"{folder()}/piece_bpe_32k.model"
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    letters = token_alignment._byte_letters()

    def cut(text: str) -> tuple[list, list]:
        found = first.encode(f" {text}", add_special_tokens=False)
        ids = second.encode(text)
        return ([(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens)],
                [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                  else second.id_to_piece(i).replace("▁", " ").encode()) for i in ids])

    documents, counts = [], Counter()
    for text in texts:
        sides = cut(text or "")
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
            documents.append(None)
            continue
        spans = []
        for side in sides:
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            spans.append([(i, x, y) for (i, _), x, y in zip(side, [0, *ends], ends)])
        links = [(i, j) for i, x, y in spans[0] for j, u, v in spans[1] if x < v and u < y] if len(spans[0]) < 2000 else None
        if links is None:  # a long text of one word, again and again
            links = [(i, j) for n, (i, x, y) in enumerate(spans[0]) for j, u, v in spans[1][max(0, n - 9):n + 9] if x < v and u < y]
        both = sorted({y for _, _, y in spans[0]} & {y for _, _, y in spans[1]})
        groups = [[[] for _ in both] for _ in spans]
        for side, parts in zip(spans, groups):
            for i, _, y in side:
                parts[int(np.searchsorted(both, y))].append(str(i))
        groups = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in zip(*groups))
        documents.append((len(spans[0]), len(spans[1]), len(both), links, groups))
        counts.update(links)
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    want = [(i, 0, 0, 0, 0, 0, 0, "") if d is None else
            (i, *d[:3], len(d[3]), sum(counts[x] == best[x[1]] for x in d[3]), sum(counts[x] for x in d[3]), d[4])
            for i, d in enumerate(documents)]
    assert sorted(map(tuple, token_alignment.align_documents(table(spark, texts), *paths).collect())) == want


def test_source_divergences_equal_the_statement(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "STRIPES", 50)  # tasks spill
    rng = random.Random(4)
    rows = [(rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "", None, "ü"]), rng.choice(
        [None, "", "123 _", "Älter äLTER x", sentence(rng, 30), sentence(rng, 9).upper()])) for _ in range(1500)]
    rows += [("fr", "only", "mot"), ("fr", "other", None), ("fr", "third", "9")]
    found = source_divergence.audit_sources(spark.createDataFrame(rows, "lang string, source string, text string").repartition(5))
    documents = found.sparkSession.createDataFrame(rows, "lang string, source string, text string").toArrow()
    assert documents.num_rows == len(rows)
    want = duckdb.sql(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert Counter(map(tuple, found.collect())) == Counter(want)
    assert {r.lang for r in found.where("part = 'pair'").collect()} == {"", "de", "en", "fr"}


def test_new_operators_take_empty_tables(spark):
    docs = table(spark, [])
    model = f"{folder()}/piece_bpe_32k.model"
    assert source_divergence.audit_sources(docs).count() == 0
    assert sentence_pieces.decode_documents(sentence_pieces.encode_documents(docs, model), model).count() == 0
    assert token_alignment.align_documents(docs, f"{folder()}/byte_bpe_50k.json", model).count() == 0


def test_digests_of_groups(spark):
    paths = f"{folder()}/byte_bpe_50k.json", f"{folder()}/piece_bpe_32k.model"
    whole = token_alignment.align_documents(table(spark, ["some text"]), *paths).first().groups
    assert token_alignment.align_documents(table(spark, ["some text"]), *paths, "sha2(groups, 256)").first().groups == (
        sha256(whole.encode()).hexdigest())


def test_new_words_are_encoded_in_short_texts():
    encoder, sizes = tokenizing.TextEncoder(f"{folder()}/byte_bpe_50k.json"), []

    class Recorder:
        def __getattr__(self, name):
            return getattr(library, name)

        def encode_batch(self, texts, **options):
            sizes.extend(len(t.split()) for t in texts)
            return library.encode_batch(texts, **options)

    library, encoder.tokenizer = encoder.tokenizer, Recorder()
    text = " ".join(f"word{i}" for i in range(950))
    assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
    assert sum(sizes) == 949 and max(sizes) <= 100  # the first word has no space before it


def test_both_tokenizers_share_one_memory_of_words(monkeypatch):
    paths = f"{folder()}/byte_bpe_50k.json", f"{folder()}/piece_bpe_32k.model"
    pair = token_alignment.TokenizerPair(*paths)
    odd = ["a b a", "", " a", "a  b ", "\na\n\nb", "<|endoftext|> a", "é ▁b", "x\t", "a b"]
    ids_a, bounds_a = tokenizing.TextEncoder(paths[0], special=False).encode([f" {t}" if t else "" for t in odd])
    ids_b, _, bounds_b = sentence_pieces.PieceEncoder(paths[1]).encode(odd)
    (a, ends_a), (b, ends_b) = pair.find(odd)
    assert [x.tolist() for x in (a, ends_a, b, ends_b)] == [x.tolist() for x in (ids_a, bounds_a, ids_b, bounds_b)]
    learned = []
    monkeypatch.setattr(pair.memory, "learn", lambda words: learned.extend(words) or pair.learn(words))
    pair.find(["new a new", "b new"])
    assert learned == ["new"]
