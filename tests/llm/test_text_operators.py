"""Operators on small tables with odd rows: NULLs, empty and long texts, repeats, clashing columns."""

from __future__ import annotations

import hashlib
import io
import itertools
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest
import sentencepiece as spm
from tokenizers import Tokenizer

from adyield.llm import fingerprints, mixing, near_duplicate_groups, pieces, quality, surrogates, token_files, toxicity, vector_search, warc
from adyield.llm.frames import add_columns, read_bytes
from adyield.llm.id_coder import decode_ids, encode_ids
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, source string, toxicity string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def words(seed: int, n: int) -> str:
    """Made-up prose of n words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 60)
    near = base.split()
    near[30] = "changed"
    rows = [
        (1, base, "a", "x"), (2, base.upper(), "a", None), (3, " ".join(near), "b", None), (4, words(2, 20_000), "b", "y"),
        (5, None, None, None), (6, "", "a", None), (7, "one two", "c", None), (8, "one two", "c", None), (8, "one two", "c", None),
        (None, "no  id\there\n", "a", None), (9, "naïve café 😀 ▁x\r\n", "b", None), (10, " \n ", "b", None),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_pieces_equal_the_library(docs, no_docs):
    model = read_bytes(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    library = spm.SentencePieceProcessor(model_proto=model)
    for row in pieces.encode_pieces(docs, model).collect():
        text = row.text or ""
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(row.piece_ids, "<u4").tolist() == ids and row.n_pieces == len(ids)
        assert row.decoded == library.decode(ids)
        assert len(row.piece_bounds) == len(ids) - 1 and row.piece_bounds[-1] == len(text.encode())
        assert row.piece_bounds == sorted(row.piece_bounds)
    assert pieces.encode_pieces(no_docs, model).count() == 0


def test_character_map_takes_the_longest_prefix():
    # A hand-made double array for the rules "a" -> "x" and "ab" -> "yz".
    units = [0] * 1024
    units[0] = 256 << 10
    at = 256 ^ ord("a")
    units[at] = 512 << 10 | 1 << 8 | ord("a")
    units[at ^ 512] = 1 << 31 | 0
    below = at ^ 512 ^ ord("b")
    units[below] = 256 << 10 | 1 << 8 | ord("b")
    units[below ^ 256] = 1 << 31 | 2
    blob = struct.pack("<I", 4 * len(units)) + struct.pack(f"<{len(units)}I", *units) + b"x\0yz\0"
    table = pieces.CharacterMap(blob)
    assert table.longest(b"abc", 0) == (2, b"yz") and table.longest(b"ac", 0) == (1, b"x") and table.longest(b"c", 0) is None


def test_id_coder_round_trip():
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 500, 0), rng.integers(0, 500, 1), np.full(9000, 499), rng.zipf(1.3, 70_000) % 500):
        assert (decode_ids(encode_ids(ids, 500), len(ids), 500) == ids).all()


def test_token_files_hold_all_ids_in_order(docs, no_docs):
    definition = read_bytes(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    library = Tokenizer.from_str(definition.decode())
    files = token_files.write_token_files(docs, definition, 2, 3)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    want = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    for row, doc in zip(got, want, strict=True):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start) == (doc.doc_id, start) and np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(no_docs, definition, 2, 3)).count() == 0


def test_damaged_token_block_is_refused():
    block = bytearray(token_files.pack_block([1, None], np.array([2, 1]), np.array([5, 6, 7]), 10))
    assert [b[0] for b in token_files.read_blocks(io.BytesIO(block))] == [[1, None]]
    block[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.read_blocks(io.BytesIO(block)))


def exact_groups(rows, width, percent):
    """Smallest reachable id by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        found = [w for w in re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())]
        sets[doc_id] = {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_near_duplicates_match_all_pairs(spark, docs, no_docs):
    rng, rows = random.Random(5), []
    for i in range(60):
        text = words(i // 6, 90).split()
        for _ in range(rng.choice([0, 1, 2, 4, 9])):
            text[rng.randrange(90)] = "swap"
        rows.append((i, " ".join(text)))
    rows += [(d.doc_id + 100, d.text) for d in docs.collect() if d.doc_id]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for width, percent in ((3, 85), (5, 80)):
        got = near_duplicate_groups.group_near_duplicates(table, width, percent).collect()
        want = exact_groups(rows, width, percent)
        assert len(got) == len(rows)
        assert all((r.n_shingles, r.component_id) == want[r.doc_id] and r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicate_groups.group_near_duplicates(no_docs).count() == 0


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 8)).round(1)
    vectors[50:60] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [None] + [0.0] * 7), (302, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    want = set()
    for i in range(0, 200, 50):
        best = sorted((-int(whole[i] @ whole[j]), j) for j in range(200) if j != i)[:5]
        want |= {(i, k, j, -s) for k, (s, j) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.top_neighbours(table, F.col("vec_id") % 50 == 0).collect()} == want
    assert vector_search.top_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_vector_search_with_many_blocks(spark, monkeypatch):
    for name, size in (("BLOCK_ROWS", 90), ("BLOCK_QUERIES", 7), ("PACKS_A_TASK", 2)):
        monkeypatch.setattr(vector_search, name, size)
    whole = np.random.default_rng(3).integers(-300, 300, (400, 6))
    table = spark.createDataFrame([(i, (v / 256).tolist()) for i, v in enumerate(whole)], "vec_id long, embedding array<double>")
    want = set()
    for i in range(0, 400, 10):
        best = sorted((-int(whole[i] @ whole[j]), j) for j in range(400) if j != i)[:5]
        want |= {(i, k, j, -s) for k, (s, j) in enumerate(best, 1)}
    found = vector_search.top_neighbours(table, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == want
    # Blocks of rows stay where they are: what is sent to a task grows with the queries only.
    assert "row_values" not in found._jdf.queryExecution().toString()


def test_fingerprints(docs, no_docs):
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is None, -(r.doc_id or 0), r.text or ""))
    texts = [r.text or "" for r in rows]
    want = sorted(
        (r.doc_id or 0, len(t), hashlib.sha256((t[: len(t) - len(t) // 3] + n[: len(t) // 3]).encode()).hexdigest())
        for r, t, n in zip(rows, texts, texts[1:] + texts[:1])
    )
    got = fingerprints.fingerprint_edits(docs, 4).collect()
    assert sorted((r.doc_id or 0, r.n_chars, r.edited_sha256) for r in got) == want
    assert len({r.fingerprint for r in got if r.doc_id in (7, 8)}) == 1
    assert next(r for r in got if r.doc_id == 4).near_edited > 0.3
    assert fingerprints.fingerprint_edits(no_docs, 4).count() == 0
    one, other = fingerprints.PrefixHashes("abcdefgh" * 50), fingerprints.PrefixHashes("xx" + "abcdefgh" * 30 + "!")
    assert one.common_extension(0, other, 2) == 240 and one.common_extension(1, other, 2) == 0


def test_archives_round_trip(spark):
    page = "<p>" + words(4, 60) + "</p>"
    rows = [(5, "http://a/1", page), (3, "http://a/2", page), (9, None, page), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", "é" * 70_000)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(table)).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if page_id in (5, 9) else ("response", None))
    assert warc.read_archives(warc.write_archives(table.limit(0))).count() == 0


def test_broken_archives_are_refused():
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:x>", "WARC-Date": "2020-01-01T00:00:00Z"}
    record = warc.format_record(headers, b"abc")
    assert warc.parse_record(record).content == b"abc"
    for broken in (record.replace(b"Length: 3", b"Length: 4"), record.replace(b"WARC-Date", b"Date"), record[7:]):
        with pytest.raises(ValueError):
            warc.parse_record(broken)
    out = io.BytesIO()
    warc.write_archive(out, [record, record], b"WARC/1.1\r\n")
    assert len(list(warc.read_archive(io.BytesIO(out.getvalue())))) == 2
    for cut in (4, 12, len(out.getvalue()) - 3):
        with pytest.raises(ValueError):
            list(warc.read_archive(io.BytesIO(out.getvalue()[:cut])))


def test_mix_meets_its_targets(spark, no_docs):
    rows = [(i, words(i, 1 + i % 37), [None, "a", "b", "c"][i % 4], None) for i in range(800)]
    rows[5] = (5, None, "a", None)
    table = spark.createDataFrame(rows, DOCS)
    mix = mixing.mix_sources(table).collect()
    total = sum(r.size for r in mix)
    assert len(mix) == 800 and abs(sum({r.source: r.target for r in mix}.values()) - 1.5 * total) < 1e-6 * total
    for source in (None, "a", "b", "c"):
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 40 and own[0].target <= 2 * own[0].source_size
    assert sorted(r.copies for r in mix) == sorted(r.copies for r in mixing.mix_sources(table.repartition(7)).collect())
    assert mixing.apply_mix(table, mixing.mix_sources(table)).count() == sum(r.copies for r in mix)
    assert mixing.mix_sources(no_docs).count() == 0


def test_disguised_insults_are_restored_and_scored(spark):
    # Made-up training rows: documents with the word "scoundrel" count as toxic.
    rows, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        rows.append((i, words(i, 30) + (" scoundrel " if bad else " neighbour ") + words(i + 999, 20), "a", None))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    cases = ["you scoundrel", "you sc0undr3l", "you s c o u n d r e l", "you scouuuundrel", "you neighbour", "", None]
    table = spark.createDataFrame([(i, t, "a", "old") for i, t in enumerate(cases)], DOCS)
    got = [r.toxicity for r in sorted(toxicity.score_toxicity(table, model).collect(), key=lambda r: r.doc_id)]
    assert all(s > 0.5 for s in got[:4]) and all(s < 0.5 for s in got[4:])
    unlabelled = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(table, unlabelled).count() == 7


def test_fit_settles_where_words_part_the_labels():
    # One clean document among many toxic ones; each row has a constant and the strongest words.
    rows = np.array([[1.0, 4.0, 4.0, 4.0]] + [[1.0, 5.0, 5.0, 4.0]] * 49)
    labels = np.array([0] + [1] * 49)
    weights = toxicity._fit_logistic(rows, labels, float(np.log(49)))
    chance = 1 / (1 + np.exp(-rows @ weights))
    assert chance[0] < 0.5 < chance[1]
    assert np.abs(rows.T @ (chance - labels) + 0.1 * weights * [0, 1, 1, 1]).max() < 1e-4


def test_quality_from_several_groups(spark, monkeypatch):
    monkeypatch.setattr(quality, "GROUP_ROWS", 60)
    docs = spark.createDataFrame([(i, "good plain words " * (i % 7 + 2) if i % 3 else "#### 11 || " * (i % 5 + 2)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model).collect()
    assert all((r.quality_score >= quality.CUT_SCORE) == (r.doc_id % 3 > 0) for r in scored)


def test_quality_shuffles_measures_instead_of_texts(spark):
    docs = spark.createDataFrame([(i, "some plain words") for i in range(20)] + [(None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    rows = quality.labelled_measures(docs, labels)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.index("SortMergeJoin") < plan.index("Exchange") < plan.index("MapInArrow")
    assert 0 < rows.count() < 20 and all(len(r.found) == quality.MEASURES for r in rows.collect())


def test_quality_ranks_held_out_documents(spark):
    rows = [(i, words(i, 50) if i % 3 else "### $$$ " * 30 + words(i, 5), "a", None) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    held = [r for r in scored if r.doc_id < 300 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert held and all((r.quality_score >= quality.CUT_SCORE) == (r.doc_id % 3 > 0) for r in held)
    assert all(0 <= r.quality_score <= 1 for r in scored) and len(scored) == 302


def test_surrogates_are_consistent_distinct_and_complete(spark, no_docs):
    # All personal data below is made up for the test.
    texts = [
        "mail ann.lee@shop.example.com or +1 (212) 555-0101 now", "again ann.lee@shop.example.com!", "card 4111 1111 1111 1111, host 10.1.2.3",
        'token = "0123456789abcdef0123" and password=hunter2hunter2', "Mrs. Jane Miller met Mr. Miller", "nothing 2.0 here", "", None,
    ]
    docs = spark.createDataFrame([(i, t, "a", None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert [got[i].n_replaced for i in range(8)] == [2, 1, 2, 2, 2, 0, 0, 0]
    mails = [re.findall(r"[\w.]+@[\w.]+", got[i].text)[0] for i in (0, 1)]
    assert mails[0] == mails[1] != "ann.lee@shop.example.com"
    assert re.fullmatch(r"card 4\d{3} \d{4} \d{4} \d{4}, host \d+\.\d+\.\d+\.\d+", got[2].text) and "1111 1111" not in got[2].text
    assert re.fullmatch(r'token = "[0-9a-f]{20}" and password=[a-z0-9]{14}', got[3].text) and "hunter" not in got[3].text
    assert re.fullmatch(r"Mrs\. (\w+) (\w+) met Mr\. \2", got[4].text)
    assert [got[i].text for i in (5, 6, 7)] == ["nothing 2.0 here", "", None]
    many = spark.range(3000).select(F.concat(F.lit("1.1."), (F.col("id") / 250).cast("int"), F.lit("."), F.col("id") % 250).alias("value"))
    assigned = surrogates.assign_surrogates(many, "key").collect()
    assert len({r.surrogate for r in assigned}) == 3000 and not {r.surrogate for r in assigned} & {r.value for r in assigned}
    assert surrogates.replace_personal_data(no_docs, "key").count() == 0


def test_a_family_keeps_one_surname_however_many_members(spark):
    # Made-up names: 60 men of one family, more than there are common given names, and one woman.
    given = ["".join(p) for p in itertools.product(["Al", "Be", "Co", "Du", "Ed"], ["bert", "mund", "win", "ric"], ["", "o", "us"])]
    texts = [f"Mr {g} Smith called" for g in given] + ["Mr Smith called", "Mrs Jane Smith called"]
    docs = spark.createDataFrame([(i, t, "a", None) for i, t in enumerate(texts)], DOCS)
    got = [r.text.split()[:-1] for r in surrogates.replace_personal_data(docs, "key").collect()]
    assert len({name[-1] for name in got}) == 1 and got[0][-1] != "Smith"
    assert len({tuple(name) for name in got}) == len(texts)


def test_long_names_bare_repeats_and_plain_phone_numbers_are_replaced(spark):
    # All names and numbers are made up for the test.
    named = "Mrs Anna Maria Lopez wrote. Lopez's friend met Anna Lopez; LopezX and Annabel stay. Mr J. O'Brien-Lopez too, O'Brien said."
    phones = ["212-555-0187", "1 212 555 0187", "212.555.0187", "8 495 123-45-67", "8 (495) 123-45-67", "030 12345678", "0171-1234567", "01 23 45 67 89"]
    plain = "Lopez, 2024-01-02, 01.02.2024 12:30, 01-02-2024, 1,212,555 of 100-200, version 10.212.555"
    texts = [named, *(f"call {p}." for p in phones), plain]
    docs = spark.createDataFrame([(i, t, "a", None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    word = r"([^\W\d_]+)"
    pattern = rf"Mrs {word} {word} {word} wrote\. \3's friend met \1 \3; LopezX and Annabel stay\. Mr [A-Z]\. {word}-\3 too, \4 said\."
    assert re.fullmatch(pattern, got[0].text) and not re.search(r"Anna |Maria|Lopez\b|Brien|J\.", got[0].text)
    assert got[0].n_replaced == 5
    for i, phone in enumerate(phones, 1):
        assert re.fullmatch(re.sub(r"\d", r"\\d", re.escape(f"call {phone}.")), got[i].text) and phone not in got[i].text
    assert got[len(texts) - 1].text == plain


@pytest.fixture(scope="module")
def scoundrels(spark):
    # Made-up training rows: documents with the word "scoundrel" count as toxic.
    rows = [(i, f"{words(i, 30)} you are a {'scoundrel' if i % 4 == 0 else 'neighbour'} and a friend of a man {words(i + 999, 9)}", "a", None) for i in range(400)]
    return toxicity.fit_toxicity(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"))


def test_very_many_unknown_words_are_no_evidence(spark, scoundrels):
    many = " ".join("q" + "".join(p) for p in itertools.product("bcdfghjklmnpqrtvwxyz", repeat=4))
    scored = toxicity.score_toxicity(spark.createDataFrame([(1, many, "a", None), (2, "", "a", None)], DOCS), scoundrels).collect()
    assert scored[0].toxicity == scored[1].toxicity < 0.5


def test_spaced_and_doubled_letters_are_read_as_words(spark, scoundrels):
    # Made-up disguises of a mild insult.
    assert toxicity.restore("a s c o u n d r e l", scoundrels.letters) == "a scoundrel"
    texts = ["a s c o u n d r e l", "s c 0 u n d r e l", "a $ c o u n d r e l.", "scouundrel", "a n e i g h b o u r"]
    table = spark.createDataFrame([(i, t, "a", None) for i, t in enumerate(texts)], DOCS)
    got = [r.toxicity for r in sorted(toxicity.score_toxicity(table, scoundrels).collect(), key=lambda r: r.doc_id)]
    assert all(s > 0.5 for s in got[:4]) and got[4] < 0.5


def test_names_without_a_listed_title_and_ordinary_capitals(spark):
    # All names below are made up for the test.
    texts = {
        1: "Dr. Jane Miller met Miss Ann Lee and Prof. Hugo Blank. Anna Lopez came; Lopez left.",
        2: "Mr Smith The Company said The Company is fine. Smith agreed.",
        3: "Hello World. The New York Times and Green Tea, Peter said.",
        4: "Anna " + "Lopez " * 100_000,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert not re.search("Jane|Miller|Ann |Lee|Hugo|Blank|Anna|Lopez", got[1].text)
    came, left = re.fullmatch(r"Dr\. .* met Miss .* and Prof\. .*\. (.*) came; (.*) left\.", got[1].text).groups()
    assert came.split()[1] == left
    assert re.fullmatch(r"Mr (\w+) The Company said The Company is fine\. \1 agreed\.", got[2].text) and "Smith" not in got[2].text
    assert got[3].text == texts[3] and got[3].n_replaced == 0
    assert "Lopez" not in got[4].text


def test_doubled_letters_are_read_as_on_the_likeliest_path():
    letters = toxicity.letter_model(np.random.default_rng(3).integers(0, 90, (toxicity.N,) * 3))

    def cost(word, kept):
        codes = [0, 0, *toxicity._codes(word).tolist(), 0]
        return sum(letters[a, b, c] for a, b, c in zip(codes, codes[1:], codes[2:])) - 4.0 * (len(kept) - len(word))

    for word in ("aabb", "letter", "bookkeeper", "oops", "ballroom", "access"):
        readings = {""}
        for _, run in itertools.groupby(word):
            run = "".join(run)
            readings = {r + x for r in readings for x in {run, run[0]}}
        assert toxicity.restore(word, letters.tolist()) == max(readings, key=lambda r: cost(r, word))


def test_columns_are_computed_from_slices_of_a_megabyte(spark):
    docs = spark.createDataFrame([(i, "x" * 400_000) for i in range(12)], "doc_id long, text string").coalesce(1)
    sized = add_columns(docs, "held long", lambda rows: [[sum(map(len, rows.column("text").to_pylist()))] * rows.num_rows])
    assert [r.held for r in sized.select("held").collect()] == [800_000] * 12
