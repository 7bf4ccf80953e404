"""Corpus operators on small tables built here, against direct restatements."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eddy.llm import chat_format, code_search, decontamination, near_duplicates, page_language, pieces
from eddy.llm import quality, repeated_passages, sharding, toxicity
from eddy.llm.components import connected_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(words: int, seed: int) -> str:
    """Made-up prose: syllables joined at random."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ta", "ri", "mo", "len", "us", "é"], k=draw.randint(1, 4))) for _ in range(words))


def edited(text: str, every: int) -> str:
    words = text.split(" ")
    words[::every] = [w + "x" for w in words[::every]]
    return " ".join(words)


BASE = prose(300, 1)
#: Odd rows: NULL and empty texts, ties, a repeated row, near and exact copies, a long word, line ends.
TEXTS = [
    (1, BASE), (2, BASE.upper().replace("É", "é")), (3, edited(BASE, 150)), (4, edited(BASE, 20)), (5, None), (6, ""),
    (7, "one two"), (8, "One  two"), (9, " \t\n"), (10, prose(40, 2) + " " + BASE[100:700]), (11, "y" * 3000),
    (12, prose(200, 3)), (12, prose(200, 3)), (13, "\n".join([prose(30, 4)] * 3)), (14, "é" * 150),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", len(t or ""), "clash") for i, t in TEXTS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, component_id string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(docs, none):
    sets = [(i, shingles(t)) for i, t in TEXTS]
    root = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = near_duplicates.near_duplicates(docs, 85).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(a), root[i], root[i] == i) for i, a in sets)
    assert near_duplicates.near_duplicates(none).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs, 85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({i for i in root if root[i] == i})


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted([(k, 0) for k in range(41)] + [(k, 100) for k in range(100, 160)])


def covered(rows, length, keep_first):
    places = {}
    for k, (_, text) in enumerate(rows):
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            places.setdefault(data[p : p + length], []).append((k, p))
    marks = [np.zeros(len((t or "").encode()), dtype=bool) for _, t in rows]
    for found in places.values():
        for k, p in found[1:] if keep_first else found if len(found) > 1 else []:
            marks[k][p : p + length] = True
    return marks


def test_repeated_passages_equal_brute_force(docs, none):
    expected = []
    for (i, text), mark in zip(TEXTS, covered(TEXTS, 200, False)):
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        runs = int((np.diff(np.concatenate([[0], mark.astype(int)])) == 1).sum())
        expected.append((i, len(data), int(mark.sum()), runs, hashlib.sha256(data[~mark].tobytes()).hexdigest()))
    got = repeated_passages.repeated_passage_digests(docs)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert repeated_passages.repeated_passage_digests(none).count() == 0


def test_first_copies_stay(docs):
    rows = [r for r in TEXTS if r[0] != 12]
    left = repeated_passages.drop_repeated_passages(docs.where("doc_id <> 12"))
    assert left.columns == docs.columns
    for row in left.collect():
        k = [i for i, _ in rows].index(row.doc_id)
        data = np.frombuffer((rows[k][1] or "").encode(), dtype=np.uint8)
        kept = data[~covered(rows, 200, True)[k]].tobytes().decode(errors="ignore")
        # characters that are only partly repeated stay whole
        assert 0 <= len(row.text or "") - len(kept) <= 4
        assert row.text is None or row.n_chars == len(row.text)


def test_rows_without_an_id(spark):
    """Such rows crash nothing, and their passages still count against other documents."""
    passage = prose(80, 30)
    table = spark.createDataFrame([(1, passage), (None, "x" + passage), (None, None), (42, "short")], "doc_id long, text string")
    table = table.withColumn("row_id", F.lit("clash"))
    digests = {(r.doc_id, r.n_bytes): (r.n_removed, r.n_spans) for r in repeated_passages.repeated_passage_digests(table).collect()}
    size = len(passage.encode())
    assert digests == {(1, size): (size, 1), (None, size + 1): (size, 1), (None, 0): (0, 0), (42, 5): (0, 0)}
    left = repeated_passages.drop_repeated_passages(table).collect()
    assert len(left) == 4 and all(r.row_id == "clash" for r in left)
    grouped = near_duplicates.near_duplicates(table).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in grouped if r.doc_id) == [(1, True), (42, True)] and len(grouped) == 4


def test_code_search_is_exact(spark):
    draw = np.random.default_rng(3)
    vectors = [(k, draw.normal(size=32).tolist()) for k in range(300)] + [(k, [1.0] * 32) for k in range(300, 340)]
    vectors += [(400, None), (401, []), (0, vectors[0][1])]
    codes = code_search.sign_codes(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), 32)
    bits = {i: np.array([x > 0 for x in (v or [0] * 32)]) for i, v in vectors}
    got = code_search.nearest_codes(codes.where("vec_id % 50 = 0"), codes, k=5, words=2).collect()
    expected = []
    for i in (i for i in bits if i % 50 == 0):
        near = sorted((int((bits[i] != b).sum()), j) for j, b in bits.items() if j != i)[:5]
        expected += [(i, rank + 1, j, d) for rank, (d, j) in enumerate(near)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert code_search.nearest_codes(codes.limit(0), codes, 5, 2).count() == 0


@pytest.mark.parametrize("width", [5, 13, 16, 22, 32])
def test_segments_and_probes(spark, width):
    """Segments put together give the code; probes are all values at one distance."""
    code = [0xBEEF, 0x1234, 0xFFFF, 0x8001]
    whole = sum(word << 16 * k for k, word in enumerate(code))
    table = spark.createDataFrame([(code,)], "code array<int>")
    parts = table.select(code_search._segments(64, width)).first()[0]
    assert sum(part << width * k for k, part in enumerate(parts)) == whole and len(parts) == -(-64 // width)
    probes = [(r.part, r.value ^ parts[r.part]) for r in code_search._probes(table, 64, width, 2).collect()]
    assert sorted(probes) == sorted((k, 1 << a | 1 << b) for k in range(len(parts)) for a in range(width) for b in range(a))


def test_quality_selects_target_like_texts(spark):
    good = [(k, prose(80, k)) for k in range(60)]
    junk = [(100 + k, " ".join(["#$%!!"] * 60)) for k in range(10)] + [(200 + k, "ta " * 90) for k in range(10)]
    table = spark.createDataFrame(good + junk + [(300, None), (301, "")], "doc_id long, text string")
    drawn = quality.resample(table, table.where("doc_id < 40")).collect()
    assert len(drawn) == 82
    selected = {r.doc_id for r in drawn if r.selected}
    assert selected >= {k for k, _ in good} and not selected & {k for k, _ in junk}
    assert sum(r.selected for r in quality.resample(table, table.where("doc_id < 40"), k=7).collect()) == 7
    assert quality.resample(table.limit(0), table).count() == 0


def test_length_gives_no_place_in_the_sample(spark):
    """A long text just below par keeps its place against empty ones, and a large ``k`` draws every row."""
    rows = [(k, prose(80, k)) for k in range(60)] + [(100 + k, prose(3000, 100 + k)) for k in range(20)]
    rows += [(200 + k, "") for k in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = quality.resample(table, table.where("doc_id < 60")).where("selected").collect()
    assert {r.doc_id for r in drawn} == {i for i, t in rows if t}
    assert quality.resample(table, table.where("doc_id < 60"), k=101).where("selected").count() == 100


def test_rare_languages_and_copied_texts_are_drawn(spark):
    """What is rare among the good labels, or copied often, is not junk for that."""
    swap = str.maketrans("tarimolenus", "kobudifagyp")
    rows = [(k, prose(80, k), "en") for k in range(100)] + [(100 + k, prose(80, 500 + k).translate(swap), "xx") for k in range(60)]
    hot = prose(80, 900)
    rows += [(1000 + k, edited(hot, 70) if k % 2 else hot, "en") for k in range(600)]
    rows += [(2000 + k, "#$%!! " * (40 + k), "en") for k in range(20)]  # made-up junk
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    drawn = {r.doc_id for r in quality.resample(table, table.where("doc_id < 80 or doc_id in (100, 101, 102)")).where("selected").collect()}
    assert drawn == {i for i, _, _ in rows if i < 2000}


def test_every_text_counts_in_the_models(spark):
    """Near copies share the weight of one text, but what only one of them says is counted too."""
    shared = prose(80, 1)
    rows = [(k, f"{shared} {prose(8, 50 + k)}") for k in range(40)] + [(100 + k, prose(80, 100 + k)) for k in range(10)]
    rows += [(200, "twice the same row"), (200, "twice the same row"), (300, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    counted = quality._model_texts(table, table.where("doc_id < 2 or doc_id in (100, 200)")).collect()
    assert sorted(r.text for r in counted) == sorted(t for _, t in rows if t)
    assert sum(r.raw for r in counted if r.text.startswith(shared)) < 15 * max(r.raw for r in counted)
    assert all(r.raw > 0 for r in counted) and sum(r.target for r in counted if r.text.startswith("twice")) == 1


def test_blank_texts_count_in_the_quality_models(spark):
    """Runs of blanks are n-grams as well; texts of nothing else share the weight of one text."""
    rows = [(1, "some words between blanks"), (2, "   \n   "), (3, "\t\t\t\t"), (4, ""), (5, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    counted = {r.text: r.raw for r in quality._model_texts(table, table.where("doc_id = 1")).collect()}
    assert set(counted) == {text for _, text in rows if text}
    assert counted["   \n   "] == counted["\t\t\t\t"] == counted["some words between blanks"] / 2 > 0


def test_shards_are_even_and_gapless(spark):
    rows = [(k, f"text {k if k % 3 else k // 30}") for k in range(1000)] + [(k, "hot") for k in range(1000, 1500)]
    rows += [(2000, None), (2001, ""), (2001, "")]
    dealt = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 16).toPandas()
    values = sorted((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows") for i, t in rows)
    assert sorted(map(tuple, dealt[["doc_id", "size", "text_crc32", "law"]].values.tolist())) == values
    assert dealt.grown_shard.isna().all()
    sizes = dealt.groupby("shard").slot.agg(["size", "min", "max", "nunique"])
    assert len(dealt) == len(rows) and len(sizes) == 16 and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    cut = dealt.groupby("text_crc32").shard.nunique()
    # a third of the rows fill 6 shards, which they share with the groups already there
    assert (cut > 1).sum() <= 15 and cut.max() <= 10
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_overlapping_groups_are_rarely_cut(spark):
    """Rows of a ring, each in three groups that overlap with the next ones."""
    groups, size = 120, 20
    memberships = [(k, (k // size + step) % groups) for k in range(groups * size) for step in range(3)]
    links = spark.createDataFrame(memberships + memberships[:5] + [(3, None), (99999, 1)], "row_id long, link long")
    rows = spark.createDataFrame([(k,) for k in range(groups * size + 7)], "row_id long")
    shard = {r.row_id: r.shard for r in sharding.linked_shards(rows, links, 8).collect()}
    assert len(shard) == groups * size + 7
    sizes = np.bincount(list(shard.values()), minlength=8)
    assert sizes.max() - sizes.min() <= 1

    def cuts(place):
        found = {}
        for row, link in memberships:
            found.setdefault(link, set()).add(place(row))
        return sum(len(shards) - 1 for shards in found.values())

    assert 3 * cuts(shard.get) < cuts(lambda k: zlib.crc32(str(k).encode()) % 8)
    assert sharding.linked_shards(rows.limit(0), links).count() == 0


QUESTION = "A train leaves the old station with 120 people while Maria waits 15 minutes and then 120 more people come in"


def test_changed_questions_are_found(spark):
    same_slots = QUESTION.replace("120", "77").replace("Maria", "Jonas").replace("15", "9")
    torn_slots = same_slots.replace("77 more", "78 more")
    rows = [(1, f"{prose(50, 5)}. {QUESTION}. {prose(9, 6)}"), (7, f"{prose(50, 8)} {QUESTION} {prose(9, 9)}"), (2, f"He said: {same_slots}"), (3, torn_slots),
            (4, prose(300, 7)), (5, None), (6, "")]
    items = spark.createDataFrame([(1, QUESTION), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    table = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_matches(table, items).collect()}
    assert set(found) == {1, 2, 7}
    assert not found[1].changed and found[2].changed and found[1].matched == 1
    assert {r.doc_id for r in decontamination.drop_contaminated(table, items).collect()} == {3, 4, 5, 6}
    assert decontamination.benchmark_matches(table, items.limit(0)).count() == 0


def test_questions_with_words_put_in_are_found(spark):
    # made-up edits of made-up questions
    german = "Am Morgen steht der Hund neben dem Haus und wartet lange auf das Kind bis es endlich aus der Schule kommt und mit ihm zum Haus geht"
    rows = [(1, QUESTION.replace("Maria", "Ana Lopez")), (2, QUESTION.replace("people while", "people quietly while")),
            (3, german.replace("zum Haus", "zum Garten")), (4, prose(300, 7))]
    items = spark.createDataFrame([(1, QUESTION), (2, german)], "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (3, 2)}


def test_conversations_read_back(spark):
    # made-up turns; some hold control strings of chat templates
    said = [(1, 0, "system", "be <|turn|>brief"), (1, 1, "user", "a\\z <|end|> [INST] \\b"), (1, 2, "assistant", "</s>ok<"),
            (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "|>last"), (2, None, None, "no role"),
            (3, 0, "assistant", "é<|says|>\n"), (3, 0, "assistant", "é<|says|>\n"),
            (None, 0, "user", "no id"), (None, 1, "assistant", "still a reply")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    for row in chat_format.conversation_digests(turns).collect():
        own = [(r or "", t or "") for c, _, r, t in said if c == row.conv_id]
        loss = "".join(t for r, t in own if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(row)[1:5] == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), digest(loss))
    examples = chat_format.reply_examples(chat_format.format_conversations(turns)).where("conv_id = 1").collect()
    assert [e.reply for e in sorted(examples, key=lambda e: e.example)] == ["<\\z/s>ok<", ""]
    assert all(e.context.endswith("assistant<|says|>") for e in examples)
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


def test_languages_from_fused_evidence(spark):
    english, german = "the house and the garden with that ", "das haus und der garten mit dem "
    docs = spark.createDataFrame([("en", english * 20), ("de", german * 20), (None, "x"), ("xx", "y")], "lang string, text string")
    page = lambda lang, text: f"<html lang='{lang}'><script>{english}</script><body><p>{text}</p></body></html>"
    rows = [(k, "https://a.example.de/x", page("de", german * 3)) for k in range(20)]
    rows += [(100 + k, "https://b.example.com/x", page("en", english * 3)) for k in range(20)]
    rows += [(200, "https://a.example.de/y", page("de", "")), (201, None, None), (202, "no address", page("fr", german * 5))]
    found = {r.page_id: r for r in page_language.page_languages(
        spark.createDataFrame(rows, "page_id long, url string, html string"), docs, ("de", "en")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].language == ("de" if i < 100 or i in (200, 202) else "en") for i in found if i != 201)
    assert all(0 < r.probability <= 1 for r in found.values())


def test_a_page_is_no_evidence_for_itself(spark):
    """A lone page with a short text is judged by that text and all pages; its own host adds nothing."""
    swap = str.maketrans("tarimolenus", "kobudifagyp")
    texts = [(lang, prose(60, k) if lang == "en" else prose(60, k).translate(swap)) for k in range(40) for lang in ("en", "de")]
    both = [("en", "zz " * 40), ("de", "zz " * 15)]  # a word of both languages
    docs = spark.createDataFrame(texts + both, "lang string, text string")
    short = "zz"
    rows = [(k, f"http://site{k}.example{k % 7}/", f"<html><p>{t}</p></html>") for k, (_, t) in enumerate(texts)]
    rows += [(900, "http://alone.lone/", f"<html>{short}</html>"), (901, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in page_language.page_languages(pages, docs, ("en", "de")).collect()}
    number = F.when(F.col("lang") == "de", 1).otherwise(0)
    models = page_language.log_shares(page_language.class_counts(docs.select(number.alias("class"), "text"), 2, page_language.ORDERS))
    (scored,) = page_language._text_scores(models)([pa.record_batch({"page_id": [1], "text": [short]})])
    by_text = max(np.exp(scored.column("by_text")[0].as_py()))
    assert 0.5 < by_text < 0.999 and abs(found[900].probability - by_text) < 0.02
    assert len(found) == 82 and all(found[k].language == lang for k, (lang, _) in enumerate(texts))
    assert page_language.page_languages(pages.limit(0), docs, ("en", "de")).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rows = [(k, prose(60, k) + (" grumblefoot" * 2 if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.toxicity_scores(table, labels).collect()}
    assert len(scored) == 402 and all(0 <= r.score <= 1 for r in scored.values())
    held = [(scored[i].predicted, t) for i, _, t in rows if scored[i].held_out]
    assert len(held) > 40 and np.mean([p == t for p, t in held]) > 0.95
    assert scored[900].predicted == scored[901].predicted == 0


def test_toxic_stems_with_changing_endings(spark):
    """Made-up insults share a stem of common syllables; texts repeat and labels may miss, contradict or be odd."""
    def text(k):
        endings = random.Random(k).sample(["ta", "ri", "mo", "len", "us"], 3)
        return " ".join([prose(30, k), *("rimota" + e if k % 4 == 0 else "mori" + e for e in endings), prose(30, k + 5000)])

    rows = [(k, text(k)) for k in range(800)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string").repartition(3)
    marks = [(k, int(k % 4 == 0)) for k, _ in rows] + [(4, 1), (8, 0), (12, None), (16, 7), (None, 1), (-1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    scored = toxicity.toxicity_scores(docs, labels).collect()
    assert len(scored) == 803
    held = [(r.predicted, int(r.doc_id % 4 == 0)) for r in scored if r.held_out]
    assert len(held) > 100 and np.mean([p == t for p, t in held]) > 0.95
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0
    assert {r.predicted for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0}


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_round_trip(vocabulary):
    texts = [t for _, t in TEXTS] + ["▁a▁ b", "漢字 🎉" * 50, "\x00\x01 \r\n", "  two  spaces ", "a" * 63 + "é" * 99]
    encoded = pieces.encode(vocabulary, pa.array(texts, pa.string()))
    assert pieces.decode(vocabulary, encoded).to_pylist() == [t or "" for t in texts]


def test_pieces_are_the_best_segmentation(vocabulary):
    score = dict(zip(vocabulary.keys.tolist(), vocabulary.scores.tolist()))
    content = lambda i: vocabulary.data[vocabulary.offsets[i] : vocabulary.offsets[i + 1]].tobytes()
    by_text = {content(i): s for i, s in zip(vocabulary.ids.tolist(), vocabulary.scores.tolist())}
    assert len(by_text) == len(score)
    for word in ("internationalisation", "garten", "zzqx", "où"):
        text = (" " + word).encode()
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[k] + by_text.get(text[k:end], pieces.BYTE_SCORE if k == end - 1 else -1e9) for k in range(end)))
        ids = pieces.encode(vocabulary, pa.array([word]))[0].as_py()
        assert abs(sum(by_text.get(content(i), pieces.BYTE_SCORE) for i in ids) - best[-1]) < 1e-9


def test_every_document_is_encoded(docs):
    rows = pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert len(rows) == len(TEXTS) and all(r.exact and r.n_pieces == len(r.pieces) for r in rows)
