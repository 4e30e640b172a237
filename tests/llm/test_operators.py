"""Each corpus operator against a plain version of what it computes, over small
made-up rows with nulls, empty and long texts, ties and repeated rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from curata.llm import alignment, chat, common_lines, decontaminate, exact_dedup, huffman, language, mixing, near_dedup, quality, token_counts, token_files, warc, whitening

SCHEMA = "doc_id long, text string, lang string, source string, hash string, n int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdeéß"), rng.integers(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(words, n))
    base = text(200).split()
    near = []
    for i in range(25):
        own = list(base)
        for at in rng.integers(0, 200, i % 6):
            own[at] = f"new{i}"
        near.append(" ".join(own))
    odd = [None, "", " ", "one", "ONE", "a  b\n\nc ", "a b c", "a\tb c", "<|endoftext|> x<|endoftext|>", "ab " * 3000, "İI é́ it's I'LL  ' s.,", text(5000)]
    rows = list(enumerate([*odd, *near, *near[:3], *[text(int(n)) for n in rng.integers(1, 60, 40)]]))
    return [*rows, (None, "without an id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    """With columns whose names the operators use for their own."""
    rows = [(i, t, ["xx", "yy", None][k % 3], [None, "b", "a"][k % 3], "h", k) for k, (i, t) in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "n")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r[0]: tuple(r[1:]) for r in df.collect() if r[0] is not None}


@pytest.mark.parametrize("options", [{}, {"bucket_entries": 4, "hash_bits": 5}])
def test_exact_duplicates(docs, nothing, options):
    groups = defaultdict(list)
    for i, text in made_up_texts():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {}
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected |= {i: (keep, len(ids), i == keep, digest) for i in ids if i is not None}
    assert by_id(exact_dedup.exact_duplicates(docs, **options)) == expected
    assert exact_dedup.exact_duplicates(nothing, **options).count() == 0


def test_overfull_buckets_split_and_keep_ranges(docs):
    index = exact_dedup.build_index(docs, bucket_entries=4).toPandas()
    assert index.groupby(["depth", "bucket"]).size().max() <= 4
    spans = index.groupby(["depth", "bucket"]).hash.agg(["min", "max"]).sort_values("min")
    assert (spans["max"].to_numpy()[:-1] < spans["min"].to_numpy()[1:]).all()


def test_documents_find_their_entry_through_the_directory(docs):
    index = exact_dedup.build_index(docs, bucket_entries=4)
    directory, depth = exact_dedup.build_directory(index)
    assert exact_dedup.look_up(docs, index, directory, depth).count() == docs.count()
    slots = directory.orderBy("slot").collect()
    assert depth > 0 and len({r.slot for r in slots}) == len(slots)
    wrong = directory.withColumn("bucket", directory.bucket + 1)
    assert exact_dedup.look_up(docs, index, wrong, depth).count() == 0


def test_contamination(spark, docs, nothing):
    texts = dict(made_up_texts())
    found = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    passage = " ".join(found(texts[12])[40:70])
    items = [(1, passage), (2, passage.upper() + " and more"), (3, "A, b"), (4, None), (5, ""), (5, "one"), (None, "a b c")]
    windows = defaultdict(set)
    for item, text in items:
        own = found(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[i : i + 13])].add(item)
    expected = {}
    for i, text in texts.items():
        own, hit, of = found(text), set(), set()
        for window, ids in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    of |= ids - {None}
        listed = ",".join(sorted(map(str, of)))
        expected[i] = (len(own), len(hit), len(of), hashlib.sha256(listed.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(own))
    expected.pop(None)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sum(v[-1] for v in expected.values()) > 10
    assert by_id(decontaminate.contamination(docs, benchmark)) == expected
    assert decontaminate.contamination(nothing, benchmark).count() == 0
    assert not decontaminate.contamination(docs, benchmark.limit(0)).filter("n_hit > 0 or contaminated").count()
    kept = decontaminate.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {None} == {i for i, v in expected.items() if not v[-1]}


def test_near_duplicates(docs, nothing):
    sets = {}
    for i, text in made_up_texts():
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        if i is not None:
            sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert by_id(near_dedup.near_duplicates(docs)) == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(set(group.values())) < len(group) - 10
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_near_duplicates_in_a_loose_family(spark, monkeypatch):
    """Made-up variants of one text, mostly too different for a link.  With a low
    limit for rare shingles, links are found through rare and common ones."""
    monkeypatch.setattr(near_dedup, "RARE", 2)
    rng = np.random.default_rng(3)
    base, rows = [f"w{i}" for i in range(150)], []
    for i in range(90):
        own = list(base)
        for at in rng.choice(15, i % 7, replace=False):
            own[at * 10] = f"x{rng.integers(40)}"
        rows.append((i, " ".join(own)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(146)} for i, t in rows}
    group = {i: i for i in sets}
    for a, b in [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {i: new if g == old else g for i, g in group.items()}
    found = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert 10 < len(set(group.values())) < 80


def test_token_counts(docs, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    expected = [(i or -1, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in made_up_texts()]
    rows = token_counts.token_counts(docs, file).collect()
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in rows) == sorted(expected)
    assert all(r.over_limit == (r.n_tokens > 512) for r in rows)
    assert token_counts.token_counts(nothing, file).count() == 0


def test_token_files_read_back(spark, docs, nothing, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start, expected = Tokenizer.from_file(file), 0, []
    for i, text in sorted(made_up_texts(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    token_files.write_token_files(docs, file, f"{scratch_dir}/a")
    assert [tuple(r) for r in token_files.read_token_digests(spark, f"{scratch_dir}/a").orderBy("start").collect()] == expected
    ids = {r.start: r.ids for r in token_files.read_token_ids(spark, f"{scratch_dir}/a").collect()}
    assert all(zlib.crc32(np.array(ids[s], "<u4").tobytes()) == crc for _, s, _, crc in expected)
    token_files.write_token_files(nothing, file, f"{scratch_dir}/b")
    assert token_files.read_token_digests(spark, f"{scratch_dir}/b").count() == 0


@pytest.mark.parametrize(("n", "symbols"), [(0, 3), (1, 3), (700, 2), (5000, 300), (60_000, 49_409)])
def test_huffman_round_trip(n, symbols):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n) - 1, symbols - 1)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=symbols))
    data, checkpoints = huffman.encode(ids, huffman.canonical_codes(lengths), lengths)
    assert (huffman.decode(data, n, checkpoints, huffman.decoding_table(lengths)) == ids).all()
    assert lengths.max() <= huffman.LIMIT


def test_huffman_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert huffman.code_lengths(counts).tolist() == [7, 7, 6, 5, 4, 3, 2, 1]
    short = huffman.code_lengths(counts, 4)
    assert short.max() == 4
    assert sum(0.5**short) == 1


def test_quality_of_held_out_rows(spark, nothing):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(200)]
    good = lambda: " ".join(rng.choice(words, 80)) + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in rng.choice(words, 30))
    rows = [(i, (good if i % 3 else bad)(), int(i % 3 > 0)) for i in range(400)] + [(400, None, None), (401, "", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.quality_scores(table, table.select("doc_id", "quality")).toPandas().set_index("doc_id")
    held_out = [i for i, _, label in rows[:400] if zlib.crc32(str(i).encode()) % 5 == 0]
    assert scored.held_out[:400].sum() == len(held_out) > 50
    assert all(scored.predicted[i] == int(i % 3 > 0) for i in held_out)
    assert scored.score.between(0, 1).all() and len(scored) == 402
    assert quality.quality_scores(nothing, table).count() == 0
    unlabelled = quality.quality_scores(table, table.limit(0)).collect()
    assert {r.score for r in unlabelled} == {0.5}


def test_languages(spark, nothing):
    rng = np.random.default_rng(5)
    syllables = {"xx": ["ba", "do", "ki", "mu"], "yy": ["stra", "ö", "lent", "gri"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(30))
    rows = [(i, text("xx" if i % 2 else "yy"), "xx" if i % 2 else "yy") for i in range(80)]
    train = spark.createDataFrame([*rows[:40], (90, None, "xx"), (91, "text", None)], "doc_id long, text string, lang string")
    test = spark.createDataFrame([*rows[40:], (92, None, None), (93, "12 + 3", None), (94, text("xx") * 60, "xx")], train.schema)
    found = by_id(language.identify(test, language.train(train)))
    assert {i: found[i][0] for i, _, _ in rows[40:]} == {i: lang for i, _, lang in rows[40:]}
    assert (found[92], found[93], found[94][0]) == (("und", 0.0), ("und", 0.0), "xx")
    assert {v[0] for v in by_id(language.identify(test, language.train(nothing))).values()} == {"und"}


def test_languages_are_learned_from_any_part_of_a_text(spark):
    """Made-up documents that all open with the same long notice."""
    rng, notice = np.random.default_rng(6), "all rights reserved " * 150
    text = lambda parts: " ".join("".join(rng.choice(parts, 3)) for _ in range(900))
    rows = [(i, notice + text(["ba", "do", "ki"] if i % 2 else ["ul", "en", "az"]), "xx" if i % 2 else "yy") for i in range(60)]
    parser = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), excerpt=500)
    assert parser.predict([text(["ba", "do", "ki"]), text(["ul", "en", "az"])])[0] == ["xx", "yy"]


def longest_phrases(text: str, sample: str) -> int:
    n, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        n, at = n + 1, end
    return n


def test_phrases_are_the_longest_known():
    parser = language.CrossParser({"xx": "abcabdabce"})
    text = "abcexabdabcab"
    assert parser.phrases([parser.read(text)]).tolist() == [[longest_phrases(text, "abcabdabce")]]


def test_phrases_of_long_texts_in_several_languages(monkeypatch):
    """Phrases cross the stretches in which texts are read, also where a text repeats
    itself so that two readings of it never agree."""
    monkeypatch.setattr(language, "STRETCH", 50)
    rng = np.random.default_rng(8)
    draw = lambda letters, n: "".join(rng.choice(list(letters), n))
    samples = {"xx": draw("abcd", 600), "yy": draw("cdefg", 500) + "abab" * 20, "zz": "ab" * 40}
    texts = [draw("abcdefg", n) for n in (1, 49, 50, 51, 730)] + ["ab" * 300, samples["xx"][100:400], "q" * 120, draw("ab", 1000)]
    parser = language.CrossParser(samples)
    expected = [[longest_phrases(t, samples[name]) for name in parser.languages] for t in texts]
    assert parser.phrases([parser.read(t) for t in texts]).tolist() == expected


def test_scripts_of_many_letters_take_little_memory():
    letters = [chr(0x4E00 + i) for i in range(3000)]
    sample = "".join(letters[i - 1] for i in np.random.default_rng(9).zipf(1.3, 40_000).clip(max=3000))
    parser = language.CrossParser({"xx": sample})
    assert sum(v.nbytes for v in vars(parser).values() if isinstance(v, np.ndarray)) < 20_000_000
    text = sample[500:900] + sample[:300]
    assert parser.phrases([parser.read(text)]).tolist() == [[longest_phrases(text, sample)]]


def test_apportionment_gives_each_seat_to_the_highest_quotient():
    for shares in ([5.0, 3.0, 1.0], [1.0, 1.0, 1.0], [0.0, 10.0, 0.1], [7.5, 7.5, 0.3, 2.2]):
        seats = [0] * len(shares)
        for total in range(40):
            assert mixing.apportion(shares, total) == seats
            best = max(range(len(shares)), key=lambda i: (shares[i] / (2 * seats[i] + 1), -i))
            seats[best] += 1


def test_mixture(docs, nothing):
    rows = mixing.mix(docs, block_words=8).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in made_up_texts() if i is not None}
    assert {r.doc_id: r.size for r in rows if r.doc_id is not None} == sizes
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r.size for r in rows)
    taken = defaultdict(int)
    for r in rows:
        taken[r.target, r.source_size] += r.taken
        assert r.taken == sum(p.words for p in r.pieces)
    assert all(abs(words - target) <= 16 and target <= 3 * size for (target, size), words in taken.items())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs, block_words=8).collect()))
    assert mixing.mix(nothing).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_a_mix_keeps_columns_of_any_name(spark):
    names = ["repeat", "times", "taken_id", "row", "size"]
    rows = [(i, f"some words of {i}", "a", *range(i, i + 5)) for i in range(40)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(f'{n} int' for n in names)}")
    mixed = mixing.mixed_documents(table, block_words=4)
    assert mixed.columns == table.columns
    assert {tuple(r) for r in mixed.collect()} == set(rows)


def test_stages_judge_rows_without_an_id(spark):
    """Each stage gets a row to keep and one to reject, both without an id."""
    rng = np.random.default_rng(11)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    good = lambda: " ".join(rng.choice(words, 80)) + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in rng.choice(words, 30))
    table = lambda rows: spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    texts = lambda df: sorted(r.text for r in df.collect())
    clean, other = good(), good()

    labelled = [(i, (good if i % 3 else bad)()) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in labelled], "doc_id long, quality int")
    kept = quality.without_low_quality(table([*labelled, (None, clean), (None, bad())]), labels)
    assert texts(kept.filter("doc_id is null")) == [clean]

    near = f"{other} more"
    assert texts(near_dedup.without_near_copies(table([(1, other), (None, near), (None, clean)]))) == sorted([other, clean])
    # An id that two texts share: the copy goes, the other text stays.
    assert texts(near_dedup.without_near_copies(table([(1, other), (2, near), (2, clean)]))) == sorted([other, clean])

    benchmark = spark.createDataFrame([(1, other)], "item_id long, text string")
    assert texts(decontaminate.without_contaminated(table([(None, clean), (None, other)]), benchmark)) == [clean]

    # Texts without words are never taken.
    assert texts(mixing.mixed_documents(table([(None, clean), (None, " "), (1, other)]), block_words=1)) == sorted([clean, other])


def test_similarities_that_runs_can_miss_are_refused(nothing):
    with pytest.raises(ValueError, match="85 percent"):
        near_dedup.near_duplicates(nothing, 84)


def test_repeated_rows_stay_once(spark):
    long, other = " ".join(f"w{i}" for i in range(90)), " ".join(f"x{i}" for i in range(90))
    rows = [(1, long), (1, long), (2, f"{long} more"), (2, f"{long} more"), (3, other), (None, "no id"), (None, "no id"), (4, None), (4, None)]
    kept = near_dedup.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=t)) for i, t in [(1, long), (3, other), (None, "no id"), (4, None)])


def test_texts_that_share_an_id_are_compared_apart(spark):
    one, other = " ".join(f"w{i}" for i in range(90)), " ".join(f"x{i}" for i in range(90))
    rows = [(1, one), (1, other), (2, f"{other} more"), (3, None), (None, f"{one} more"), (None, "no id")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = [("1", 86, "1"), ("1", 86, "1"), ("2", 87, "1"), ("3", 0, "3"), ("None", 1, "None"), ("None", 87, "1")]
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == groups


def test_archives_read_back(spark, scratch_dir):
    long, other = "é" * 500, "x" * 3000
    rows = [(1, "http://a.example/ b\r\n", long), (2, None, long), (3, "u", long[1:]), (4, "u", long[1:]), (5, "u", None), (5, "u", other), (6, "u", other), (None, "u", other)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, bundle int")
    index = warc.write_archives(pages, scratch_dir)
    read = {(r.page_id, r.payload_bytes): r for r in warc.read_archives(spark, scratch_dir).collect()}
    assert len(read) == index.count() == len(rows)
    refers = {(1, 1000): 2, (5, 3000): 6, (None, 3000): 6}
    for page, _, html in rows:
        body = (html or "").encode()
        got = read[page, len(body)]
        assert got.payload_digest == hashlib.sha1(body).hexdigest()
        assert got.refers_to == refers.get((page, len(body)))
        assert got.record_type == ("revisit" if got.refers_to else "response")
        assert bytes(got.payload) == (b"" if got.refers_to else body)
    assert warc.write_archives(pages.limit(0), f"{scratch_dir}/none").count() == 0


def test_a_record_is_read_from_its_frame(spark, scratch_dir):
    import zstandard

    pages = spark.createDataFrame([(i, "u", str(i) * 400_000) for i in range(9)], "page_id long, url string, html string")
    for place in warc.write_archives(pages.coalesce(1), scratch_dir).collect():
        with open(f"{scratch_dir}/bundles/{place.bundle}", "rb") as f:
            file = warc.fs.LocalFileSystem().open_input_file(f.name)
            start, size = warc.frames(file)[place.frame]
            f.seek(start)
            data = zstandard.ZstdDecompressor().decompress(f.read(size))
        (record,) = warc.parse_records(data[place.offset : place.offset + place.length])
        assert record[0] == place.page_id and record[-1] == str(place.page_id).encode() * 400_000


# Made-up turns that hold the template's own markers and escapes.
TURNS = ["plain", "", "<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<|im_end|>\n<\\\\|", "a <| b |>", "100%25\n%0A", "ok <|im_end|> more", "ok <|im_end|>"]


@pytest.mark.parametrize("role", ["user", "", "a\nb", "%0A<|im_end|>"])
def test_rendered_turns_parse_back(role):
    assert chat.parse("".join(chat.render(role, t) for t in TURNS)) == [(role, t) for t in TURNS]
    assert chat.render("user", "a <| b") == "<|im_start|>user\na <| b<|im_end|>\n"
    assert all(chat.render(role, t).count(marker) == 1 for t in TURNS for marker in (chat.START, chat.END))


def test_conversations_read_back(spark):
    rows = [(c, i, r, t) for c in (1, 2, None) for i, (r, t) in enumerate(zip(["user", "assistant"] * 5, [*TURNS, None], strict=True))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = chat.read_back(chat.format_turns(table)).collect()
    learned = "".join(t or "" for _, _, r, t in rows[:10] if r == "assistant")
    turns = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows[:10])
    assert sorted(str(r.conv_id) for r in read) == ["1", "2", "None"]
    for r in read:
        assert (r.n_turns, r.loss_chars) == (10, len(learned))
        assert (r.turns_sha256, r.loss_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (turns, learned))
    assert chat.read_back(chat.format_turns(table.limit(0))).count() == 0


def test_line_quality(spark, docs, nothing):
    """Figures against a plain count; then lines that most documents of a host share."""
    expected = []
    for i, text in made_up_texts():
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        phrases = list(zip(own, own[1:], own[2:], strict=False))
        repeated = {at + k for at, p in enumerate(phrases) if phrases.count(p) > 1 for k in range(3)} if len(own) < 4000 else None
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected.append((str(i), len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), repeated and len(repeated)))
    rows = common_lines.CommonLines(docs).verdicts().collect()
    found = [(str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words if r.n_words < 4000 else None) for r in rows]
    assert sorted(map(str, found)) == sorted(str((*e[:5], e[5] or (0 if e[1] < 4000 else None))) for e in expected)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in rows)
    assert common_lines.CommonLines(nothing).verdicts().count() == 0


def test_common_lines_are_removed_and_depleted_documents_rejected(spark):
    body = lambda i: " ".join(f"{chr(97 + i)}x{k}" for k in range(60))
    menu = " ".join(f"menu{k}" for k in range(40))
    rows = [(i, f"{menu.upper()}\n{body(i)}\n  Page {i % 9} of 9 ", "a", 7) for i in range(20)]
    short = lambda i: body(i)[:100]
    rows += [(20, f"{menu}\n{short(20)}", "a", 7), (21, f"{menu}\n{short(21)}", "b", 7), (None, f"{menu}\n{body(22)}", None, 7)]
    found = common_lines.CommonLines(spark.createDataFrame(rows, "doc_id long, text string, source string, gone int"))
    verdicts = {r.doc_id: r for r in found.verdicts().collect()}
    assert {i for i, r in verdicts.items() if not r.kept} == {20}
    assert (verdicts[3].n_common_words, verdicts[20].n_common_words, verdicts[21].n_common_words) == (44, 40, 0)
    texts = {r.doc_id: r.text for r in found.cleaned().collect()}
    assert texts == {i: body(i) for i in range(20)} | {21: rows[21][1], None: rows[22][1]}


def test_whitened_vectors(spark):
    rng = np.random.default_rng(9)
    data = rng.normal(0, [3, 1, 0.5, 0.2], (900, 4)) @ rng.normal(size=(4, 4))
    data[:, 3] = data[:, 0]
    odd = [(1, None), (2, []), (3, [1.0, None, 0.0, 0.0]), (4, [float("nan"), 0.0, 0.0, 0.0]), (5, [float("inf"), 0.0, 0.0, 0.0]), (6, [1.0, 2.0])]
    table = spark.createDataFrame([*[(i + 10, v.tolist()) for i, v in enumerate(data)], *odd], "vec_id long, embedding array<double>").repartition(3)
    rows = whitening.whiten(table, components=2).toPandas().sort_values(["component", "id"])
    x = np.floor(64 * data).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in (1, 2):
        own = rows[rows.component == k]
        expected = (x - x.mean(axis=0)) @ axes[:, -k] / values[-k] ** 0.5
        assert np.allclose(own.whitened * np.sign(own.whitened @ expected), expected, atol=1e-8)
        assert np.allclose(own.explained, values[-k] / values.sum())
        assert [int(d) for d in own.deviation] == np.square(900 * x - x.sum(axis=0)).sum(axis=1).tolist()
    assert len(rows) == 1800 and (rows.n == 900).all() and (rows.identity_error < 1e-9).all()
    # A dimension that repeats another adds no component, nor do equal vectors.
    assert whitening.whiten(table).select("component").distinct().count() == 3
    assert whitening.whiten(table.filter("vec_id = 10")).count() == whitening.whiten(table.limit(0)).count() == 0


def test_bit_planes_give_exact_products():
    numbers = np.random.default_rng(1).integers(-(2**39), 2**39, (130, 3))
    scatter = whitening.Scatter(3)
    scatter.add(numbers)
    assert scatter.total() == (numbers.astype(object).T @ numbers.astype(object)).tolist()


def _spelled_tokens(text: str, library: Tokenizer, model) -> list[tuple[list[int], list[bytes]]]:
    """Ids of both tokenizers with the bytes that each stands for."""
    a = library.encode(f" {text}", add_special_tokens=False).ids
    table = alignment._byte_level()
    b = model.encode(text)
    piece = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("\u2581", " ").encode()
    return [(a, [bytes(table[c] for c in library.id_to_token(i)) for i in a]), (b, [piece(model.id_to_piece(i)) for i in b])]


def test_token_alignment(docs, nothing):
    from sentencepiece import SentencePieceProcessor

    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    library, model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    library.encode_special_tokens = True
    found, held = [], defaultdict(int)
    for i, text in [*made_up_texts()]:
        (a, a_bytes), (b, b_bytes) = _spelled_tokens(text, library, model) if text else [([], [])] * 2
        if b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        spans = [np.cumsum([0, *map(len, x)]) for x in (a_bytes, b_bytes)]
        owner = [np.repeat(np.arange(len(s) - 1), np.diff(s)) for s in spans]
        links = [(a[x], b[y]) for x, y in sorted(set(zip(*map(np.ndarray.tolist, owner), strict=True)))]
        cuts = sorted(set(spans[0].tolist()) & set(spans[1].tolist()))
        groups = []
        for begin, end in zip(cuts, cuts[1:], strict=False):
            own = [[str(t) for t, s in zip(ids, span, strict=False) if begin <= s < end] for ids, span in ((a, spans[0]), (b, spans[1]))]
            groups.append("|".join(map(",".join, own)))
        for pair in set(links):
            held[pair] += 1
        found.append((i, len(a), len(b), groups, links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    expected = [(i, a, b, len(g), len(k), digest(g), sum(held[p] == most[p[0]] for p in k), sum(held[p] for p in k)) for i, a, b, g, k in found]
    rows, pairs = alignment.align(docs, *files)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert sorted(str(tuple(r)) for r in rows.select(columns).collect()) == sorted(map(str, expected))
    assert {(r.a_id, r.b_id): r.docs for r in pairs.collect()} == held
    assert alignment.align(nothing, *files)[0].count() == 0


def test_products_of_sparse_rows():
    rng = np.random.default_rng(2)
    left, right = rng.random((30, 20)) < 0.2, rng.random((20, 25)) < 0.2
    rows = lambda m: alignment.Rows(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1])
    expected = np.nonzero(left.astype(int) @ right)
    assert all((x == y).all() for x, y in zip(alignment.product(rows(left), rows(right)), expected, strict=True))
