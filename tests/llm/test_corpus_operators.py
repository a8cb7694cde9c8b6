"""Corpus operators against brute-force versions on small rows built here.

All texts, insults, URLs and licenses below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeward.llm import (
    decontaminate, fair_mixing, jump_sharding, language_profiles, license_templates, quality_rules, simhash,
    token_files, toxicity, url_filter,
)
from lakeward.llm.components import connected_components
from lakeward.session import new_run_folder

SCHEMA = "doc_id long, text string, lang string, source string"
VOCABULARY = [a + b for a in ("ba", "ko", "ti", "re", "mu", "sé") for b in ("n", "lo", "ra", "st")] + ["the", "of"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(VOCABULARY) + pick.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(words)).strip()


def odd_rows() -> list[tuple]:
    """Prose with copies, repeated rows, nulls in every column, empty and very long texts."""
    rows = [(i, prose(i, 20 + 7 * i), "en" if i % 2 else "fr", f"s{i % 3}") for i in range(24)]
    rows += [(100 + i, rows[3][1], "en", "s0") for i in range(6)] + [rows[5], rows[5]]
    return [*rows, (200, None, "en", "s1"), (201, "", None, None), (None, prose(9, 60), None, "s1"), (None, None, None, None),
            (202, " \t\n ", "en", "s1"), (203, prose(7, 6000), "en", "s2"), (204, "ÀÉ ?! 12", "fr", "s2")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).withColumn("n_words", F.lit("clash")).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_match_a_plain_count(docs, empty):
    word = re.compile(r"[^\x20\x09-\x0D]+")

    def expected(text):
        text = text or ""
        words, seen, repeated, covered = word.findall(text), set(), 0, set()
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered |= {i, i + 1, i + 2}
        for line in text.split("\n"):
            if word.search(line):
                repeated += line in seen
                seen.add(line)
        return len(words), sum(map(len, words)), repeated, len(covered)

    measured = quality_rules.judge(quality_rules.measure(docs)).collect()
    assert len(measured) == len(odd_rows())
    for row in measured:
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == expected(row.text)
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.kept and row.base_failed)
    assert quality_rules.judge(quality_rules.measure(empty)).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(docs, empty):
    rows = jump_sharding.assign_shards(docs, 4).collect()
    assert len(rows) == len(odd_rows())
    assert all(row.grown_shard in (row.shard, 4) for row in rows)
    for shard in range(4):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    moved = jump_sharding.jump(np.arange(100_000, dtype="u8") * np.uint64(0x9E3779B97F4A7C15), 9) == 8
    assert abs(moved.mean() - 1 / 9) < 0.01
    assert jump_sharding.assign_shards(empty, 4).count() == 0


def brute_components(prints: list[int], distance: int) -> dict[int, int]:
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if (a ^ b).bit_count() <= distance and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(odd_rows())
    prints = {row.fingerprint & (2 ** 64 - 1) for row in rows}
    assert prints == {simhash.text_fingerprint(row[1]) for row in odd_rows()}
    root = brute_components(sorted(prints), 3)
    first: dict[int, int] = {}
    for row in rows:
        if row.doc_id is not None:
            key = root[row.fingerprint & (2 ** 64 - 1)]
            first[key] = min(first.get(key, row.doc_id), row.doc_id)
    assert all(row.component_id == first.get(root[row.fingerprint & (2 ** 64 - 1)]) for row in rows)
    assert simhash.one_of_each(docs).count() == len(set(root.values()))
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("most_in_list", [3, 2000])
def test_no_link_is_lost_however_lists_are_split(spark, most_in_list):
    pick = random.Random(4)
    centres = [pick.getrandbits(64) for _ in range(12)]
    prints = sorted({c ^ sum(1 << b for b in pick.sample(range(20), pick.randint(0, 3))) for c in centres for _ in range(25)})
    table = spark.createDataFrame([(p - 2 ** 64 if p >= 2 ** 63 else p,) for p in prints], "fingerprint long").repartition(4)
    found = connected_components(simhash.near_links(table, 3, most_in_list)).collect()
    groups = {row.node & (2 ** 64 - 1): row.root for row in found}
    root = brute_components(prints, 3)
    for a in prints:
        for b in prints:
            assert (groups.get(a, a) == groups.get(b, b)) == (root[a] == root[b])


def test_thresholds_cover_the_distance():
    both = np.full((64, 64), 250.0) + np.eye(64) * 250
    for total in (1_000, 10_000_000, 10 ** 10):
        parts = simhash.choose_parts(total, both * total / 1000, 3)
        assert sum(part.threshold + 1 for part in parts) == 4
        assert len({bit for part in parts for bit in part.bits}) == sum(len(part.bits) for part in parts)


def test_every_prefix_of_the_mix_keeps_the_weights(spark, empty):
    rows = [(i, None, None, name) for name, n in (("a", 300), ("b", 90), ("c", 60), (None, 5)) for i in range(n)]
    mixed = fair_mixing.mix(spark.createDataFrame(rows, SCHEMA), {"a": 5, "b": 3, "c": 2, "": 1}).orderBy("position").collect()
    assert [row.position for row in mixed] == list(range(len(rows)))
    weights, taken, size = {"a": 5, "b": 3, "c": 2, None: 1}, Counter(), Counter(row[3] for row in rows)
    for at, row in enumerate(mixed, 1):
        taken[row.source] += 1
        assert all(abs(taken[name] - at * w / 11) < 1 for name, w in weights.items())
        if taken[row.source] == size[row.source]:
            break
    assert fair_mixing.mix(empty).count() == 0


def test_blocks_stay_together(spark):
    rows = spark.createDataFrame([(i, None, None, "ab"[i % 2]) for i in range(64)], SCHEMA)
    mixed = fair_mixing.mix(rows, {"a": 1, "b": 1}, block_rows=8).orderBy("position").collect()
    assert [len({r.source for r in mixed[i:i + 8]}) for i in range(0, 64, 8)] == [1] * 8


def test_languages_of_unseen_texts(spark, docs, empty):
    words = {"xx": "shan thor wick elm".split(), "yy": "señor niño cañón año".split()}
    rows = [(i, " ".join(random.Random(i).choices(words[lang], k=12)), lang, None) for i in range(40) for lang in words]
    table = spark.createDataFrame(rows, SCHEMA)
    profiles = language_profiles.learn_profiles(table.where("doc_id < 20"))
    found = table.where("doc_id >= 20").select("lang", language_profiles.predict_language(F.col("text"), profiles).alias("f"))
    assert all(row.lang == row.f.lang and 0 < row.f.score <= 1 for row in found.collect())
    odd = docs.select("text", language_profiles.predict_language(F.col("text"), profiles).alias("f")).collect()
    assert all((row.f.lang == "und") == (not re.search(r"[^\W\d_]", row.text or "")) for row in odd)
    assert language_profiles.learn_profiles(empty) == {}


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, empty):
    import zlib

    from tokenizers import Tokenizer

    marked = [(900, "hello <|endoftext|> world", "en", "s"), (901, "a<|endoftext|>b <|endoftext|>", "en", "s")]
    docs = docs.drop("n_words").union(spark.createDataFrame(marked, SCHEMA))

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        contents = file.read()
    folder = new_run_folder(spark, "tokens")
    rows = token_files.read_token_files(token_files.write_token_files(docs, folder, contents, 2), folder)
    rows = rows.orderBy("start").collect()
    encode = Tokenizer.from_file(path).encode
    ids = [(i, [*encode(t or "", add_special_tokens=False).ids, 2]) for i, t, *_ in odd_rows() + marked]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter(
        (i, len(own), zlib.crc32(np.array(own, dtype="<u4").tobytes())) for i, own in ids)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    keys = [r.doc_id for r in rows if r.doc_id is not None]
    assert keys == sorted(keys)
    folder = new_run_folder(spark, "tokens")
    assert token_files.read_token_files(token_files.write_token_files(empty, folder, contents, 2), folder).count() == 0


@pytest.mark.parametrize("text", ["word, word! (a) don't. U.S. x%%% é, (b, %a", "a  b", " a", "a ", "a\n b \n\n c", "it's  a b <|endoftext|> x", "\t", "é 12 ,,  !"])
def test_pieces_encode_like_the_whole_text(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_files.PieceEncoder(file.read())
    own = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in ("a b", text, "", text, "b a")]
    for end in (2, 70_000):
        ids, lengths = encoder.encode(pa.array(["a b", text, None, text, "b a"]), end)
        assert ids.tolist() == [i for ids in own for i in [*ids, end]] and lengths.tolist() == [len(ids) + 1 for ids in own]


def test_urls_are_judged_by_the_longest_rule_or_by_their_characters(spark):
    hosts = {"good": "allow", "evil": "block"}
    rows = [(i, f"http://{'quiet' if side == 'good' else 'zzxx'}{i % 9}.{side}.test/a/{i}") for i in range(60) for side in hosts]
    rows += [(900, "https://quiet3.other.test/a/5"), (901, "https://zzxx4.other.test/a/5"), (902, None), (903, "no scheme"),
             (904, "HTTP://WWW.Good.test/a/b?x#y"), (905, "http://good.test"), (906, "http://good.test/a/bad/1")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("score", F.lit("clash"))
    rules = {"good.test/": "allow", "evil.test/": "block", "good.test/a/bad/": "block"}
    found = {row.page_id: row for row in url_filter.judge_urls(pages, rules).where("page_id >= 900").collect()}
    assert (found[900].rule, found[900].verdict) == (None, "allow")
    assert (found[901].rule, found[901].verdict) == (None, "block")
    assert (found[902].host, found[902].path, found[903].host) == ("", "", "")
    assert (found[904].host, found[904].path, found[904].rule) == ("www.good.test", "/a/b", "good.test/")
    assert (found[905].rule, found[906].rule, found[906].verdict) == (None, "good.test/a/bad/", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_license_templates_allow_only_what_they_mark(spark):
    templates = {"own": "Granted <<optional: free of charge>> by <<any 2>> to all readers"}
    texts = {"x granted, by Ann Lee to all readers!": True, "GRANTED free of charge by Ann to ALL readers": True,
             "granted free of by ann to all readers": False, "granted by ann lee roy to all readers": False,
             "granted by to all readers": True, "": False, None: False}
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = table.select("text", license_templates.scan_licenses(F.col("text"), {"to all": "all"}, templates).alias("f"))
    for row in found.collect():
        assert bool(row.f.notices) == texts[row.text], row.text
        words = re.findall(r"\w+", (row.text or "").lower())
        assert [p.start for p in row.f.phrases] == [i for i in range(len(words)) if words[i:i + 2] == ["to", "all"]]


def plain_wording(label: str, which: int) -> str:
    """A wording of a license without its optional parts, and with a made-up name in its free parts."""
    wording = license_templates.TEMPLATES[label].split("<<or>>")[which]
    return re.sub(r"<<any \d+>>", "Ann Lee", re.sub(r"<<(optional|not):.*?>>", "", wording, flags=re.S))


def test_a_license_with_a_changed_clause_is_another_license(spark):
    mit, bsd, apache, isc = (plain_wording(label, 0) for label in ("mit", "bsd", "apache-2", "isc"))
    gpl = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General
        Public License for more details."""
    texts = {
        f"Copyright Ann Lee. {mit}.": {"mit"}, bsd: {"bsd"}, plain_wording("bsd", 1): {"bsd"}, apache: {"apache-2"},
        isc: {"isc"}, gpl: {"gpl"},
        re.sub(r"General\s+Public", "Lesser General Public", gpl): {"lgpl"},
        mit.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil. THE SOFTWARE IS"): set(),
        mit.replace("OTHER DEALINGS", "SALE"): set(),
        bsd.replace("THIS SOFTWARE IS", "All advertising materials must display a notice. THIS SOFTWARE IS"): set(),
        apache.replace("limitations", "fees"): set(), isc.replace("PERFORMANCE", "SALE"): set(),
        gpl.replace("for more details", "for prices"): set(),
        "Licensed under the Apache License, Version 2.0.": {"apache-2"},
        "This work is licensed under the GNU General Public License, version 3.": {"gpl"},
        "Licensed under a Creative Commons Attribution 4.0 International License": {"cc-by"},
        "Licensed under a Creative Commons Attribution-ShareAlike License": set(),
    }
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in table.select("text", license_templates.scan_licenses(F.col("text")).alias("f")).collect():
        assert {notice.label for notice in row.f.notices} == texts[row.text], row.text


def test_contamination_matches_a_plain_search(spark, docs, empty):
    items = [("7", " ".join(prose(3, 60).split()[5:25])), ("8", prose(77, 30)), ("9", "Ko-n ti.n"), ("10", None), ("11", ""),
             ("7", " ".join(prose(3, 60).split()[5:25]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for name, text in items:
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(name)
    found = decontaminate.find_contamination(docs, benchmark).collect()
    assert len(found) == len(odd_rows())
    for row in found:
        words, hit, names = split(row.text), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= owners
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(names))
    assert any(row.n_hit for row in found)
    clean = sum(row.n_hit == 0 for row in found)
    assert decontaminate.without_contamination(docs, benchmark).count() == clean
    assert decontaminate.find_contamination(empty, benchmark).count() == 0


def test_every_copy_of_an_item_is_a_proximity_match(spark):
    # The rarest words of the long item, r0 to r2, stand 30 words apart.
    long = " ".join(f"r{i // 30}" if i % 30 == 0 else VOCABULARY[i % 23] for i in range(75))
    items = {"long": long, "short": "zig zag zug", "two": "hither thither hither", "one": "yonder"}
    benchmark = spark.createDataFrame([*items.items()], "item_id string, text string")
    filler = " ".join(["of"] * 25)
    texts = {f"{filler} {text} {filler}": [name] for name, text in items.items()}
    texts |= {"zug of zig the zag": ["short"], f"zig {filler} zag {filler} zug": [], f"hither {filler} thither": [],
              " ".join(long.split()[31:59]): ["long"], f"r0 r1 r2 {filler}": [], filler: []}
    # Plenty of the common words, so that r0 to r2 are rare.
    texts |= {" ".join([word, *["of"] * 20] * 9): [] for word in VOCABULARY[:23]}
    docs = spark.createDataFrame([(t,) for t in texts] * 2, "text string").repartition(3)
    for row in decontaminate.find_contamination(docs, benchmark).collect():
        assert row.near_item_ids == texts[row.text], row.text


def test_disguised_insults_score_like_plain_ones(spark, docs, empty):
    plain = [(i, prose(i, 40) + (" you grubnik " if i % 4 == 0 else " ") + prose(i + 999, 9), "en", None) for i in range(160)]
    table = spark.createDataFrame(plain, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(table, labels)
    texts = {"a grubnik!": True, "a gru8n1k": True, "g r u b n i k": True, "g.r.u.b.n.i.k": True, "grubniiiik": True,
             "a 9rubnik": True, "6rubnik, so": True, "grubn!k!": True, "(6rubnik!)": True, "gruubnik": True,
             "grubbnikk": True, "grubnik5": True, "2024 (12)!": False,
             "the of balo": False, "": False, None: False}
    scored = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", toxicity.toxicity_score(F.col("text"), model).alias("score"), toxicity.restored_text(F.col("text"), model).alias("plain"))
    assert {row.text: row.score >= 0.5 for row in scored.collect()} == texts
    assert docs.where(toxicity.toxicity_score(F.col("text"), model) >= 0.5).count() == 0
    assert toxicity.learn_toxicity(empty, labels).chances == {}


@pytest.mark.parametrize("word, plain", [
    ("idio7", "idiot"), ("idio7!", "idiot"), ("!diot", "idiot"), ("(!d10t!)", "idiot"), ("worthle$$", "worthless"),
    ("worthle55", "worthless"), ("w0rthless", "worthless"), ("stuupid", "stupid"), ("$tupid", "stupid"), ("hello!", "hello")])
def test_disguises_at_any_letter_have_a_plain_reading(spark, word, plain):
    text = "the idiot is a stupid worthless fellow who said hello to us all and left " * 9
    letters = toxicity.learn_letters(spark.createDataFrame([(text,)], "text string"))
    assert plain in toxicity.restored_words(word, letters)


def test_only_near_copies_with_one_label_are_one_lesson(spark):
    shared = prose(5, 12)
    different = [(f"{prose(i, 30)} {shared} {prose(i + 500, 30)}", i % 2) for i in range(60)]
    long = prose(1000, 400)
    copies = [(f"{long} end{i}", label) for i in range(5) for label in (0, 1)]
    kept = [{tuple(row) for row in toxicity.distinct_texts(
        spark.createDataFrame(rows, "text string, _label int").repartition(4)).collect()}
        for rows in (different + copies, copies[::-1] + different[::-1])]
    assert kept[0] == kept[1] == {*different, (f"{long} end0", 0), (f"{long} end0", 1)}
