"""Input columns with any name or type, words of any length, and weights of zero.  All rows are made up."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
import pytest

import corpus_pipeline
from lakeward.llm import fair_mixing, jump_sharding, toxicity

NAMES = ["_start", "_of", "_name", "_at", "_bucket", "_rank", "_order", "_block", "row", "group", "bucket", "order", "of", "at",
         "slot_", "start", "name", "first", "places", "document", "n"]


def clashing(spark, n):
    schema = "doc_id long, source string, text string, more map<string,int>, " + ", ".join(f"`{c}` int" for c in NAMES)
    return spark.createDataFrame([(i, "ab"[i % 3 > 1], f"t{i}", {"k": i}, *range(i, i + len(NAMES))) for i in range(n)], schema)


@pytest.mark.parametrize("rows", [0, 50])
def test_input_columns_come_back_unchanged(spark, rows):
    docs = clashing(spark, rows)
    wanted = sorted(docs.drop("more").collect())
    for result in (jump_sharding.assign_shards(docs, 4), fair_mixing.mix(docs), fair_mixing.mix(docs, block_rows=7),
                   corpus_pipeline.mix_sources(spark, docs, "")):
        assert result.columns[:len(docs.columns)] == docs.columns
        assert sorted(result.select(docs.drop("more").columns).collect()) == wanted
        assert all(row.more == {"k": row.doc_id} for row in result.collect())


def test_a_documents_own_position_survives_the_pipeline_stage(spark):
    docs = spark.createDataFrame([(i, "a", -i) for i in range(9)], "doc_id long, source string, position int")
    assert {(r.doc_id, r.position) for r in corpus_pipeline.mix_sources(spark, docs, "").collect()} == {(i, -i) for i in range(9)}


def test_blocks_leave_no_gaps_and_weightless_sources_come_last(spark):
    docs = spark.createDataFrame([(i, "abc"[i % 3]) for i in range(40)], "doc_id long, source string")
    mixed = sorted(fair_mixing.mix(docs, {"a": 2, "b": 1, "c": 0}, block_rows=6).collect(), key=lambda row: row.position)
    assert [row.position for row in mixed] == [*range(40)]
    assert [row.source for row in mixed][-13:] == ["c"] * 13


def letter_model(seed=0):
    return np.log(np.random.default_rng(seed).dirichlet(np.ones(toxicity.CODES), (toxicity.CODES, toxicity.CODES)))


def cheapest(word, letters):
    """Try all readings of a word without repeated letters."""
    options = []
    for sign in word:
        looks = [(letter, toxicity.REPLACED) for letter in toxicity.LOOKALIKES.get(sign, "")]
        dropped, broken = (toxicity.DROPPED_SIGN,) * 2 if looks else (toxicity.SET_APART, toxicity.WORD_BREAK)
        options.append([(sign, 0.0)] if sign.isalpha() else [*looks, ("", dropped), (" ", broken)])
    found = []
    for choice in itertools.product(*options):
        text, cost, last = "".join(reading for reading, _ in choice), sum(price for _, price in choice), (0, 0)
        for code in [*map(toxicity.letter_code, text), 0]:
            cost, last = cost - letters[last[0], last[1], code], (last[1], code)
        found.append((cost, text))
    return min(found)[1]


def test_the_decoder_finds_the_cheapest_of_all_readings():
    draw, letters = random.Random(3), letter_model()
    for _ in range(150):
        word = "".join(draw.sample("abcdeiost014@$!*-.", draw.randrange(1, 7)))
        assert toxicity.restore(word, letters) == cheapest(word, letters)


@pytest.mark.parametrize("piece", ["acgt", "1d10t", "$", "!=", "a.", "17", "stuupid"])
def test_very_long_words_take_time_in_proportion(piece):
    model = toxicity.ToxicityModel(letter_model(), {"idiot": 0.9})
    started = time.process_time()
    for word in (piece * (200_000 // len(piece)), piece * (200_000 // len(piece)) + "a", "a" + piece * (200_000 // len(piece))):
        assert model.word_score(word) in (0.0, 0.9)
    assert time.process_time() - started < 60
