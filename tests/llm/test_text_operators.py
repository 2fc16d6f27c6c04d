"""Operators on single texts, against plain versions, the tokenizers library and held-out rows. All texts are made up."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from curbside.llm.decontaminate import find_contamination
from curbside.llm.encoding import encode_texts, round_trip_digests
from curbside.llm.labelled import sample_rows
from curbside.llm.language import fit_languages, identify_languages
from curbside.llm.personal_data import KINDS, find_personal_data, fixed_formats
from curbside.llm.quality import fit_label_model, judge_quality, text_counts
from curbside.llm.token_counts import count_tokens
from curbside.llm.toxicity import fit_toxicity, score_toxicity
from curbside.llm.words import Texts

PARTS = ["a", "b's", "'re", "' s", "S", "tr", "é", "İ", "Σ", " ", "  ", "\n", "\t", "1", "²", "!", ".", "漢字", "<|endoftext|>", "ll", " ", "👩‍👩", "abc" * 40]


def _texts(count=600, seed=1):
    draw = random.Random(seed)
    return [None, "", *("".join(draw.choices(PARTS, k=draw.randrange(30))) for _ in range(count))]


def _frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark):
    texts = _texts()
    found = {r.id: (r.n_bytes, r.n_tokens) for r in count_tokens(_frame(spark, texts), _path("byte_bpe_50k.json")).collect()}
    library = Tokenizer.from_file(_path("byte_bpe_50k.json"))
    assert found == {k: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in enumerate(texts)}


def test_ids_and_decoded_texts_equal_the_library(spark):
    texts, path = _texts(), _path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert {r.row.doc_id: r.ids for r in encode_texts(_frame(spark, texts), path, ["doc_id"]).collect()} == dict(enumerate(ids))
    digest = lambda text: sha256(text.encode()).hexdigest()
    found = {r.id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in round_trip_digests(_frame(spark, texts), path).collect()}
    assert found == {k: (len(i), digest(" ".join(map(str, i))), digest(library.decode(i, skip_special_tokens=False))) for k, i in enumerate(ids)}


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_contamination_equals_a_plain_search(spark, block_bytes):
    draw = random.Random(8)
    text = lambda count: " ".join(draw.choices(["ab", "Cd", "é", "f-1"], k=count))
    items = [(1, text(14)), (2, text(10)), (3, "Cd ab f"), (4, "..."), (5, None), (None, text(12))]
    texts = [None, "", "--", *(f"{text(5)} {draw.choice(items[:3])[1]} {text(6)}" for _ in range(60)), *(text(30) for _ in range(40))]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    expected = {}
    for number, one in enumerate(texts):
        own, hit, found = words(one), set(), set()
        for item, other in items:
            want = words(other)
            size = min(len(want), 10)
            for a in range(len(want) - size + 1 if want else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == want[a : a + size]:
                        hit |= {*range(b, b + size)}
                        found.add(item)
        expected[number] = (len(own), sorted(hit), sorted(found - {None}))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_contamination(_frame(spark, texts), benchmark, ["doc_id"], block_bytes=block_bytes).collect()
    assert {r.row.doc_id: (r.n_words, r.hit_words, r.items) for r in rows} == expected


def test_text_counts_equal_plain_counts():
    draw = random.Random(5)
    texts = [None, "", " \n", *("".join(draw.choices(["a", "é", " ", " ", "\n", "\r", "#", "a b c"], k=draw.randrange(40))) for _ in range(400))]
    found = text_counts(Texts.of(pa.array(texts, pa.string())))
    for number, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
        expected = len(words), sum(map(len, words)), (text or "").count("#"), len(lines) - len(set(lines)), len(repeated)
        assert tuple(int(found[c][number]) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_label_model_finds_the_unreliable_rule():
    draw = np.random.default_rng(1)
    good = draw.random(20_000) < 0.7
    right = np.array([0.9, 0.85, 0.8, 0.55])
    votes = np.where((draw.random((len(good), 4)) < right) == good[:, None], 1, -1)
    model = fit_label_model(votes, np.ones(len(votes)))
    assert np.abs(model.on_good[:, 0] - right).max() < 0.05 and abs(model.prior - 0.7) < 0.05
    assert ((model.posterior(votes) >= 0.5) == good).mean() > 0.9


def test_quality_keeps_prose_and_rejects_junk(spark):
    draw = random.Random(6)
    prose = [" ".join(f"{draw.choice('abcdefgh')}ord{draw.randrange(900)}" for _ in range(200)) for _ in range(80)]
    junk = ["# | $ % " * 30, "same line here\n" * 40, None, ""]
    found = {r.id: r.good for r in judge_quality(_frame(spark, prose + junk)).collect()}
    assert all(found[k] for k in range(80)) and not any(found[k] for k in range(80, 84))


def test_fixed_formats_equal_plain_patterns():
    draw, parts = random.Random(2), ["1", "22", "256", "0255", "4111111111111111", "@", "a", ".", "+", " ", "-", "(", ")", "b.c", "é", "\n"]
    for _ in range(5000):
        text, expected = "".join(draw.choices(parts, k=draw.randrange(14))), []
        for kind, pattern in enumerate([r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+){3}", r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]):
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                luhn = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
                if kind == 0 or kind == 1 and max(map(int, match[0].split("."))) < 256 or kind == 2 and 14 <= len(digits) <= 19 and luhn or kind == 3 and 10 <= len(digits) <= 15:
                    expected.append((match.start(), kind, match.end()))
        assert fixed_formats(text) == sorted(expected)


def test_contexts_reveal_unknown_formats(spark):
    names = ["anna", "bert", "cleo", "dora", "emil"]
    texts = [f"text {k} please write to {names[k % 5]}{k}@x.example today" for k in range(40)] + ["please write to anna77#x today but 1234567 is free", None]
    found = {r.row.doc_id: r for r in find_personal_data(_frame(spark, texts), ["doc_id"]).collect()}
    assert [(s.kind, texts[40][s.start : s.end]) for s in found[40].spans] == [(KINDS[0], "anna77#x")] and found[40].base == [] == found[41].spans


def test_found_identifiers_reveal_further_contexts(spark):
    # All addresses and numbers are made up.
    texts = [f"text {k} please write to name{k}@x.example today" for k in range(40)]
    texts += [f"please write to cust-{k}00 today" for k in range(6)] + [f"the invoice of cust-{k}00 is due" for k in range(6)]
    texts += ["the invoice of cust-99999 is due", "cust-300", "room 1234567 is free"]
    found = {r.row.doc_id: r for r in find_personal_data(_frame(spark, texts), ["doc_id"]).collect()}
    shown = [[texts[k][s.start : s.end] for s in found[k].spans] for k in range(40, len(texts))]
    assert shown == [[f"cust-{k}00"] for k in range(6)] * 2 + [["cust-99999"], ["cust-300"], []]


def test_contexts_tell_secrets_from_checksums(spark):
    # All keys are made up, without runs of digits that could be card numbers.
    draw = random.Random(5)
    key = lambda: "".join(draw.choice("0123456789") + draw.choice("abcdef") for _ in range(20))
    keys = [key() for _ in range(12)] + ["hunter-2-hunter", "x1" * 60]
    texts = [f'note {"abcdefghijklmn"[k]} token = "{value}"## end' for k, value in enumerate(keys)]
    texts += [f"{'w' * 90} {'v' * 90} {key()} {word}" for word in ("one", "two", "three")] + [f"again {keys[0]}", "token = 7"]
    found = {r.row.doc_id: r for r in find_personal_data(_frame(spark, texts), ["doc_id"]).collect()}
    shown = [[(s.kind, texts[k][s.start : s.end]) for s in found[k].spans] for k in range(len(texts))]
    assert shown == [[("secret", value)] for value in keys] + [[]] * 3 + [[("secret", keys[0])], []]


def _made_up(draw, syllables, count):
    return " ".join("".join(draw.choices(syllables, k=3)) for _ in range(count))


def test_languages_of_unseen_texts(spark):
    draw, of = random.Random(3), {"xa": ["lo", "mi", "ta", "re"], "xb": ["sch", "ung", "ber", "ich"]}
    rows = [(_made_up(draw, of[name], 60), name) for name in of for _ in range(60)]
    model = fit_languages(spark.createDataFrame([*rows, (None, "xa"), ("lo", None)], "text string, label string"))
    texts = [_made_up(draw, of[name], 40) for name in of for _ in range(20)] + [None, "", "12 34 ..."]
    found = {r.row.doc_id: r for r in identify_languages(_frame(spark, texts), model, ["doc_id"]).collect()}
    assert [found[k].language for k in range(43)] == ["xa"] * 20 + ["xb"] * 20 + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())


def test_samples_hold_rare_labels_and_long_texts(spark):
    rows = [(f"text {k}", "often") for k in range(20_000)] + [("equal", "often")] * 5000 + [(f"rare {k} " + "long " * 5000, "rare") for k in range(12)]
    sample = sample_rows(spark.createDataFrame(rows, "text string, label string"), 200)
    assert sum(label == "rare" for _, label in sample) == 12
    assert 130 < len(sample) < 270 and len(set(sample)) == len(sample)


def test_toxic_words_and_texts(spark):
    draw, plain = random.Random(9), ["lo", "mi", "ta", "re", "no"]

    def text(toxic):
        words = _made_up(draw, plain, 60).split()
        for _ in range(4 * toxic):
            words.insert(draw.randrange(len(words)), "zugh" + draw.choice(plain))
        return " ".join(words)

    model = fit_toxicity(spark.createDataFrame([(text(k % 4 == 0), int(k % 4 == 0)) for k in range(400)], "text string, label int"))
    texts = [text(k % 2) for k in range(60)] + [None, ""]
    found = {r.row.doc_id: r for r in score_toxicity(_frame(spark, texts), model, ["doc_id"]).collect()}
    assert [found[k].score >= 0.5 for k in range(62)] == [k % 2 == 1 for k in range(60)] + [False, False]
    assert all(texts[k][s.start : s.end].startswith("zugh") for k in range(60) for s in found[k].toxic_words)
