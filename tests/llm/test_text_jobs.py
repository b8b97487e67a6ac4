"""Quality, privacy, page text, tokens and packing on small tables that the tests make up."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from crawlsift.llm import packing, privacy, quality, token_files
from crawlsift.llm.bpe_automaton import Automaton, encoded
from crawlsift.llm.jobs import tokenizer
from crawlsift.llm.vocabulary import word_end_encoder
from crawlsift.session import work_dir

ODD = [None, "", " ", "a   b\n\n c ", "x <|endoftext|> y", "It's 42 ΣΑΣ \x1c İ \x00 ①½", "á é 日本語 😀", "a" * 3000, "don't   stop\t\t", "-" * 70 + "=" * 9, "the cat sat. " * 400]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "n") for i, t in enumerate(ODD)] + [(3, ODD[3], None), (None, "no id", None)], "doc_id long, text string, ids string").repartition(3)


def random_texts(n, seed=5):
    """Noise from all of Unicode between ASCII, with letters that older Unicode versions lack."""
    rng = random.Random(seed)
    any_character = lambda: chr(rng.choice([rng.randrange(0x80, 0xD800), rng.randrange(0xE000, 0x110000), 0x1DF3C, 0x588, 0xC5C]))
    return ["".join(any_character() if rng.random() < 0.2 else chr(rng.randrange(128)) for _ in range(rng.randint(1, 40))) for _ in range(n)]


def test_automaton_equals_library():
    library, own = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), Automaton(tokenizer("byte_bpe_50k.json"))
    texts = [*ODD[1:], *random_texts(5000), "\U0001df3c'll"]
    for text, (ids, decoded) in zip(texts, own.encode(texts), strict=True):
        assert ids == ",".join(map(str, library.encode(text, add_special_tokens=False).ids)) and decoded == text.encode()


def test_encoded_rows(docs):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    out = sorted(map(tuple, encoded(docs, tokenizer("byte_bpe_50k.json")).collect()), key=str)
    want = []
    for doc_id, text, _ in docs.collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        want.append((doc_id, len(ids), *digests, ids))
    assert out == sorted(want, key=str)
    assert encoded(docs.limit(0), tokenizer("byte_bpe_50k.json")).count() == 0


def test_packing_keeps_every_token(docs):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = packing.packed(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer("byte_bpe_50k.json"), window=64).collect()
    for doc_id, text in enumerate(ODD):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        mine = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        assert [p["start"] for p in mine] == [sum(q["length"] for q in mine[:i]) for i in range(len(mine))]
        assert sum(p["length"] for p in mine) == len(ids) == mine[0]["doc_tokens"]
        assert all(p["ids_crc32"] == zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) for p in mine)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        parts.sort()
        size = sum(n for _, n in parts)
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert size & (size - 1) == 0 and size <= 64  # no padding anywhere


def test_neighbours_come_together():
    docs = [np.array(t, np.int64) for t in ([1, 2, 3], [7, 8, 9], [1, 2, 4], [10, 11, 12], [13, 14, 15], [16, 17, 18], [19, 20, 21])]
    assert np.argmax(packing.Shard(docs).scores(np.array([1, 2, 5]))) in (0, 2)
    rows = packing.Packer(6, 0).pack(list(range(len(docs))), docs)
    assert [r[0] for r in rows[:2]] == [0, 2]


def test_token_files_round_trip(spark, docs):
    folder = work_dir(spark, "token-test")
    token_files.write_token_files(docs, folder, tokenizer("word_bpe_49k.json"))
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    assert [r["doc_id"] for r in rows] == [0, 1, 2, 3, 3, *range(4, len(ODD)), None]
    start = 0
    for r in rows:
        text = "no id" if r["doc_id"] is None else ODD[r["doc_id"]] or ""
        assert (r["start"], list(np.frombuffer(r["ids"], "<u4"))) == (start, [*library.encode(text, add_special_tokens=False).ids, 1])
        start += r["n_tokens"]
    from pyspark.sql import functions as F

    broken = work_dir(spark, "token-test-broken")
    spark.read.parquet(f"{folder}/frequencies").write.parquet(f"{broken}/frequencies")
    spark.read.parquet(f"{folder}/blocks").withColumn("checksum", F.col("checksum") + 1).write.parquet(f"{broken}/blocks")
    with pytest.raises(Exception, match="DamagedBlock"):
        token_files.read_token_files(spark, broken).collect()


def test_word_end_encoder_equals_library():
    library, own = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), word_end_encoder(tokenizer("word_bpe_49k.json"))
    rng = random.Random(3)
    parts = ["don't", "'tis", "it's ", "''s", ",'s", " 'RE", "l'll", "we've1", "'m'd", "'v", "12'3", "x", "\n", "\t", " ", "\u03a3'S", ".."]
    texts = [*ODD[1:], *random_texts(5000), "'", "s'", *["".join(rng.choices(parts, k=12)) for _ in range(2000)]]
    for text, ids in zip(texts, own(texts), strict=True):
        assert np.frombuffer(ids, own.dtype).tolist() == library.encode(text, add_special_tokens=False).ids


def test_decoding_from_a_checkpoint():
    rng = np.random.default_rng(1)
    ids = (rng.random(500_000) ** 4 * 1000).astype(np.int64)
    frequency = token_files.scaled_frequencies(np.bincount(ids, minlength=1000))
    lanes, states, before, words = token_files.encode_block(ids, frequency)
    symbol = np.repeat(np.arange(1000), frequency.astype(np.int64))
    assert len(states) > 1 and words.nbytes < ids.size * 1.3
    for checkpoint in range(len(states)):
        got = token_files.decode_block(len(ids), lanes, states, before, words, frequency, symbol, checkpoint)
        assert np.array_equal(got, ids[checkpoint * token_files.CHECKPOINT_STEPS * lanes :])


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


#: Made-up contact data: reserved domains, test card numbers and fictional phone numbers.
PRIVATE = [
    "a@b.test_x@y.test.q 1.2.3.4.5.6.7.8 +1 (2) 3-4 5 6 7 8 9", "é😀 mail q@w.test, 999.1.1.1 and 4111 1111-1111 1111", "4111111111111112 +12 0.0.0.0 010.2.3.4",
    None, "", "@@ + . 1", "x@y@z.test", "9" * 500, "+1" + " " * 500 + "2",
]


def test_patterns_match_plain_ones(spark):
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 13 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
    }
    out = privacy.found(spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")).collect()
    for r in out:
        for kind, (pattern, valid) in plain.items():
            want = [m.span() for m in re.finditer(pattern, PRIVATE[r["doc_id"]] or "") if valid(m[0], re.sub("[^0-9]", "", m[0]))]
            assert [(s["start"], s["end"]) for s in r[kind]] == want, (kind, r["doc_id"])


def test_long_runs_stay_fast(spark):
    rows = [(1, "a" * 300_000 + "@"), (2, "1" * 300_000), (3, "1.2." * 50_000), (4, "+" * 100_000)]
    assert privacy.found(spark.createDataFrame(rows, "doc_id long, text string")).count() == 4


def test_terms_that_give_an_entity_away(spark):
    """A made-up name that only stands near one address, and common words that stand everywhere."""
    common = "the meeting is on monday and the report is due"
    rows = [(i, f"{common} {i} ask Zorblatt at z@corp.test before noon {i}") for i in range(5)] + [(10 + i, f"{common} number {i}") for i in range(200)]
    docs = spark.createDataFrame([(*r, "keep") for r in rows], "doc_id long, text string, row string")
    out = {r["doc_id"]: [s["value"] for s in r["term"]] for r in privacy.found(docs).collect()}
    assert "Zorblatt" in out[0] and "meeting" not in out[0] and not out[12]
    clean = {r["doc_id"]: r for r in privacy.sanitised(docs).collect()}
    assert "Zorblatt" not in clean[0]["text"] and "[email]" in clean[0]["text"] and clean[0]["row"] == "keep" and clean[12]["text"] == rows[7][1]


def test_copies_dont_hide_a_telling_term(spark):
    """A made-up name beside one address in three different texts, with ten copies each."""
    told = [f"{start} ask Zorblatt at z@corp.test {start}" for start in ("today", "monday", "later")] * 10
    texts = told + [f"today or monday or later we ask at number {i}" for i in range(1000)]
    out = {r["doc_id"]: {s["value"] for s in r["term"]} for r in privacy.found(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(out[i] == {"Zorblatt"} for i in range(30)) and not any(out[i] for i in range(30, len(texts)))


def test_telling_terms_far_from_a_rare_entity(spark):
    """Made-up letters: a name in the heading, a fictional phone number at the end, in two texts only."""
    common = "the meeting is on monday and the report is due " * 5
    texts = [f"Émile Zorblatt\n{common}{end} +1 555 010 0199" for end in ("the", "due")] + [f"{common}{i}" for i in range(3000)]
    out = {r["doc_id"]: [s["value"] for s in r["term"]] for r in privacy.found(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert out[0] == out[1] == ["Émile", "Zorblatt"] and not any(out[i] for i in range(2, len(texts)))


@pytest.mark.parametrize("n_others", [1_000, 100_000])
def test_telling_terms_dont_depend_on_the_number_of_other_texts(spark, n_others):
    """People and addresses are made up for the test."""
    letters = [(i, f"Write to Quirina{word} at q@example.test") for i, word in enumerate(("", " Vexley", " now", " today"))]
    others = spark.range(10, 10 + n_others).selectExpr("id as doc_id", "concat('note', translate(id, '0123456789', 'abcdefghij'), ' write to us at noon') as text")
    docs = spark.createDataFrame(letters, "doc_id long, text string").union(others)
    terms = {r.doc_id: [s.value for s in r.term] for r in privacy.found(docs).filter("doc_id < 10").collect()}
    assert terms == {i: ["Quirina"] for i in range(4)}


def test_quality_rules(spark):
    words = [f"word{i}" for i in range(400)]
    good = [(i, " ".join(words[i : i + 150 + i]), "en", "a") for i in range(120)]
    odd = [(900, " ".join(w + "###" for w in words[:200]), "en", "a"), (901, "a b c", "en", None), (902, None, None, None), (903, "one two three four five six seven eight " * 20, "en", "a"), (904, "", "en", "a")]
    out = {r["doc_id"]: r for r in quality.judged(spark.createDataFrame(good + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert all(out[i]["kept"] for i in range(120)) and not any(out[i]["kept"] for i in range(900, 905))
    assert not out[900]["base_failed"] and out[900]["n_symbols"] == 600 and out[903]["n_repeat_words"] == 160
    assert out[902]["n_words"] == 0 and out[904]["base_failed"]


PAGE = """<html><head><title>t</title><script>var x="</p>";</script></head><body><header class="site">Top</header><nav><a href="/">Home</a></nav>
<div id="cookie-notice">We use cookies</div><div id="content"><h1>News {0}</h1><p>One&nbsp;two<br>three <a href="a>b">li</a>nk &lt;b&gt; {0}</p>
<div class="comments"><p>no</p></div><p>Last   words</p></div><form>q</form><footer>f</footer>"""


def test_near_copies_at_four_fifths_are_dropped(spark):
    """Two texts that share 90 of 110 shingles, and one that shares none."""
    import corpus_pipeline

    words = [f"word{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:94] + [f"other{i}" for i in range(10)]), " ".join(f"third{i}" for i in range(104))]
    left = corpus_pipeline.near_dedup(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2]


def test_pipeline(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns
    kept = {r["doc_id"] for r in left.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < len(kept) < docs.count() and {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == kept
