"""Operators for training text against brute force over small invented rows, odd ones included."""

import hashlib
import itertools
import random
import re
from datetime import date

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from loanrecon.llm import exact_dedup, licences, mixing, near_vectors, sharding, simhash_dedup, toxicity, url_lists

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _row_sha string"


def docs_of(spark, texts):
    rows = [(n, t, None, f"s{n % 3}" if n % 7 else None, 1, "clash") for n, t in texts]
    return spark.createDataFrame(rows, DOCS)


def components(nodes, linked):
    """Smallest node reachable from each node."""
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            if smallest[a] != low or smallest[b] != low:
                smallest[a] = smallest[b] = low
                changed = True
    return smallest


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    long = " ".join(draw.choices(words, k=4000))
    found = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, long), (5, long), (6, long + "x"), (7, "One two"), (7, "One two")]
    for n in range(8, 60):
        body = long.split()
        for _ in range(n % 5):
            body[draw.randrange(len(body))] = "changed"
        found.append((n, " ".join(body[: 4000 - (n % 3)])))
    return found


def test_exact_duplicates(spark, texts):
    want = []
    for n, t in texts:
        same = [m for m, u in texts if (u or "") == (t or "")]
        want.append((n, max(same), len(same), n == max(same), hashlib.sha256((t or "").encode()).hexdigest()))
    docs = docs_of(spark, texts)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == sorted(want)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({w[0] for w in want if w[3]})
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_chunks_join_to_the_text(spark, texts):
    made = docs_of(spark, texts).selectExpr("text").where("text is not null")
    assert made.where(exact_dedup.chunks(made["text"]).isNull()).count() == 0
    from pyspark.sql import functions as F

    assert made.where(F.array_join(exact_dedup.chunks(F.col("text")), "") != F.col("text")).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, texts):
    prints = {n: plain_fingerprint(t) for n, t in texts}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    group = components(prints, linked)
    found = simhash_dedup.near_duplicates(docs_of(spark, texts)).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted(
        (n, f"{prints[n]:016x}", group[n]) for n, _ in texts
    )
    left = simhash_dedup.drop_near_duplicates(docs_of(spark, texts)).collect()
    assert sorted(r.doc_id for r in left) == sorted(set(group.values()))


def test_long_posting_lists_lose_no_link(spark):
    draw = random.Random(9)
    prints = sorted({sum(1 << b for b in draw.sample(range(12), draw.randrange(5))) | p << 40 for p in (0, 255) for _ in range(400)})
    linked = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    links = simhash_dedup.simhash_links(spark.createDataFrame([(p,) for p in prints], "p long")).collect()
    assert all((r.a ^ r.b).bit_count() for r in links)
    assert components(prints, [(r.a, r.b) for r in links]) == components(prints, linked)


def test_near_vectors(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(40, 24))
    x = [*(base[draw.integers(40, size=300)] + draw.normal(size=(300, 24)) * 0.2), *([base[0]] * 30)]
    rows = [(n, [float(np.float32(v)) for v in row]) for n, row in enumerate(x)]
    rows += [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] + [1.0] * 23), (904, [2 * v for v in rows[0][1]])]
    good = {n: np.array(v, np.float64) for n, v in rows if n < 900 or n == 904}
    cos = lambda a, b: good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b])
    linked = [(a, b) for a in good for b in good if a < b and cos(a, b) >= 0.95]
    group = components([n for n, _ in rows], linked)
    count = {n: sum(n in pair for pair in linked) for n, _ in rows}
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(map(tuple, found.collect())) == sorted((n, count[n], group[n], group[n] == n) for n, _ in rows)


def test_shards_fit_and_only_large_buckets_split(spark):
    docs = docs_of(spark, [(n, "x" * (n % 50)) for n in range(2000)] + [(5000, "y" * 9000), (5001, None)])
    rows = sharding.shard_documents(docs, 3000).collect()
    assert len(rows) == 2002
    sizes = {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + (9000 if r.doc_id == 5000 else 0 if r.doc_id == 5001 else r.doc_id % 50)
    assert all(sizes[r.shard] == r.shard_bytes and r.fits == (r.shard_bytes <= 3000) for r in rows)
    assert [r.doc_id for r in rows if not r.fits] == [5000]
    for shard in sizes:
        assert not any(other != shard and other.startswith(shard) for other in sizes)
        assert sum(v for s, v in sizes.items() if s.startswith(shard[:-1])) > 3000  # its parent had to split


@pytest.mark.parametrize("weights", [{"a": 1 / 3, "b": 1 / 3, "c": 1 / 3}, {"a": 5.0, "b": 3.0, "c": 0.1, None: 1.5}, {"a": 2**0.5, "b": 1.0}, {"a": 7.0}])
def test_schedule_stays_within_a_block(weights):
    whole = mixing.whole_weights(weights)
    slots, served = 100_000, dict.fromkeys(weights, 0)
    stretches = (mixing.schedule(list(whole.values()), at, at + 5_000) for at in range(0, slots, 5_000))
    for t, (n, block) in enumerate(itertools.chain.from_iterable(stretches), 1):
        source = list(whole)[n]
        assert block == served[source]
        served[source] += 1
        assert all(abs(served[s] - w / sum(weights.values()) * t) < 1 for s, w in weights.items())
    assert t == slots


def test_mix_over_several_stretches_follows_the_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH", 16)
    docs = spark.range(3000).selectExpr("id as doc_id", "'t' as text", "if(id % 3 = 0, null, if(id % 3 = 1, 'a', 'b')) as source", "1 as slot", "2 as place")
    weights = {None: 1.0, "a": 2.0, "b": 2.5}
    rows = sorted(mixing.mix(docs, weights, 4).collect(), key=lambda r: (r.slot, r.place))
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    until = min(max(r.slot for r in rows if r.source == s) for s in weights)
    for t in range(1, until + 1):
        for s, w in weights.items():
            assert abs(len({r.block for r in rows if r.source == s and r.slot < t}) - w / 5.5 * t) < 1
    assert mixing.mix(docs.limit(0), weights).count() == 0 == mixing.mix(docs.limit(0), {}).count()


def test_mix_places_every_row_once(spark):
    docs = docs_of(spark, [(n, "t") for n in range(1000)])
    rows = mixing.mix(docs, mixing.tempered_weights(docs), 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1000))
    assert len({(r.slot, r.place) for r in rows}) == 1000
    assert sorted(r.doc_id for r in mixing.in_mixed_order(docs, mixing.tempered_weights(docs)).collect()) == list(range(1000))


def test_encoded_documents_keep_the_mixed_order(spark):
    docs = docs_of(spark, [(n, f"text {n}") for n in range(600)]).selectExpr("nullif(doc_id, doc_id div 5 * 5) as doc_id", "text", "source")
    mixed = [r.text for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    shuffled = docs.repartition(7, "text")
    encoded = corpus_pipeline.encode(spark, shuffled, "").orderBy("slot", "place").collect()
    ids = {r.text: r.doc_id for r in docs.collect()}
    assert [r.doc_id for r in encoded] == [ids[t] for t in mixed]
    assert len({(r.slot, r.place) for r in encoded}) == 600


def test_licences(spark):
    texts = {1: "CC BY; cc-by!", 2: "Released under the MIT License.", 3: "x General Public\nLicense", 4: None, 5: "all rights", 6: "é cc by nc"}
    rows = {r.doc_id: tuple(r)[1:] for r in licences.scan_licences(docs_of(spark, list(texts.items()))).collect()}
    assert rows[1][:6] == (4, 2, 0, 2, "cc-by", "cc-by")
    assert rows[2] == (5, 0, None, None, "", "mit", 1.0)
    assert rows[3][:6] == (4, 1, 1, 1, "gpl", "gpl")
    assert rows[4] == (0, 0, None, None, "", "", 0.0)
    assert rows[5][:6] == (2, 0, None, None, "", "")
    assert rows[6][:6] == (4, 1, 1, 1, "cc-by", "cc-by,cc-by-nc")


def test_url_lists_hold_at_fetch_time(spark):
    day = lambda n: date(2024, 1, n)
    changes = [("Bad.example", day(5), True), ("bad.example", day(9), False), ("ok.example/forum", day(2), True), (None, day(1), True)]
    pages = [(1, "http://www.bad.example/a", day(5)), (2, "http://bad.example", day(9)), (3, "https://ok.example:80/forum/x?y", day(3)),
             (4, "http://ok.example/forums", day(3)), (5, None, day(3)), (6, "http://notbad.example/", day(6))]
    found = url_lists.filter_captures(
        spark.createDataFrame(pages, "page_id long, url string, fetched_at date"),
        spark.createDataFrame(changes, "entry string, changed_at date, listed boolean"),
    )
    assert {r.page_id: r.entry for r in found.collect()} == {1: "bad.example", 2: None, 3: "ok.example/forum", 4: None, 5: None, 6: None}


def test_toxicity_finds_changed_insults(spark):
    """Invented labels: texts with one of two made-up insults are toxic."""
    draw = random.Random(2)
    plain = ["".join(draw.choices("aeioulnrst", k=draw.randrange(3, 9))) for _ in range(400)]
    rows = []
    for n in range(600):
        words = draw.choices(plain, k=30)
        if n % 5 == 0:
            words[draw.randrange(30)] = "grumbwock"
        rows.append((n, " ".join(words), int(n % 5 == 0)))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = ["a grumbwock b", "grum-bwock", "g r u m b w o c k", " ".join(plain), "", None]
    found = toxicity.score_documents(docs_of(spark, list(enumerate(asked))), model).orderBy("doc_id").collect()
    assert [r.predicted for r in found] == [1, 1, 1, 0, 0, 0]
    assert all(0 <= r.score <= 1 for r in found)


def test_a_wrong_label_does_not_clear_an_insult(spark):
    """Invented labels: a made-up insult is also in a few texts labelled clean, by mistake or as a quotation."""
    draw = random.Random(5)
    plain = ["".join(draw.choices("aeioulnrst", k=draw.randrange(3, 9))) for _ in range(400)]
    rows = []
    for n in range(600):
        words = draw.choices(plain, k=30)
        if n % 5 == 0 or n % 200 == 1:
            words[draw.randrange(30)] = "grumbwock"
        rows.append((n, " ".join(words), int(n % 5 == 0)))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    found = toxicity.score_documents(docs_of(spark, [(1, "a grumbwock b"), (2, " ".join(plain))]), model).orderBy("doc_id")
    assert [r.predicted for r in found.collect()] == [1, 0]


def test_every_toxic_word_is_found_however_many_there_are(spark):
    """Invented labels: 250 made-up insults, each in a few toxic texts."""
    draw = random.Random(8)
    word = lambda letters, n: "".join(draw.choices(letters, k=n))
    plain, insults = [word("aeioulnrst", draw.randrange(3, 9)) for _ in range(400)], [word("bcdfghkmpquvwxyz", 8) for _ in range(250)]
    rows = [(n, " ".join(draw.choices(plain, k=20) + [insults[n % 250]] * (n % 2)), n % 2) for n in range(20_000)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    found = toxicity.score_documents(docs_of(spark, list(enumerate([*insults[1::2], *plain]))), model).orderBy("doc_id").collect()
    assert [r.predicted for r in found] == [1] * 125 + [0] * 400
