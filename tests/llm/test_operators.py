"""Operators against plain single-machine versions of what they promise, on small invented rows."""

import hashlib
import os

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from boxoffice.llm import queries
from boxoffice.llm.components import connected_components
from boxoffice.llm.decontaminate import drop_contaminated, find_passages
from boxoffice.llm.labelled import marking_stems
from boxoffice.llm.line_templates import drop_recurring_lines
from boxoffice.llm.mixing import mix_to_targets, sampling_rates
from boxoffice.llm.quality import BASE_RULES, RULES, Text, filter_quality, measure_quality, stem_rule
from boxoffice.llm.repeated_bytes import remove_repeated
from boxoffice.llm.resample import resample
from boxoffice.llm.sharding import assign_shards, jump_hash, number_slots
from boxoffice.llm.simhash import drop_near_duplicates, fingerprint, link_fingerprints, near_duplicates
from boxoffice.llm.warc import read_archive, read_record, write_archive

DOCS = "doc_id long, text string"


def labelled(spark, words):
    rows = [(words(60, i), "clean") for i in range(30)] + [(words(60, i) + " rotten rotting", "toxic") for i in range(30, 60)]
    return spark.createDataFrame(rows, "text string, domain string")


OPERATORS = {
    "shards": lambda s, d, w: assign_shards(d, 4),
    "rates": lambda s, d, w: sampling_rates(d, labelled(s, w), {"clean": 1.0, "toxic": 0.0}),
    "groups": lambda s, d, w: near_duplicates(d),
    "quality": lambda s, d, w: measure_quality(d),
    "templates": lambda s, d, w: drop_recurring_lines(d),
    "bytes": lambda s, d, w: remove_repeated(d),
    "weights": lambda s, d, w: resample(d, d.filter("doc_id = 4").select("text"), 0.5),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(spark, odd_docs, words, name):
    assert OPERATORS[name](spark, odd_docs, words).count() == 10
    assert OPERATORS[name](spark, odd_docs.limit(0), words).count() == 0


def test_filters_keep_columns_and_rows_without_id(spark, odd_docs, words):
    items = spark.createDataFrame([(1, words(300, 2)[:400]), (2, None), (3, "too short")], "item_id long, text string")
    filters = {
        "quality": (filter_quality(odd_docs, BASE_RULES + RULES), {4, 5, 6, 8, None}),
        "copies": (drop_near_duplicates(odd_docs), {1, 3, 4, 6, 8, None}),
        "leaks": (drop_contaminated(odd_docs, items), {1, 2, 3, 6, 7, 8, None}),
        "mix": (mix_to_targets(odd_docs, labelled(spark, words), {"clean": 1.0, "toxic": 0.0}), None),
    }
    for name, (kept, ids) in filters.items():
        assert kept.columns == odd_docs.columns, name
        found = {r.doc_id for r in kept.collect()}
        assert None in found and (ids is None or found == ids), name


def test_jump_hash_moves_rows_only_to_the_new_shard():
    keys = np.arange(20_000, dtype=np.int64) * 7919
    for n in (1, 7, 8, 100):
        before, after = jump_hash(keys, n), jump_hash(keys, n + 1)
        assert set(after[before != after]) == {n}
        assert abs((before != after).mean() - 1 / (n + 1)) < 0.02


def test_slots_have_no_gaps(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).alias("shard"))
    slots = number_slots(rows, "doc_id").groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert all(r.slots == list(range(1000)) for r in slots)


def test_archive_round_trip(spark, tmp_path):
    big = "<p>é" + "x" * 1200
    rows = [(1, "http://a.test/ä b\n", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (9, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = write_archive(pages, str(tmp_path))
    read = {int(r.record_id): r for r in read_archive(spark, str(tmp_path), index).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        record = read[page]
        assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert record.payload == (b"" if page in (1, 2) else data)
        assert (record.record_type, record.refers_to) == (("revisit", "9") if page in (1, 2) else ("response", None))
    place = index.filter("record_id = '9'").first()
    assert read_record(str(tmp_path), place.bundle, place.frame, place.offset).payload == big.encode()


def test_fingerprint_is_a_majority_vote():
    words = "The QUICK brown fox jumps over\x0bthe lazy dog".lower().encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("The QUICK brown fox jumps over\x0bthe lazy dog".encode(), 4) == want
    assert fingerprint(b"two words", 4) == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(None, 4) == fingerprint(b" \n", 4) == 0


def test_linked_fingerprints_match_brute_force(spark):
    draw = np.random.default_rng(1)
    values = [int(v) for v in draw.integers(0, 1 << 62, 60)]
    for v in list(values):
        for n in (1, 2, 3, 4, 5, 6):
            values.append(v ^ sum(1 << int(b) for b in draw.choice(62, n, replace=False)))
    values = sorted(set(values))
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= 4:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    got = {r.node: r.root for r in link_fingerprints(spark.createDataFrame([(v,) for v in values], "print long"), 4).collect()}
    assert got == {v: top(v) for v in values if top(v) != v}


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionAll(
        spark.createDataFrame([(500, 501), (501, 501)], "a long, b long"))
    got = {r.node: r.root for r in connected_components(chain).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {501: 500}


def test_quality_measures():
    text = Text("a b c a b c\nx $1 |\nx $1 |\n \n".encode())
    assert (len(text.words), text.word_chars, text.n_symbols, text.n_dup_lines, text.n_repeat_words) == (12, 14, 4, 1, 12)


def test_stems_that_mark_a_label(spark, words):
    rows = labelled(spark, words).withColumn("toxic", F.when(F.col("domain") == "toxic", 1))
    assert set(marking_stems(rows, "toxic")) >= {"rotte", "rotti"}


def test_held_out_abuse_in_every_language(spark, data_root):
    """Stems from half of the labelled documents find abuse in the other half."""
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    both = docs.join(labels, "doc_id")
    rule = stem_rule("abuse", marking_stems(both.filter("doc_id % 2 = 0"), "toxic"))
    judged = [(r.lang, r.toxic, rule.rejects(Text((r.text or "").encode()))) for r in both.filter("doc_id % 2 = 1").collect()]
    assert np.mean([hit for _, toxic, hit in judged if toxic != 1]) < 0.01
    for lang in ("en", "de", "fr", "es"):
        assert np.mean([hit for own, toxic, hit in judged if own == lang and toxic == 1]) > 0.7, lang


def test_rates_meet_targets(spark, words):
    docs = labelled(spark, words).withColumn("doc_id", F.monotonically_increasing_id())
    rates = sampling_rates(docs, labelled(spark, words), {"clean": 0.8, "toxic": 0.2}).join(docs, "doc_id")
    tokens = {r.domain: r.n for r in rates.groupBy("domain").agg(F.sum(F.col("rate") * F.col("tokens")).alias("n")).collect()}
    assert abs(tokens["toxic"] / sum(tokens.values()) - 0.2) < 0.05


def test_passages_of_the_benchmark(spark, words):
    item = words(40, 5).split()
    edited = item[:20] + ["changed"] + item[21:]
    docs = [(1, f"{words(100, 6)} {' '.join(item).upper()} {words(50, 7)}"), (2, words(200, 8)),
            (3, " ".join(item[:20])), (4, f"{words(30, 9)} {' '.join(item[:38] + ['odd', 'end'])}"), (5, " ".join(edited))]
    found = find_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    got = {r.doc_id: (r.item_id, r.first_word, r.n_words, round(r.similarity, 2)) for r in found.collect()}
    assert got[1] == (7, 100, 40, 1.0) and set(got) == {1, 4}


def brute_force_removal(texts):
    """Sorted (id, bytes) -> id: (bytes left, removed runs)."""
    seen, out = set(), {}
    for key, data in texts:
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        out[key] = (bytes(b for b, g in zip(data, gone) if not g), len(bytes(gone).replace(b"\0", b" ").split()))
    return out


def test_repeated_bytes_match_brute_force(spark, words):
    a, b = words(100, 20), words(60, 21)
    texts = [a, f"{b} {a[50:350]} é {b}", a, "ab" * 300, b[:99], b[:100], b[1:101], "", "x" * 250, a[:149] + "#" + a[150:]]
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in remove_repeated(
        spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert got == brute_force_removal([(i, t.encode()) for i, t in enumerate(texts)])


def test_recurring_lines_go(spark, words):
    docs = spark.createDataFrame([
        (i, f"{words(12, i)}\nShared on {i} May by {words(1, i)} via the site\n\n{words(9, 100 + i)}") for i in range(25)], DOCS)
    for r in drop_recurring_lines(docs).collect():
        assert (r.n_lines, r.n_dropped) == (4, 1)
        assert r.text == f"{words(12, r.doc_id)}\n\n{words(9, 100 + r.doc_id)}"


def test_frequent_values_of_a_field_are_no_template(spark, words):
    """Every name and every city is in 20 texts, every pair of them in one."""
    names, cities = words(20, 40).split(), words(20, 41).split()
    docs = spark.createDataFrame([
        (i, f"{words(12, i)}\nThis page was shared by {names[i % 20]} from {cities[i // 20]} today") for i in range(400)], DOCS)
    assert {(r.n_dropped, r.text == words(12, r.doc_id)) for r in drop_recurring_lines(docs).collect()} == {(1, True)}


def test_similar_lines_of_one_text_do_not_recur(spark, words):
    """Many texts have lines that start alike, but only one has the rest of the template."""
    own = "\n".join(f"Turn to page for the tale of {words(1, i)}" for i in range(50, 80))
    docs = spark.createDataFrame([(0, own), *((i, f"Turn to page {words(5, i)}") for i in range(1, 25))], DOCS)
    assert {r.n_dropped for r in drop_recurring_lines(docs).collect()} == {0}


def test_copied_lines_go_at_a_lower_count(spark, words):
    rows = [(i, f"{words(12, i)}\n{words(9, 90 if i < 5 else 91)}\nRead {i} more of these") for i in range(9)]
    dropped = {r.doc_id: r.n_dropped for r in drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert dropped == {i: int(i < 5) for i in range(9)}


def test_held_out_quality(spark, data_root):
    """On documents that no model was fitted on, clean ones stay and bad ones mostly go."""
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    fitted = docs.join(labels, "doc_id").filter("doc_id % 2 = 0").select("text", F.when(F.col("toxic") == 1, "toxic").when(
        F.col("quality") == 0, "low_quality").otherwise("clean").alias("domain"))
    held_out = docs.filter("doc_id % 2 = 1")
    clean = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("clean"))
    rates = sampling_rates(held_out, fitted, queries.DOMAIN_TARGETS).join(clean, "doc_id")
    got = {r.clean: r.rate for r in rates.groupBy("clean").agg(F.avg("rate").alias("rate")).collect()}
    assert got[True] > 0.97 and got[False] < 0.3
    drawn = resample(held_out, fitted.filter("domain = 'clean'"), 0.8).join(clean, "doc_id")
    share = {r.clean: r.kept for r in drawn.groupBy("clean").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[True] > 0.9 and share[False] < 0.5


def test_long_texts_are_rebuilt_in_one_pass(spark):
    """Made-up texts whose every second line recurs: 40,000 lines each."""
    shared = [f"shared line {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)} of all" for i in range(20_000)]
    own = lambda i: "\n".join(f"{line}\nown{i}x{n}" for n, line in enumerate(shared))
    docs = spark.createDataFrame([(i, own(i)) for i in range(5)], DOCS)
    for r in drop_recurring_lines(docs).collect():
        assert r.n_dropped >= 17_576 and all(f"own{r.doc_id}x{n}" in r.text for n in (0, 19_999))


def test_a_text_shorter_than_an_item_is_found(spark, words):
    item = words(40, 9).split()
    rows = [(1, " ".join(item[:-2])), (2, " ".join(item[:20])), (3, " ".join(item[1:]))]
    found = find_passages(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {1, 3}


def test_groups_equal_linking_all_pairs(spark):
    """Fingerprint groups, also in blocks that many share, against a search over all pairs."""
    draw = np.random.default_rng(3)
    seeds = draw.integers(0, 1 << 62, 12)
    prints = sorted({int(s) ^ sum(1 << int(b) for b in draw.choice(62, draw.integers(0, 5), False)) for s in seeds for _ in range(30)})
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            if (a ^ b).bit_count() <= 4:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    linked = {r.node: r.root for r in link_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), 4).collect()}
    assert {p: linked.get(p, p) for p in prints} == {p: top(p) for p in prints}


def test_weights_are_the_ratio_of_the_models(spark):
    """The weight is the plain ratio; what a text's length gives it stands beside it."""
    rows = [(i, "good clear prose here" if i % 2 else "spam spam spam spam") for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    for r in resample(docs, docs.filter("doc_id % 2 = 1").select("text"), 0.5).collect():
        assert (r.log_weight > 0) == (r.doc_id % 2 == 1) and r.log_length > 0
