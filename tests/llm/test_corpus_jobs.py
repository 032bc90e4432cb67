"""Corpus operators against plain versions, on small made-up rows with odd ones among them."""

import itertools
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentwise.llm import jobs
from rentwise.llm.bilinear import LogBilinearModel, Trainer, contexts
from rentwise.llm.golay import keys
from rentwise.llm.lm_scoring import fit_language_model, score_texts
from rentwise.llm.ngram_ratio import fit_ratios, judge_quality
from rentwise.llm.packing import plan_bins
from rentwise.llm.pairwise_quality import fit_ranking, score_documents
from rentwise.llm.phrase_index import find_passages, words_of
from rentwise.llm.sharding import shard_records
from rentwise.llm.simhash import keep_one_of_each
from rentwise.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm import brute


def made_up_texts():
    """Invented texts: prose, copies, near copies, shared lines, blanks, nulls and a very long one."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéñ", k=draw.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))).capitalize() for _ in range(60)]
    shared = "This line stands in many documents and is rather long."
    texts += [f"{texts[i]}\n  {shared.upper() if i % 2 else shared} \nend {i}" for i in range(9)]
    texts += [texts[3]] * 4 + [texts[5] + " extra", None, "", " \n\t", "a", "a b", "\n\n", "A\na\nA", " ".join(words) * 30]
    return texts


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = made_up_texts()
    docs = [(i, text, i) for i, text in enumerate(texts)] + [(7, texts[7], 0), (7, "Another text of the same id.", 0), (None, texts[9], 0)]
    items = [(1, " ".join(texts[3].split()[:12])), (2, texts[8]), (3, "A b"), (4, None), (5, "..."), (None, texts[9])]
    labels = [(i, i % 3 > 0) for i in range(0, len(texts), 2)]
    pages = [(i, f"http://host/{i}", text) for i, text in enumerate(texts)] + [(None, None, texts[3]), (3, "again", texts[3])]
    # An extra column named like one that the operators add.
    frames = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, shard long").repartition(3),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
        "labels": spark.createDataFrame(labels, "doc_id long, good boolean").select("doc_id", F.col("good").cast("int").alias("quality")),
        "pages": spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2),
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
        frame.limit(0).write.parquet(f"{folder}/empty/{name}.parquet")
    return folder, [(doc_id, text) for doc_id, text, _ in docs], items, pages


def rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def test_repeated_lines(spark, tables):
    assert rows(jobs.dedup_lines(spark, tables[0])) == sorted(brute.drop_lines(tables[1]), key=repr)


def test_near_duplicates(spark, tables):
    assert rows(jobs.group_near_duplicates(spark, tables[0])) == sorted(brute.near_duplicates(tables[1]), key=repr)


def test_one_document_of_each_group_stays(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    groups = {component for *_, component in brute.near_duplicates(tables[1])}
    # The two texts of document 7 are no copies of each other, so both stay.
    assert kept.count() == len(groups) + 1
    assert {row.doc_id for row in kept.collect()} == groups


def test_benchmark_passages(spark, tables):
    assert rows(jobs.find_benchmark_passages(spark, tables[0])) == sorted(brute.find_passages(tables[1], tables[2]), key=repr)


def test_quality_counts(spark, tables):
    got = jobs.judge_documents(spark, tables[0]).drop("base_failed", "kept", "ratio")
    assert rows(got) == sorted(((i, *brute.text_counts(text)) for i, text in tables[1]), key=repr)


def test_archives_round_trip(spark, tables):
    got = jobs.archive_pages(spark, tables[0]).collect()
    first = {}
    for page_id, _, html in tables[3]:
        if len((html or "").encode()) >= 100 and page_id is not None:
            first[html] = min(first.get(html, page_id), page_id)
    expected = [
        (i, len((h or "").encode()), brute.sha256(h or ""), *(("response", None) if first.get(h, i) == i else ("revisit", first[h])))
        for i, _, h in tables[3]
    ]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_packing_fills_sequences_without_gaps(spark, tables):
    placed = {}
    for row in jobs.pack_documents(spark, tables[0]).collect():
        placed.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for spans in placed.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= jobs.CAPACITY


def test_packed_pieces_hold_all_tokens(spark, tables):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    docs = [(i, text) for i, text in enumerate(made_up_texts())]
    held = {}
    for row in jobs.packed(spark.createDataFrame(docs, "doc_id long, text string")).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length
        held[row.doc_id] = held.get(row.doc_id, []) + ids
    assert held == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, jobs.END_ID] for i, text in docs}


def test_plan_pairs_large_items():
    # 60 fits 40, 55 fits 45, and the small ones fill what is left.
    plan = plan_bins({60: 1, 55: 1, 45: 1, 40: 1}, 100)
    assert {first_bin for _, _, first_bin, _, _ in plan} == {0, 1}


def test_slots_are_gapless_and_growth_moves_only_into_the_new_shard(spark, tables):
    records = spark.range(5000).select((F.col("id") % 4000).alias("doc_id"))
    got = shard_records(records, [1.0, 2.0, 1.0]).collect()
    slots = {}
    for row in got:
        slots.setdefault(row.shard, []).append(row.slot)
        assert row.grown_shard in (row.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots[1]) == pytest.approx(2500, rel=0.1)


def test_golay_keys_meet_within_two_bits():
    import numpy as np

    draw = np.random.default_rng(1)
    words = draw.integers(0, 1 << 23, 3000)
    flips = (1 << draw.integers(0, 23, 3000)) | (1 << draw.integers(0, 23, 3000))
    for left, right in zip(keys(words), keys(words ^ flips), strict=True):
        assert set(left[left >= 0]) & set(right[right >= 0])


def test_fingerprints_within_three_bits_share_a_key():
    import numpy as np

    from rentwise.llm.simhash import _keys

    # Every way to flip up to three bits, on made-up fingerprints.
    flips = [sum(1 << b for b in bits) for n in range(4) for bits in itertools.combinations(range(64), n)]
    for start in (0, 0x0123456789ABCDEF, 0xFFFFFFFFFFFFFFFF):
        prints = np.array([start ^ flip for flip in flips], np.uint64).view(np.int64)
        own = set(_keys(prints[:1])[1].tolist())
        rows, keys = _keys(prints)
        assert set(rows[np.isin(keys, list(own))].tolist()) == set(range(len(flips)))


def test_language_model_beats_single_counts_on_held_out_texts(spark):
    # Two invented languages whose words never mix, so that context tells the next word.
    draw = random.Random(5)
    texts = [(i, " ".join(f"{'xy'[i % 2]}{int(draw.paretovariate(1)) % 40}" for _ in range(80))) for i in range(400)]
    docs = spark.createDataFrame([*texts, (400, None)], "doc_id long, text string")
    scores = rows(score_texts(docs, fit_language_model(docs.where("doc_id % 7 <> 2"))))
    expected = sorted(brute.unigram_scores([*texts, (400, None)], lambda i: i % 7 != 2), key=repr)
    for got, (doc_id, tokens, known, _, base) in zip(scores, expected, strict=True):
        assert got[:3] == (doc_id, tokens, known) and got[3] == pytest.approx(base)
    held_out = [row for row in scores if row[0] % 7 == 2]
    assert sum(row[4] for row in held_out) > sum(row[3] for row in held_out)


def test_every_word_that_occurs_often_has_its_own_vectors(spark):
    # Invented words, the n-th of which occurs in n texts.
    texts = [(i, " ".join(f"word{n}" for n in range(i, 300))) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for docs_used, own in ((docs, 201), (docs.where("doc_id < 150"), 201), (docs.where("doc_id < 99"), 0), (docs.limit(0), 0)):
        assert fit_language_model(docs_used).vocabulary.own == own + 1


def test_chances_of_all_next_tokens_sum_to_one():
    counts = np.random.default_rng(1).integers(1, 50, 40).astype(float)
    model = LogBilinearModel.start(counts, np.array([0, 1, 3, 4, 20, 40]))
    trainer = Trainer(model, 0.1)
    tokens = np.random.default_rng(2).integers(0, 40, 5000)
    trainer.train(tokens, contexts(tokens, np.zeros(5000, np.int64)))
    before = np.array([[3, 7, 0, 0], [39, 2, 20, 4]])
    for row in before:
        chances = np.exp(trainer.model.log_probabilities(np.arange(40), np.repeat(row[None], 40, axis=0)))
        assert chances.sum() == pytest.approx(1, abs=1e-5)


def test_surrogates_keep_type_format_and_identity(spark):
    # Names, numbers and secrets are made up for this test.
    texts = [
        "Mrs. Ada Quill wrote to ada.q@mail.test.com, card 4111 1111 1111 1111.",
        "Mr. Quill and MRS. QUILL; card 4111-1111-1111-1111, phone +1 (017) 555-7713",
        'token = "0a1b2c3d4e5f60718293"; г-жа Анна Перова; 10.1.2.3!',
        "Nothing here, 12 apples.",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc.doc_id: (r.doc.text, r.n_replaced) for r in replace_personal_data(docs, "key").collect()}
    assert got[3] == (texts[3], 0) and got[4] == (None, 0)
    joined = " ".join(got[i][0] for i in range(3))
    for original in ("Quill", "ada.q", "4111 1111", "555-7713", "0a1b2c3d4e5f", "Перова", "10.1.2.3"):
        assert original not in joined
    surname = got[0][0].split()[2]
    assert got[1][0].split()[1] == surname
    cards = [t.split("card ")[1][:19] for t in (got[0][0], got[1][0])]
    assert cards[0].replace(" ", "") == cards[1].replace("-", "")
    digits = [int(d) for d in cards[0] if d.isdigit()]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_names_are_replaced_where_their_text_repeats_them(spark):
    # Names are made up for this test.
    texts = [
        "Mrs. Ada Quill called. Quill said that Ada's dog, a Quill-like one, left. QUILL! A quill, Quilla.",
        "Mrs. Quill's house; Quill's garden.",
        "Quill stands alone here.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc.doc_id: (r.doc.text, r.n_replaced) for r in replace_personal_data(docs, "key").collect()}
    given, surname = got[0][0].split()[1:3]
    assert {given, surname}.isdisjoint({"Ada", "Quill"})
    assert got[0] == (
        f"Mrs. {given} {surname} called. {surname} said that {given}'s dog, a {surname}-like one, left. {surname.upper()}! A quill, Quilla.", 5
    )
    assert got[1] == (f"Mrs. {surname}'s house; {surname}'s garden.", 2)
    assert got[2] == (texts[2], 0)


@pytest.mark.parametrize(
    "job",
    [
        jobs.replace_personal, jobs.rank_quality, jobs.shard_documents, jobs.judge_documents, jobs.pack_documents,
        jobs.group_near_duplicates, jobs.archive_pages, jobs.find_benchmark_passages, jobs.dedup_lines, jobs.score_language,
    ],
)
def test_empty_tables_give_empty_results(spark, tables, job):
    assert job(spark, f"{tables[0]}/empty").count() == 0


def test_folds_follow_the_id(spark, tables):
    for row in jobs.rank_quality(spark, tables[0]).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1 if row.doc_id is not None else False)
        assert 0 <= row.score <= 1


def test_proximity_matches_allow_words_out_of_place(spark):
    docs = spark.createDataFrame(
        [(1, "x a b c d y"), (2, "x a c b d y"), (3, "a x x x b c d"), (4, "b a d c")], "doc_id long, text string"
    )
    items = spark.createDataFrame([(9, "a b c d")], "item_id long, text string")
    found = {r.doc.doc_id: {m.exact for m in r.matches} for r in find_passages(docs, items, window=4, slack=1).collect()}
    assert True in found[1]
    assert found[2] == {False}
    assert found[3] == set()
    assert found[4] == {False}


def test_words_are_split_in_less_time_than_they_are_extracted(spark):
    one_by_one = F.regexp_extract_all(F.lower("text"), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    texts = F.repeat(F.concat(F.lit(" (Some) é-words, "), F.col("id").cast("string"), F.lit(" and more.\n")), 200)
    docs = spark.range(5_000).select(texts.alias("text")).persist()
    assert docs.where(words_of(F.col("text")) != one_by_one).isEmpty()

    def seconds(words):
        start = time.monotonic()
        assert docs.select(F.sum(F.size(words))).first()[0] == 5_000 * 200 * 6
        return time.monotonic() - start

    took = [(seconds(words_of(F.col("text"))), seconds(one_by_one)) for _ in range(4)]
    docs.unpersist()
    assert min(split for split, _ in took) < 0.7 * min(extracted for _, extracted in took)


def test_quality_ratios_do_not_depend_on_neighbours(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables[0]}/{name}.parquet") for name in ("documents", "labels"))
    trusted = labels.where("quality = 1")
    ratios = fit_ratios(docs, trusted)
    plain = brute.quality_verdicts(tables[1], {row.doc_id for row in trusted.collect()})
    # A threshold that parts the texts which the counts let pass.
    least_ratio = float(np.median([ratio for _, failed, ratio in plain if not failed])) + 1e-5
    for parts in (1, 7):
        got = judge_quality(docs.repartition(parts), ratios, least_ratio).select("doc.doc_id", "base_failed", "ratio", "kept").collect()
        assert {row.kept for row in got} == {True, False}
        for row, (doc_id, failed, ratio) in zip(sorted(got, key=repr), sorted(plain, key=repr), strict=True):
            assert row[:2] == (doc_id, failed)
            assert row.ratio == pytest.approx(ratio, abs=1e-7)
            assert row.kept == (not failed and ratio >= least_ratio)


def test_ranking_of_texts_with_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "Fine words." if i % 2 else "$$ %%", True, 5) for i in range(40)], "doc_id long, text string, good boolean, labelled_id long")
    # Document 0 has both labels and counts as bad.
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(30)] + [(0, True), (99, True), (1, None)], "doc_id long, good boolean")
    scores = {row.doc_id: row.score for row in score_documents(docs, fit_ranking(docs, labels)).collect()}
    assert min(scores[i] for i in range(1, 40, 2)) > max(scores[i] for i in range(0, 40, 2))


def test_ranking_learns_from_every_label(spark):
    # Made-up texts: the bad ones are those whose ids have the highest hashes, after more than 20,000 good ones.
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), (F.xxhash64("id") < int(0.7 * 2**63)).alias("good"))
    docs = docs.withColumn("text", F.when(F.col("good"), "Fine words.").otherwise("$$ %%"))
    scores = score_documents(docs, fit_ranking(docs, docs)).join(docs, "doc_id").groupBy("good").agg(F.min("score"), F.max("score"))
    found = {row.good: row[1:] for row in scores.collect()}
    assert found[False][1] < found[True][0]


def test_short_addresses_get_distinct_surrogates(spark):
    # 72 made-up addresses that have only 36 surrogates of their own length.
    addresses = [f"{a}@{b}.{end}" for a in "abcdef" for b in "abcdef" for end in ("com", "org")]
    docs = spark.createDataFrame([(1, " ".join(addresses))], "doc_id long, text string")
    found = replace_personal_data(docs, "key").first().doc.text.split()
    assert len(set(found)) == 72 and all(f.endswith(".example") for f in found)


def test_fixed_lengths_grow_only_when_they_run_out(spark):
    # Ten made-up accounts of one digit each, all of which are taken, so that none is free.
    rows = spark.createDataFrame([("tax_id", str(digit)) for digit in range(10)], "kind string, canonical string")
    surrogates = [row.surrogate for row in assign_surrogates(rows, "key").collect()]
    assert len(set(surrogates)) == 10 and all(len(s) > 1 for s in surrogates)


def test_a_person_keeps_one_surrogate_under_all_titles(spark):
    # Names are made up for this test; the account number is a published example.
    texts = ["Ms. Ada Quill and Prof. Ada Quill", "Dr. Ada Quill pays from GB82 WEST 1234 5698 7654 32."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [row.doc.text for row in replace_personal_data(docs, "key").orderBy("doc.doc_id").collect()]
    name = got[0].split(" and ")[0].removeprefix("Ms. ")
    assert "Quill" not in name and got[0] == f"Ms. {name} and Prof. {name}" and got[1].startswith(f"Dr. {name} pays")
    account = got[1].split("from ")[1].rstrip(".").replace(" ", "")
    assert account[:2] == "GB" and account != "GB82WEST12345698765432"
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
