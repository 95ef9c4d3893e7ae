import random
import re
from collections import Counter
from itertools import product
from math import ceil

from pyspark.sql.functions import col

from readmeter.llm import decontamination, queries, simhash
from readmeter.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def brute_force(docs, items):
    """Find matches by weighted Jaccard similarity between each item and every document window of its length."""
    item_shingle_counts = [
        (item_id, Counter(shingles(text))) for item_id, text in items
    ]
    for doc_id, text in docs:
        doc_shingles = shingles(text)
        distinct_shingles = set(doc_shingles)
        for item_id, counts in item_shingle_counts:
            if not distinct_shingles.isdisjoint(counts):
                windows = (
                    Counter(doc_shingles[max(i, 0) : i + counts.total()])
                    for i in range(1 - counts.total(), len(doc_shingles))
                )
                max_similarity = max(
                    (counts & window).total() / (counts | window).total()
                    for window in windows
                )
                if max_similarity >= 0.8:
                    yield doc_id, item_id, max_similarity


def test_fingerprint_is_bitwise_majority_of_hashes(spark):
    rng = random.Random(1)
    hash_arrays = [
        [to_signed_int64(rng.getrandbits(64)) for _ in range(length)]
        for length in range(1, 64, 2)
    ]
    fingerprints_df = simhash.with_fingerprint(
        table(spark, zip(hash_arrays), "hashes array<long>"), col("hashes"), 63
    )
    for hashes, fingerprint in collect_rows(fingerprints_df):
        bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
        assert fingerprint == to_signed_int64(
            sum(
                (2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts)
            )
        )


def test_simhash_join_finds_exactly_the_fingerprints_within_hamming_radius(spark):
    rng = random.Random(2)
    base_hash = rng.getrandbits(64)
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(11)))
        for _ in range(2000)
    ]
    probes_df = table(
        spark,
        [(n, to_signed_int64(base_hash ^ mask)) for n, mask in enumerate(masks)],
        "n long, fingerprint long",
    )
    for radius in (3, 7):
        matches_df = simhash.join_within(
            probes_df,
            table(spark, [(to_signed_int64(base_hash),)], "fingerprint long"),
            radius,
        )
        assert_rows(
            matches_df.select("n").distinct(),
            [(n,) for n, mask in enumerate(masks) if mask.bit_count() <= radius],
        )


def test_finds_verbatim_items_of_any_length_at_any_offset(
    spark, large_data_plans, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_INDEX_ROWS", 80_000)
    rng = random.Random(3)
    items = [(length, random_text(rng, length)) for length in range(5, 97)]
    cases = [(length, text, start) for length, text in items for start in range(17)]
    docs = [
        (100 * length + start, f"{random_text(rng, start)} {text}")
        for length, text, start in cases
    ]
    matches_df = find_contamination(
        table(spark, docs), table(spark, items, ITEM_SCHEMA)
    ).drop("row_key")
    assert_rows(
        matches_df,
        [(100 * length + start, length, 1.0, start) for length, _, start in cases],
    )


def test_finds_items_truncated_by_document_boundaries_at_any_offset(spark):
    rng = random.Random(7)
    items = [
        (length, random_text(rng, length)) for length in (9, 14, 19, 29, 39, 59, 79, 96)
    ]
    docs = []
    for length, text in items:
        words = text.split()
        min_overlap = 4 + ceil(4 * (length - 4) / 5)
        for overlap, padding in product(
            (min_overlap - 1, min_overlap, min_overlap + 2), range(17)
        ):
            docs.append(
                (len(docs), " ".join([random_text(rng, padding), *words[:overlap]]))
            )
            docs.append(
                (len(docs), " ".join([*words[-overlap:], random_text(rng, padding)]))
            )
    expected = list(brute_force(docs, items))
    assert len(expected) == 2 * len(docs) // 3
    assert_rows(
        find_contamination(table(spark, docs), table(spark, items, ITEM_SCHEMA)).drop(
            "row_key", "start"
        ),
        expected,
    )


def test_scores_edited_and_partial_items_by_weighted_jaccard(spark):
    rng = random.Random(4)
    words = random_text(rng, 70).split()
    repeated_text = "la di da " * 6
    items = [(1, " ".join(words)), (2, f"{random_text(rng, 12)} {repeated_text}")]
    passages = [
        ",\n".join(words).upper(),
        " ".join([*words[:35], "changed", *words[36:]]),
        " ".join([*words[:60], "inserted", *words[60:]]),
        " ".join(words[:50]),
        " ".join(rng.sample(words, 70)),
        items[1][1].replace(repeated_text, "la di da " * 3 + "di la da " * 3),
    ]
    docs = [
        (n, f"{random_text(rng, 99)} {text} {random_text(rng, 99)}")
        for n, text in enumerate(passages)
    ]
    docs.append((9, " ".join(words[4:66])))
    expected = list(brute_force(docs, items))
    assert [row[0] for row in expected] == [0, 1, 2, 9]
    assert_rows(
        find_contamination(table(spark, docs), table(spark, items, ITEM_SCHEMA)).drop(
            "row_key", "start"
        ),
        expected,
    )


def test_finds_near_duplicates_with_high_recall_and_no_false_positives(spark):
    rng = random.Random(6)
    items = [(length, random_text(rng, length)) for length in range(13, 97, 2)]
    docs = []
    for _, text in items * 20:
        words = text.split()
        index = rng.choice([0, 1, len(words) - 1, rng.randrange(len(words))])
        words[index : index + 1] = rng.choice(
            [[], ["changed"], ["inserted", words[index]]]
        )
        docs.append(
            (
                len(docs),
                f"{random_text(rng, rng.randrange(20))} {' '.join(words)} {random_text(rng, 5)}",
            )
        )
    expected = {row[:2] for row in brute_force(docs, items)}
    actual = set(
        collect_rows(
            find_contamination(
                table(spark, docs), table(spark, items, ITEM_SCHEMA)
            ).select("doc_id", "item_id")
        )
    )
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 500


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rng = random.Random(5)
    item = random_text(rng, 20)
    long_item = random_text(rng, 3000)
    long_text = random_text(rng, 100_000)
    items = [
        (None, item),
        (7, item),
        (1, None),
        (2, ""),
        (3, "much too short"),
        (4, long_item),
    ]
    clean_rows = [(1, None), (2, ""), (2, ""), (None, "much too short"), (3, long_text)]
    contaminated_rows = [
        (None, item),
        (3, f"{long_text} {item}"),
        (4, item),
        (4, item),
        (5, long_item[5000:7000]),
    ]
    docs_df = with_conflicting_columns(
        table(spark, clean_rows + contaminated_rows),
        "words",
        "row_key",
        "_key",
        "width",
    )
    result_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(table(spark, items, ITEM_SCHEMA), "words", "doc_id"),
    )
    assert_rows(result_df, [(*row, *["extra"] * 4) for row in clean_rows])


def test_handles_empty_inputs(spark):
    rows = [(1, "one two three four five")]
    assert_rows(
        drop_contaminated(table(spark, rows), table(spark, [], ITEM_SCHEMA)), rows
    )
    assert_rows(
        find_contamination(table(spark, []), table(spark, rows, ITEM_SCHEMA)), []
    )


def test_matches_brute_force_on_sample_data(spark, data_dir):
    docs = [row[:2] for row in read_parquet_rows(data_dir, "documents")]
    match_counts = Counter(
        doc_id
        for doc_id, *_ in brute_force(docs, read_parquet_rows(data_dir, "benchmark"))
    )
    assert match_counts
    result_df = queries.benchmark_contamination(spark, data_dir).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_rows(
        result_df,
        [(doc_id, doc_id in match_counts, match_counts[doc_id]) for doc_id, _ in docs],
    )
